"""How many customers come back, by the week of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import rounded_ratio


def customer_retention(lines: DataFrame) -> DataFrame:
    """Active customers of each cohort in every week up to the last one, also in weeks without any.

    User 0 stands for unknown customers and is left out. Lines are reduced to
    one row per customer and week before anything is ranked or joined.
    """
    week = F.to_date(F.date_trunc("week", "event_time")).alias("week")
    active = lines.where("user_id <> 0").select("user_id", week).distinct()
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    counts = cohorts.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is one row for each pair of weeks.
    last = F.max("week").over(Window.partitionBy())
    sizes = counts.withColumn("last", last).where("week = cohort_week").select(
        "cohort_week", F.col("active").alias("customers"), F.explode(F.sequence("cohort_week", "last", F.expr("INTERVAL 7 DAY"))).alias("week")
    )
    return sizes.join(counts, ["cohort_week", "week"], "left").select(
        "cohort_week",
        F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "customers",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        rounded_ratio(F.coalesce("active", F.lit(0)) * 100, "customers").alias("active_pct"),
    )


CUSTOMER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week
                FROM order_lines WHERE user_id <> 0),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS customers FROM cohorts GROUP BY cohort_week),
weeks AS (SELECT cohort_week, customers, CAST(w AS DATE) AS week
          FROM sizes, generate_series(cohort_week, (SELECT max(week) FROM active), INTERVAL 7 DAY) AS g(w)),
counts AS (SELECT cohort_week, week, count(*) AS n FROM active JOIN cohorts USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, customers::BIGINT AS customers,
       coalesce(n, 0)::BIGINT AS active, round_even(10000.0 * coalesce(n, 0) / customers, 0) / 100 AS active_pct
FROM weeks LEFT JOIN counts USING (cohort_week, week)
"""
