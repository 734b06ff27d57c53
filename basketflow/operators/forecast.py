"""Daily demand per department: the gap-filled series, a learned forecast, its score, a heatmap.

The series has one row per (department, date) from the first to the last
ingest date; both dimensions are bounded (departments by the catalog, dates
by the time span), and each department carries its own date sequence, so no
join fans out. Lag features come from a window per department over its
dates. The forecast is a random-forest regressor trained on the earlier
dates and scored on the last ``test_days`` dates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAGS = 7
TEST_DAYS = 14


def daily_department_lines(lines: DataFrame) -> DataFrame:
    """Line counts per department and UTC date, 0 on dates without lines."""
    daily = lines.groupBy("department", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    bounds = daily.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
    if bounds["lo"] is None:
        return daily.select("department", "event_date", F.lit(0).alias("dow"), "lines").limit(0)
    days = F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("INTERVAL 1 DAY"))
    grid = daily.select("department").distinct().select("department", F.explode(days).alias("event_date"))
    return grid.join(daily, ["department", "event_date"], "left").select(
        "department",
        "event_date",
        (F.dayofweek("event_date") - 1).alias("dow"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )


def department_demand_weekly(lines: DataFrame) -> DataFrame:
    """Lines and orders per department, aisle and week (from Monday), 0 in weeks without lines.

    Every pair has a row for every week from the first to the last of the
    table, so restocking sees quiet weeks too.
    """
    pair = ["department", "aisle"]
    weekly = lines.groupBy(*pair, F.to_date(F.date_trunc("week", "event_time")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("order_count")
    ).checkpoint()
    bounds = weekly.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi")).first()
    if bounds["lo"] is None:
        return weekly
    weeks = F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("INTERVAL 7 DAY"))
    grid = weekly.select(*pair).distinct().select(*pair, F.explode(weeks).alias("week_start"))
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"w.{c}")) for c in [*pair, "week_start"]]
    return grid.alias("g").join(weekly.alias("w"), same, "left").select(
        "g.department", "g.aisle", "g.week_start",
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("order_count", F.lit(0)).alias("order_count"),
    )


DAILY_DEPARTMENT_LINES_SQL = """
WITH daily AS (SELECT department, CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS lines
               FROM order_lines GROUP BY 1, 2),
days AS (SELECT CAST(d AS DATE) AS event_date FROM (SELECT min(event_date) AS lo, max(event_date) AS hi FROM daily),
         generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)),
deps AS (SELECT DISTINCT department FROM daily)
SELECT deps.department, days.event_date, CAST(dayofweek(days.event_date) AS INTEGER) AS dow,
       coalesce(daily.lines, 0)::BIGINT AS lines
FROM deps, days LEFT JOIN daily ON daily.department = deps.department AND daily.event_date = days.event_date
"""


def lag_features(series: DataFrame, lags: int = LAGS) -> DataFrame:
    """Add ``lag_1``..``lag_n`` and their mean; rows lacking ``lags`` prior days are dropped."""
    w = Window.partitionBy("department").orderBy("event_date")
    out = series.withColumn("_idx", F.row_number().over(w))
    for k in range(1, lags + 1):
        out = out.withColumn(f"lag_{k}", F.lag("lines", k).over(w).cast("double"))
    mean = sum(F.col(f"lag_{k}") for k in range(1, lags + 1)) / lags
    return out.withColumn("lag_mean", mean).where(F.col("_idx") > lags).drop("_idx")


def split_by_time(features: DataFrame, test_days: int = TEST_DAYS) -> tuple[DataFrame, DataFrame]:
    """Train rows before the last ``test_days`` dates of the series; test rows on them."""
    cutoff = features.agg(F.max("event_date")).first()[0]
    if cutoff is None:
        return features, features
    first_test = F.date_sub(F.lit(cutoff), test_days - 1)
    return features.where(F.col("event_date") < first_test), features.where(F.col("event_date") >= first_test)


def forecast_pipeline(lags: int = LAGS, seed: int = 42) -> Pipeline:
    inputs = ["department_index", "dow"] + [f"lag_{k}" for k in range(1, lags + 1)] + ["lag_mean"]
    return Pipeline(stages=[
        StringIndexer(inputCol="department", outputCol="department_index", handleInvalid="keep"),
        VectorAssembler(inputCols=inputs, outputCol="demand_features"),
        RandomForestRegressor(featuresCol="demand_features", labelCol="label", predictionCol="prediction",
                              numTrees=50, maxDepth=8, seed=seed, maxBins=64),
    ])


def forecast_demand(series: DataFrame, test_days: int = TEST_DAYS, seed: int = 42):
    """(forecast rows, fitted model): one row per (department, test date)."""
    feats = lag_features(series).withColumn("label", F.col("lines").cast("double"))
    train, test = split_by_time(feats, test_days)
    model = forecast_pipeline(seed=seed).fit(train)
    scored = model.transform(test).select(
        "department", "event_date", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_lines"),
        F.col("lines").alias("actual_lines"),
    )
    return scored, model


def forecast_vs_actual(forecast: DataFrame) -> DataFrame:
    """n_rows, R² (NULL when all actuals are equal) and mean absolute error."""
    a, p = F.col("actual_lines").cast("double"), F.col("predicted_lines")
    mean = F.avg(a).over(Window.partitionBy())
    per = forecast.select(a.alias("a"), p.alias("p"), mean.alias("m"))
    agg = per.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("a") - F.col("p")) ** 2).alias("sse"),
        F.sum((F.col("a") - F.col("m")) ** 2).alias("sst"),
        F.avg(F.abs(F.col("a") - F.col("p"))).alias("mae"),
    )
    return agg.select("n_rows", F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"), "mae")


def demand_heatmap(lines: DataFrame) -> DataFrame:
    """One row per weekday 0..6 and one column per hour: distinct orders, 0 when none."""
    cells = lines.groupBy("dow", "hour").agg(F.count_distinct("order_id").alias("orders"))
    wide = cells.groupBy("dow").pivot("hour", list(range(24))).agg(F.first("orders"))
    days = lines.sparkSession.range(7).select(F.col("id").cast("int").alias("dow"))
    out = days.join(wide, "dow", "left")
    return out.select(
        "dow", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in range(24)]
    ).orderBy("dow")


DEMAND_HEATMAP_SQL = """
WITH c AS (SELECT dow, hour, count(DISTINCT order_id) AS n FROM order_lines GROUP BY dow, hour),
d AS (SELECT CAST(range AS INTEGER) AS dow FROM range(7))
SELECT d.dow, """ + ", ".join(
    f"coalesce(max(CASE WHEN c.hour = {h} THEN c.n END), 0)::BIGINT AS h{h:02d}" for h in range(24)
) + """
FROM d LEFT JOIN c ON c.dow = d.dow GROUP BY d.dow ORDER BY d.dow
"""
