"""Ad-hoc SQL over the fact table, in Spark's dialect, with bound parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow import session
from basketflow.sources import tables

# A sample question: lines and distinct orders per department from a given date on.
DEFAULT_QUERY = """
SELECT department, count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM order_lines
WHERE event_time >= :since
GROUP BY department
ORDER BY line_count DESC, department
"""


def run_sql(spark: SparkSession, lines: DataFrame, text: str, args: dict | None = None, view: str = "order_lines") -> DataFrame:
    """Register ``lines`` as ``view`` and run ``text``; values are bound, never spliced into the text."""
    lines.createOrReplaceTempView(view)
    return spark.sql(text, args=args or {})


def sql_over_facts(spark: SparkSession, data_dir: str, text: str = DEFAULT_QUERY, args: dict | None = None) -> DataFrame:
    session.prepare(spark)
    params = {"since": "1970-01-01"} if args is None and ":since" in text else args
    return run_sql(spark, tables.order_lines(spark, data_dir), text, params)
