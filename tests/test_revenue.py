"""Revenue at the price of the time; all sales and prices here are made up for the tests."""

import datetime as dt

from basketflow.operators.revenue import department_revenue_daily, priced_lines


def at(month, day, hour=0):
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


LINES = "department string, product_id long, event_time timestamp"
PRICES = "product_id long, valid_from timestamp, price_cents int"


def test_lines_take_the_price_of_their_time_across_months(spark):
    lines = spark.createDataFrame(
        [("a", 1, at(1, 1)), ("a", 1, at(1, 2, 5)), ("a", 1, at(1, 2, 6)), ("a", 1, at(4, 30)), ("a", 1, at(5, 1)), ("b", 2, at(5, 1)), ("b", None, at(5, 1))], LINES
    )
    prices = spark.createDataFrame([(1, at(1, 2, 5), 10), (1, at(1, 2, 5), 10), (1, at(1, 2, 6), 20), (1, at(5, 1), 30), (1, at(6, 1), 99)], PRICES)
    got = {(r.department, r.event_date.isoformat()): (r.lines, r.unpriced_lines, r.revenue_cents) for r in department_revenue_daily(lines, prices).collect()}
    assert got == {
        ("a", "2026-01-01"): (1, 1, 0), ("a", "2026-01-02"): (2, 0, 30), ("a", "2026-04-30"): (1, 0, 20),
        ("a", "2026-05-01"): (1, 0, 30), ("b", "2026-05-01"): (2, 2, 0),
    }


def test_prices_are_never_gathered_in_one_place(spark, capsys):
    """Prices that hold for years are few rows, but many when spread over the days."""
    folder = spark.conf.get("spark.checkpoint.dir") + "/old-prices"
    spark.createDataFrame([(i, at(1, 1), i) for i in range(50)], PRICES).write.parquet(folder)
    lines = spark.createDataFrame([("a", 1, at(5, 1))], LINES)
    priced_lines(lines, spark.read.parquet(folder)).explain()
    department_revenue_daily(lines, spark.read.parquet(folder)).explain()
    assert "Broadcast" not in capsys.readouterr().out
