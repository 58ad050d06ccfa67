"""Generic cleaning operators on small rows built here."""

from pyspark.sql import functions as F

from martkit.functions.scalar import (
    amount_usd, currency_mismatch_flag, order_date, percent_change, to_utc, week_start)
from martkit.operators.cleaning import (
    cast_columns, dedup_by_key, drop_null_required, fill_null_constant, fill_null_mean, filter_lower_bound,
    project_columns)


def test_cleaning_steps(spark):
    df = spark.createDataFrame([(1, "a", "5", None), (2, None, "-1", "x"), (3, "c", "0", None), (None, "d", "7", "y")],
                               "id int, name string, v string, code string")
    assert [r["id"] for r in drop_null_required(df, ["id", "name"]).collect()] == [1, 3]
    typed = cast_columns(df, {"v": "int"})
    assert dict(typed.dtypes)["v"] == "int"
    assert sorted(r["v"] for r in filter_lower_bound(typed, "v", 0).collect()) == [0, 5, 7]
    assert sorted(r["v"] for r in filter_lower_bound(typed, "v", 0, inclusive=False).collect()) == [5, 7]
    assert project_columns(df, ["v", ("id", "key")]).columns == ["v", "key"]
    assert [r["code"] for r in fill_null_constant(df, {"code": "None"}).orderBy("v").collect()] == ["x", "None", "None", "y"]


def test_mean_fill_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-1,), (-2,), (None,)], "c long")
    assert sorted(r["c"] for r in fill_null_mean(df, "c").collect()) == [-2, -1, -1]


def test_dedup_keeps_smallest_values_with_null_keys_equal(spark):
    df = spark.createDataFrame([(1, None, "7"), (1, None, "3"), (1, 2, "9")], "a int, b int, u string")
    got = sorted((r["b"] is None, r["u"]) for r in dedup_by_key(df, ["a", "b"], ["u"]).collect())
    assert got == [(False, "9"), (True, "3")]


def test_scalar_builders(spark):
    row = spark.range(1).select(
        percent_change(F.lit(150.0), F.lit(100.0)).alias("g"), percent_change(F.lit(5.0), F.lit(0.0)).alias("z"),
        week_start(F.lit("2025-01-08 10:00:00").cast("timestamp")).alias("w"),
        amount_usd(F.lit(3.75).cast("decimal(10,2)"), F.lit("EUR")).alias("eur"),
        currency_mismatch_flag(F.lit(None).cast("string")).alias("null_flag"),
        to_utc(F.lit("2025-01-01 12:00:00").cast("timestamp_ntz"), "Asia/Kolkata").alias("ist"),
    ).first()
    assert row["g"] == 50.0 and row["z"] is None
    assert str(row["w"]) == "2025-01-06 00:00:00"
    assert str(row["eur"]) == "0.05" and row["null_flag"] is False
    assert str(row["ist"]) == "2025-01-01 06:30:00"


def test_dates_and_weeks_do_not_follow_the_session_zone(spark):
    df = spark.sql("SELECT timestamp'2025-01-05 23:59:59' AS t UNION ALL SELECT timestamp'2025-01-06 02:30:00'")
    utc = [(r[0], r[1]) for r in df.select(F.unix_seconds(week_start("t")), order_date("t")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [(r[0], r[1]) for r in df.select(F.unix_seconds(week_start("t")), order_date("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
