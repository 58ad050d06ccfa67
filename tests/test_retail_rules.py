"""Profiling, summaries and the ETL of store transactions on small rows built here."""

import json
import math
import random

import numpy as np

from compare import plan_text
from martkit.operators.quality import duplicate_key_groups, duplicate_row_stats, null_counts
from martkit.operators.stats import describe, exact_quantiles, long_values
from martkit.plans import retail


def tx(spark, rows):
    return spark.createDataFrame(rows, retail.TRANSACTION_SCHEMA)


def t(i, store=1, total=10.0, customer=5, promo=None, date="2025-10-05"):
    return (i, store, "Shop", date, 500, "Pen", 1, total, total, customer, promo)


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    got = describe(df, ["x"]).first()
    assert (got["count"], got["q25"], got["q50"], got["q75"]) == (4, 1.75, 2.5, 3.25)
    assert math.isclose(got["std"], np.std([1, 2, 3, 4], ddof=1))


def test_column_without_values_has_count_zero(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    got = {r["column_name"]: r for r in describe(df, ["x", "y"]).collect()}
    assert got["x"]["count"] == 0 and got["x"]["mean"] is None and got["x"]["q50"] is None
    assert got["y"]["std"] is not None


def test_exact_quantiles_narrowing_matches_brute_force(spark):
    rnd = random.Random(7)
    values = [float(rnd.randint(0, 500)) for _ in range(3000)] + [42.0] * 1500 + [rnd.gauss(0, 1e6) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0)
    # A tiny bracket limit forces several narrowing passes.
    got = exact_quantiles(long_values(df, ["v"]), probs, accuracy=100, grid=20, max_bracket_rows=50).first()
    for p in probs:
        assert math.isclose(got[f"q{int(p * 100)}"], float(np.quantile(values, p)), rel_tol=1e-12, abs_tol=1e-9)


def test_approx_quartiles_occur_in_column_within_rank_error(spark):
    values = list(range(1, 10001))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = describe(df, ["v"], approx=True).first()
    for p, q in ((0.25, got["q25"]), (0.5, got["q50"]), (0.75, got["q75"])):
        assert q in set(map(float, values))
        assert abs(q - p * 10000) <= 100


def test_store_summary_handles_null_totals_and_stores(spark):
    df = tx(spark, [t(1, store=1, total=None), t(2, store=1, total=None), t(3, store=2, total=2.5),
                    t(4, store=2, total=0.1), t(5, store=None, total=9.0)])
    got = {r["store_id"]: r for r in retail.store_summary(df).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["total_sales"], got[1]["avg_basket"], got[1]["transaction_count"]) == (0.0, None, 0)
    assert (got[2]["total_sales"], got[2]["transaction_count"]) == (2.6, 2)


def test_window_filter_bounds(spark):
    df = tx(spark, [t(1, store=3, total=5.0, date="2025-10-03"), t(2, store=3, total=5.01, date="2025-10-03"),
                    t(3, store=3, total=6.0, date="2025-10-26"), t(4, store=3, total=6.0, date="2025-10-27"),
                    t(5, store=None, total=6.0, date="2025-10-10")])
    assert sorted(r["transaction_id"] for r in retail.store_window_filter(df).collect()) == [2, 3]


def test_window_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(retail.retail_store_window_filter_job(spark, sf001))
    assert "PushedFilters" in plan and "EqualTo(store_id,3)" in plan and "GreaterThan(total,5.0)" in plan


def test_etl_fills_truncated_mean_and_writes_explicit_nulls(spark, tmp_path):
    df = tx(spark, [t(1, customer=1), t(2, customer=2), t(3, customer=None, promo=None), t(3, customer=None)])
    out = str(tmp_path / "json")
    got = retail.retail_etl(df, out).orderBy("transaction_id").collect()
    assert [r["customer_id"] for r in got] == [1, 2, 1, 1]
    assert [r["promo_code"] for r in got] == ["None"] * 4
    lines = [json.loads(x) for p in (tmp_path / "json").glob("part-*.json") for x in p.read_text().splitlines()]
    assert len(lines) == 4 and all("store_name" in d for d in lines)


def test_etl_all_null_column_stays_null(spark, tmp_path):
    df = tx(spark, [t(1, customer=None)])
    got = retail.retail_etl(df, str(tmp_path / "json")).first()
    assert got["customer_id"] is None


def test_duplicate_reports_count_copies(spark):
    df = tx(spark, [t(1), t(1), t(1), t(2, promo=None), t(2, promo=None)])
    r = duplicate_row_stats(df).first()
    assert (r["rows"], r["distinct_rows"], r["duplicate_rows"]) == (5, 2, 3)
    g = duplicate_key_groups(df, ["transaction_id"]).first()
    assert (g["duplicate_key_groups"], g["duplicate_rows"]) == (2, 3)


def test_null_counts_include_nan(spark):
    df = tx(spark, [t(1, total=float("nan")), t(2, total=None, customer=None)])
    got = {r["column_name"]: r["missing"] for r in null_counts(df).collect()}
    assert got["total"] == 2 and got["customer_id"] == 1 and got["store_name"] == 0


def test_hot_store_is_summed_map_side(spark, sf001):
    plan = plan_text(retail.retail_store_totals_job(spark, sf001))
    assert "partial_sum" in plan
