"""Cleaning, ranking and growth rules of the export marts on small rows built here."""

import pytest
from pyspark.sql import functions as F

from compare import plan_text
from martkit.operators.cleaning import MissingColumnsError, check_columns
from martkit.plans import export

COUNTRIES = [("Aland", "AAA", "North"), ("Borvia", "BBB", "South"), ("Cirra", "CCC", "North")]
PRODUCTS = [("P001", "Bolts", "Hardware"), ("P002", "Nuts", "Hardware"), ("P003", "Tea", "Food")]


def frames(spark, facts):
    fact = spark.createDataFrame(facts, ", ".join(f"{c} string" for c in export.FACT_COLUMNS))
    countries = spark.createDataFrame(COUNTRIES, "Country_Name string, Country_Code string, Region string")
    products = spark.createDataFrame(PRODUCTS, "Product_Code string, Product_Name string, Product_Category string")
    return fact, countries, products


def row(code="AAA", product="P001", year="2020", month="1", value="10.00", units="1", name="Aland",
        pname="Bolts", cat="Hardware", region="North"):
    return (name, code, year, month, product, pname, cat, region, value, units)


def test_silver_keeps_only_readable_non_negative_values(spark):
    facts = [row(value=v) for v in ("12.5", "0", "-1", "NaN", "N/A", "1,204.50", " 7.25", None, "Infinity")]
    silver = export.export_silver_frame(*frames(spark, facts))
    values = sorted(r["Export_Value_USD"] for r in silver.collect())
    assert values == [0.0, 7.25, 12.5]


def test_silver_requires_names_even_though_lists_supply_them(spark):
    facts = [row(name=None), row(region=None, value="3"), row(value="4", name="aland ")]
    silver = export.export_silver_frame(*frames(spark, facts)).collect()
    assert [(r["Country_Name"], r["Export_Value_USD"]) for r in silver] == [("Aland", 4.0)]


def test_silver_matches_codes_exactly(spark):
    facts = [row(code="aaa"), row(code="AAA "), row(product="p001"), row(code=None), row(value="5")]
    silver = export.export_silver_frame(*frames(spark, facts)).collect()
    assert [r["Export_Value_USD"] for r in silver] == [5.0]


def test_dedup_after_typing_keeps_smallest_units(spark):
    facts = [row(month="01", units="7"), row(month="1", units="3"), row(month=None, units="9"),
             row(month=None, units="2")]
    silver = export.export_silver_frame(*frames(spark, facts))
    got = sorted((r["Month"] is None, r["Month"], r["Export_Units"]) for r in silver.collect())
    assert got == [(False, 1, "3"), (True, None, "2")]


def test_rank_ties_share_rank_without_gap(spark):
    facts = [row(code="AAA", value="9"), row(code="BBB", value="9", name="Borvia", region="South"),
             row(code="CCC", value="5", name="Cirra")]
    cp = export.country_performance(export.export_silver_frame(*frames(spark, facts)))
    assert sorted((r["Country_Code"], r["Rank"]) for r in cp.collect()) == [("AAA", 1), ("BBB", 1), ("CCC", 2)]


def test_growth_uses_previous_row_and_guards_zero(spark):
    facts = [row(year="2019", value="100"), row(year="2021", value="150"),
             row(code="BBB", name="Borvia", region="South", year="2019", value="0"),
             row(code="BBB", name="Borvia", region="South", year="2020", value="5")]
    growth = export.country_growth(export.country_performance(export.export_silver_frame(*frames(spark, facts))))
    got = {(r["Country_Code"], r["Year"]): (r["Prev_Year_Export"], r["YoY_Growth_Percent"]) for r in growth.collect()}
    assert got[("AAA", 2019)] == (None, None)
    assert got[("AAA", 2021)] == (100.0, 50.0)
    assert got[("BBB", 2020)] == (0.0, None)


def test_emerging_flag_counts_years_above_ten_percent(spark):
    growth = spark.createDataFrame(
        [("A", "AAA", 11.0), ("A", "AAA", -5.0), ("A", "AAA", 11.0), ("B", "BBB", 11.0), ("C", "CCC", 10.0),
         ("D", "DDD", None)],
        "Country_Name string, Country_Code string, YoY_Growth_Percent double")
    got = {r["Country_Code"]: (r["Years_Growing"], r["Emerging_Flag"])
           for r in export.emerging_markets(growth).collect()}
    assert got == {"AAA": (2, "YES"), "BBB": (1, "NO")}


def test_totals_do_not_depend_on_partitioning(spark):
    values = [f"{(i * 7919) % 100000 / 100:.2f}" for i in range(2000)]
    facts = [row(year=str(2015 + i % 5), value=v, month=str(i % 12 + 1)) for i, v in enumerate(values)]
    fact, countries, products = frames(spark, facts)
    one = export.total_export_value(export.country_performance(
        export.export_silver_frame(fact.coalesce(1), countries, products))).first()[0]
    many = export.total_export_value(export.country_performance(
        export.export_silver_frame(fact.repartition(16), countries, products))).first()[0]
    assert one == many


def test_missing_column_fails_naming_it_and_extra_columns_pass(spark):
    fact, _, _ = frames(spark, [row()])
    with pytest.raises(MissingColumnsError, match="Region"):
        check_columns(fact.drop("Region"), export.FACT_COLUMNS, "export_records")
    check_columns(fact.withColumn("extra", F.lit(1)), export.FACT_COLUMNS, "export_records")


def test_stage_counts_never_grow(spark, sf001):
    counts = [r["rows"] for r in export.export_stage_row_counts_job(spark, sf001).collect()]
    assert len(counts) == 5 and all(a >= b for a, b in zip(counts, counts[1:]))


def test_gold_marts_share_the_silver_total(spark, sf001):
    report = {r["mart"]: r for r in export.export_gold_job(spark, sf001).collect()}
    totals = {r["total_export_value"] for m, r in report.items() if m != "gold_emerging_markets"}
    assert len(totals) == 1
    assert report["gold_country_performance"]["rows"] == report["gold_country_growth_trends"]["rows"]


def test_refresh_rerun_replaces_tables(spark, sf001, tmp_path):
    root = str(tmp_path / "export")
    first = sorted(export.export_full_refresh(spark, sf001, root).collect())
    again = sorted(export.export_full_refresh(spark, sf001, root).collect())
    assert first == again


def test_silver_plan_broadcasts_lists_and_prunes_columns(spark, sf001):
    plan = plan_text(export.country_performance_job(spark, sf001))
    assert "BroadcastHashJoin" in plan
    fact_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "Export_Value_USD" in line]
    assert fact_scan and all("Export_Units" not in line for line in fact_scan)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
