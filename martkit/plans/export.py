"""Trade export marts: raw (bronze) -> cleaned (silver) -> seven yearly marts (gold) -> KPIs.

Inputs are the raw export fact (every column text) and two reference lists, one for
countries and one for products. Silver keeps fact rows that are complete, carry a readable
year and a finite non-negative value, and whose codes appear in the lists; names, region and
category come from the lists; repeated keys collapse to one row. Gold aggregates silver per
country, product category and region by year, ranks within each year and measures growth
against the previous year that has data.

Scale notes: the fact is scanned once per job; the reference lists are small and reach the
joins through the planner's size-checked broadcast; every aggregation is partial before its
shuffle, so a country holding a large share of the rows does not overload one task. The
window functions run only on aggregated marts (countries x years), never on fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.scalar import all_not_null, exact_sum, int_text, is_finite, number_text
from martkit.operators.cleaning import check_columns
from martkit.operators.joins import orphan_flags, orphan_keys
from martkit.operators.quality import duplicate_key_groups, gate_rows, rows_with_nulls, union_all
from martkit.operators.ranking import dense_rank_within, growth_over, top_one_by_total
from martkit.session import work_dir
from martkit.sources.landing import read_csv_validated
from martkit.sources.tables import overwrite_table, read_input, read_table, stored

FACT_COLUMNS = ["Country_Name", "Country_Code", "Year", "Month", "Product_Code", "Product_Name",
                "Product_Category", "Region", "Export_Value_USD", "Export_Units"]
COUNTRY_COLUMNS = ["Country_Name", "Country_Code", "Region"]
PRODUCT_COLUMNS = ["Product_Code", "Product_Name", "Product_Category"]
# Columns a fact row needs before cleaning (Month and Export_Units may be NULL).
REQUIRED_COLUMNS = ["Country_Code", "Product_Code", "Year", "Export_Value_USD", "Country_Name",
                    "Product_Name", "Product_Category", "Region"]
SILVER_KEY = ["Country_Code", "Product_Code", "Year", "Month", "Export_Value_USD"]
SILVER_COLUMNS = ["Country_Name", "Country_Code", "Year", "Month", "Product_Code", "Product_Name",
                  "Product_Category", "Region", "Export_Value_USD", "Export_Units"]

BRONZE_TABLES = ["bronze_export_records", "bronze_export_countries", "bronze_export_products"]
SILVER_TABLE = "silver_exports"
REJECTED_TABLE = "rejected_exports"
GOLD_TABLES = ["gold_country_performance", "gold_country_growth_trends", "gold_product_performance",
               "gold_product_growth_trends", "gold_region_performance", "gold_region_product_matrix",
               "gold_emerging_markets"]

GROWTH_THRESHOLD_PCT = 10.0
EMERGING_MIN_YEARS = 2


# ---------------------------------------------------------------- loading


def load_inputs(spark: SparkSession, folder: str):
    """Read the fact and both lists from ``folder`` and check their column names."""
    fact = check_columns(read_input(spark, folder, "export_records"), FACT_COLUMNS, "export_records")
    countries = check_columns(read_input(spark, folder, "export_countries"), COUNTRY_COLUMNS, "export_countries")
    products = check_columns(read_input(spark, folder, "export_products"), PRODUCT_COLUMNS, "export_products")
    return fact, countries, products


# ---------------------------------------------------------------- bronze


def export_bronze(fact: DataFrame, countries: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Save the three inputs unchanged as bronze tables (replacing earlier ones) and report
    row counts and orphan codes of the fact.

    Orphan counts are observed while the fact is written: the lookup against the lists
    rides along the write, so the fact is read once.
    """
    check_columns(fact, FACT_COLUMNS, "export_records")
    check_columns(countries, COUNTRY_COLUMNS, "export_countries")
    check_columns(products, PRODUCT_COLUMNS, "export_products")
    flagged = orphan_flags(orphan_flags(fact, countries, "Country_Code", "_orphan_country"),
                           products, "Product_Code", "_orphan_product")
    fact_obs = Observation("bronze_fact")
    observed = flagged.observe(
        fact_obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_orphan_country").alias("orphan_country_rows"),
        F.count_if("_orphan_product").alias("orphan_product_rows"),
    ).select(*fact.columns)
    overwrite_table(observed, root, BRONZE_TABLES[0])
    metrics = fact_obs.get
    spark = fact.sparkSession
    list_counts = []
    for name, df in ((BRONZE_TABLES[1], countries), (BRONZE_TABLES[2], products)):
        obs = Observation(name)
        overwrite_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, name)
        list_counts.append((name, obs.get["rows"], None, None))
    rows = [(BRONZE_TABLES[0], metrics["rows"], metrics["orphan_country_rows"], metrics["orphan_product_rows"])]
    return spark.createDataFrame(
        rows + list_counts,
        "table_name string, rows bigint, orphan_country_rows bigint, orphan_product_rows bigint")


def read_bronze(spark: SparkSession, root: str):
    return tuple(read_table(spark, root, name) for name in BRONZE_TABLES)


def export_load_files(spark: SparkSession, paths: dict[str, str], root: str) -> DataFrame:
    """Load the fact and both lists from CSV files into the bronze tables and report as :func:`export_bronze`.

    ``paths`` maps ``export_records``, ``export_countries`` and ``export_products`` to a file or folder.
    Columns are found by name and kept as text. A missing one, or a row that doesn't fit its header, fails
    the run before any table is replaced, naming the file."""
    required = {"export_records": FACT_COLUMNS, "export_countries": COUNTRY_COLUMNS, "export_products": PRODUCT_COLUMNS}
    found = [read_csv_validated(spark, paths[name], columns, paths[name]) for name, columns in required.items()]
    return export_bronze(*[stored(df, "export-landed") for df in found], root)


# ---------------------------------------------------------------- silver


def _typed(fact: DataFrame) -> DataFrame:
    return fact.withColumns({
        "_year": int_text("Year"),
        "_month": int_text("Month"),
        "_value": number_text("Export_Value_USD"),
    })


def _non_null() -> F.Column:
    return all_not_null(REQUIRED_COLUMNS)


def _valid_value() -> F.Column:
    return F.col("_year").isNotNull() & is_finite("_value") & (F.col("_value") >= 0)


def standardized_records(fact: DataFrame, countries: DataFrame, products: DataFrame) -> DataFrame:
    """Complete and valid fact rows with typed ``_year``, ``_month`` and ``_value`` and the names, region
    and category of the reference lists. Repeated keys are still there; ``fact`` may be a stream."""
    typed = _typed(fact).filter(_non_null() & _valid_value())
    # Codes match exactly (case and spaces matter); names come from the lists.
    with_country = typed.select("Country_Code", "Product_Code", "_year", "_month", "_value", "Export_Units") \
        .join(countries.select("Country_Code", "Country_Name", "Region"), "Country_Code", "inner")
    return with_country.join(
        products.select("Product_Code", "Product_Name", "Product_Category"), "Product_Code", "inner")


def export_silver_frame(fact: DataFrame, countries: DataFrame, products: DataFrame) -> DataFrame:
    """The silver rows as a DataFrame (no write).

    Filters run first (they reach the scan), the list joins drop orphans map-side, and the
    deduplication is one aggregation whose partial step collapses repeats before the shuffle.
    """
    deduped = standardized_records(fact, countries, products).groupBy(
        "Country_Code", "Product_Code", "_year", "_month", "_value",
        "Country_Name", "Region", "Product_Name", "Product_Category",
    ).agg(F.min("Export_Units").alias("Export_Units"))
    return deduped.select(
        "Country_Name", "Country_Code",
        F.col("_year").alias("Year"), F.col("_month").alias("Month"),
        "Product_Code", "Product_Name", "Product_Category", "Region",
        F.col("_value").alias("Export_Value_USD"), "Export_Units",
    )


def export_silver(fact: DataFrame, countries: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Write the silver table (replacing any earlier one) and return it read back."""
    overwrite_table(export_silver_frame(fact, countries, products), root, SILVER_TABLE)
    return read_table(fact.sparkSession, root, SILVER_TABLE)


def stage_row_counts(fact: DataFrame, countries: DataFrame, products: DataFrame) -> DataFrame:
    """Rows left after each cleaning step, in one scan of the fact.

    Every row gets the last stage it survives; rows that reach 'standardized' carry their
    silver key. One grouping by (stage, key) then yields all five counts: the number of
    keys at the last stage is the deduplicated count.
    """
    typed = _typed(fact)
    flagged = orphan_flags(orphan_flags(typed, countries, "Country_Code", "_oc"), products, "Product_Code", "_op")
    non_null = _non_null()
    valid = non_null & _valid_value()
    standardized = valid & ~F.col("_oc") & ~F.col("_op")
    level = (F.when(standardized, 3).when(valid, 2).when(non_null, 1).otherwise(0))
    key = [F.when(standardized, F.col(c)).alias(f"_k{i}")
           for i, c in enumerate(["Country_Code", "Product_Code", "_year", "_month", "_value"])]
    grouped = flagged.select(level.alias("_level"), *key).groupBy("_level", *[f"_k{i}" for i in range(5)]) \
        .agg(F.count(F.lit(1)).alias("_n"))
    counts = grouped.agg(
        F.sum("_n").alias("loaded"),
        F.sum(F.when(F.col("_level") >= 1, F.col("_n"))).alias("non_null"),
        F.sum(F.when(F.col("_level") >= 2, F.col("_n"))).alias("valid_value"),
        F.sum(F.when(F.col("_level") >= 3, F.col("_n"))).alias("standardized"),
        F.count_if(F.col("_level") == 3).alias("deduplicated"),
    )
    stages = ["loaded", "non_null", "valid_value", "standardized", "deduplicated"]
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("rows"))
                     for s in stages])
    return counts.select(F.explode(rows).alias("_r")).select("_r.*")


# ---------------------------------------------------------------- raw-fact checks


def export_orphan_keys(fact: DataFrame, countries: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows (and distinct codes) whose country or product code is in no list."""
    return orphan_keys(fact, countries, "Country_Code", "country").unionByName(
        orphan_keys(fact, products, "Product_Code", "product"))


def export_duplicate_key_groups(fact: DataFrame) -> DataFrame:
    """Raw keys (codes, year, month, value text as stored) held by more than one row."""
    return duplicate_key_groups(fact, ["Country_Code", "Product_Code", "Year", "Month", "Export_Value_USD"])


def export_rows_with_nulls(fact: DataFrame) -> DataFrame:
    """Raw rows lacking a country name, product name, region or value, unchanged."""
    return rows_with_nulls(fact, ["Country_Name", "Product_Name", "Region", "Export_Value_USD"]).select(*FACT_COLUMNS)


def export_negative_values(fact: DataFrame) -> DataFrame:
    """Raw rows whose value, trimmed, reads as a number below zero."""
    return fact.agg(F.count_if(number_text("Export_Value_USD") < 0).cast("bigint").alias("negative_rows"))


def export_rejected_records(fact: DataFrame, countries: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Write the quarantine table: every fact row that silver drops, as stored, with the first reason
    that applies (``missing_value``, ``invalid_value`` or ``unknown_code``). Replaces an earlier table.

    Repeated rows stay repeated. Rows that silver only merges with equal keys are not rejected."""
    flagged = orphan_flags(orphan_flags(_typed(fact), countries, "Country_Code", "_oc"), products, "Product_Code", "_op")
    reason = (F.when(~_non_null(), "missing_value").when(~F.coalesce(_valid_value(), F.lit(False)), "invalid_value")
              .when(F.col("_oc") | F.col("_op"), "unknown_code"))
    overwrite_table(flagged.withColumn("reason", reason).filter("reason IS NOT NULL").select(*FACT_COLUMNS, "reason"),
                    root, REJECTED_TABLE)
    return read_table(fact.sparkSession, root, REJECTED_TABLE)


def export_silver_checks(silver: DataFrame) -> DataFrame:
    """Post-conditions of silver: no missing required values, no negative or NaN values, no
    repeated keys. One aggregation for the first two, one for the keys."""
    row_checks = silver.agg(
        F.count_if(~all_not_null(["Country_Name", "Country_Code", "Year", "Product_Code", "Product_Name",
                                  "Product_Category", "Region", "Export_Value_USD"])).alias("null_required"),
        F.count_if((F.col("Export_Value_USD") < 0) | F.isnan("Export_Value_USD")).alias("negative_value"),
    )
    dup = duplicate_key_groups(silver, SILVER_KEY).select(F.col("duplicate_key_groups").alias("duplicate_key"))
    def ok(c):
        return c == 0

    return union_all([
        gate_rows(row_checks, [("null_required", "null_required", ok), ("negative_value", "negative_value", ok)]),
        gate_rows(dup, [("duplicate_key", "duplicate_key", ok)]),
    ])


# ---------------------------------------------------------------- gold marts


def country_performance(silver: DataFrame) -> DataFrame:
    """Exact total per country and year, dense-ranked within the year (largest first)."""
    totals = silver.groupBy("Country_Code", "Year", "Country_Name") \
        .agg(exact_sum("Export_Value_USD").alias("Total_Export_Value"))
    ranked = dense_rank_within(totals, "Year", "Total_Export_Value")
    return ranked.select("Country_Name", "Country_Code", "Year", "Total_Export_Value", "Rank")


def country_growth(country_perf: DataFrame) -> DataFrame:
    """Country performance plus the previous year's total and the percent growth."""
    return growth_over(country_perf, ["Country_Code"], "Year", "Total_Export_Value").select(
        "Country_Name", "Country_Code", "Year", "Total_Export_Value", "Rank",
        "Prev_Year_Export", "YoY_Growth_Percent")


def product_performance(silver: DataFrame) -> DataFrame:
    """Exact total per product category and year, dense-ranked within the year."""
    totals = silver.groupBy("Product_Category", "Year") \
        .agg(exact_sum("Export_Value_USD").alias("Total_Export_Value"))
    return dense_rank_within(totals, "Year", "Total_Export_Value") \
        .select("Product_Category", "Year", "Total_Export_Value", "Rank")


def product_growth(product_perf: DataFrame) -> DataFrame:
    """Product-category performance plus previous total and percent growth."""
    return growth_over(product_perf, ["Product_Category"], "Year", "Total_Export_Value").select(
        "Product_Category", "Year", "Total_Export_Value", "Rank", "Prev_Year_Export", "YoY_Growth_Percent")


def region_performance(silver: DataFrame) -> DataFrame:
    """Exact total per region and year."""
    return silver.groupBy("Region", "Year").agg(exact_sum("Export_Value_USD").alias("Total_Export_Value")) \
        .select("Region", "Year", "Total_Export_Value")


def region_product_matrix(silver: DataFrame) -> DataFrame:
    """Exact total per region, product category and year, in long form (no zero rows)."""
    return silver.groupBy("Region", "Product_Category", "Year") \
        .agg(exact_sum("Export_Value_USD").alias("Total_Export_Value")) \
        .select("Region", "Product_Category", "Year", "Total_Export_Value")


def emerging_markets(growth: DataFrame, pct: float = GROWTH_THRESHOLD_PCT,
                     years: int = EMERGING_MIN_YEARS) -> DataFrame:
    """Countries with at least one year of growth above ``pct`` percent; flagged 'YES' from
    ``years`` such years (not necessarily consecutive), else 'NO'."""
    grown = growth.filter(F.col("YoY_Growth_Percent") > pct) \
        .groupBy("Country_Name", "Country_Code").agg(F.count(F.lit(1)).alias("Years_Growing"))
    return grown.select(
        "Country_Name", "Country_Code", F.col("Years_Growing").cast("bigint"),
        F.when(F.col("Years_Growing") >= years, "YES").otherwise("NO").alias("Emerging_Flag"))


def growth_drivers(silver: DataFrame) -> DataFrame:
    """How much each product category added to a country's export growth over its previous year with data.

    One row per country, year with an earlier one, and category that occurs in either year. Each
    category total is sent to its own year and to the country's next one, where the two meet in one
    aggregation, so no table is joined to itself. ``Growth_Points`` is the change in percent of the country's
    previous total (NULL if that is 0) and adds up to the country's growth.
    """
    category = silver.groupBy("Country_Code", "Year", "Product_Category").agg(
        F.sum(F.col("Export_Value_USD").cast("decimal(20,2)")).alias("value"))
    by_year = Window.partitionBy("Country_Code").orderBy("Year")
    years = category.groupBy("Country_Code", "Year").agg(F.sum("value").alias("total")).select(
        "Country_Code", "Year", "total", F.lag("Year").over(by_year).alias("before"),
        F.lag("total").over(by_year).alias("total_before"), F.lead("Year").over(by_year).alias("after"))
    nothing = F.lit(0).cast("decimal(30,2)")
    value = F.col("value").cast("decimal(30,2)")

    def sent(year, previous, base, now, then):
        return F.struct(year.alias("Year"), previous.alias("Prev_Year"), base.alias("base"), now.alias("now"), then.alias("then"))

    both = F.explode(F.array(sent(F.col("Year"), F.col("before"), F.col("total_before"), value, nothing),
                             sent(F.col("after"), F.col("Year"), F.col("total"), nothing, value)))
    met = category.join(years, ["Country_Code", "Year"]).select("Country_Code", "Product_Category", both.alias("s")) \
        .filter("s.Year IS NOT NULL AND s.Prev_Year IS NOT NULL") \
        .groupBy("Country_Code", "s.Year", "Product_Category", "s.Prev_Year", "s.base") \
        .agg(F.sum("s.now").alias("now"), F.sum("s.then").alias("then"))
    change = (F.col("now") - F.col("then")).cast("double")
    return met.select(
        "Country_Code", "Year", "Product_Category", "Prev_Year", F.col("now").cast("double").alias("Export_Value"),
        F.col("then").cast("double").alias("Prev_Export_Value"), change.alias("Change_USD"),
        (F.try_divide(change, F.col("base").cast("double")) * 100.0).alias("Growth_Points"))


def export_gold(silver: DataFrame, root: str) -> DataFrame:
    """Write the seven marts (each replacing its earlier version) and report rows and value
    total per mart. The growth marts and the emerging-market list are built from the written
    performance marts, so the country aggregate is computed once."""
    spark = silver.sparkSession
    report = []

    def save(df: DataFrame, name: str, has_total: bool = True) -> DataFrame:
        obs = Observation(name)
        metrics = [F.count(F.lit(1)).alias("rows")]
        if has_total:
            metrics.append(F.sum(F.col("Total_Export_Value").cast("decimal(30,2)")).alias("total"))
        overwrite_table(df.observe(obs, *metrics), root, name)
        got = obs.get
        total = got.get("total")
        report.append((name, got["rows"], float(total) if total is not None else None))
        return read_table(spark, root, name)

    cp = save(country_performance(silver), GOLD_TABLES[0])
    cg = save(country_growth(cp), GOLD_TABLES[1])
    pp = save(product_performance(silver), GOLD_TABLES[2])
    save(product_growth(pp), GOLD_TABLES[3])
    save(region_performance(silver), GOLD_TABLES[4])
    save(region_product_matrix(silver), GOLD_TABLES[5])
    save(emerging_markets(cg), GOLD_TABLES[6], has_total=False)
    return spark.createDataFrame(report, "mart string, rows bigint, total_export_value double")


def region_share(country_perf_with_region: DataFrame) -> DataFrame:
    """Each country's share (percent) of its region's yearly total, ranked within the region
    and year. Input: country totals per year with their Region; the window runs on those
    aggregated rows (countries x years), not on facts."""
    region_year = Window.partitionBy("Region", "Year")
    return country_perf_with_region.select(
        "Region", "Year", "Country_Name", "Country_Code", "Total_Export_Value",
        F.sum(F.col("Total_Export_Value").cast("decimal(30,2)")).over(region_year).cast("double")
        .alias("Region_Total"),
    ).withColumn("Share_Percent", F.try_divide(F.col("Total_Export_Value"), F.col("Region_Total")) * 100.0) \
        .withColumn("Rank_In_Region", F.dense_rank().over(region_year.orderBy(F.col("Total_Export_Value").desc()))
                    .cast("int"))


def country_region_totals(silver: DataFrame) -> DataFrame:
    """Exact total per country and year, with the country's Region."""
    return silver.groupBy("Region", "Country_Code", "Country_Name", "Year") \
        .agg(exact_sum("Export_Value_USD").alias("Total_Export_Value"))


# ---------------------------------------------------------------- KPIs


def total_export_value(country_perf: DataFrame) -> DataFrame:
    return country_perf.agg(
        F.sum(F.col("Total_Export_Value").cast("decimal(30,2)")).cast("double").alias("total_export_value"))


def exporting_country_count(growth: DataFrame) -> DataFrame:
    return growth.agg(F.count_distinct("Country_Code").cast("bigint").alias("exporting_countries"))


def emerging_market_count(emerging: DataFrame) -> DataFrame:
    return emerging.filter(F.col("Emerging_Flag") == "YES") \
        .agg(F.count_distinct("Country_Code").cast("bigint").alias("emerging_markets"))


def top_region(region_perf: DataFrame) -> DataFrame:
    return top_one_by_total(region_perf, "Region", "Total_Export_Value")


def top_country(country_perf: DataFrame) -> DataFrame:
    return top_one_by_total(country_perf, "Country_Name", "Total_Export_Value")


def export_kpis(country_perf: DataFrame, growth: DataFrame, region_perf: DataFrame,
                emerging: DataFrame) -> DataFrame:
    """The five headline figures in one row, each a scalar subquery over its mart."""
    spark = country_perf.sparkSession
    tr = top_region(region_perf)
    tc = top_country(country_perf)
    return spark.range(1).select(
        total_export_value(country_perf).scalar().alias("total_export_value"),
        exporting_country_count(growth).scalar().alias("exporting_countries"),
        tr.select("Region").scalar().alias("top_region"),
        tr.select("total_export_value").scalar().alias("top_region_value"),
        emerging_market_count(emerging).scalar().alias("emerging_markets"),
        tc.select("Country_Name").scalar().alias("top_country"),
        tc.select("total_export_value").scalar().alias("top_country_value"),
    )


# ---------------------------------------------------------------- full refresh


def export_full_refresh(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Bronze, then silver from bronze, then gold from silver; each stage starts only when the
    previous one returned. Every table is replaced, never appended, so rerunning after a
    stop at any point leaves the tables of a clean run."""
    fact, countries, products = load_inputs(spark, folder)
    bronze = export_bronze(fact, countries, products, root)
    b_fact, b_countries, b_products = read_bronze(spark, root)
    silver = export_silver(b_fact, b_countries, b_products, root)
    silver_rows = silver.count()
    gold = export_gold(silver, root)
    rows = [("bronze", r["table_name"], r["rows"]) for r in bronze.collect()]
    rows.append(("silver", SILVER_TABLE, silver_rows))
    rows += [("gold", r["mart"], r["rows"]) for r in gold.collect()]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


# ---------------------------------------------------------------- entry points over a folder


def _silver_from(spark: SparkSession, folder: str) -> DataFrame:
    return export_silver_frame(*load_inputs(spark, folder))


def export_bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_bronze(*load_inputs(spark, folder), work_dir(spark, "export-bronze"))


def export_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_silver(*load_inputs(spark, folder), work_dir(spark, "export-silver"))


def export_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "export-gold")
    return export_gold(export_silver(*load_inputs(spark, folder), root), root)


def export_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    silver = _silver_from(spark, folder)
    cp = country_performance(silver)
    cg = country_growth(cp)
    return export_kpis(cp, cg, region_performance(silver), emerging_markets(cg))


def export_full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_full_refresh(spark, folder, work_dir(spark, "export-refresh"))


def export_orphan_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_orphan_keys(*load_inputs(spark, folder))


def export_stage_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return stage_row_counts(*load_inputs(spark, folder))


def export_duplicate_key_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_duplicate_key_groups(read_input(spark, folder, "export_records"))


def export_rows_with_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_rows_with_nulls(read_input(spark, folder, "export_records"))


def export_negative_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_negative_values(read_input(spark, folder, "export_records"))


def export_silver_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_silver_checks(export_silver_job(spark, folder))


def export_rejected_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_rejected_records(*load_inputs(spark, folder), work_dir(spark, "export-rejected"))


def export_growth_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    return growth_drivers(_silver_from(spark, folder))


def country_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_performance(_silver_from(spark, folder))


def country_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_growth(country_performance(_silver_from(spark, folder)))


def product_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_performance(_silver_from(spark, folder))


def product_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_growth(product_performance(_silver_from(spark, folder)))


def region_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_performance(_silver_from(spark, folder))


def region_product_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_product_matrix(_silver_from(spark, folder))


def emerging_markets_job(spark: SparkSession, folder: str) -> DataFrame:
    return emerging_markets(country_growth(country_performance(_silver_from(spark, folder))))


def total_export_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return total_export_value(country_performance(_silver_from(spark, folder)))


def exporting_country_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return exporting_country_count(country_growth(country_performance(_silver_from(spark, folder))))


def emerging_market_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return emerging_market_count(emerging_markets(country_growth(country_performance(_silver_from(spark, folder)))))


def top_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_region(region_performance(_silver_from(spark, folder)))


def export_region_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_share(country_region_totals(_silver_from(spark, folder)))


def top_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_country(country_performance(_silver_from(spark, folder)))
