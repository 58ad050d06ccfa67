"""Store transactions: profiling, per-store summaries, a filtered extract and an ETL that fills
missing values and writes JSON records.

Per-store figures group by ``store_id`` with partial aggregation, so a store holding a large
share of the rows is summed map-side first. Money totals are summed in decimal (cents) so
they are exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.cleaning import fill_null_constant, fill_null_mean
from martkit.operators.quality import duplicate_row_stats, null_counts, schema_report
from martkit.operators.stats import describe
from martkit.session import work_dir
from martkit.sources.landing import read_csv_inferred
from martkit.sources.tables import read_input, stored

TRANSACTION_SCHEMA = (
    "transaction_id bigint, store_id bigint, store_name string, date string, product_id bigint, "
    "product_name string, quantity bigint, unit_price double, total double, customer_id bigint, "
    "promo_code string")
TRANSACTION_COLUMNS = [c.split()[0] for c in TRANSACTION_SCHEMA.split(", ")]
NUMERIC_COLUMNS = ["transaction_id", "store_id", "product_id", "quantity", "unit_price", "total", "customer_id"]
NO_PROMO = "None"


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "retail_transactions")


def retail_load_file(spark: SparkSession, path: str) -> DataFrame:
    """Transactions from a CSV export that declares no types; :func:`retail_etl` can start from them."""
    return read_csv_inferred(spark, path)


def retail_etl(transactions: DataFrame, out: str, extra: DataFrame | None = None) -> DataFrame:
    """Stack extra rows by column name, fill NULL customer ids with the truncated mean and NULL
    promo codes with 'None', type the columns and write JSON records (NULL fields written as
    null), replacing any earlier output. Returns the records read back."""
    stacked = transactions if extra is None else transactions.unionByName(extra, allowMissingColumns=True)
    filled = fill_null_mean(stacked, "customer_id", "bigint")
    filled = fill_null_constant(filled, {"promo_code": NO_PROMO})
    typed = filled.select(*[F.col(c).cast(t) for c, t in
                            (x.split() for x in TRANSACTION_SCHEMA.split(", "))])
    typed.write.mode("overwrite").option("ignoreNullFields", "false").json(out)
    return transactions.sparkSession.read.schema(TRANSACTION_SCHEMA).json(out)


def fill_gaps(transactions: DataFrame) -> DataFrame:
    """Fill missing totals, prices and stores from the values that settle them; all else stays as it is.

    A total is quantity times price, a price total over quantity (unless that is 0). A store's name is the one that
    all named rows of its id agree on, and its id the one that all rows of its name agree on. Only
    stored values fill others, so the order of rows doesn't matter and a second run changes nothing.
    """
    pairs = stored(transactions.filter("store_id IS NOT NULL AND store_name IS NOT NULL").select("store_id", "store_name").distinct(),
                   "retail-stores")

    def settled(by: str, value: str, name: str) -> DataFrame:
        return pairs.groupBy(F.col(by).alias(f"_{by}")).agg(F.min(value).alias(name), F.count(F.lit(1)).alias("_n")) \
            .filter("_n = 1").drop("_n")

    named = transactions.join(settled("store_id", "store_name", "_name"), F.col("store_id") == F.col("_store_id"), "left") \
        .join(settled("store_name", "store_id", "_id"), F.col("store_name") == F.col("_store_name"), "left")
    filled = {"store_id": F.col("_id"), "store_name": F.col("_name"), "total": F.col("quantity") * F.col("unit_price"),
              "unit_price": F.try_divide("total", "quantity")}
    return named.select(*[F.coalesce(c, filled[c]).alias(c) if c in filled else c for c in transactions.columns])


def store_window_filter(df: DataFrame, store: int = 3, min_total: float = 5.0,
                        start: str = "2025-10-03", end: str = "2025-10-26") -> DataFrame:
    """One store's transactions with total strictly above ``min_total`` and ISO date between
    ``start`` and ``end`` inclusive. Comparisons are on the stored columns, so all three
    predicates reach the Parquet scan."""
    return df.filter((F.col("store_id") == store) & (F.col("total") > min_total)
                     & F.col("date").between(start, end))


def _cents(c: str) -> F.Column:
    return F.col(c).cast("decimal(20,2)")


def store_totals(df: DataFrame) -> DataFrame:
    """Exact sum of non-NULL totals per non-NULL store; 0.0 when a store has none."""
    return df.filter(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.coalesce(F.sum(_cents("total")).cast("double"), F.lit(0.0)).alias("total_sales"))


def store_avg_basket(df: DataFrame) -> DataFrame:
    """Mean of non-NULL totals per non-NULL store; NULL when it has none."""
    return df.filter(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        (F.sum(_cents("total")).cast("double") / F.count("total")).alias("avg_basket"))


def store_summary(df: DataFrame) -> DataFrame:
    """total_sales, avg_basket and transaction_count (rows with a non-NULL total) per store."""
    return df.filter(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.coalesce(F.sum(_cents("total")).cast("double"), F.lit(0.0)).alias("total_sales"),
        (F.sum(_cents("total")).cast("double") / F.count("total")).alias("avg_basket"),
        F.count("total").cast("bigint").alias("transaction_count"))


# ---------------------------------------------------------------- entry points over a folder


def retail_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    return retail_etl(load_transactions(spark, folder), work_dir(spark, "retail-etl"))


def retail_fill_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return fill_gaps(load_transactions(spark, folder))


def retail_store_window_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_window_filter(load_transactions(spark, folder))


def retail_describe_job(spark: SparkSession, folder: str) -> DataFrame:
    return describe(load_transactions(spark, folder), NUMERIC_COLUMNS)


def retail_describe_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return describe(load_transactions(spark, folder), NUMERIC_COLUMNS, approx=True)


def retail_store_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_totals(load_transactions(spark, folder))


def retail_store_avg_basket_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_avg_basket(load_transactions(spark, folder))


def retail_store_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_summary(load_transactions(spark, folder))


def retail_null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_counts(load_transactions(spark, folder))


def retail_schema_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return schema_report(load_transactions(spark, folder))


def retail_duplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_row_stats(load_transactions(spark, folder))


# ---------------------------------------------------------------- SQL statements of the same


STORE_WINDOW_FILTER_SQL = """
SELECT * FROM retail_transactions
WHERE store_id = 3 AND total > 5.0 AND date BETWEEN '2025-10-03' AND '2025-10-26'
"""

STORE_TOTALS_SQL = """
SELECT store_id, CAST(coalesce(sum(CAST(total AS DECIMAL(20,2))), 0) AS DOUBLE) AS total_sales
FROM retail_transactions WHERE store_id IS NOT NULL GROUP BY store_id
"""

STORE_AVG_BASKET_SQL = """
SELECT store_id, avg(total) AS avg_basket
FROM retail_transactions WHERE store_id IS NOT NULL GROUP BY store_id
"""

STORE_SUMMARY_SQL = """
SELECT store_id, CAST(coalesce(sum(CAST(total AS DECIMAL(20,2))), 0) AS DOUBLE) AS total_sales,
       avg(total) AS avg_basket, CAST(count(total) AS BIGINT) AS transaction_count
FROM retail_transactions WHERE store_id IS NOT NULL GROUP BY store_id
"""

NULL_COUNTS_SQL = """
SELECT 'transaction_id' AS column_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS missing FROM retail_transactions
UNION ALL SELECT 'store_id', count(*) FILTER (WHERE store_id IS NULL) FROM retail_transactions
UNION ALL SELECT 'store_name', count(*) FILTER (WHERE store_name IS NULL) FROM retail_transactions
UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM retail_transactions
UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM retail_transactions
UNION ALL SELECT 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM retail_transactions
UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM retail_transactions
UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) FROM retail_transactions
UNION ALL SELECT 'total', count(*) FILTER (WHERE total IS NULL OR isnan(total)) FROM retail_transactions
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM retail_transactions
UNION ALL SELECT 'promo_code', count(*) FILTER (WHERE promo_code IS NULL) FROM retail_transactions
"""

SCHEMA_REPORT_SQL = """
SELECT 'transaction_id' AS column_name, 'bigint' AS data_type, 1 AS position, CAST(count(transaction_id) AS BIGINT) AS non_null FROM retail_transactions
UNION ALL SELECT 'store_id', 'bigint', 2, count(store_id) FROM retail_transactions
UNION ALL SELECT 'store_name', 'string', 3, count(store_name) FROM retail_transactions
UNION ALL SELECT 'date', 'string', 4, count(date) FROM retail_transactions
UNION ALL SELECT 'product_id', 'bigint', 5, count(product_id) FROM retail_transactions
UNION ALL SELECT 'product_name', 'string', 6, count(product_name) FROM retail_transactions
UNION ALL SELECT 'quantity', 'bigint', 7, count(quantity) FROM retail_transactions
UNION ALL SELECT 'unit_price', 'double', 8, count(unit_price) FROM retail_transactions
UNION ALL SELECT 'total', 'double', 9, count(total) FROM retail_transactions
UNION ALL SELECT 'customer_id', 'bigint', 10, count(customer_id) FROM retail_transactions
UNION ALL SELECT 'promo_code', 'string', 11, count(promo_code) FROM retail_transactions
"""

DUPLICATE_ROWS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM retail_transactions)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_transactions)) AS BIGINT) AS duplicate_rows
FROM retail_transactions
"""

_DESCRIBE_ONE = """
SELECT '{c}' AS column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS x
      FROM retail_transactions)
"""

DESCRIBE_SQL = "\nUNION ALL\n".join(_DESCRIBE_ONE.format(c=c) for c in NUMERIC_COLUMNS)

RETAIL_ETL_SQL = """
SELECT transaction_id, store_id, store_name, date, product_id, product_name, quantity, unit_price,
       total,
       coalesce(customer_id, (SELECT CAST(trunc(avg(customer_id)) AS BIGINT) FROM retail_transactions)) AS customer_id,
       coalesce(promo_code, 'None') AS promo_code
FROM retail_transactions
"""

FILL_GAPS_SQL = """
WITH n AS (SELECT store_id, min(store_name) AS name FROM retail_transactions WHERE store_id IS NOT NULL GROUP BY store_id
           HAVING count(DISTINCT store_name) = 1),
i AS (SELECT store_name, min(store_id) AS id FROM retail_transactions WHERE store_name IS NOT NULL GROUP BY store_name
      HAVING count(DISTINCT store_id) = 1)
SELECT t.* REPLACE (coalesce(t.store_id, i.id) AS store_id, coalesce(t.store_name, n.name) AS store_name,
                    coalesce(total, quantity * unit_price) AS total,
                    coalesce(unit_price, CASE WHEN quantity <> 0 THEN total / quantity END) AS unit_price)
FROM retail_transactions t LEFT JOIN n ON t.store_id = n.store_id LEFT JOIN i ON t.store_name = i.store_name
"""
