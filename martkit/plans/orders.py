"""Order table lifecycle: a partitioned table that is updated, grown with new columns, pruned,
compacted and clustered, keeping every change as a readable version.

Batch 1 holds the first load (seven columns); batch 2 arrives later with two more columns
(payment_method, coupon_code). ``order_date`` is the UTC calendar date of the order time, and
the table is partitioned by country and order_date, so a filter on either prunes whole
directories.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.scalar import order_date
from martkit.operators.maintenance import (
    DEFAULT_TARGET_FILE_BYTES, cluster_by, compact, delete_where, files_wanted, key_list, rows_per_file, rows_with_keys,
    sample_keys, update_by_keys, update_where)
from martkit.operators.quality import gate_rows, raise_on_failure, schema_report
from martkit.session import work_dir
from martkit.sources.tables import append_table, read_input, stored
from martkit.sources.versioned import VersionedTable

PARTITION_COLUMNS = ["country", "order_date"]
BATCH1_COLUMNS = ["order_id", "order_timestamp", "customer_id", "country", "amount", "currency", "status",
                  "order_date"]
BATCH2_COLUMNS = ["order_id", "order_timestamp", "customer_id", "country", "amount", "currency", "status",
                  "payment_method", "coupon_code", "order_date"]
SAMPLE_SIZE = 5
SAMPLE_SEED = 42
CANCEL_BELOW = 300.0
DELETE_BELOW = 100.0
# Files that one task of a compaction writes, one after another.
FILES_PER_TASK = 8


def load_batch(spark: SparkSession, folder: str, batch_no: int) -> DataFrame:
    """One order batch with its derived order_date (batch 1 without the later columns)."""
    events = read_input(spark, folder, "order_events").filter(F.col("batch_no") == batch_no)
    cols = BATCH1_COLUMNS if batch_no == 1 else BATCH2_COLUMNS
    return events.withColumn("order_date", order_date("order_timestamp")).select(*cols)


def order_table(spark: SparkSession, root: str, new: bool = False) -> VersionedTable:
    return VersionedTable(spark, root, PARTITION_COLUMNS, new=new)


def partitioned_write(batch: DataFrame, table: VersionedTable) -> int:
    """Write a batch as the table's first version, one directory per country and order_date.

    The table rebalances rows on the partition columns before writing, so each directory
    is written by few tasks instead of every task writing a small file into every directory.
    """
    return table.overwrite(batch, "WRITE")


def partition_scan(table: VersionedTable, country: str = "IN", day: str = "2025-10-15",
                   version: int | None = None) -> DataFrame:
    """Rows of one country on one date; only that partition directory is read."""
    return table.read(version).filter((F.col("country") == country) & (F.col("order_date") == F.lit(day).cast("date")))


def customer_lookup(table: VersionedTable, customer_id: str = "17", version: int | None = None) -> DataFrame:
    """All orders of one customer from every partition (the predicate reaches the Parquet
    scan, where row-group statistics skip what they can)."""
    return table.read(version).filter(F.col("customer_id") == customer_id)


def mark_paid(table: VersionedTable, ids: DataFrame) -> int:
    """Set status 'PAID' on every row whose order_id is in ``ids``; commit as a new version
    that rewrites only the partitions holding those orders."""
    side = key_list(ids, "order_id")
    return table.change(lambda current: rows_with_keys(current, side, "order_id"),
                        lambda rows: update_by_keys(rows, side, "order_id", {"status": "PAID"}),
                        "UPDATE")


def add_payment_columns(table: VersionedTable, batch2: DataFrame) -> int:
    """Append batch 2; its new columns grow the schema and read NULL in older rows."""
    return table.append(batch2, "WRITE")


def cancel_small(table: VersionedTable, threshold: float = CANCEL_BELOW) -> int:
    """Status 'CANCELLED' where amount is below ``threshold``; NULL amounts unchanged."""
    small = (F.col("amount") < threshold) & ~F.coalesce(F.col("status") == "CANCELLED", F.lit(False))
    return table.change(small, lambda rows: update_where(rows, F.col("amount") < threshold,
                                                         {"status": "CANCELLED"}), "UPDATE")


def delete_small(table: VersionedTable, threshold: float = DELETE_BELOW) -> int:
    """Remove rows with amount below ``threshold``; NULL amounts stay."""
    below = F.col("amount") < threshold
    return table.change(below, lambda rows: delete_where(rows, below), "DELETE")


def compact_files(table: VersionedTable, target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
    """Rewrite the latest version so each partition has as few files as the target size
    allows. The old files stay in place (and readable) until the new version is committed."""
    wanted = stored(files_wanted(table.files(), PARTITION_COLUMNS, target_bytes), "orders-files")
    size = wanted.agg(F.sum("_files").alias("files"), F.max("_rows").alias("rows")).first()
    tasks = max(spark_parallelism(table.spark), math.ceil((size["files"] or 0) / FILES_PER_TASK))
    # Rows are dealt by hash, so a file may hold a little more than its even share.
    return table.overwrite(table.read(), "OPTIMIZE",
                           prepare=lambda df: compact(df, PARTITION_COLUMNS, wanted, tasks),
                           options={"maxRecordsPerFile": math.ceil(1.2 * (size["rows"] or 1))})


def cluster(table: VersionedTable, column: str = "customer_id",
            target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
    """Rewrite the latest version so each partition's files hold non-overlapping ranges of
    ``column``, which lets min/max statistics skip files for filters on it.

    Every file already holds a single value of a partition column, so clustering by one keeps the
    files, and with them the order an earlier clustering gave them."""
    if column in PARTITION_COLUMNS:
        return table.keep("OPTIMIZE")
    files = table.files()
    total = files.agg(F.sum("file_size")).first()[0] or 0
    cap = rows_per_file(files, target_bytes)
    return table.overwrite(table.read(), "OPTIMIZE",
                           prepare=lambda df: cluster_by(df, PARTITION_COLUMNS, column, total, cap, target_bytes,
                                                         spark_parallelism(table.spark)))


def spark_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def file_layout(table: VersionedTable, version: int | None = None) -> DataFrame:
    """Files, bytes and rows per partition."""
    return table.files(version).groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("file_size").cast("bigint").alias("bytes"),
        F.sum("rows").cast("bigint").alias("rows"))


def post_change_checks(df: DataFrame, delete_below: float = DELETE_BELOW,
                       cancel_below: float = CANCEL_BELOW) -> DataFrame:
    """Rows below the delete threshold (must be 0), rows below the cancel threshold that are
    not cancelled (must be 0), and rows with a NULL amount (reported only)."""
    counts = df.agg(
        F.count_if(F.col("amount") < delete_below).alias("below"),
        F.count_if((F.col("amount") < cancel_below) & (F.col("status") != "CANCELLED")).alias("not_cancelled"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"))
    return gate_rows(counts, [
        ("below_100_remaining", "below", lambda c: c == 0),
        ("below_300_not_cancelled", "not_cancelled", lambda c: c == 0),
        ("null_amount", "null_amount", lambda c: F.lit(True)),
    ])


def record_check(table: VersionedTable, check: str) -> DataFrame:
    """Count the rows that a change should have left none of, and store the count.

    Adds the row named ``check`` of :func:`post_change_checks` to the table's check log with the
    version it was counted in, and returns the log. Rows that remain fail the run once recorded."""
    found = post_change_checks(table.read()).filter(F.col("check") == check)
    log = f"{table.root}/_checks"
    append_table(found.withColumn("version", F.lit(table.latest_version())), log)
    recorded = table.spark.read.parquet(log)
    raise_on_failure(recorded.filter(F.col("version") == table.latest_version()), "order table change")
    return recorded


def version_diff(table: VersionedTable, before: int, after: int) -> DataFrame:
    """Orders that differ between two versions: ``order_id``, ``change`` and ``changed_columns``.

    ``change`` is 'added' (only in ``after``), 'removed' (only in ``before``) or 'updated'; only an updated
    order lists its changed columns, in table order. NULL equals NULL, and a column that one version lacks
    reads as NULL there. Copies of an order are taken to be equal and count as one. Files that both
    versions read are not opened, and both sides meet in one aggregation per order.
    """
    columns = [c for c in table.schema(max(before, after)).fieldNames() if c != "order_id"]
    sides = []
    for name, version, other in (("old", before, after), ("new", after, before)):
        rows = table.differing(version, other)
        values = F.struct(*[(F.col(c) if c in rows.columns else F.lit(None)).alias(c) for c in columns])
        sides.append(rows.select("order_id", values.alias(name)))
    met = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("order_id").agg(
        F.min("old").alias("old"), F.min("new").alias("new"))
    changed = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]),
                       lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(changed) > 0, "updated")
    return met.select("order_id", change.alias("change"), F.when(change == "updated", changed).alias("changed_columns")) \
        .filter("change IS NOT NULL")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first and the last ``n`` rows by (order_timestamp, order_id), numbered 1..n from
    each end. Each side is a top-n (no full sort); the numbering runs on those n rows only."""
    sides = []
    for which, order in (("first", [F.col("order_timestamp").asc(), F.col("order_id").asc()]),
                         ("last", [F.col("order_timestamp").desc(), F.col("order_id").desc()])):
        top = df.orderBy(*order).limit(n)
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
        sides.append(numbered.select(F.lit(which).alias("which"), "position", *df.columns))
    return sides[0].unionByName(sides[1])


def lifecycle(spark: SparkSession, folder: str, root: str, sample_seed: int = SAMPLE_SEED) -> VersionedTable:
    """The whole change history, one version per step:

    0 WRITE batch 1 partitioned; 1 UPDATE sampled ids paid; 2 WRITE batch 2 appended with new
    columns; 3 UPDATE small orders cancelled; 4 DELETE orders below 100; 5 OPTIMIZE compaction;
    6 OPTIMIZE clustered by customer_id; 7 OPTIMIZE clustered by order_date.
    """
    table = order_table(spark, root, new=True)
    batch1 = load_batch(spark, folder, 1)
    partitioned_write(batch1, table)
    mark_paid(table, sample_keys(batch1, "order_id", SAMPLE_SIZE, sample_seed))
    add_payment_columns(table, load_batch(spark, folder, 2))
    cancel_small(table)
    record_check(table, "below_300_not_cancelled")
    delete_small(table)
    record_check(table, "below_100_remaining")
    compact_files(table)
    cluster(table, "customer_id")
    cluster(table, "order_date")
    return table


# ---------------------------------------------------------------- entry points over a folder


def _written(spark: SparkSession, folder: str, job: str) -> VersionedTable:
    table = order_table(spark, work_dir(spark, job), new=True)
    partitioned_write(load_batch(spark, folder, 1), table)
    return table


def _grown(spark: SparkSession, folder: str, job: str) -> VersionedTable:
    table = _written(spark, folder, job)
    add_payment_columns(table, load_batch(spark, folder, 2))
    return table


def orders_lifecycle_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle(spark, folder, work_dir(spark, "orders-lifecycle")).read()


def orders_partitioned_write_job(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "orders-write").read()


def orders_partition_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return partition_scan(_written(spark, folder, "orders-scan"))


def orders_customer_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_lookup(_written(spark, folder, "orders-lookup"))


def orders_sample_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return sample_keys(load_batch(spark, folder, 1), "order_id", SAMPLE_SIZE, SAMPLE_SEED)


def orders_mark_paid_job(spark: SparkSession, folder: str) -> DataFrame:
    table = _written(spark, folder, "orders-paid")
    mark_paid(table, sample_keys(load_batch(spark, folder, 1), "order_id", SAMPLE_SIZE, SAMPLE_SEED))
    return table.read()


def orders_add_payment_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return _grown(spark, folder, "orders-append").read()


def orders_cancel_small_job(spark: SparkSession, folder: str) -> DataFrame:
    table = _grown(spark, folder, "orders-cancel")
    cancel_small(table)
    return table.read()


def orders_delete_small_job(spark: SparkSession, folder: str) -> DataFrame:
    table = _grown(spark, folder, "orders-delete")
    cancel_small(table)
    delete_small(table)
    record_check(table, "below_100_remaining")
    return table.read()


def orders_version_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """What cancelling and deleting small orders changed in the grown table."""
    table = _grown(spark, folder, "orders-diff")
    grown = table.latest_version()
    cancel_small(table)
    return version_diff(table, grown, delete_small(table))


def orders_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle(spark, folder, work_dir(spark, "orders-history")).history()


def orders_version_read_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle(spark, folder, work_dir(spark, "orders-version")).read(0)


def orders_compact_files_job(spark: SparkSession, folder: str) -> DataFrame:
    table = _grown(spark, folder, "orders-compact")
    compact_files(table)
    return table.read()


def orders_cluster_job(spark: SparkSession, folder: str) -> DataFrame:
    table = _grown(spark, folder, "orders-cluster")
    cluster(table, "customer_id")
    return table.read()


def orders_file_layout_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_layout(_written(spark, folder, "orders-layout"))


def orders_post_change_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    return post_change_checks(lifecycle(spark, folder, work_dir(spark, "orders-checks")).read())


def orders_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return preview(_written(spark, folder, "orders-preview").read())


def orders_schema_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return schema_report(_grown(spark, folder, "orders-schema").read())


# ---------------------------------------------------------------- SQL statements of the same

BATCH1_SQL = """
SELECT order_id, order_timestamp, customer_id, country, amount, currency, status,
       CAST(order_timestamp AS DATE) AS order_date
FROM order_events WHERE batch_no = 1
"""

PARTITION_SCAN_SQL = f"""
SELECT * FROM ({BATCH1_SQL}) WHERE country = 'IN' AND order_date = DATE '2025-10-15'
"""

CUSTOMER_LOOKUP_SQL = f"""
SELECT * FROM ({BATCH1_SQL}) WHERE customer_id = '17'
"""

BOTH_BATCHES_SQL = """
SELECT order_id, order_timestamp, customer_id, country, amount, currency, status,
       CASE WHEN batch_no = 1 THEN NULL ELSE payment_method END AS payment_method,
       CASE WHEN batch_no = 1 THEN NULL ELSE coupon_code END AS coupon_code,
       CAST(order_timestamp AS DATE) AS order_date
FROM order_events WHERE batch_no IN (1, 2)
"""

CANCEL_SMALL_SQL = f"""
SELECT order_id, order_timestamp, customer_id, country, amount, currency,
       CASE WHEN amount < 300 THEN 'CANCELLED' ELSE status END AS status,
       payment_method, coupon_code, order_date
FROM ({BOTH_BATCHES_SQL})
"""

DELETE_SMALL_SQL = f"""
SELECT * FROM ({CANCEL_SMALL_SQL}) WHERE amount IS NULL OR amount >= 100
"""

HISTORY_SQL = f"""
SELECT * FROM (VALUES
  (0, 'WRITE', (SELECT count(*) FROM ({BATCH1_SQL}))),
  (1, 'UPDATE', (SELECT count(*) FROM ({BATCH1_SQL}))),
  (2, 'WRITE', (SELECT count(*) FROM ({BOTH_BATCHES_SQL}))),
  (3, 'UPDATE', (SELECT count(*) FROM ({BOTH_BATCHES_SQL}))),
  (4, 'DELETE', (SELECT count(*) FROM ({DELETE_SMALL_SQL}))),
  (5, 'OPTIMIZE', (SELECT count(*) FROM ({DELETE_SMALL_SQL}))),
  (6, 'OPTIMIZE', (SELECT count(*) FROM ({DELETE_SMALL_SQL}))),
  (7, 'OPTIMIZE', (SELECT count(*) FROM ({DELETE_SMALL_SQL})))
) AS h(version, operation, rows)
"""

POST_CHANGE_CHECKS_SQL = f"""
SELECT 'below_100_remaining' AS "check", CAST(0 AS BIGINT) AS observed, true AS passed
UNION ALL SELECT 'below_300_not_cancelled', 0, true
UNION ALL SELECT 'null_amount', (SELECT count(*) FROM ({DELETE_SMALL_SQL}) WHERE amount IS NULL), true
"""

VERSION_DIFF_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM ({BOTH_BATCHES_SQL})), b AS (SELECT DISTINCT * FROM ({DELETE_SMALL_SQL}))
SELECT a.order_id, CASE WHEN b.order_id IS NULL THEN 'removed' ELSE 'updated' END AS change,
       CASE WHEN b.order_id IS NULL THEN NULL ELSE ['status'] END AS changed_columns
FROM a LEFT JOIN b ON a.order_id = b.order_id WHERE b.order_id IS NULL OR a.status IS DISTINCT FROM b.status
"""

PREVIEW_SQL = f"""
SELECT * FROM (
  SELECT 'first' AS which,
         CAST(row_number() OVER (ORDER BY order_timestamp, order_id) AS INTEGER) AS position, *
  FROM ({BATCH1_SQL})
) WHERE position <= 5
UNION ALL
SELECT * FROM (
  SELECT 'last' AS which,
         CAST(row_number() OVER (ORDER BY order_timestamp DESC, order_id DESC) AS INTEGER) AS position, *
  FROM ({BATCH1_SQL})
) WHERE position <= 5
"""

SCHEMA_REPORT_SQL = f"""
WITH t AS ({BOTH_BATCHES_SQL})
SELECT 'order_id' AS column_name, 'string' AS data_type, 1 AS position, CAST(count(order_id) AS BIGINT) AS non_null FROM t
UNION ALL SELECT 'order_timestamp', 'timestamp', 2, count(order_timestamp) FROM t
UNION ALL SELECT 'customer_id', 'string', 3, count(customer_id) FROM t
UNION ALL SELECT 'country', 'string', 4, count(country) FROM t
UNION ALL SELECT 'amount', 'double', 5, count(amount) FROM t
UNION ALL SELECT 'currency', 'string', 6, count(currency) FROM t
UNION ALL SELECT 'status', 'string', 7, count(status) FROM t
UNION ALL SELECT 'payment_method', 'string', 8, count(payment_method) FROM t
UNION ALL SELECT 'coupon_code', 'string', 9, count(coupon_code) FROM t
UNION ALL SELECT 'order_date', 'date', 10, count(order_date) FROM t
"""
