"""Web-shop warehouse: daily landing feeds (customers, products, orders) -> typed staging
tables -> customer and product dimensions and an order fact in US dollars, with key checks
before every write and quality gates after the load.

A day's batch of a feed is its rows with that ``load_date``. The fact's ``order_date`` is the
run's logical date (the load date), so catch-up runs of several days never overwrite each
other. The fact table is partitioned by ``order_date``; a day's reload rewrites only the
partitions it touches.

Scale notes: daily jobs prune the landing tables to one ``load_date`` at the scan. Key checks
are aggregations with map-side partial counts; only failing keys' counts (bounded by the
number of checks) reach the driver. The backfill deduplicates lines before any per-order
step, so an order re-sent many times costs one row per distinct line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.scalar import amount_usd, currency_mismatch_flag, parse_local_timestamp, to_utc
from martkit.operators.quality import QualityGateError, gate_rows, raise_on_failure, union_all
from martkit.session import work_dir
from martkit.sources.landing import FEED_FORMATS, read_landing
from martkit.sources.tables import (create_typed_table, overwrite_table, read_input, read_table, read_table_or_none, stored,
                                    table_path, truncate_reload)

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "signup_date", "country"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "unit_price"]
ORDER_COLUMNS = ["order_id", "order_timestamp", "customer_id", "product_id", "quantity", "total_amount",
                 "currency", "status"]
FACT_COLUMNS = ["order_id", "order_timestamp_utc", "customer_id", "product_id", "quantity", "total_amount_usd",
                "currency", "currency_mismatch_flag", "status", "order_date"]
FACT_SCHEMA = ("order_id bigint, order_timestamp_utc timestamp_ntz, customer_id bigint, product_id bigint, "
               "quantity int, total_amount_usd decimal(10,2), currency string, currency_mismatch_flag boolean, "
               "status string, order_date date")

STAGING_TABLES = {"customers": "staging_customers", "products": "staging_products", "orders": "staging_orders"}
DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_ORDERS = "fact_orders"
GATES_TABLE = "quality_gates"
SALES_MART = "sales_mart"
CUSTOMER_HISTORY = "customer_history"
CONTRADICTIONS = "customer_contradictions"

DEFAULT_DAY = "2025-02-03"
DEFAULT_FIRST = "2025-01-01"
DEFAULT_LAST = "2025-03-31"
DEFAULT_GATE_DAY = "2025-03-31"
LOW_VOLUME_THRESHOLD = 10


class KeyViolationError(QualityGateError):
    """A batch would break a table key; raised before anything is written."""


class MissingFeedError(QualityGateError):
    """A landing feed has no rows for the run date; raised before anything is written."""


def _day(d) -> F.Column:
    return F.lit(str(d)).cast("date")


def load_feeds(spark: SparkSession, folder: str):
    return (read_input(spark, folder, "landing_customers"), read_input(spark, folder, "landing_products"),
            read_input(spark, folder, "landing_orders"))


def day_batch(feed: DataFrame, day) -> DataFrame:
    """Rows of one landing day (the predicate reaches the scan)."""
    return feed.filter(F.col("load_date") == _day(day))


# ---------------------------------------------------------------- staging


def staged_orders(orders: DataFrame) -> DataFrame:
    """Landing order lines typed for staging: the timestamp text ('yyyy-MM-dd HH:mm:ss' or with
    'T') becomes a zoneless timestamp."""
    text = F.col("order_timestamp").cast("string")  # files deliver it typed
    return orders.withColumn("order_timestamp", parse_local_timestamp(text)) \
        .select(*ORDER_COLUMNS, "load_date")


def stage_feeds(customers: DataFrame, products: DataFrame, orders: DataFrame, day, root: str) -> DataFrame:
    """Replace the three staging tables with the day's lines (repeats kept) and report rows per
    feed, counted while writing."""
    spark = customers.sparkSession
    batches = {
        "customers": day_batch(customers, day).select(*CUSTOMER_COLUMNS, "load_date"),
        "products": day_batch(products, day).select(*PRODUCT_COLUMNS, "load_date"),
        "orders": staged_orders(day_batch(orders, day)),
    }
    rows = []
    for feed, df in batches.items():
        obs = Observation(f"stage_{feed}")
        overwrite_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, STAGING_TABLES[feed])
        rows.append((feed, obs.get["rows"]))
    return spark.createDataFrame(rows, "feed string, rows bigint")


def load_files(spark: SparkSession, source: str, root: str, database: str) -> DataFrame:
    """Load every dated landing file under ``source`` into the staging tables of ``database``.

    The typed tables lie under ``root``, partitioned by ``load_date``; daily load and backfill can start from
    them. All files are read before the first table is replaced, so a value that doesn't fit fails
    the run with all three tables as they were. Loading the same files again changes nothing. Returns
    per feed and date the rows, their filled values and the sum of their prices or amounts.
    """
    landed = {feed: stored(read_landing(spark, source, feed), "shop-landed") for feed in STAGING_TABLES}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    for feed, rows in landed.items():
        name = f"{database}.{STAGING_TABLES[feed]}"
        create_typed_table(spark, name, f"{FEED_FORMATS[feed][1]}, load_date date", table_path(root, STAGING_TABLES[feed]),
                           ["load_date"])
        truncate_reload(rows.hint("rebalance", "load_date"), name)
    return staging_report({feed: spark.table(f"{database}.{table}") for feed, table in STAGING_TABLES.items()})


def staging_report(staged: dict[str, DataFrame]) -> DataFrame:
    """Per feed and load date: rows, values that are neither NULL nor empty text, and the exact sum of
    ``unit_price`` or ``total_amount`` (NULL for a feed without either)."""
    parts = []
    for feed, rows in staged.items():
        filled = [F.when(F.coalesce(F.col(c).cast("string") != "", F.lit(False)), 1).otherwise(0)
                  for c in rows.columns if c != "load_date"]
        amount = next((F.sum(c) for c in ("unit_price", "total_amount") if c in rows.columns), F.lit(None))
        parts.append(rows.groupBy("load_date").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(sum(filled, F.lit(0))).cast("bigint").alias("filled"),
            amount.cast("decimal(20,2)").alias("amount")).select(F.lit(feed).alias("feed"), "load_date", "rows", "filled", "amount"))
    return union_all(parts)


def read_staged(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return read_table(spark, root, STAGING_TABLES[feed])


# ---------------------------------------------------------------- dimensions


def key_violations(rows: DataFrame, key: str) -> DataFrame:
    """One row: ``null_keys`` (rows with a NULL key) and ``conflicting_keys`` (keys held by two
    or more different rows). ``rows`` should already be distinct."""
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_versions"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_versions") > 1)).cast("bigint").alias("conflicting_keys"))


def check_key(rows: DataFrame, key: str, what: str) -> None:
    """Raise :class:`KeyViolationError` when ``key`` is NULL or not unique in ``rows``."""
    v = key_violations(rows, key).first()
    if v["null_keys"] or v["conflicting_keys"]:
        raise KeyViolationError(
            f"{what}: {v['null_keys']} row(s) without {key}, {v['conflicting_keys']} {key} value(s) "
            f"with different rows")


def dimension_rows(staged: DataFrame, columns) -> DataFrame:
    """Distinct whole rows over ``columns`` (text compared as given)."""
    return staged.select(*columns).distinct()


def refresh_dimension(staged: DataFrame, columns, key: str, root: str, name: str) -> DataFrame:
    """Rebuild dimension ``name`` from one day's staged rows: distinct rows, key checked before
    the write (a failed check raises and leaves the previous dimension in place), then the
    table is replaced whole. No history is kept."""
    rows = dimension_rows(staged, columns)
    check_key(rows, key, name)
    overwrite_table(rows, root, name)
    return read_table(staged.sparkSession, root, name)


# ---------------------------------------------------------------- facts


def to_facts(lines: DataFrame, order_day_col: str = "load_date") -> DataFrame:
    """Order facts from typed order lines: US-dollar amounts, currency-mismatch flag and the
    load date as ``order_date``."""
    return lines.select(
        F.col("order_id").cast("bigint"),
        to_utc("order_timestamp").cast("timestamp_ntz").alias("order_timestamp_utc"),
        F.col("customer_id").cast("bigint"), F.col("product_id").cast("bigint"), F.col("quantity").cast("int"),
        amount_usd("total_amount", "currency").alias("total_amount_usd"),
        F.col("currency"), currency_mismatch_flag("currency").alias("currency_mismatch_flag"),
        F.col("status"), F.col(order_day_col).cast("date").alias("order_date"))


def fact_orders_for_day(staged: DataFrame, day) -> DataFrame:
    """One day's order facts: lines with quantity above 0, exact repeats counted once, one row
    per order_id. An order id with two different lines fails the job before anything is
    written."""
    lines = staged.filter(F.col("quantity") > 0).select(*ORDER_COLUMNS).distinct()
    check_key(lines, "order_id", f"orders of {day}")
    return to_facts(lines.withColumn("load_date", _day(day)))


def backfill_facts(orders: DataFrame, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """Fact rows that daily fact loads of ``first``..``last`` in date order would leave: each
    order keeps the row of its latest load date.

    Lines are compared once their timestamps are parsed. If an order id has two different lines on
    a day, or none, the whole range fails and the error names the days, as each daily load would.
    """
    in_range = F.col("load_date").between(_day(first), _day(last)) & (F.col("quantity") > 0)
    lines = staged_orders(orders.filter(in_range)).distinct()
    per_key = lines.groupBy("order_id", "load_date").agg(F.count(F.lit(1)).alias("_n"))
    # At most one row per calendar day of the range.
    broken = per_key.filter((F.col("_n") > 1) | F.col("order_id").isNull()).select("load_date").distinct().collect()
    if broken:
        days = ", ".join(sorted(str(r["load_date"]) for r in broken))
        raise KeyViolationError(f"order ids missing or with different lines on: {days}")
    latest = lines.withColumn("_latest", F.max("load_date").over(Window.partitionBy("order_id"))) \
        .filter(F.col("load_date") == F.col("_latest")).drop("_latest")
    return to_facts(latest)


def _existing_facts(spark: SparkSession, path: str) -> DataFrame | None:
    return read_table_or_none(spark, path, schema=FACT_SCHEMA)


def overwrite_partitions(contents: DataFrame, path: str, dates, scratch: str) -> None:
    """Replace the ``order_date`` partitions listed in ``dates`` of the fact table at ``path``
    with ``contents`` (rows for those dates only). Partitions not listed stay untouched; a
    listed date without rows is cleared.

    When the table exists, ``contents`` is first written to ``scratch`` (a new folder), so the
    fact table is never read and overwritten by the same job; then a dynamic partition
    overwrite swaps in the touched partitions. A new table is written directly.
    """
    spark = contents.sparkSession
    rows = contents.select(*FACT_COLUMNS)
    if _existing_facts(spark, path) is None:
        rows.hint("rebalance", "order_date").write.mode("error").partitionBy("order_date").parquet(path)
        return
    rows.hint("rebalance", "order_date").write.mode("error").partitionBy("order_date").parquet(scratch)
    staged = spark.read.schema(FACT_SCHEMA).parquet(scratch)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("order_date").parquet(path)
    present = {r["order_date"] for r in staged.select("order_date").distinct().collect()}
    empty = spark.createDataFrame([], FACT_SCHEMA).drop("order_date")
    for d in sorted({dt.date.fromisoformat(str(x)) for x in dates} - present):
        empty.write.mode("overwrite").parquet(f"{path}/order_date={d.isoformat()}")


def load_day_facts(day_facts: DataFrame, path: str, day, scratch: str, supersede_earlier: bool) -> None:
    """Put one day's facts into the fact table.

    The day's partition is replaced by the batch, minus order ids that already have a fact
    under a later date (``supersede_earlier``) or under any other date (otherwise). With
    ``supersede_earlier`` the batch also removes earlier rows of its order ids, rewriting
    only the partitions that held them.
    """
    spark = day_facts.sparkSession
    existing = _existing_facts(spark, path)
    d = _day(day)
    if existing is None:
        overwrite_partitions(day_facts, path, [day], scratch)
        return
    others = existing.filter(F.col("order_date") > d) if supersede_earlier else existing.filter(F.col("order_date") != d)
    # The day's ids are few beside the history, which is only scanned for them and never shuffled.
    ids = stored(day_facts.select("order_id"), "shop-day-ids")
    taken = stored(others.select("order_id").join(ids, "order_id", "left_semi"), "shop-taken-ids")
    batch = day_facts.join(taken, "order_id", "left_anti")
    touched = []
    contents = batch
    if supersede_earlier:
        earlier = existing.filter(F.col("order_date") < d)
        moved = stored(ids.join(taken, "order_id", "left_anti"), "shop-moved-ids")
        hit = earlier.join(moved, "order_id", "left_semi")
        touched = [r["order_date"] for r in hit.select("order_date").distinct().collect()]
        if touched:
            kept = earlier.filter(F.col("order_date").isin(touched)).join(moved, "order_id", "left_anti")
            contents = batch.unionByName(kept)
    overwrite_partitions(contents, path, [day] + touched, scratch)


# ---------------------------------------------------------------- gates and reports


def quality_gates(facts: DataFrame, dim_customers: DataFrame, day) -> DataFrame:
    """customer_dim_not_empty (> 0), facts_for_date (> 0), null_keys (= 0) and primary_key
    (order ids repeated or NULL, = 0)."""
    d = _day(day)
    fact_stats = facts.agg(
        F.count_if(F.col("order_date") == d).alias("facts_for_date"),
        F.count_if(F.col("customer_id").isNull() | F.col("product_id").isNull()).alias("null_keys"))
    pk = facts.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).agg(
        (F.count_if(F.col("_n") > 1) + F.count_if(F.col("order_id").isNull())).alias("primary_key"))
    dim = dim_customers.agg(F.count(F.lit(1)).alias("customer_dim_not_empty"))
    spark = facts.sparkSession
    one = spark.range(1).select(
        dim.scalar().alias("customer_dim_not_empty"),
        fact_stats.select("facts_for_date").scalar().alias("facts_for_date"),
        fact_stats.select("null_keys").scalar().alias("null_keys"),
        pk.scalar().alias("primary_key"))
    return gate_rows(one, [
        ("customer_dim_not_empty", "customer_dim_not_empty", lambda c: c > 0),
        ("facts_for_date", "facts_for_date", lambda c: c > 0),
        ("null_keys", "null_keys", lambda c: c == 0),
        ("primary_key", "primary_key", lambda c: c == 0),
    ])


def volume_label(count_col: F.Column, threshold: int = LOW_VOLUME_THRESHOLD) -> F.Column:
    return F.when(count_col < threshold, "warn_low_volume").otherwise("normal_flow")


def order_volume(facts: DataFrame, threshold: int = LOW_VOLUME_THRESHOLD) -> DataFrame:
    """Facts per order_date labelled 'warn_low_volume' below ``threshold``, else
    'normal_flow'. A label, never a failure."""
    per_day = facts.groupBy("order_date").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    return per_day.withColumn("label", volume_label(F.col("orders"), threshold))


def null_key_check(facts: DataFrame) -> DataFrame:
    counted = facts.agg(F.count_if(F.col("customer_id").isNull() | F.col("product_id").isNull())
                        .cast("bigint").alias("null_key_rows"))
    return counted.withColumn("passed", F.col("null_key_rows") == 0)


def daily_revenue(facts: DataFrame) -> DataFrame:
    return facts.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("total_amount_usd").cast("decimal(20,2)").alias("revenue_usd"),
        F.count_if("currency_mismatch_flag").cast("bigint").alias("mismatched_orders"))


def currency_mismatch_report(facts: DataFrame) -> DataFrame:
    return facts.groupBy("currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if("currency_mismatch_flag").cast("bigint").alias("flagged"),
        F.sum("total_amount_usd").cast("decimal(20,2)").alias("amount_usd"))


def landing_completeness(customers: DataFrame, products: DataFrame, orders: DataFrame,
                         first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """One row per calendar date of the range: which feeds have rows for it, and whether all
    three do. Each feed contributes its distinct load dates (aggregated map-side)."""
    spark = customers.sparkSession
    in_range = F.col("load_date").between(_day(first), _day(last))
    arrived = None
    for name, feed in (("customers", customers), ("products", products), ("orders", orders)):
        part = feed.filter(in_range).select("load_date", F.lit(name).alias("feed"))
        arrived = part if arrived is None else arrived.unionByName(part)
    per_day = arrived.groupBy("load_date").agg(
        *[F.bool_or(F.col("feed") == n).alias(n) for n in ("customers", "products", "orders")])
    calendar = spark.range(1).select(
        F.explode(F.sequence(_day(first), _day(last), F.expr("INTERVAL 1 DAY"))).alias("load_date"))
    joined = calendar.join(per_day, "load_date", "left")
    flags = {n: F.coalesce(F.col(n), F.lit(False)) for n in ("customers", "products", "orders")}
    return joined.select("load_date", *[v.alias(k) for k, v in flags.items()],
                         (flags["customers"] & flags["products"] & flags["orders"]).alias("complete"))


def primary_key_check(customers: DataFrame) -> DataFrame:
    """Per landing day of the customer feed: lines, distinct rows, lines without an id, ids
    with two or more different rows, and whether the day can load the dimension."""
    per_row = customers.groupBy("load_date", *CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_lines"))
    per_id = per_row.groupBy("load_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_lines").alias("_lines"))
    per_day = per_id.groupBy("load_date").agg(
        F.sum("_lines").cast("bigint").alias("rows"),
        F.sum("_versions").cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_lines"))), F.lit(0)).cast("bigint")
        .alias("null_ids"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("_versions") > 1)).cast("bigint")
        .alias("conflicting_ids"))
    return per_day.withColumn("passed", (F.col("null_ids") == 0) & (F.col("conflicting_ids") == 0))


def customer_changes(customers: DataFrame) -> DataFrame:
    """Customers whose email or country differs between landing days, with all their values.

    Values are compared trimmed and in lower case; blank ones are no value. Some two days differ
    exactly when at least two days have a value and at least two values occur. Lines are first
    reduced to one row per customer and day.
    """
    fields = {"email": "emails", "country": "countries"}
    clean = {f: F.lower(F.trim(F.col(f))) for f in fields}
    lines = customers.select("customer_id", "load_date", *[F.when(v != "", v).alias(f) for f, v in clean.items()])
    daily = lines.groupBy("customer_id", "load_date").agg(*[F.collect_set(f).alias(f) for f in fields])
    days = {f: F.count_if(F.size(f) > 0) for f in fields}
    values = {f: F.array_sort(F.array_distinct(F.flatten(F.collect_list(f)))) for f in fields}
    found = daily.groupBy("customer_id").agg(
        *[((days[f] > 1) & (F.size(values[f]) > 1)).alias(f"{f}_changed") for f in fields],
        *[values[f].alias(name) for f, name in fields.items()])
    return found.filter("email_changed OR country_changed")


# ---------------------------------------------------------------- sales mart


def known_values(lines: DataFrame, key: str, value: str) -> DataFrame:
    """When each value of ``value`` was the latest known for its key: ``key, value, since, until``.

    ``lines`` are landing lines; those without a value are passed over, and of several values on one day
    the alphabetically first counts. The first value also holds for all days before it (``since`` is
    NULL), the last one from then on (``until`` is NULL). Days that bring the same value again add no row.
    """
    daily = lines.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, "load_date").agg(F.min(value).alias(value))
    by_day = Window.partitionBy(key).orderBy("load_date")
    changes = daily.withColumn("before", F.lag(value).over(by_day)).filter(F.col("before").isNull() | (F.col("before") != F.col(value)))
    return changes.select(key, value, F.when(F.col("before").isNotNull(), F.col("load_date")).alias("since"),
                          F.lead("load_date").over(by_day).alias("until"))


def as_of(facts: DataFrame, known: DataFrame, key: str, day: str = "order_date") -> DataFrame:
    """Add to each fact the value known for its key on its day; NULL if there is none. No fact is lost
    or repeated, as the days of a key's values don't overlap."""
    own = known.withColumnRenamed(key, "_key")
    held = (F.col(key) == F.col("_key")) & (F.col("since").isNull() | (F.col(day) >= F.col("since"))) \
        & (F.col("until").isNull() | (F.col(day) < F.col("until")))
    return facts.join(own, held, "left").drop("_key", "since", "until")


def sales_mart(facts: DataFrame, customers: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Write daily orders, quantity and revenue per customer country and product category, as both were
    known on the order's date. Replaces an earlier mart.

    Facts are added up per day, customer and product before they meet the histories, so a customer
    with a large share of the orders costs one row per day and product.
    """
    daily = facts.groupBy("order_date", "customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("quantity"), F.sum("total_amount_usd").alias("revenue"))
    named = as_of(as_of(daily, known_values(customers, "customer_id", "country"), "customer_id"),
                  known_values(products, "product_id", "category"), "product_id")
    mart = named.groupBy("order_date", "country", "category").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue_usd"))
    overwrite_table(mart, root, SALES_MART)
    return read_table(facts.sparkSession, root, SALES_MART)


# ---------------------------------------------------------------- customers over time


def customer_history(customers: DataFrame, root: str) -> DataFrame:
    """Write every version of each customer's details with the dates it was valid.

    Successive days with equal details are one version; ``valid_to`` is the day before the next one, NULL
    for the last. A day on which a customer has different details doesn't count for that customer: its
    lines go to a table of their own and the version before stays valid. Both tables replace earlier ones.
    """
    details = CUSTOMER_COLUMNS[1:]
    daily = customers.select("customer_id", "load_date", F.struct(*details).alias("state")).distinct() \
        .groupBy("customer_id", "load_date").agg(F.min("state").alias("state"), F.count(F.lit(1)).alias("states"))
    doubtful = daily.filter("states > 1").select(F.col("customer_id").alias("_id"), F.col("load_date").alias("_day"))
    overwrite_table(customers.join(doubtful, F.col("customer_id").eqNullSafe(F.col("_id")) & (F.col("load_date") == F.col("_day")),
                                   "left_semi"), root, CONTRADICTIONS)
    by_day = Window.partitionBy("customer_id").orderBy("load_date")
    versions = daily.filter("states = 1").withColumn("before", F.lag("state").over(by_day)) \
        .filter(~F.col("before").eqNullSafe(F.col("state")))
    dated = versions.select("customer_id", *[F.col(f"state.{c}").alias(c) for c in details], F.col("load_date").alias("valid_from"),
                            F.date_sub(F.lead("load_date").over(by_day), 1).alias("valid_to"))
    overwrite_table(dated, root, CUSTOMER_HISTORY)
    return read_table(customers.sparkSession, root, CUSTOMER_HISTORY)


def customer_retention(facts: DataFrame) -> DataFrame:
    """How many customers of each week's new ones order again ``weeks_later``.

    A customer is new in the week (from Monday) of the earliest order. Facts without customer or order
    time are left out. Orders are first reduced to one row per customer and week.
    """
    day = F.col("order_timestamp_utc").cast("date")
    weeks = facts.filter("customer_id IS NOT NULL AND order_timestamp_utc IS NOT NULL") \
        .select("customer_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counted = cohorts.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return counted.withColumn("cohort_customers", size)


# ---------------------------------------------------------------- jobs


def daily_load(customers: DataFrame, products: DataFrame, orders: DataFrame, day, root: str) -> DataFrame:
    """One day's load: completeness, staging, dimensions, facts, gates.

    Fails without loading when a feed has no rows for the day. Dimension and fact keys are
    checked before their writes. Gate rows are written to the gates table before a failed
    gate fails the run. Rerunning a day leaves every table as it was.
    """
    spark = customers.sparkSession
    arrived = landing_completeness(customers, products, orders, day, day).first()
    if not arrived["complete"]:
        missing = [n for n in ("customers", "products", "orders") if not arrived[n]]
        raise MissingFeedError(f"landing files missing for {day}: {', '.join(missing)}")
    stage_feeds(customers, products, orders, day, root)
    dim_c = refresh_dimension(read_staged(spark, root, "customers"), CUSTOMER_COLUMNS, "customer_id", root,
                              DIM_CUSTOMERS)
    refresh_dimension(read_staged(spark, root, "products"), PRODUCT_COLUMNS, "product_id", root, DIM_PRODUCTS)
    day_facts = fact_orders_for_day(read_staged(spark, root, "orders"), day)
    fact_path = f"{root}/{FACT_ORDERS}"
    load_day_facts(day_facts, fact_path, day, work_dir(spark, "shop-staging"), supersede_earlier=True)
    facts = spark.read.schema(FACT_SCHEMA).parquet(fact_path)
    gates = quality_gates(facts, dim_c, day)
    volume = facts.filter(F.col("order_date") == _day(day)).agg(F.count(F.lit(1)).alias("volume"))
    volume_row = gate_rows(volume, [("volume", "volume", lambda c: F.lit(True))]) \
        .withColumn("label", volume_label(F.col("observed")))
    recorded = gates.withColumn("label", F.lit(None).cast("string")).unionByName(volume_row)
    overwrite_table(recorded, root, GATES_TABLE)
    result = read_table(spark, root, GATES_TABLE)
    raise_on_failure(result, f"quality gates of {day}")
    return result


def backfill(customers: DataFrame, products: DataFrame, orders: DataFrame, root: str,
             first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """Load ``first``..``last`` in one job: the fact table daily loads would leave (partitioned
    by order_date) and dimensions from the last date. All keys are checked before anything is
    written, and a failed check names the days. Orders of
    the range already in the table under an earlier date move to their new date; ids loaded
    under a date after ``last`` keep that row. Rerunning the range changes nothing."""
    spark = orders.sparkSession
    facts = backfill_facts(orders, first, last)
    for feed, columns, key in ((customers, CUSTOMER_COLUMNS, "customer_id"), (products, PRODUCT_COLUMNS, "product_id")):
        check_key(dimension_rows(day_batch(feed, last), columns), key, f"dimension rows of {last}")
    fact_path = f"{root}/{FACT_ORDERS}"
    existing = _existing_facts(spark, fact_path)
    dates = [dt.date.fromisoformat(str(first)) + dt.timedelta(days=i)
             for i in range((dt.date.fromisoformat(str(last)) - dt.date.fromisoformat(str(first))).days + 1)]
    contents = facts
    if existing is not None:
        later = existing.filter(F.col("order_date") > _day(last))
        contents = facts.join(later.select("order_id"), "order_id", "left_anti")
        earlier = existing.filter(F.col("order_date") < _day(first))
        hit = earlier.join(contents.select("order_id"), "order_id", "left_semi")
        touched = [r["order_date"] for r in hit.select("order_date").distinct().collect()]
        if touched:
            kept = earlier.filter(F.col("order_date").isin(touched)) \
                .join(contents.select("order_id"), "order_id", "left_anti")
            contents = contents.unionByName(kept)
            dates = dates + touched
    overwrite_partitions(contents, fact_path, dates, work_dir(spark, "shop-staging"))
    refresh_dimension(day_batch(customers, last), CUSTOMER_COLUMNS, "customer_id", root, DIM_CUSTOMERS)
    refresh_dimension(day_batch(products, last), PRODUCT_COLUMNS, "product_id", root, DIM_PRODUCTS)
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path)


# ---------------------------------------------------------------- entry points over a folder


def shop_stage_feeds_job(spark: SparkSession, folder: str) -> DataFrame:
    return stage_feeds(*load_feeds(spark, folder), DEFAULT_DAY, work_dir(spark, "shop-stage"))


def shop_dim_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    customers = read_input(spark, folder, "landing_customers")
    return refresh_dimension(day_batch(customers, DEFAULT_DAY), CUSTOMER_COLUMNS, "customer_id",
                             work_dir(spark, "shop-dim-customers"), DIM_CUSTOMERS)


def shop_dim_products_job(spark: SparkSession, folder: str) -> DataFrame:
    products = read_input(spark, folder, "landing_products")
    return refresh_dimension(day_batch(products, DEFAULT_DAY), PRODUCT_COLUMNS, "product_id",
                             work_dir(spark, "shop-dim-products"), DIM_PRODUCTS)


def shop_fact_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_input(spark, folder, "landing_orders")
    return fact_orders_for_day(staged_orders(day_batch(orders, DEFAULT_DAY)), DEFAULT_DAY)


def shop_daily_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the default day's load and return its recorded gate rows. A failed gate still
    fails :func:`daily_load`; here the recorded rows are returned so the failure shows as
    ``passed = false`` in the result."""
    root = work_dir(spark, "shop-daily")
    try:
        return daily_load(*load_feeds(spark, folder), DEFAULT_DAY, root)
    except (KeyViolationError, MissingFeedError):
        raise
    except QualityGateError:
        return read_table(spark, root, GATES_TABLE)


def shop_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    return backfill(*load_feeds(spark, folder), work_dir(spark, "shop-backfill"))


def _backfilled(spark: SparkSession, folder: str) -> DataFrame:
    return backfill_facts(read_input(spark, folder, "landing_orders"))


def shop_quality_gates_job(spark: SparkSession, folder: str) -> DataFrame:
    customers = read_input(spark, folder, "landing_customers")
    return quality_gates(_backfilled(spark, folder), dimension_rows(day_batch(customers, DEFAULT_LAST),
                                                                    CUSTOMER_COLUMNS), DEFAULT_GATE_DAY)


def shop_sales_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    customers, products, orders = load_feeds(spark, folder)
    return sales_mart(backfill_facts(orders), customers, products, work_dir(spark, "shop-sales"))


def shop_customer_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history(read_input(spark, folder, "landing_customers"), work_dir(spark, "shop-history"))


def shop_customer_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_retention(_backfilled(spark, folder))


def shop_customer_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_changes(read_input(spark, folder, "landing_customers"))


def shop_landing_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing_completeness(*load_feeds(spark, folder))


def shop_order_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_volume(_backfilled(spark, folder))


def shop_primary_key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return primary_key_check(read_input(spark, folder, "landing_customers"))


def shop_null_key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_key_check(_backfilled(spark, folder))


def shop_replace_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the default range, then reload the default day in place."""
    customers, products, orders = load_feeds(spark, folder)
    root = work_dir(spark, "shop-replace")
    backfill(customers, products, orders, root)
    day_facts = fact_orders_for_day(staged_orders(day_batch(orders, DEFAULT_DAY)), DEFAULT_DAY)
    fact_path = f"{root}/{FACT_ORDERS}"
    load_day_facts(day_facts, fact_path, DEFAULT_DAY, work_dir(spark, "shop-staging"), supersede_earlier=False)
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path)


def shop_daily_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_revenue(_backfilled(spark, folder))


def shop_currency_mismatch_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return currency_mismatch_report(_backfilled(spark, folder))


# ---------------------------------------------------------------- SQL statements of the same

_FACT_SELECT = """
  CAST(order_id AS BIGINT) AS order_id,
  CAST(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) AS order_timestamp_utc,
  customer_id, product_id, CAST(quantity AS INTEGER) AS quantity,
  CAST(CASE WHEN currency = 'USD' THEN total_amount ELSE round(total_amount * 0.012, 2) END AS DECIMAL(10,2))
    AS total_amount_usd,
  currency, coalesce(currency <> 'USD', false) AS currency_mismatch_flag, status,
  load_date AS order_date
"""

FACT_ORDERS_SQL = f"""
SELECT {_FACT_SELECT}
FROM (SELECT DISTINCT * FROM landing_orders WHERE load_date = DATE '{DEFAULT_DAY}' AND quantity > 0)
"""

BACKFILL_SQL = f"""
WITH lines AS (
  SELECT DISTINCT * FROM landing_orders
  WHERE load_date BETWEEN DATE '{DEFAULT_FIRST}' AND DATE '{DEFAULT_LAST}' AND quantity > 0
),
bad AS (
  SELECT DISTINCT load_date FROM (SELECT order_id, load_date, count(*) AS n FROM lines GROUP BY order_id, load_date)
  WHERE n > 1 OR order_id IS NULL
),
kept AS (SELECT * FROM lines WHERE load_date NOT IN (SELECT load_date FROM bad)),
latest AS (SELECT *, max(load_date) OVER (PARTITION BY order_id) AS mx FROM kept)
SELECT {_FACT_SELECT} FROM latest WHERE load_date = mx
"""

STAGE_FEEDS_SQL = f"""
SELECT 'customers' AS feed, CAST(count(*) AS BIGINT) AS rows FROM landing_customers WHERE load_date = DATE '{DEFAULT_DAY}'
UNION ALL SELECT 'products', count(*) FROM landing_products WHERE load_date = DATE '{DEFAULT_DAY}'
UNION ALL SELECT 'orders', count(*) FROM landing_orders WHERE load_date = DATE '{DEFAULT_DAY}'
"""

DIM_CUSTOMERS_SQL = f"""
SELECT DISTINCT customer_id, first_name, last_name, email, signup_date, country
FROM landing_customers WHERE load_date = DATE '{DEFAULT_DAY}'
"""

DIM_PRODUCTS_SQL = f"""
SELECT DISTINCT product_id, product_name, category, unit_price
FROM landing_products WHERE load_date = DATE '{DEFAULT_DAY}'
"""

DAILY_LOAD_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL})
SELECT 'customer_dim_not_empty' AS "check", CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed,
       CAST(NULL AS VARCHAR) AS label
FROM ({DIM_CUSTOMERS_SQL})
UNION ALL SELECT 'facts_for_date', count(*), count(*) > 0, NULL FROM f
UNION ALL SELECT 'null_keys', count(*), count(*) = 0, NULL FROM f WHERE customer_id IS NULL OR product_id IS NULL
UNION ALL SELECT 'primary_key', 0, true, NULL
UNION ALL SELECT 'volume', count(*), true,
       CASE WHEN count(*) < {LOW_VOLUME_THRESHOLD} THEN 'warn_low_volume' ELSE 'normal_flow' END FROM f
"""

QUALITY_GATES_SQL = f"""
WITH f AS ({BACKFILL_SQL})
SELECT 'customer_dim_not_empty' AS "check", CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed
FROM (SELECT DISTINCT customer_id, first_name, last_name, email, signup_date, country
      FROM landing_customers WHERE load_date = DATE '{DEFAULT_LAST}')
UNION ALL SELECT 'facts_for_date', count(*), count(*) > 0 FROM f WHERE order_date = DATE '{DEFAULT_GATE_DAY}'
UNION ALL SELECT 'null_keys', count(*), count(*) = 0 FROM f WHERE customer_id IS NULL OR product_id IS NULL
UNION ALL SELECT 'primary_key', 0, true
"""

ORDER_VOLUME_SQL = f"""
SELECT order_date, CAST(count(*) AS BIGINT) AS orders,
       CASE WHEN count(*) < {LOW_VOLUME_THRESHOLD} THEN 'warn_low_volume' ELSE 'normal_flow' END AS label
FROM ({BACKFILL_SQL}) GROUP BY order_date
"""

NULL_KEY_CHECK_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE customer_id IS NULL OR product_id IS NULL) AS BIGINT) AS null_key_rows,
       count(*) FILTER (WHERE customer_id IS NULL OR product_id IS NULL) = 0 AS passed
FROM ({BACKFILL_SQL})
"""

DAILY_REVENUE_SQL = f"""
SELECT order_date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_amount_usd) AS DECIMAL(20,2)) AS revenue_usd,
       CAST(count(*) FILTER (WHERE currency_mismatch_flag) AS BIGINT) AS mismatched_orders
FROM ({BACKFILL_SQL}) GROUP BY order_date
"""

CURRENCY_MISMATCH_REPORT_SQL = f"""
SELECT currency, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE currency_mismatch_flag) AS BIGINT) AS flagged,
       CAST(sum(total_amount_usd) AS DECIMAL(20,2)) AS amount_usd
FROM ({BACKFILL_SQL}) GROUP BY currency
"""

LANDING_COMPLETENESS_SQL = f"""
WITH cal AS (
  SELECT CAST(d AS DATE) AS load_date
  FROM generate_series(DATE '{DEFAULT_FIRST}', DATE '{DEFAULT_LAST}', INTERVAL 1 DAY) AS t(d)
),
flags AS (
  SELECT load_date,
         load_date IN (SELECT load_date FROM landing_customers) AS customers,
         load_date IN (SELECT load_date FROM landing_products) AS products,
         load_date IN (SELECT load_date FROM landing_orders) AS orders
  FROM cal
)
SELECT *, customers AND products AND orders AS complete FROM flags
"""

PRIMARY_KEY_CHECK_SQL = """
WITH per_row AS (
  SELECT load_date, customer_id, first_name, last_name, email, signup_date, country, count(*) AS lines
  FROM landing_customers
  GROUP BY load_date, customer_id, first_name, last_name, email, signup_date, country
),
per_id AS (
  SELECT load_date, customer_id, count(*) AS versions, sum(lines) AS lines FROM per_row
  GROUP BY load_date, customer_id
),
per_day AS (
  SELECT load_date, CAST(sum(lines) AS BIGINT) AS rows, CAST(sum(versions) AS BIGINT) AS distinct_rows,
         CAST(coalesce(sum(lines) FILTER (WHERE customer_id IS NULL), 0) AS BIGINT) AS null_ids,
         CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND versions > 1) AS BIGINT) AS conflicting_ids
  FROM per_id GROUP BY load_date
)
SELECT *, null_ids = 0 AND conflicting_ids = 0 AS passed FROM per_day
"""

CUSTOMER_CHANGES_SQL = """
WITH v AS (
  SELECT customer_id, load_date, nullif(lower(trim(email)), '') AS email, nullif(lower(trim(country)), '') AS country
  FROM landing_customers
), c AS (
  SELECT a.customer_id, coalesce(bool_or(a.email <> b.email), false) AS email_changed,
         coalesce(bool_or(a.country <> b.country), false) AS country_changed
  FROM v a JOIN v b ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.load_date < b.load_date GROUP BY 1
)
SELECT c.*, coalesce((SELECT list(DISTINCT email ORDER BY email) FROM v WHERE v.customer_id = c.customer_id
                      AND email IS NOT NULL), []) AS emails,
       coalesce((SELECT list(DISTINCT country ORDER BY country) FROM v WHERE v.customer_id = c.customer_id
                 AND country IS NOT NULL), []) AS countries
FROM c WHERE email_changed OR country_changed
"""

SALES_MART_SQL = f"""
WITH f AS ({BACKFILL_SQL}),
c AS (SELECT customer_id, load_date, min(country) AS country FROM landing_customers WHERE country IS NOT NULL GROUP BY ALL),
p AS (SELECT product_id, load_date, min(category) AS category FROM landing_products WHERE category IS NOT NULL GROUP BY ALL),
named AS (
  SELECT f.*,
    coalesce((SELECT arg_max(country, load_date) FROM c WHERE c.customer_id = f.customer_id AND load_date <= order_date),
             (SELECT arg_min(country, load_date) FROM c WHERE c.customer_id = f.customer_id AND load_date > order_date)) AS country,
    coalesce((SELECT arg_max(category, load_date) FROM p WHERE p.product_id = f.product_id AND load_date <= order_date),
             (SELECT arg_min(category, load_date) FROM p WHERE p.product_id = f.product_id AND load_date > order_date)) AS category
  FROM f
)
SELECT order_date, country, category, CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(total_amount_usd) AS DECIMAL(20,2)) AS revenue_usd
FROM named GROUP BY order_date, country, category
"""

CUSTOMER_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT customer_id, load_date, (first_name, last_name, email, signup_date, country) AS s,
                  first_name, last_name, email, signup_date, country FROM landing_customers),
one AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY customer_id, load_date) = 1),
v AS (SELECT * FROM one WINDOW w AS (PARTITION BY customer_id ORDER BY load_date)
      QUALIFY row_number() OVER w = 1 OR lag(s) OVER w IS DISTINCT FROM s)
SELECT customer_id, first_name, last_name, email, signup_date, country, load_date AS valid_from,
       CAST(lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) - 1 AS DATE) AS valid_to FROM v
"""

CUSTOMER_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', order_timestamp_utc) AS DATE) AS week FROM ({BACKFILL_SQL})
           WHERE customer_id IS NOT NULL AND order_timestamp_utc IS NOT NULL),
c AS (SELECT customer_id, min(week) AS cohort_week FROM w GROUP BY customer_id),
n AS (SELECT cohort_week, count(*) AS cohort_customers FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS customers, any_value(cohort_customers) AS cohort_customers
FROM w JOIN c USING (customer_id) JOIN n USING (cohort_week) GROUP BY 1, 2
"""
