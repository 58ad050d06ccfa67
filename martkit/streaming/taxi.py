"""Taxi trips as a stream: ingest to bronze with a positive-distance constraint, stream
suspicious rides from bronze, keep weekly fare and distance averages, and rebuild the weekly
and top-three tables after each refresh.

Each stream has its own checkpoint and writes through Spark's file sink, whose commit log
(``_spark_metadata``) makes every micro-batch land exactly once: a stopped refresh resumes
from its checkpoint without repeats, and readers of a sink folder see committed files only.
A refresh uses ``trigger(availableNow=True)``: it drains what has arrived and stops, so the
same code serves scheduled catch-up runs and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.scalar import is_finite, week_start
from martkit.sources.tables import overwrite_table, read_table, read_table_or_none, stored

TRIP_SCHEMA = ("tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
               "fare_amount double, pickup_zip int, dropoff_zip int, arrived_at timestamp")
FLAGGED_COLUMNS = ["tpep_pickup_datetime", "fare_amount", "trip_distance", "pickup_zip", "dropoff_zip"]
FLAGGED_SCHEMA = ("tpep_pickup_datetime timestamp, fare_amount double, trip_distance double, pickup_zip int, "
                  "dropoff_zip int")
WEEKLY_SCHEMA = "week timestamp, avg_fare double, avg_distance double"
EXPECTATION_SCHEMA = "batch_id bigint, constraint_name string, kept_rows bigint, dropped_rows bigint"
CONSTRAINT = "positive_distance"

# Suspicious rides: short trips with high fares, or round trips with very high fares.
SHORT_TRIP_MILES = 3.0
SHORT_TRIP_MIN_FARE = 30.0
ROUND_TRIP_MIN_FARE = 40.0


def positive_distance() -> F.Column:
    """The bronze constraint; a NULL distance violates it."""
    return F.coalesce(F.col("trip_distance") > 0, F.lit(False))


def keeps_positive_distance() -> F.Column:
    """The constraint as a filter: NULL drops the row, and the plain comparison reaches the
    Parquet scan as a pushed filter."""
    return F.col("trip_distance") > 0


def is_suspicious() -> F.Column:
    """(distance < 3 and fare > 30) or (same pickup and dropoff zone and fare > 40); a
    comparison with NULL never flags."""
    short = (F.col("trip_distance") < SHORT_TRIP_MILES) & (F.col("fare_amount") > SHORT_TRIP_MIN_FARE)
    round_trip = (F.col("pickup_zip") == F.col("dropoff_zip")) & (F.col("fare_amount") > ROUND_TRIP_MIN_FARE)
    return F.coalesce(short, F.lit(False)) | F.coalesce(round_trip, F.lit(False))


# ---------------------------------------------------------------- batch transformations


def bronze_rows(trips: DataFrame) -> DataFrame:
    return trips.filter(keeps_positive_distance()).select(*[c.split()[0] for c in TRIP_SCHEMA.split(", ")])


def flag_rides(bronze: DataFrame) -> DataFrame:
    return bronze.filter(is_suspicious()).select(*FLAGGED_COLUMNS)


def weekly_stats(bronze: DataFrame) -> DataFrame:
    """Average fare (non-NULL fares) and distance per week (Monday 00:00 UTC) of pickup."""
    return bronze.groupBy(week_start("tpep_pickup_datetime").alias("week")).agg(
        F.avg("fare_amount").alias("avg_fare"), F.avg("trip_distance").alias("avg_distance"))


def top_rides(flagged: DataFrame, weekly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` flagged rides with the highest fare (ties by pickup time, distance, pickup and
    dropoff zone, NULLs first), each with its week's averages. The top-k runs before the join,
    so only ``k`` rows meet the weekly table."""
    order = [F.col("fare_amount").desc_nulls_last(), F.col("tpep_pickup_datetime").asc_nulls_first(),
             F.col("trip_distance").asc_nulls_first(), F.col("pickup_zip").asc_nulls_first(),
             F.col("dropoff_zip").asc_nulls_first()]
    top = flagged.orderBy(*order).limit(k).withColumn("_week", week_start("tpep_pickup_datetime"))
    joined = top.join(weekly, top["_week"] == weekly["week"], "left")
    return joined.select(*FLAGGED_COLUMNS, "avg_fare", "avg_distance")


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Per pickup week: trips, trips that arrived after the week ended (Monday 00:00 of the
    next week or later), the average fare over all trips and over the on-time trips only. The
    difference shows how much a weekly figure published at the week's end moved afterwards."""
    week = week_start("tpep_pickup_datetime")
    late = F.col("arrived_at") >= week + F.expr("INTERVAL 168 HOURS")  # not days, which follow the session's clock changes
    return bronze.groupBy(week.alias("week")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.count_if(late).cast("bigint").alias("late_trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg(F.when(~late, F.col("fare_amount"))).alias("avg_fare_on_time"))


def overcharged_rides(bronze: DataFrame, factor: float = 2.0) -> DataFrame:
    """Rides that cost more than ``factor`` times the usual fare of rides as long in whole miles.

    The usual fare is the exact median of all of these, the lower middle one if their number is even.
    Rides without a finite distance and a finite fare above 0 are left out. Equal fares are counted
    first, so even the most frequent length is ranked over its different fares only.
    """
    rides = bronze.filter(is_finite("trip_distance") & is_finite("fare_amount") & (F.col("fare_amount") > 0)) \
        .withColumn("miles", F.floor("trip_distance"))
    fares = rides.groupBy("miles", "fare_amount").agg(F.count(F.lit(1)).alias("rides"))
    length = Window.partitionBy("miles")
    upto = F.sum("rides").over(length.orderBy("fare_amount").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = fares.select("miles", "fare_amount", upto.alias("upto"), F.sum("rides").over(length).alias("all_rides"))
    usual = stored(ranked.filter("2 * upto >= all_rides").groupBy("miles").agg(F.min("fare_amount").alias("usual_fare")), "taxi-usual")
    return rides.join(usual, "miles").filter(F.col("fare_amount") > F.lit(factor) * F.col("usual_fare")).select(
        "tpep_pickup_datetime", "trip_distance", "fare_amount", "pickup_zip", "dropoff_zip", "usual_fare")


def first_weeks(weekly: DataFrame, k: int = 10) -> DataFrame:
    return weekly.orderBy("week").limit(k)


def expectation_report(trips: DataFrame) -> DataFrame:
    """Rows kept and dropped by the positive-distance constraint."""
    return trips.agg(F.lit(CONSTRAINT).alias("constraint_name"),
                     F.count_if(positive_distance()).cast("bigint").alias("kept_rows"),
                     F.count_if(~positive_distance()).cast("bigint").alias("dropped_rows"))


# ---------------------------------------------------------------- streams


def trip_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip files landing in ``source_dir`` (those matching ``file_glob``), read as a stream in
    file-arrival order. Files count however old their modification time is."""
    reader = spark.readStream.schema(TRIP_SCHEMA).option("pathGlobFilter", file_glob).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_bronze(spark: SparkSession, source_dir: str, bronze_path: str, checkpoint: str,
                  file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Append new source rows that satisfy the constraint to bronze, and record how many rows
    passed and failed it (``<bronze_path>_expectations``).

    The counts come from a second stream over the same files with a checkpoint of its own, so they
    cover every row however many batches or restarts it takes.
    """
    trips = trip_stream(spark, source_dir, file_glob, max_files_per_trigger)
    _run(trips.filter(keeps_positive_distance())
         .writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(bronze_path))

    def record(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch: a batch that runs again replaces its counts.
        expectation_report(batch).write.mode("overwrite").parquet(f"{bronze_path}_expectations/batch_id={batch_id}")

    _run(trips.select("trip_distance").writeStream.foreachBatch(record)
         .option("checkpointLocation", f"{checkpoint}_counts").trigger(availableNow=True).start())


def read_expectations(spark: SparkSession, bronze_path: str) -> DataFrame:
    df = read_table_or_none(spark, f"{bronze_path}_expectations")
    if df is None:
        return spark.createDataFrame([], EXPECTATION_SCHEMA)
    return df.select(F.col("batch_id").cast("bigint"), "constraint_name", "kept_rows", "dropped_rows")


def bronze_stream(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze sink read as a stream (committed files only, in commit order)."""
    return spark.readStream.schema(TRIP_SCHEMA).parquet(bronze_path)


def stream_flagged(spark: SparkSession, bronze_path: str, flagged_path: str, checkpoint: str) -> None:
    """Append the suspicious rides of new bronze rows to the flagged table."""
    query = (flag_rides(bronze_stream(spark, bronze_path))
             .writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(flagged_path))
    _run(query)


def stream_weekly(spark: SparkSession, bronze_path: str, weekly_path: str, checkpoint: str,
                  state_partitions: int = 2) -> None:
    """Keep weekly averages as a streaming aggregate without a watermark: every late trip still
    updates its own week. Rows are summed per week before the shuffle, and the state holds one
    row per week, so ``state_partitions`` stays small (it is fixed in the checkpoint when the
    query first starts). Each micro-batch emits the complete table, which replaces the stored
    weekly table (idempotent on a replayed batch)."""
    agg = weekly_stats(bronze_stream(spark, bronze_path))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.select("week", "avg_fare", "avg_distance").coalesce(1).write.mode("overwrite").parquet(weekly_path)

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = (agg.writeStream.outputMode("complete").foreachBatch(replace)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    _run(query)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    df = read_table_or_none(spark, path, schema=schema)
    return df if df is not None else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- end-to-end refresh

BRONZE = "bronze_trips"
FLAGGED = "silver_flagged_rides"
WEEKLY = "silver_weekly_stats"
TOP3 = "gold_top3_rides"
TOP3_SCHEMA = FLAGGED_SCHEMA + ", avg_fare double, avg_distance double"


def store_weekly(bronze: DataFrame, root: str) -> DataFrame:
    """Replace the stored weekly table by the averages of all bronze rows."""
    overwrite_table(weekly_stats(bronze), root, WEEKLY)
    return read_table(bronze.sparkSession, root, WEEKLY, WEEKLY_SCHEMA)


def store_top_rides(flagged: DataFrame, weekly: DataFrame, root: str) -> None:
    """Replace the stored table of the three highest-fare flagged rides."""
    overwrite_table(top_rides(flagged, weekly), root, TOP3)


def refresh(spark: SparkSession, source_dir: str, root: str, file_glob: str = "*.parquet",
            max_files_per_trigger: int | None = None) -> DataFrame:
    """One refresh: bring bronze and flagged up to date from their checkpoints, then rebuild
    the weekly and top-three tables from everything stored so far. Returns the row count of
    each stored table."""
    bronze_path, flagged_path = f"{root}/{BRONZE}", f"{root}/{FLAGGED}"
    ingest_bronze(spark, source_dir, bronze_path, f"{root}/_checkpoints/bronze", file_glob, max_files_per_trigger)
    stream_flagged(spark, bronze_path, flagged_path, f"{root}/_checkpoints/flagged")
    bronze = read_sink(spark, bronze_path, TRIP_SCHEMA)
    store_top_rides(read_sink(spark, flagged_path, FLAGGED_SCHEMA), store_weekly(bronze, root), root)
    counts = [(name, read_sink(spark, f"{root}/{name}", schema).count())
              for name, schema in ((BRONZE, TRIP_SCHEMA), (FLAGGED, FLAGGED_SCHEMA), (WEEKLY, WEEKLY_SCHEMA),
                                   (TOP3, TOP3_SCHEMA))]
    return spark.createDataFrame(counts, "table_name string, rows bigint")
