"""A trade mart kept up to date while export records arrive, without a full refresh.

Records are cleaned as for the silver table. A record whose silver key came before, in the same or any
earlier batch, adds nothing: the stream remembers every key it has counted. Totals are part of the
stream's state too, so earlier records are never read again, and late records count in their own year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.scalar import exact_sum
from martkit.plans.export import COUNTRY_COLUMNS, FACT_COLUMNS, PRODUCT_COLUMNS, standardized_records
from martkit.operators.cleaning import check_columns
from martkit.session import work_dir
from martkit.sources.tables import read_input, stream_source

MART = "export_category_totals"
MART_SCHEMA = ("Country_Code string, Product_Category string, Year int, Total_Export_Value double, "
               "Shipments bigint")
# Keeps the keys on the workers' disks instead of in their memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # The store copies its files through this class and fails in sessions that name another one for local files.
    "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def record_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Export records as files land in ``source_dir``, however old the files are."""
    reader = spark.readStream.schema(", ".join(f"{c} string" for c in FACT_COLUMNS)) \
        .option("pathGlobFilter", file_glob).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def category_totals(records: DataFrame, countries: DataFrame, products: DataFrame) -> DataFrame:
    """Exact value and number of shipments per country, product category and year.

    ``records`` may be a stream or a table; each silver key counts once."""
    # Adding 0.0 turns a negative zero into the zero it equals.
    keyed = standardized_records(records, countries, products).withColumn("_value", F.col("_value") + F.lit(0.0))
    once = keyed.dropDuplicates(["Country_Code", "Product_Code", "_year", "_month", "_value"])
    return once.groupBy("Country_Code", "Product_Category", F.col("_year").alias("Year")).agg(
        exact_sum("_value").alias("Total_Export_Value"), F.count(F.lit(1)).alias("Shipments"))


def update_mart(records: DataFrame, countries: DataFrame, products: DataFrame, root: str,
                state_partitions: int | None = None) -> DataFrame:
    """Bring the stored mart up to date with the records that have arrived since the last run.

    ``records`` comes from :func:`record_stream`. Each batch replaces the mart by its new totals, a few
    thousand rows. A run that stopped repeats its last batch with the state from before it, so nothing
    is lost or counted twice. ``state_partitions`` is fixed when the stream first starts: choose it for
    the number of keys that the mart will ever see (by default the session's shuffle partitions).
    """
    spark, path = records.sparkSession, f"{root}/{MART}"

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(path)

    settings = dict(STATE_STORE)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = (category_totals(records, countries, products).writeStream.outputMode("complete").foreachBatch(replace)
                 .option("checkpointLocation", f"{root}/_checkpoints/{MART}").trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    return spark.read.schema(MART_SCHEMA).parquet(path)


def export_marts_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mart after streaming the whole table of export records."""
    countries = check_columns(read_input(spark, folder, "export_countries"), COUNTRY_COLUMNS, "export_countries")
    products = check_columns(read_input(spark, folder, "export_products"), PRODUCT_COLUMNS, "export_products")
    return update_mart(record_stream(spark, stream_source(folder, "export_records")), countries, products,
                       work_dir(spark, "export-stream"), state_partitions=spark.sparkContext.defaultParallelism)
