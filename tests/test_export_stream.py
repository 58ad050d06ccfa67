"""The streamed trade mart equals a full refresh, whatever the batches and restarts."""

import random

import pytest
from pyspark.sql import functions as F

from martkit.plans import export, taxi
from martkit.sources.tables import read_input
from martkit.streaming import exports


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_order_and_restart_gives_the_full_refresh(spark, sf001, tmp_path, seed):
    fact, countries, products = export.load_inputs(spark, sf001)
    source, root, rng = str(tmp_path / "source"), str(tmp_path / "mart"), random.Random(seed)
    parts = rng.randint(3, 6)
    # Repeats of a key land in different files, and whole files are sent twice.
    split = fact.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(parts)))
    order = [*range(parts), 0]
    rng.shuffle(order)
    for step, part in enumerate(order):
        split.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(source)
        if step % 2 or step == len(order) - 1:
            mart = exports.update_mart(exports.record_stream(spark, source, max_files_per_trigger=1), countries, products, root, 3)
    expected = exports.category_totals(fact, countries, products)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(mart) == rows(expected) and mart.count() > 100


def test_a_run_that_stopped_repeats_its_batch(spark, sf001, tmp_path):
    fact, countries, products = export.load_inputs(spark, sf001)
    source, root = str(tmp_path / "source"), str(tmp_path / "mart")
    fact.coalesce(1).write.parquet(source)
    mart = exports.update_mart(exports.record_stream(spark, source), countries, products, root, 2)
    before = sorted(map(str, mart.collect()))
    commits = sorted((tmp_path / "mart" / "_checkpoints" / exports.MART / "commits").glob("[0-9]*"))
    # As if the run had ended after writing the mart, before noting the batch as done.
    commits[-1].unlink()
    commits[-1].with_name(f".{commits[-1].name}.crc").unlink(missing_ok=True)
    mart = exports.update_mart(exports.record_stream(spark, source), countries, products, root, 2)
    assert sorted(map(str, mart.collect())) == before


def test_a_table_stored_as_a_folder_of_files_is_streamed_whole(spark, sf001, tmp_path):
    for name in ("export_records", "export_countries", "export_products", "taxi_trips"):
        read_input(spark, sf001, name).repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    for job in (exports.export_marts_stream_job, taxi.taxi_bronze_stream_job):
        found = rows(job(spark, str(tmp_path)))
        assert found == rows(job(spark, sf001)) and len(found) > 100


def test_the_mart_does_not_depend_on_the_session_class_for_local_files(spark, sf001, tmp_path):
    settings = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        mart = exports.export_marts_stream_job(spark, sf001)
        assert spark.conf.get("fs.file.impl") == settings["fs.file.impl"]
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert mart.count() > 100
