"""Versioned order table: changes, versions, pruning, sampling, compaction and clustering."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import plan_text
from martkit.operators.maintenance import sample_keys
from martkit.plans import orders as O
from martkit.operators.quality import QualityGateError
from martkit.sources.versioned import VersionedTable

SCHEMA = ("order_id string, order_timestamp timestamp, customer_id string, country string, amount double, "
          "currency string, status string, order_date date")


def order(i, country="US", day=1, amount=150.0, status="CREATED", customer="7"):
    ts = dt.datetime(2025, 10, day, 12, 0, i % 60)
    return (f"o{i}", ts, customer, country, amount, "USD", status, ts.date())


def table_with(spark, tmp_path, rows):
    table = O.order_table(spark, str(tmp_path / "orders"), new=True)
    O.partitioned_write(spark.createDataFrame(rows, SCHEMA), table)
    return table


def test_updates_and_deletes_keep_old_versions_readable(spark, tmp_path):
    rows = [order(1, amount=50.0), order(1, amount=50.0), order(2, amount=250.0), order(3, amount=None),
            order(4, amount=400.0)]
    table = table_with(spark, tmp_path, rows)
    ids = spark.createDataFrame([("o1",), ("o4",), ("o9",)], "order_id string")
    O.mark_paid(table, ids)
    O.cancel_small(table)
    O.delete_small(table)
    v1 = sorted((r["order_id"], r["status"]) for r in table.read(1).collect())
    assert v1 == [("o1", "PAID"), ("o1", "PAID"), ("o2", "CREATED"), ("o3", "CREATED"), ("o4", "PAID")]
    v2 = {r["order_id"]: r["status"] for r in table.read(2).collect()}
    assert v2 == {"o1": "CANCELLED", "o2": "CANCELLED", "o3": "CREATED", "o4": "PAID"}
    assert sorted(r["order_id"] for r in table.read().collect()) == ["o2", "o3", "o4"]
    assert sorted(r["order_id"] for r in table.read(0).collect()) == ["o1", "o1", "o2", "o3", "o4"]
    history = [(r["version"], r["operation"], r["rows"]) for r in table.history().orderBy("version").collect()]
    assert history == [(0, "WRITE", 5), (1, "UPDATE", 5), (2, "UPDATE", 5), (3, "DELETE", 3)]


def test_history_can_show_one_version(spark, tmp_path):
    table = table_with(spark, tmp_path, [order(1, amount=50.0), order(2, amount=None)])
    O.delete_small(table)
    assert [tuple(r) for r in table.history(1).collect()] == [(1, "DELETE", 1)]


def test_checks_are_recorded_and_fail_when_rows_remain(spark, tmp_path):
    table = table_with(spark, tmp_path, [order(1, amount=50.0), order(2, amount=None), order(3, amount=400.0)])
    with pytest.raises(QualityGateError):
        O.record_check(table, "below_100_remaining")
    O.delete_small(table)
    log = O.record_check(table, "below_100_remaining").orderBy("version").collect()
    assert [(r["version"], r["observed"], r["passed"]) for r in log] == [(0, 1, False), (1, 0, True)]


def test_compaction_follows_the_target_size_alone(spark, tmp_path):
    table = table_with(spark, tmp_path, [order(i) for i in range(400)])
    for start in (400, 800, 1200):
        table.append(spark.createDataFrame([order(i) for i in range(start, start + 400)], SCHEMA))
    size = table.files().agg(F.sum("file_size")).first()[0]
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "1k")
    try:
        O.compact_files(table)
        assert table.files().count() == 1
        assert table.read().count() == table.read(3).count() == 1600
        before = table.files().agg(F.sum("file_size")).first()[0]
        O.compact_files(table, target_bytes=before // 2 + 1)
        assert table.files().count() == 2
    finally:
        spark.conf.unset(setting)
    assert before < size


def test_clustering_by_a_partition_column_keeps_the_files(spark, tmp_path):
    table = table_with(spark, tmp_path, [order(i) for i in range(20)])
    O.cluster(table, "customer_id")
    names = lambda version: {r["file_path"] for r in table.files(version).collect()}
    O.cluster(table, "order_date")
    assert names(2) == names(1) != names(0)


def test_append_grows_schema_and_old_rows_read_null(spark, tmp_path):
    table = table_with(spark, tmp_path, [order(1), order(2)])
    batch2 = spark.createDataFrame([order(3)], SCHEMA).withColumns(
        {"payment_method": F.lit("CARD"), "coupon_code": F.lit(None).cast("string")}) \
        .select(*O.BATCH2_COLUMNS)
    O.add_payment_columns(table, batch2)
    got = {r["order_id"]: r["payment_method"] for r in table.read().collect()}
    assert got == {"o1": None, "o2": None, "o3": "CARD"}
    assert table.read().columns == O.BATCH2_COLUMNS
    assert table.read(0).columns == O.BATCH1_COLUMNS


def test_second_writer_cannot_commit_the_same_version(spark, tmp_path):
    table = table_with(spark, tmp_path, [order(1)])
    other = VersionedTable(spark, str(tmp_path / "orders"), O.PARTITION_COLUMNS)
    schema = other.schema(0)
    O.cancel_small(table)
    with pytest.raises(Exception, match="already exists"):
        other._commit(1, "WRITE", 1, schema, [])


def test_partition_scan_reads_one_partition(spark, tmp_path):
    table = table_with(spark, tmp_path, [order(1, "IN", 15), order(2, "IN", 16), order(3, "US", 15)])
    df = O.partition_scan(table, "IN", "2025-10-15")
    assert [r["order_id"] for r in df.collect()] == ["o1"]
    plan = plan_text(df)
    assert "PartitionFilters" in plan and "isnotnull(country" in plan


def test_sample_is_distinct_repeatable_and_uniform_enough(spark):
    df = spark.createDataFrame([(f"o{i % 400}",) for i in range(2000)], "order_id string")
    a = [r[0] for r in sample_keys(df, "order_id", 5, 42).collect()]
    b = [r[0] for r in sample_keys(df.repartition(13), "order_id", 5, 42).collect()]
    assert a == b and len(set(a)) == 5
    assert a != [r[0] for r in sample_keys(df, "order_id", 5, 43).collect()]
    # Over many seeds each id is drawn about equally often.
    hits = {}
    for seed in range(200):
        for r in sample_keys(df, "order_id", 5, seed).collect():
            hits[r[0]] = hits.get(r[0], 0) + 1
    assert len(hits) > 300 and max(hits.values()) < 12


def test_compaction_keeps_rows_and_reduces_files(spark, tmp_path):
    table = table_with(spark, tmp_path, [order(i, day=1 + i % 2) for i in range(40)])
    small = spark.createDataFrame([order(100 + i, day=1 + i % 2) for i in range(5)], SCHEMA)
    for _ in range(6):
        table.append(small)
    before = table.read().groupBy().count().first()[0]
    files_before = table.files().count()
    O.compact_files(table)
    assert table.read().count() == before == 70
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, table.read(6).collect()))
    layout = {(r["country"], r["order_date"]): r["files"] for r in O.file_layout(table).collect()}
    assert files_before > len(layout) and set(layout.values()) == {1}


def test_compaction_splits_partitions_above_target(spark, tmp_path):
    table = table_with(spark, tmp_path, [order(i, amount=float(i)) for i in range(3000)])
    O.compact_files(table, target_bytes=8 * 1024)
    files = O.file_layout(table).first()["files"]
    assert files > 1 and table.read().count() == 3000


def test_clustering_gives_disjoint_ranges(spark, tmp_path):
    rows = [order(i, customer=str(1000 + (i * 7919) % 500)) for i in range(3000)]
    rows += [order(5000 + i, customer="17") for i in range(1000)]
    table = table_with(spark, tmp_path, rows)
    O.cluster(table, "customer_id", target_bytes=4 * 1024)
    stats = table.read().groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi")).orderBy("lo", "hi").collect()
    assert len(stats) > 2
    for a, b in zip(stats, stats[1:]):
        assert a["hi"] <= b["lo"]
        # Only the hot customer (1000 rows, far above a file's share) may span files.
        assert a["hi"] < b["lo"] or a["hi"] == "17"
    single = [r for r in stats if r["lo"] == r["hi"] == "17"]
    assert len(single) >= 1
    assert table.read().count() == 4000


def test_preview_numbers_both_ends(spark, tmp_path):
    table = table_with(spark, tmp_path, [order(i, day=1 + i) for i in range(8)] + [order(0, day=1)])
    got = [(r["which"], r["position"], r["order_id"]) for r in O.preview(table.read(), 3).collect()]
    assert got[:3] == [("first", 1, "o0"), ("first", 2, "o0"), ("first", 3, "o1")]
    assert got[3:] == [("last", 1, "o7"), ("last", 2, "o6"), ("last", 3, "o5")]


def test_update_rewrites_only_partitions_holding_changed_rows(spark, tmp_path):
    rows = [order(i, country=c, day=d) for i, (c, d) in enumerate((c, d) for c in ("US", "IN", "GB") for d in (1, 2, 3))]
    table = table_with(spark, tmp_path, rows)
    O.mark_paid(table, spark.createDataFrame([("o4",)], "order_id string"))
    new_segment = table._manifest(1)["segments"][-1]["path"]
    touched = spark.read.parquet(new_segment).select("country", "order_date").distinct().collect()
    assert len(touched) == 1
    assert {r["order_id"]: r["status"] for r in table.read().collect()}["o4"] == "PAID"
    assert table.read().count() == 9
    O.delete_small(table, threshold=1000.0)
    assert table.read().count() == 0 and table.read(1).count() == 9
