"""Taxi streams over trip files that land in several refreshes, compared with one batch
computation over all rows."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from martkit.streaming import taxi as T


def trip(day, hour, dist, fare, pz=20101, dz=20102, arrived_day=None):
    pickup = dt.datetime(2025, 1, day, hour)
    arrived = dt.datetime(2025, 1, arrived_day or day, 23)
    return (pickup, pickup + dt.timedelta(minutes=15), dist, fare, pz, dz, arrived)


FIRST = [trip(6, 8, 1.0, 35.0), trip(6, 9, 0.0, 50.0), trip(7, 9, None, 10.0), trip(8, 9, 5.0, 41.0, 20101, 20101),
         trip(13, 9, 2.0, 10.0), trip(13, 9, 2.0, 10.0), trip(14, 7, -1.0, 99.0), trip(15, 7, 3.0, 31.0)]
# Arrives later; two trips belong to the first week.
SECOND = [trip(7, 10, 0.5, 80.0, arrived_day=20), trip(8, 11, 4.0, None, arrived_day=20), trip(20, 8, 1.2, 45.0),
          trip(21, 9, 2.5, 30.0)]


ARROW_SCHEMA = pa.schema([
    ("tpep_pickup_datetime", pa.timestamp("us", tz="UTC")), ("tpep_dropoff_datetime", pa.timestamp("us", tz="UTC")),
    ("trip_distance", pa.float64()), ("fare_amount", pa.float64()), ("pickup_zip", pa.int32()),
    ("dropoff_zip", pa.int32()), ("arrived_at", pa.timestamp("us", tz="UTC"))])


def land(spark, folder, name, rows):
    """One trip file arriving in the landing folder."""
    os.makedirs(folder, exist_ok=True)
    utc = [tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows]
    table = pa.Table.from_pylist([dict(zip(ARROW_SCHEMA.names, r)) for r in utc], schema=ARROW_SCHEMA)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def batch_tables(spark, rows):
    trips = spark.createDataFrame(rows, T.TRIP_SCHEMA)
    bronze = T.bronze_rows(trips)
    weekly = T.weekly_stats(bronze)
    return bronze, T.flag_rides(bronze), weekly, T.top_rides(T.flag_rides(bronze), weekly)


def test_refreshes_and_restarts_equal_one_batch(spark, tmp_path):
    source, root = str(tmp_path / "landing"), str(tmp_path / "tables")
    land(spark, source, "a", FIRST)
    T.refresh(spark, source, root, file_glob="*.parquet")
    land(spark, source, "b", SECOND)
    T.refresh(spark, source, root, file_glob="*.parquet")
    counts = {r["table_name"]: r["rows"] for r in T.refresh(spark, source, root, file_glob="*.parquet").collect()}
    bronze, flagged, weekly, top = batch_tables(spark, FIRST + SECOND)
    assert rows_of(T.read_sink(spark, f"{root}/{T.BRONZE}", T.TRIP_SCHEMA)) == rows_of(bronze)
    assert rows_of(T.read_sink(spark, f"{root}/{T.FLAGGED}", T.FLAGGED_SCHEMA)) == rows_of(flagged)
    assert rows_of(spark.read.parquet(f"{root}/{T.WEEKLY}")) == rows_of(weekly)
    assert rows_of(spark.read.parquet(f"{root}/{T.TOP3}")) == rows_of(top)
    assert counts == {T.BRONZE: bronze.count(), T.FLAGGED: flagged.count(), T.WEEKLY: weekly.count(),
                      T.TOP3: top.count()}
    expectations = T.read_expectations(spark, f"{root}/{T.BRONZE}")
    totals = expectations.groupBy().sum("kept_rows", "dropped_rows").first()
    assert (totals[0], totals[1]) == (bronze.count(), len(FIRST + SECOND) - bronze.count())


def test_one_file_per_trigger_gives_the_same_bronze(spark, tmp_path):
    source, root = str(tmp_path / "landing"), str(tmp_path / "tables")
    land(spark, source, "a", FIRST)
    land(spark, source, "b", SECOND)
    T.ingest_bronze(spark, source, f"{root}/b", f"{root}/ck", "*.parquet", max_files_per_trigger=1)
    bronze, _, _, _ = batch_tables(spark, FIRST + SECOND)
    assert rows_of(T.read_sink(spark, f"{root}/b", T.TRIP_SCHEMA)) == rows_of(bronze)
    assert T.read_expectations(spark, f"{root}/b").count() == 2


def test_weekly_stream_updates_old_weeks_with_late_trips(spark, tmp_path):
    source, root = str(tmp_path / "landing"), str(tmp_path / "tables")
    bronze_path = f"{root}/bronze"
    land(spark, source, "a", FIRST)
    T.ingest_bronze(spark, source, bronze_path, f"{root}/ck_b", "*.parquet")
    T.stream_weekly(spark, bronze_path, f"{root}/weekly", f"{root}/ck_w")
    before = {r["week"]: r["avg_fare"] for r in spark.read.parquet(f"{root}/weekly").collect()}
    land(spark, source, "b", SECOND)
    T.ingest_bronze(spark, source, bronze_path, f"{root}/ck_b", "*.parquet")
    T.stream_weekly(spark, bronze_path, f"{root}/weekly", f"{root}/ck_w")
    T.stream_weekly(spark, bronze_path, f"{root}/weekly", f"{root}/ck_w")
    after = rows_of(spark.read.parquet(f"{root}/weekly"))
    _, _, weekly, _ = batch_tables(spark, FIRST + SECOND)
    assert after == rows_of(weekly)
    first_week = dt.datetime(2025, 1, 6)
    assert before[first_week] != {r["week"]: r["avg_fare"] for r in weekly.collect()}[first_week]


def test_top_rides_break_fare_ties_by_pickup(spark):
    rows = [trip(6, 8, 1.0, 90.0), trip(6, 7, 1.0, 90.0), trip(6, 9, 1.0, 90.0), trip(6, 6, 1.0, 90.0),
            trip(6, 5, 1.0, 20.0)]
    _, flagged, weekly, top = batch_tables(spark, rows)
    got = [r["tpep_pickup_datetime"].hour for r in top.collect()]
    assert sorted(got) == [6, 7, 8]
    assert all(r["avg_fare"] is not None for r in top.collect())


def test_old_files_and_many_batches_lose_nothing(spark, tmp_path):
    source, root = tmp_path / "landing", str(tmp_path / "tables")
    land(spark, str(source), "a", FIRST)
    T.ingest_bronze(spark, str(source), f"{root}/b", f"{root}/ck")
    land(spark, str(source), "b", SECOND)
    old = os.path.getmtime(source / "a.parquet") - 30 * 86400
    os.utime(source / "b.parquet", (old, old))
    (source / "c.parquet").write_bytes(b"made up for this test: not a table")
    try:
        T.ingest_bronze(spark, str(source), f"{root}/b", f"{root}/ck", max_files_per_trigger=1)
    except Exception:  # the broken file stops this refresh
        pass
    land(spark, str(source), "c", FIRST)
    T.ingest_bronze(spark, str(source), f"{root}/b", f"{root}/ck", max_files_per_trigger=1)
    bronze, _, _, _ = batch_tables(spark, FIRST + SECOND + FIRST)
    assert rows_of(T.read_sink(spark, f"{root}/b", T.TRIP_SCHEMA)) == rows_of(bronze)
    totals = T.read_expectations(spark, f"{root}/b").groupBy().sum("kept_rows", "dropped_rows").first()
    assert tuple(totals) == (bronze.count(), len(FIRST + SECOND + FIRST) - bronze.count())
