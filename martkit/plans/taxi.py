"""Taxi jobs over a folder of input tables: the trips table is the stream source (new trip
files land beside it in production); bronze, flagged and weekly tables are kept under a
fresh work folder per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.session import work_dir
from martkit.sources.tables import read_input, stream_source
from martkit.streaming import taxi as T


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "taxi_trips")


def taxi_bronze_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "taxi-bronze")
    T.ingest_bronze(spark, stream_source(folder, "taxi_trips"), f"{root}/{T.BRONZE}", f"{root}/_checkpoints/bronze")
    return T.read_sink(spark, f"{root}/{T.BRONZE}", T.TRIP_SCHEMA)


def taxi_flagged_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "taxi-flagged")
    bronze = f"{root}/{T.BRONZE}"
    T.ingest_bronze(spark, stream_source(folder, "taxi_trips"), bronze, f"{root}/_checkpoints/bronze")
    T.stream_flagged(spark, bronze, f"{root}/{T.FLAGGED}", f"{root}/_checkpoints/flagged")
    return T.read_sink(spark, f"{root}/{T.FLAGGED}", T.FLAGGED_SCHEMA)


def taxi_weekly_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "taxi-weekly")
    T.store_weekly(T.bronze_rows(_trips(spark, folder)), root)
    return T.read_sink(spark, f"{root}/{T.WEEKLY}", T.WEEKLY_SCHEMA)


def taxi_weekly_stats_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "taxi-weekly-stream")
    bronze = f"{root}/{T.BRONZE}"
    T.ingest_bronze(spark, stream_source(folder, "taxi_trips"), bronze, f"{root}/_checkpoints/bronze")
    T.stream_weekly(spark, bronze, f"{root}/{T.WEEKLY}", f"{root}/_checkpoints/weekly")
    return T.read_sink(spark, f"{root}/{T.WEEKLY}", T.WEEKLY_SCHEMA)


def taxi_top_rides_job(spark: SparkSession, folder: str) -> DataFrame:
    root, bronze = work_dir(spark, "taxi-top"), T.bronze_rows(_trips(spark, folder))
    T.store_top_rides(T.flag_rides(bronze), T.store_weekly(bronze, root), root)
    return T.read_sink(spark, f"{root}/{T.TOP3}", T.TOP3_SCHEMA)


def taxi_overcharged_rides_job(spark: SparkSession, folder: str) -> DataFrame:
    return T.overcharged_rides(T.bronze_rows(_trips(spark, folder)))


def taxi_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    return T.refresh(spark, stream_source(folder, "taxi_trips"), work_dir(spark, "taxi-refresh"))


def taxi_expectation_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return T.expectation_report(_trips(spark, folder))


def taxi_late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return T.late_arrivals(T.bronze_rows(_trips(spark, folder)))


def taxi_first_weeks_job(spark: SparkSession, folder: str) -> DataFrame:
    return T.first_weeks(T.weekly_stats(T.bronze_rows(_trips(spark, folder))))


# ---------------------------------------------------------------- SQL statements of the same

BRONZE_SQL = "SELECT * FROM taxi_trips WHERE trip_distance > 0"

FLAGGED_SQL = f"""
SELECT tpep_pickup_datetime, fare_amount, trip_distance, pickup_zip, dropoff_zip FROM ({BRONZE_SQL})
WHERE coalesce(trip_distance < 3 AND fare_amount > 30, false)
   OR coalesce(pickup_zip = dropoff_zip AND fare_amount > 40, false)
"""

WEEKLY_STATS_SQL = f"""
SELECT date_trunc('week', tpep_pickup_datetime) AS week, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance
FROM ({BRONZE_SQL}) GROUP BY 1
"""

TOP_RIDES_SQL = f"""
WITH top AS (
  SELECT * FROM ({FLAGGED_SQL})
  ORDER BY fare_amount DESC NULLS LAST, tpep_pickup_datetime ASC NULLS FIRST, trip_distance ASC NULLS FIRST,
           pickup_zip ASC NULLS FIRST, dropoff_zip ASC NULLS FIRST
  LIMIT 3
)
SELECT t.tpep_pickup_datetime, t.fare_amount, t.trip_distance, t.pickup_zip, t.dropoff_zip, w.avg_fare,
       w.avg_distance
FROM top t LEFT JOIN ({WEEKLY_STATS_SQL}) w ON date_trunc('week', t.tpep_pickup_datetime) = w.week
"""

EXPECTATION_REPORT_SQL = """
SELECT 'positive_distance' AS constraint_name,
       CAST(count(*) FILTER (WHERE trip_distance > 0) AS BIGINT) AS kept_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false)) AS BIGINT) AS dropped_rows
FROM taxi_trips
"""

FIRST_WEEKS_SQL = f"SELECT * FROM ({WEEKLY_STATS_SQL}) ORDER BY week LIMIT 10"

LATE_ARRIVALS_SQL = f"""
SELECT date_trunc('week', tpep_pickup_datetime) AS week, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE arrived_at >= date_trunc('week', tpep_pickup_datetime) + INTERVAL 7 DAY)
            AS BIGINT) AS late_trips,
       avg(fare_amount) AS avg_fare,
       avg(fare_amount) FILTER (WHERE arrived_at < date_trunc('week', tpep_pickup_datetime) + INTERVAL 7 DAY)
         AS avg_fare_on_time
FROM ({BRONZE_SQL}) GROUP BY 1
"""

REFRESH_SQL = f"""
SELECT 'bronze_trips' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({BRONZE_SQL})
UNION ALL SELECT 'silver_flagged_rides', count(*) FROM ({FLAGGED_SQL})
UNION ALL SELECT 'silver_weekly_stats', count(*) FROM ({WEEKLY_STATS_SQL})
UNION ALL SELECT 'gold_top3_rides', count(*) FROM ({TOP_RIDES_SQL})
"""

OVERCHARGED_RIDES_SQL = """
WITH r AS (SELECT *, floor(trip_distance) AS miles FROM taxi_trips
           WHERE trip_distance > 0 AND isfinite(trip_distance) AND isfinite(fare_amount) AND fare_amount > 0),
u AS (SELECT miles, quantile_disc(fare_amount, 0.5) AS usual_fare FROM r GROUP BY miles)
SELECT tpep_pickup_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip, usual_fare
FROM r JOIN u USING (miles) WHERE fare_amount > 2 * usual_fare
"""
