"""Session construction and the shared work folder that jobs write into."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (week buckets, order dates), adaptive execution
# (runtime coalescing and skew-join splitting) and ANSI semantics (bad casts raise).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "martkit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` to the data
    (AQE coalesces small partitions at run time, so erring high is cheap).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, which need it to run functions defined in it.

    Spark distributes the archive, so the package need not be installed on the workers.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="martkit-"), os.path.basename(package))
    spark.sparkContext.addPyFile(shutil.make_archive(
        archive, "zip", root_dir=os.path.dirname(package), base_dir=os.path.basename(package)))
    _shipped.add(application)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode (tests, a laptop), a private
    temporary folder is created and registered as the checkpoint folder. On a cluster an
    unset folder is an error: a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martkit-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder.

    Every run gets its own folder, so a job never overwrites a path it is reading and
    results of earlier runs stay readable.
    """
    return f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
