"""Session settings and shared working folders.

Wall-clock columns (``exchange_time_ts`` and friends) are instants shifted to
the local clock, so formatting them (``hour_id``) and taking calendar parts
must happen in a UTC session: the shift is then the only offset applied.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_TZ = "Asia/Bangkok"  # UTC+7 all year, the venue's display clock


def prepare_session(spark: SparkSession) -> SparkSession:
    """Set the settings the library relies on; safe to call repeatedly."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # JSON objects may repeat a field name; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def _store(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any store that Spark reads."""
    store, location = _store(spark, path)
    return store.exists(location)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a file rather than a folder or nothing."""
    store, location = _store(spark, path)
    return store.exists(location) and store.getFileStatus(location).isFile()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for job outputs and stream checkpoints.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). When none is configured, a session in
    one local process gets a fresh local folder; a cluster must name one that
    all its machines see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="candela-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly inside a folder; none if there
    is no such folder."""
    store, location = _store(spark, path)
    return [s.getPath().getName() for s in store.listStatus(location)] if store.exists(location) else []
