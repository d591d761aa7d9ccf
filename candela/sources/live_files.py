"""Which files hold the rows of a stored trade table.

Ingests only ever add files to the hour folders. A job that rewrites rows
(compaction, a repair) adds its files under ``_swaps/files`` and then publishes
a list: the files that are read from there, and those of the hour folders that
they replace. Each list is a small Parquet table of its own under
``_swaps/lists``, numbered, and the newest complete one counts. Spark creates its
``_SUCCESS`` marker last, so the swap is the creation of a single file: until
then readers get the old files, afterwards the new ones, and never both or
neither. Files that came into an hour meanwhile are in no list and are read as
usual.

No file is deleted. Reads that began before a swap end undisturbed, and readers
that know nothing of the lists, such as a catalog, get the rows as ingested.
:func:`replaced_files` names what may go once no such reader is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import schemas
from candela.session import child_names, path_exists

#: One row per file: its place below the table (or below ``_swaps/files``), and
#: whether it is read or replaced.
LIST = "file STRING, live BOOLEAN"
_FILE = r"((?:run=[^/]+/)?hour_id=[^/]+/[^/]+)$"
_NULL_HOUR = "__HIVE_DEFAULT_PARTITION__"


def _files_dir(path: str) -> str:
    return f"{path.rstrip('/')}/_swaps/files"


def _lists_dir(path: str) -> str:
    return f"{path.rstrip('/')}/_swaps/lists"


def list_number(spark: SparkSession, path: str) -> int:
    """Number of the newest complete list; 0 for a table never rewritten."""
    lists = _lists_dir(path)
    numbers = sorted((int(n) for n in child_names(spark, lists) if n.isdigit()), reverse=True)
    return next((n for n in numbers if path_exists(spark, f"{lists}/{n}/_SUCCESS")), 0)


def _list(spark: SparkSession, path: str, number: int) -> DataFrame:
    if not number:
        return spark.createDataFrame([], LIST)
    return spark.read.schema(LIST).parquet(f"{_lists_dir(path)}/{number}")


def _stored(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Names and sizes of the Parquet files in folders; contents are not read."""
    if not folders:
        return spark.createDataFrame([], "file_path STRING, file_size_in_bytes BIGINT, hour_id STRING, file STRING")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(folders)
        .select(F.col("path").alias("file_path"), F.col("length").alias("file_size_in_bytes"))
    )
    hour = F.regexp_extract("file_path", r"/hour_id=([^/]+)/", 1)
    return files.select(
        "*", F.when((hour != "") & (hour != _NULL_HOUR), hour).alias("hour_id"), F.regexp_extract("file_path", _FILE, 1).alias("file")
    )


def live_files(spark: SparkSession, path: str) -> DataFrame:
    """The files that hold the table's rows now: ``file_path, hour_id,
    file_size_in_bytes``, ``file`` as in the lists, and ``rewritten``."""
    number = list_number(spark, path)
    base = _stored(spark, [path]).withColumn("rewritten", F.lit(False))
    if number:
        listed = _list(spark, path, number)
        base = base.join(listed.where("not live"), "file", "left_anti")
        runs = [r.run for r in listed.where("live").select(F.regexp_extract("file", "^([^/]+)", 1).alias("run")).distinct().collect()]
        new = _stored(spark, [f"{_files_dir(path)}/{run}" for run in runs]).withColumn("rewritten", F.lit(True))
        base = base.unionByName(new.join(listed.where("live"), "file", "left_semi"))
    return base.select("file_path", "hour_id", "file_size_in_bytes", "file", "rewritten")


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """Files that the newest list has no more use for (``file_path``): those of
    the hour folders that were replaced, and what earlier or interrupted
    rewriting jobs left."""
    live = live_files(spark, path).select("file_path")
    runs = [f"{_files_dir(path)}/{name}" for name in child_names(spark, _files_dir(path))]
    return _stored(spark, [path, *runs]).select("file_path").join(live, "file_path", "left_anti")


def _scan(spark: SparkSession, base: str, places: list[str]) -> DataFrame:
    reader = spark.read.schema(schemas.TRADES).option("basePath", base)
    return reader.parquet(*[f"{base}/{p}" for p in places]).drop("run")


def live_scans(spark: SparkSession, path: str) -> list[DataFrame]:
    """Scans that together read the table's rows once. Hours that no job has
    rewritten are read as folders, the others by their files; the driver names
    the files, as it does for any scan."""
    path, number = path.rstrip("/"), list_number(spark, path)
    if not number:
        return [spark.read.schema(schemas.TRADES).parquet(path)]
    listed = _list(spark, path, number)
    hours = {r.hour for r in listed.where("not live").select(F.regexp_extract("file", "^([^/]+)", 1).alias("hour")).distinct().collect()}
    folders = [n for n in child_names(spark, path) if n.startswith("hour_id=")]
    late = _stored(spark, [f"{path}/{n}" for n in folders if n in hours]).join(listed.where("not live"), "file", "left_anti")
    own = [n for n in folders if n not in hours] + [r.file for r in late.select("file").collect()]
    new = [r.file for r in listed.where("live").select("file").collect()]
    scans = [_scan(spark, base, places) for base, places in ((path, own), (_files_dir(path), new)) if places]
    return scans or [spark.createDataFrame([], schemas.TRADES)]


def rewrite_files(
    spark: SparkSession, path: str, chosen: DataFrame | None, rewrite: Callable[[DataFrame], DataFrame]
) -> None:
    """Replace the rows of some live files (``chosen``, of :func:`live_files`;
    None: of all) by what ``rewrite`` makes of them, in one step.

    Appends may go on meanwhile. Rewriting jobs take turns: one that finds
    another's new list fails and changes nothing. A job that stops half way
    leaves the table as it was.
    """
    path, number = path.rstrip("/"), list_number(spark, path)
    # Saved, since the folders go on filling while the job reads its files.
    chosen = (live_files(spark, path) if chosen is None else chosen).select("file", "rewritten").checkpoint(eager=True)
    old = {kind: [r.file for r in chosen.where(F.col("rewritten") == kind).collect()] for kind in (False, True)}
    scans = [_scan(spark, base, old[kind]) for base, kind in ((path, False), (_files_dir(path), True)) if old[kind]]
    if not scans:
        return
    rows = scans[0] if len(scans) == 1 else scans[0].unionByName(scans[1])
    run = f"run={uuid.uuid4().hex}"
    rewrite(rows).write.partitionBy("hour_id").parquet(f"{_files_dir(path)}/{run}")
    new = _stored(spark, [f"{_files_dir(path)}/{run}"]).select("file", F.lit(True).alias("live"))
    before = _list(spark, path, number)
    kept = before.join(chosen.where("rewritten").select("file"), "file", "left_anti").select("file", "live")
    gone = chosen.where("not rewritten").select("file", F.lit(False).alias("live"))
    if list_number(spark, path) != number:
        raise RuntimeError(f"another job has rewritten {path} meanwhile; nothing was changed, run this one again")
    numbers = [int(n) for n in child_names(spark, _lists_dir(path)) if n.isdigit()]
    kept.unionByName(gone).unionByName(new).coalesce(1).write.parquet(f"{_lists_dir(path)}/{max(numbers, default=0) + 1}")
