"""Output, scratch and staging folders accessible to all executors, on any file system that Spark supports."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
VERSIONS_FOLDER = "_versions"

_RUN_ID = uuid.uuid4().hex[:12]
_run_folders: set[str] = set()
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set in ``spark.checkpoint.dir``, or else the SparkContext's checkpoint directory.

    One of them must be set, except in local mode, which falls back to a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    run_folder = f"{get_shared_folder(spark)}/linecycle-{_RUN_ID}"
    _run_folders.add(run_folder)
    return f"{run_folder}/{uuid.uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    """Return a job's output folder: ``out`` if given, otherwise a new scratch folder."""
    return str(out).rstrip("/") if out else new_scratch_path(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet in the shared folder and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        file_system, path = _resolve_hadoop_path(
            df.sparkSession, _scratch_tables.pop(df)
        )
        file_system.delete(path, True)


def cleanup_scratch_folders(spark: SparkSession) -> None:
    """Delete the scratch folders created by this process. DataFrames that still read them become unusable."""
    while _run_folders:
        file_system, path = _resolve_hadoop_path(spark, _run_folders.pop())
        file_system.delete(path, True)


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write and validate, and move it to ``path`` only if the block succeeds.

    The previous contents of ``path`` are kept in the sibling ``_versions`` folder for rollback; retention is up to
    the data owner. ``path`` is briefly missing between the two renames, but never holds partial output. If the
    second rename fails, the first is rolled back.
    """
    folder, _, name = path.rpartition("/")
    version_prefix = f"{folder}/{VERSIONS_FOLDER}/{name}.{uuid.uuid4().hex[:12]}"
    file_system, target_path = _resolve_hadoop_path(spark, path)
    staging_path, backup_path = (
        _resolve_hadoop_path(spark, f"{version_prefix}.{suffix}")[1]
        for suffix in ("draft", "replaced")
    )
    try:
        yield f"{version_prefix}.draft"
    except BaseException:
        file_system.delete(staging_path, True)
        raise
    try:
        if file_system.exists(target_path):
            _rename(file_system, target_path, backup_path)
        _rename(file_system, staging_path, target_path)
    except BaseException:
        if file_system.exists(backup_path) and not file_system.exists(target_path):
            _rename(file_system, backup_path, target_path)
        raise
    spark.catalog.refreshByPath(path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path. Fail if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects via the JVM, since PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _rename(
    file_system: JavaObject, source_path: JavaObject, target_path: JavaObject
) -> None:
    if not file_system.rename(source_path, target_path):
        raise OSError(
            f"could not rename {source_path.toString()} to {target_path.toString()}"
        )


@cache
def _get_local_temp_folder() -> str:
    temp_folder = tempfile.mkdtemp(prefix="linecycle-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder
