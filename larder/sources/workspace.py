"""Shared storage for intermediate job results, so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_KEY = "spark.larder.output.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``, initializing it if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        sc.setCheckpointDir(configured_dir or create_local_temp_folder(sc.master))
    return sc.getCheckpointDir()


def is_local_master(master: str) -> bool:
    """Return whether the master URL runs Spark in local mode."""
    return master.startswith("local")


def create_local_temp_folder(master: str) -> str:
    """Create a local temporary folder that is deleted on process exit. Raises ``RuntimeError`` on a cluster."""
    if not is_local_master(master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="larder-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = make_scratch_path(spark, prefix)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def get_job_folder(spark: SparkSession, job_name: str) -> str:
    """Return a built-in query's table folder under ``spark.larder.output.dir``, or a scratch path if that is unset."""
    output_dir = spark.conf.get(OUTPUT_DIR_KEY, None)
    return (
        f"{output_dir}/{job_name}" if output_dir else make_scratch_path(spark, job_name)
    )


def get_persistent_folder(spark: SparkSession, job_name: str) -> str:
    """Like ``get_job_folder``, but fall back to the warehouse directory so that the path is stable across runs."""
    return f"{spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get('spark.sql.warehouse.dir')}/{job_name}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder. Use this to avoid recomputing results that are read several times."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that Spark has accurate size statistics for join planning.

    Use this for the smaller side of a join whose other side may be skewed. Spark then broadcasts it only
    if it is small enough, and otherwise reshuffles both sides, which lets it split the hot key.
    """
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme, that Spark resolves ``path`` to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern`` on any file system that Spark can read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    return bool(glob_paths(spark, path))


class FileMetadata(NamedTuple):
    """A file's fully qualified URI, name, size in bytes and modification time in epoch milliseconds."""

    uri: str
    name: str
    size: int
    modified: int


def list_files(spark: SparkSession, folder: str) -> list[FileMetadata]:
    """List the files in ``folder`` non-recursively, including the empty and hidden files that Spark's readers skip."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        (status, status.getPath())
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    )
    return [
        FileMetadata(
            file_path.toUri().toASCIIString(),
            file_path.getName(),
            status.getLen(),
            status.getModificationTime(),
        )
        for status, file_path in entries
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
