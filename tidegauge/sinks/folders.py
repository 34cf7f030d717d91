"""File system and DataFrame materialization helpers for the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _get_file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, with scheme and authority, so any node can resolve it."""
    fs, folder = _get_file_system(spark, path)
    return fs.makeQualified(folder).toUri().toASCIIString()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names under ``path``, fetching one listing from the JVM as a single string."""
    fs, folder = _get_file_system(spark, path)
    if not fs.exists(folder):
        return []
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(folder)
    )
    if not len(children):
        return []
    joined_paths = (
        "," + spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(children)[1:-1]
    )
    return sorted(joined_paths.split(f",{children[0].getParent().toString()}/")[1:])


def is_written(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker = _get_file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, folder = _get_file_system(spark, path)
    return fs.getContentSummary(folder).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, folder = _get_file_system(spark, path)
    fs.mkdirs(folder)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within the same file system."""
    fs, source_path = _get_file_system(spark, source)
    _, target_path = _get_file_system(spark, target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidegauge-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the application ends."""
    path = f"{_get_checkpoint_root(spark)}/tidegauge-{uuid.uuid4().hex}"
    fs, folder = _get_file_system(spark, path)
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return path


def _remove_scratch(spark: SparkSession, scratch: str) -> None:
    fs, folder = _get_file_system(spark, scratch)
    fs.delete(folder, True)
    fs.cancelDeleteOnExit(folder)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch folder for temporary output."""
    return str(out_dir) if out_dir else create_scratch_folder(spark)


def _stored_in(
    folder: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, to truncate its lineage and survive executor loss.

    Unlike a checkpoint, the copy is columnar and provides size statistics to the query planner.
    """
    return _stored_in(create_scratch_folder(df.sparkSession), df)


@contextmanager
def materialized(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy on exit so that loops do not accumulate scratch data."""
    scratch = create_scratch_folder(df.sparkSession)
    try:
        yield _stored_in(scratch, df, partition_by)
    finally:
        _remove_scratch(df.sparkSession, scratch)


class IterationMaterializer:
    """Materializes each state of an iterative job, deleting the previous copy once the next is written."""

    def __init__(self) -> None:
        self._scratch: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state, which may depend on the previous one."""
        previous_scratch, self._scratch = self._scratch, create_scratch_folder(
            df.sparkSession
        )
        materialized_df = _stored_in(self._scratch, df)
        if previous_scratch:
            _remove_scratch(df.sparkSession, previous_scratch)
        return materialized_df
