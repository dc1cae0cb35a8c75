"""Materialization and caching of intermediate results that are read multiple times."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from loadcast.sinks.files import ManagedFolder, SharedPath

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Zstandard produces smaller files than Snappy, the default Parquet codec.
COMPRESSION = "zstd"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def resolve_checkpoint_dir(spark: SparkSession) -> SharedPath:
    """Return the checkpoint directory, which must be accessible to all executors.

    Uses ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory. Only local sessions may omit
    both, in which case a temporary directory is created. Also sets the directory for MLlib checkpoints if it is unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return SharedPath(spark, checkpoint_dir)


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to the checkpoint directory as Parquet and read it back.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. Parquet also enables column pruning
    in later reads and gives the planner accurate size statistics.
    """
    spark = frame.sparkSession
    scratch_dir = ManagedFolder(resolve_checkpoint_dir(spark), "scratch")
    if (scoped_dirs := _scoped_folders.get()) is not None:
        scoped_dirs.append(scratch_dir)
    frame.write.parquet(scratch_dir.uri, compression=COMPRESSION)
    return spark.read.schema(frame.schema).parquet(scratch_dir.uri)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this scope on exit.

    Tables created outside any scope are retained, since lazily evaluated results may still depend on them.
    """
    scoped_dirs: list[ManagedFolder] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.discard()


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from the lineage."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()
