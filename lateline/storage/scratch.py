"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lateline.storage.filesystem import ScratchFolder

# Maximum Parquet size, in bytes, at which a table is broadcast.
BROADCAST_LIMIT_SETTING = "spark.lateline.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 8 * 1024 * 1024

_scoped_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar(
    "short_lived_scratch"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the intermediate data folder, which all executors can read and which outlives them."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lateline-"))
    return context.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/lateline-{spark.sparkContext.applicationId}"


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for a job with no configured output path."""
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _write_scratch_table(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, ScratchFolder]:
    spark = rows.sparkSession
    folder = ScratchFolder(spark, _get_application_folder(spark))
    _scoped_scratch_folders.get([]).append(folder)
    rows.write.partitionBy(*partition_by).parquet(f"{folder.path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows"), folder


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike `checkpoint()`,
    Parquet also allows downstream column pruning and gives the planner the actual size.
    """
    materialized, _ = _write_scratch_table(rows, partition_by)
    return materialized


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its measured size is within the limit.

    Spark cannot predict that a selective join returns few rows, and would start shuffling the
    large side of the next join before finding out. Above the limit, that join uses a shuffle.
    """
    materialized, folder = _write_scratch_table(rows)
    limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return broadcast(materialized) if folder.size() <= limit else materialized


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so that streams do not leak them."""
    created_folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate scratch tables."""
    enclosing_folders = _scoped_scratch_folders.get([])
    with short_lived_scratch():
        materialized = materialize(build())
        enclosing_folders.append(_scoped_scratch_folders.get().pop())
    return materialized


class RollingScratch:
    """Retains scratch tables for only the latest result in a series, such as loop iterations."""

    def __init__(self) -> None:
        self._enclosing = _scoped_scratch_folders.get([])
        self._latest: list[ScratchFolder] = []

    @contextmanager
    def next(self) -> Iterator[None]:
        """Open a scope whose scratch tables replace those of the previous scope on success."""
        created_folders: list[ScratchFolder] = []
        token = _scoped_scratch_folders.set(created_folders)
        try:
            yield
        finally:
            _scoped_scratch_folders.reset(token)
            self._enclosing += created_folders
        for folder in self._latest:
            self._enclosing.remove(folder)
            folder.remove()
        self._latest = created_folders


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
