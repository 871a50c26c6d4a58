"""Spark runtime helpers: scratch storage, repartitioning, bounded collects, concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossrun.files import SharedPath

SHARED_DIR_OPTION = "spark.checkpoint.dir"

# Size thresholds for choosing between execution strategies. They never affect results, and each
# can be overridden with the session config ``spark.lossrun.<name>``.
SIZE_LIMITS = {
    "rowsPerSlice": 50_000,
    "rowsPerBucket": 250_000,
    "rowsPerTrainingTask": 2_000_000,
    "rowsPerClassifierTask": 250_000,
    "fannedRowsPerTask": 2_000_000,
    "broadcastBytes": 32 * 1024 * 1024,
    "inlineArrayBytes": 32 * 1024,
    "inlineCategories": 500,
    "groupsPerFit": 2_000,
    "partialsPerMerge": 32,
    "filesPerBatch": 1_000,
}

# Target maximum of logical partitions per task. Above it, the task count grows beyond the
# configured number of shuffle partitions.
PARTS_PER_TASK = 8

_setup_lock = threading.RLock()
_scratch_dirs: dict[str, str] = {}
_plain_scans: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a ``SIZE_LIMITS`` entry, falling back to the default."""
    return int(spark.conf.get(f"spark.lossrun.{name}", str(SIZE_LIMITS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and survives executor loss."""
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(SHARED_DIR_OPTION, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_DIR_OPTION} to a folder shared by the cluster"
                )
            shared_dir = tempfile.mkdtemp(prefix="lossrun-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _get_scratch_dir(spark: SparkSession) -> str:
    with _setup_lock:
        shared_dir = get_shared_dir(spark)
        if shared_dir not in _scratch_dirs:
            scratch_dir = f"{shared_dir}/lossrun-scratch-{uuid.uuid4().hex}"
            SharedPath(spark, scratch_dir).make_temporary_folder()
            _scratch_dirs[shared_dir] = scratch_dir
        return _scratch_dirs[shared_dir]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory. Its contents are deleted on application exit."""
    path = f"{_get_scratch_dir(spark)}/{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_paths.get()) is not None:
        scoped_paths.append(path)
    return path


def mounted_scratch_path(spark: SparkSession) -> str | None:
    """Return an unscoped scratch path for local file I/O, or None if the directory isn't mounted."""
    scheme, _, scratch_dir = (
        SharedPath(spark, _get_scratch_dir(spark)).uri().partition(":")
    )
    return f"{scratch_dir}/{uuid.uuid4().hex}" if scheme == "file" else None


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block when it exits."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            SharedPath(spark, path).remove()


def scan_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet files with an explicit schema."""
    df = spark.read.schema(schema).parquet(*paths)
    _plain_scans.add(df)
    return df


def materialise(rows: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps
    column pruning, accurate size statistics and a cheap ``count()``. A DataFrame that is already
    a plain scan is returned unchanged. Pass ``read_in`` to read the table in another session.
    """
    if rows in _plain_scans:
        return rows
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return scan_parquet(read_in or rows.sparkSession, rows.schema, path)


def materialise_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_fn`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        df = build_fn()
        df.write.parquet(path)
    return scan_parquet(spark, df.schema, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint reliably to the shared directory. Unlike ``materialise``, this keeps partitions."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a small materialised table across all cores before expensive per-row work."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = rows.count() < n_cores * get_size_limit(
        rows.sparkSession, "rowsPerTrainingTask"
    )
    return rows.repartition(n_cores) if is_small else rows


def repartition_for_fan_out(rows: DataFrame, fan_out: int) -> DataFrame:
    """Repartition before each row expands to ``fan_out`` rows, to limit rows aggregated per task."""
    spark = rows.sparkSession
    min_partitions = math.ceil(
        rows.count() * fan_out / get_size_limit(spark, "fannedRowsPerTask")
    )
    return rows.repartition(max(spark.sparkContext.defaultParallelism, min_partitions))


def deal_out(rows: DataFrame, part: str, n_parts: int) -> DataFrame:
    """Assign equal-sized logical partitions to tasks round-robin by ID; hashing would cause skew."""
    n_tasks = max(get_shuffle_partitions(rows.sparkSession), n_parts // PARTS_PER_TASK)
    return rows.repartitionById(min(n_parts, n_tasks), part)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising above ``limit`` rows to avoid exhausting driver memory."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
