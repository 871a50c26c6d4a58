"""Training data cached as NumPy blocks, for algorithms that make many passes over it.

Each pass sends the current parameters to the tasks. Each task sums fixed-size statistics over its
blocks, and the partial sums are merged by tree aggregation. The driver collects only the final
sum or, when sums are large and passes frequent, only a result derived from it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from lossrun.files import SharedPath
from lossrun.models.fitting import mapped
from lossrun.models.fitting.latency import PickledOnce, prepare_worker
from lossrun.runtime import checkpoint, mounted_scratch_path, get_size_limit

# A block should fit in the CPU cache, and a task needs enough rows to justify its startup cost.
BLOCK_ROWS = 50_000
MIN_TASK_ROWS = 40_000
# With this many blocks per task, assigning whole blocks round-robin keeps skew acceptably low.
ROUND_ROBIN_BLOCKS_PER_TASK = 6
# Data locality makes a task wait for an executor that has its blocks. Replicate blocks that only
# reference files, so that concurrent fits do not queue on one executor while others are idle.
CACHE_REPLICATION = 3
# Each update extends the blocks' lineage, so checkpoint periodically to truncate it.
UPDATES_PER_CHECKPOINT = 4

Block = dict[str, Any]
PartialSums = Sequence[np.ndarray | float]

_SERIALIZED_BLOCK_SCHEMA = StructType([StructField("packed", BinaryType())])


class RowBlocks:
    """Cached row blocks. Use as a context manager, or call ``release``, to unpersist them.

    Blocks are held in an RDD because a fit makes thousands of passes that need no query planning.
    If the shared directory is mounted, large arrays are stored in ``folder`` and the RDD holds
    references to them.
    """

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD,
        n_tasks: int,
        folder: str | None,
        n_changes: int = 0,
    ) -> None:
        self._spark = spark
        self._n_tasks = n_tasks
        self._n_changes = n_changes
        self._folder = self._first_folder = folder
        self._blocks = blocks.persist(
            _get_storage_level(spark.sparkContext.master, folder)
        )
        self._partials_per_merge = get_size_limit(spark, "partialsPerMerge")
        self._checkpointed: list[RowBlocks] = []

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        n_rows: int,
        to_block: Callable[[pa.Table], Block],
        task_rows: int = 0,
        block_rows: int = BLOCK_ROWS,
        min_task_rows: int = MIN_TASK_ROWS,
    ) -> RowBlocks:
        """Convert ``df`` to blocks once, using a single partition if ``n_rows <= task_rows``.

        A pass is only as fast as its slowest core, so partitions are balanced and sized to run in
        full task waves. Small inputs are repartitioned by row; large inputs are converted in their
        existing partitions and the blocks are distributed round-robin. Blocks are checkpointed, so
        losing an executor requires only a re-read rather than repeating the preprocessing.
        """
        cores = df.sparkSession.sparkContext.defaultParallelism
        min_tasks = math.ceil(
            n_rows / get_size_limit(df.sparkSession, "rowsPerTrainingTask")
        )
        n_tasks = max(2, min(cores, n_rows // min_task_rows), min_tasks)
        n_tasks = math.ceil(min_tasks / cores) * cores if min_tasks > cores else n_tasks
        n_tasks = 1 if 0 < n_rows <= task_rows else n_tasks
        is_large = (
            min_tasks > cores
            or n_rows >= ROUND_ROBIN_BLOCKS_PER_TASK * block_rows * cores
        )
        shuffle_blocks = is_large and n_tasks > 1
        partitioned_df = df if shuffle_blocks else df.repartition(n_tasks)
        folder = mounted_scratch_path(df.sparkSession)
        min_bytes = get_size_limit(df.sparkSession, "inlineArrayBytes")

        def serialise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _iter_blocks(batches, block_rows):
                block = mapped.dumps(to_block(table), folder, min_bytes)
                yield pa.record_batch({"packed": [block]})

        serialised_df = checkpoint(
            partitioned_df.mapInArrow(serialise_blocks, _SERIALIZED_BLOCK_SCHEMA)
        )
        blocks = serialised_df.rdd.map(lambda row: row.packed)
        if shuffle_blocks:
            n_tasks = min(n_tasks, max(2, serialised_df.count()))
            indexed = blocks.zipWithIndex().map(lambda pair: pair[::-1])
            blocks = indexed.partitionBy(n_tasks, int).values()
        return cls(df.sparkSession, blocks, n_tasks, folder)

    @property
    def fits_at_once(self) -> int:
        """The number of concurrent fits that saturates all cores. More only add contention."""
        return math.ceil(self._spark.sparkContext.defaultParallelism / self._n_tasks)

    def map(self, transform: Callable[[Block], Block]) -> RowBlocks:
        """Return transformed blocks, cached separately. Chained calls delete stale checkpoints."""
        n_changes = (self._n_changes + 1) % UPDATES_PER_CHECKPOINT
        folder = self._first_folder and f"{self._first_folder}/{uuid.uuid4().hex}"
        min_bytes = get_size_limit(self._spark, "inlineArrayBytes")
        blocks = self._blocks.map(partial(mapped.changed, transform, folder, min_bytes))
        updated = RowBlocks(self._spark, blocks, self._n_tasks, folder, n_changes)
        updated._first_folder = self._first_folder
        checkpoints = updated._checkpointed = list(self._checkpointed)
        if len(checkpoints) > 1 and checkpoints[-1]._blocks.isCheckpointed():
            superseded = checkpoints.pop(0)
            superseded._remove_arrays()
            if checkpoint_path := superseded._blocks.getCheckpointFile():
                SharedPath(self._spark, checkpoint_path).remove()
        if not n_changes:
            updated._blocks.checkpoint()
            checkpoints.append(updated)
        return updated

    def fit(self, train_fn: Callable[[RowBlocks | TaskBlocks], Any]) -> Any:
        """Run ``train_fn`` on an executor if there is only one partition, else on the driver."""
        if self._n_tasks > 1:
            return train_fn(self)
        blocks = self._blocks.map(mapped.loads)
        return blocks.mapPartitions(lambda own: [train_fn(TaskBlocks(own))]).collect()[
            0
        ]

    def total(self, measure: Callable[[Block], PartialSums]) -> PartialSums:
        """Return the element-wise sum of ``measure`` over all blocks, computed in one pass.

        The driver collects at most two partial sums. If there are more, they are first merged on
        an executor in partition order.
        """
        partials = self._partials(measure)
        if self._n_tasks > 2:
            indexed = partials.mapPartitionsWithIndex(
                lambda idx, own: ((idx, s) for s in own)
            )
            ordered = indexed.repartition(1).mapPartitions(
                partial(sorted, key=itemgetter(0))
            )
            partials = ordered.mapPartitions(_make_block_aggregator(itemgetter(1)))
        return reduce(_add, partials.collect())

    def tally(self, pass_id: int, measure: Callable[[Block], PartialSums]) -> RDD:
        """Return partial sums keyed by ``pass_id``, kept as shuffle output until ``forget``."""
        return self._partials(measure).map(lambda sums: (pass_id, sums)).repartition(1)

    def conclude(
        self, aggregates: Sequence[RDD], judge: Callable[[dict[int, PartialSums]], Any]
    ) -> Any:
        """Apply ``judge`` to the totals keyed by pass ID, without recomputing any pass."""
        combined = (
            self._blocks.context.union(aggregates).coalesce(1)
            if aggregates[1:]
            else aggregates[0]
        )
        return combined.mapPartitionsWithIndex(
            partial(_FINALISE_TOTALS, judge)
        ).collect()[0]

    def forget(self, aggregate: RDD) -> None:
        aggregate.cleanShuffleDependencies()

    def release(self) -> None:
        """Unpersist the blocks. Checkpoint arrays stay until superseded or the root is released."""
        self._blocks.unpersist(blocking=True)
        if self not in self._checkpointed:
            self._remove_arrays()

    def _remove_arrays(self) -> None:
        if self._folder:
            SharedPath(self._spark, f"file:{self._folder}").remove()

    def _partials(self, measure: Callable[[Block], PartialSums]) -> RDD:
        partials = self._blocks.mapPartitionsWithIndex(
            partial(_AGGREGATE_BLOCKS, measure)
        )
        n_partials = self._n_tasks
        while n_partials > self._partials_per_merge:
            n_partials = math.ceil(n_partials / self._partials_per_merge)
            partials = partials.repartition(n_partials).mapPartitions(
                _make_block_aggregator(list)
            )
        return partials

    def __enter__(self) -> RowBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()


class TaskBlocks:
    """In-process counterpart of ``RowBlocks`` for the blocks of a single task."""

    def __init__(self, blocks: Iterable[Block]) -> None:
        self._blocks = list(blocks)

    def map(self, transform: Callable[[Block], Block]) -> TaskBlocks:
        return TaskBlocks(map(transform, self._blocks))

    def total(self, measure: Callable[[Block], PartialSums]) -> PartialSums:
        return reduce(_add, map(measure, self._blocks))

    def tally(
        self, pass_id: int, measure: Callable[[Block], PartialSums]
    ) -> tuple[int, PartialSums]:
        return pass_id, self.total(measure)

    def conclude(
        self,
        aggregates: Sequence[tuple],
        judge: Callable[[dict[int, PartialSums]], Any],
    ) -> Any:
        return judge(dict(aggregates))

    def forget(self, aggregate: tuple[int, PartialSums]) -> None:
        """Do nothing, since in-process aggregates are garbage collected."""

    def release(self) -> None:
        self._blocks.clear()


def numbers(table: pa.Table, name: str) -> np.ndarray:
    """Return a numeric column as a float64 array, with nulls converted to NaN."""
    return np.asarray(table[name].to_numpy(zero_copy_only=False), dtype=float)


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each row's code. Labels shrink from eight bytes to one."""
    dictionary, codes = np.unique(values, return_inverse=True)
    return dictionary, codes.astype(np.min_scalar_type(len(dictionary)))


def dictionary_decode(
    column: tuple[np.ndarray, np.ndarray], rows: slice | np.ndarray
) -> np.ndarray:
    dictionary, codes = column
    return dictionary.take(codes[rows], mode="clip")


def _get_storage_level(master: str, folder: str | None) -> StorageLevel:
    is_local_mode = master.partition("[")[0] == "local"
    replication = CACHE_REPLICATION if folder and not is_local_mode else 1
    return StorageLevel(True, True, False, deserialized=True, replication=replication)


def _make_block_aggregator(measure: Callable[[Any], PartialSums]) -> Callable:
    def aggregate_partition(blocks: Iterator[Any]) -> Iterator[PartialSums]:
        prepare_worker()
        block_sums = map(measure, blocks)
        first = next(block_sums, None)
        if first is not None:
            yield reduce(_add, block_sums, first)

    return aggregate_partition


def _aggregate_blocks(
    load: Callable[[bytes], Block],
    measure: Callable[[Block], PartialSums],
    _: int,
    own: Iterator[bytes],
) -> Iterator[PartialSums]:
    return _make_block_aggregator(measure)(map(load, own))


def _finalise_totals(
    judge: Callable[[dict[int, PartialSums]], Any],
    _: int,
    partials: Iterator[tuple[int, PartialSums]],
) -> Iterator[Any]:
    prepare_worker()
    totals: dict[int, PartialSums] = {}
    for pass_id, sums in partials:
        totals[pass_id] = _add(totals[pass_id], sums) if pass_id in totals else sums
    yield judge(totals)


def _add(these: PartialSums, those: PartialSums) -> PartialSums:
    return [left + right for left, right in zip(these, those, strict=True)]


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= block_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


# Concurrent fits contend for the driver's GIL, so pickle these once rather than on every pass.
_AGGREGATE_BLOCKS = PickledOnce(partial(_aggregate_blocks, mapped.loads))
_FINALISE_TOTALS = PickledOnce(_finalise_totals)
