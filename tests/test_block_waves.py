"""Test that large fits run full waves of balanced tasks regardless of input partitioning."""

from __future__ import annotations

from lossrun.models.fitting import mapped
from lossrun.models.fitting.blocks import RowBlocks
from tests.support import session_options


def test_skewed_input_is_repartitioned_evenly_into_full_task_waves(spark):
    n_cores = spark.sparkContext.defaultParallelism
    n_rows = 400 * n_cores
    skewed_df = spark.range(n_rows - 100, numPartitions=1).union(
        spark.range(100, numPartitions=1)
    )
    options = {
        "spark.lossrun.rowsPerTrainingTask": "399",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with session_options(spark, options):
        blocks = RowBlocks.pack(
            skewed_df, n_rows, lambda table: {"size": len(table)}, block_rows=100
        )
    with blocks:
        sizes = (
            blocks._blocks.map(lambda block: mapped.loads(block)["size"])
            .glom()
            .collect()
        )
    assert sizes == [[100, 100]] * (2 * n_cores)
