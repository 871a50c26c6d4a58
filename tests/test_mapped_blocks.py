"""Large block arrays are read from memory-mapped files that are deleted when the blocks are released."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from lossrun.models.fitting import blocks as blocks_module
from lossrun.models.fitting import mapped
from lossrun.models.fitting.blocks import RowBlocks, numbers

N_ROWS = 40_000
ID_SUM = N_ROWS * (N_ROWS - 1) / 2


def pack(spark) -> RowBlocks:
    df = spark.range(N_ROWS)
    return RowBlocks.pack(
        df, N_ROWS, lambda table: {name: numbers(table, "id") for name in "ab"}
    )


def sum_block_columns(blocks: RowBlocks) -> list[float]:
    return blocks.total(lambda block: [block["a"].sum(), block["b"].sum()])


def test_cached_blocks_do_not_contain_row_data(spark):
    with pack(spark) as blocks:
        assert sum_block_columns(blocks) == [ID_SUM, ID_SUM]
        assert len(b"".join(blocks._blocks.collect())) < 2_000


def test_transformed_blocks_survive_cache_eviction_and_clean_up_files(spark):
    with pack(spark) as original:
        blocks, scratch_dir = original, Path(original._folder)
        for step in range(1, 15):
            previous, blocks = blocks, blocks.map(
                lambda block: {**block, "b": block["b"] + 1}
            )
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
            assert sum_block_columns(blocks) == [ID_SUM, ID_SUM + step * N_ROWS]
            if previous is not original:
                previous.release()
        blocks.release()
    assert not scratch_dir.exists()


def test_blocks_fall_back_to_cache_without_mounted_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "mounted_scratch_path", lambda _: None)
    with pack(spark) as original, original.map(
        lambda block: {**block, "b": -block["b"]}
    ) as transformed:
        assert sum_block_columns(transformed) == [ID_SUM, -ID_SUM]


@pytest.mark.parametrize(
    "view", [np.asarray, np.transpose, np.flip, lambda values: values[:0]]
)
def test_arrays_round_trip_for_any_memory_layout(tmp_path, view):
    values = view(np.arange(12.0).reshape(3, 4))
    assert np.array_equal(mapped.loads(mapped.dumps(values, str(tmp_path), 0)), values)
