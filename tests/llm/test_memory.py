"""Test that text processing uses little memory outside the JVM heap and frees it when done."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lossrun.llm.common import memory
from lossrun.llm.common.joins import materialize
from lossrun.llm.common.token_cache import TokenCache
from lossrun.llm.common.words import SLICE_BYTES


def test_materialize_limits_arrow_batch_size_and_restores_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    texts = spark.range(4000, numPartitions=1).select(
        F.repeat(F.lit("a "), 2000).alias("text")
    )
    batch_sizes = texts.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert materialize(batch_sizes).agg(F.max("size")).first()[0] < 1.1 * SLICE_BYTES
    assert spark.conf.get(config_key) == original_value


def test_cache_lookup_uses_less_memory_than_cached_words():
    cache = TokenCache(
        [lambda misses: (misses.cast("int32").to_numpy(), np.arange(len(misses) + 1))]
    )
    words = pa.array(range(10**8, 10**8 + 300_000)).cast("string")
    cache.encode(words)
    original_pool = pa.default_memory_pool()
    proxy_pool = pa.proxy_memory_pool(original_pool)
    pa.set_memory_pool(proxy_pool)
    try:
        [(ids, _)] = cache.encode(pa.array(["100000007", "100000003", "100000007"]))
    finally:
        pa.set_memory_pool(original_pool)
    assert ids.tolist() == [100000007, 100000003, 100000007]
    assert proxy_pool.max_memory() < words.nbytes


def test_memory_is_released_after_last_batch_and_large_groups(monkeypatch):
    events = []
    original_backend = pa.default_memory_pool().backend_name
    monkeypatch.setattr(
        memory, "release_freed_memory", lambda: events.append("released")
    )
    for batch in memory.with_memory_release(iter)(
        [pa.record_batch({"id": [1, 2]})] * 2
    ):
        events.append(len(batch))
    for n_rows in (1, memory.LARGE_GROUP_BYTES):
        events.append(
            memory.with_group_memory_release(len)(pa.table({"id": np.arange(n_rows)}))
        )
    assert events == [2, 2, "released", 1, "released", memory.LARGE_GROUP_BYTES]
    assert pa.default_memory_pool().backend_name == original_backend
