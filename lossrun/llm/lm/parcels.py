"""Compression of n-grams into shuffle blocks, at about two bytes per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard

from lossrun.llm.common.arrays import run_bounds
from lossrun.llm.common.exchange import Records, coalesce_batches
from lossrun.llm.lm.lexicon import FIRST_RARE_CODE

SHUFFLE_BLOCK_SCHEMA = (
    "shard int, planes array<binary>, rare_codes binary, doc_ids binary"
)

_PLANE_SHIFTS = (0, 8, 16)


def compress(stream: Iterable[Records]) -> Iterator[pa.RecordBatch]:
    """Encode ``shard``, ``ngrams`` and ``doc_id`` records as ``SHUFFLE_BLOCK_SCHEMA`` rows.

    The three byte planes of the word ranks are compressed separately because their entropy differs
    widely. Rare word hashes do not compress, so they are replaced by a sentinel in the planes and
    stored uncompressed in ``rare_codes``.
    """
    zstd_compress = zstandard.ZstdCompressor(level=1).compress
    for records in coalesce_batches(stream):
        sort_order = np.argsort(records["shard"], kind="stable")
        shards = records["shard"][sort_order]
        doc_ids = records["doc_id"][sort_order]
        ngrams = records["ngrams"].take(sort_order, 1)
        ranks = np.minimum(ngrams, FIRST_RARE_CODE).astype(np.uint32)
        planes = np.vstack(
            [(ranks >> shift).astype(np.uint8) for shift in _PLANE_SHIFTS]
        )
        rows = []
        for start, end in pairwise(run_bounds(shards).tolist()):
            shard_ngrams = ngrams[:, start:end]
            runs = run_bounds(doc_ids[start:end])
            encoded_ids = np.stack(
                [np.diff(doc_ids[start + runs[:-1]], prepend=0), np.diff(runs)]
            )
            rows.append(
                (
                    shards[start].astype(np.int32),
                    [zstd_compress(plane[start:end]) for plane in planes],
                    shard_ngrams[shard_ngrams >= FIRST_RARE_CODE].tobytes(),
                    zstd_compress(encoded_ids.view(np.uint8).reshape(-1, 8).T.copy()),
                )
            )
        yield pa.record_batch(
            list(zip(*rows)), ["shard", "planes", "rare_codes", "doc_ids"]
        )


def decompress(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Records]]]:
    """Yield each shard with an iterator of its decoded records. Input must be sorted by shard."""
    blocks = (block for batch in batches for block in batch.to_struct_array())
    for shard, shard_blocks in groupby(blocks, lambda block: block["shard"].as_py()):
        yield shard, (_decode_shuffle_block(block.as_py()) for block in shard_blocks)


def _decode_shuffle_block(block: dict) -> Records:
    zstd_decompress = zstandard.ZstdDecompressor().decompress
    planes = np.stack(
        [np.frombuffer(zstd_decompress(plane), np.uint8) for plane in block["planes"]]
    )
    byte_planes = np.split(planes.astype(np.uint32), len(_PLANE_SHIFTS))
    ngrams = sum(
        plane << shift for plane, shift in zip(byte_planes, _PLANE_SHIFTS)
    ).astype(np.int64)
    ngrams[ngrams == FIRST_RARE_CODE] = np.frombuffer(block["rare_codes"], np.int64)
    id_planes = np.frombuffer(zstd_decompress(block["doc_ids"]), np.uint8).reshape(
        8, -1
    )
    id_deltas, run_lengths = id_planes.T.copy().view(np.int64).reshape(2, -1)
    return {"ngrams": ngrams, "doc_id": np.cumsum(id_deltas).repeat(run_lengths)}
