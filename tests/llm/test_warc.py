"""Tests for WARC archive round trips and the file layout seen by external readers."""

from __future__ import annotations

import hashlib
import io
import random
import struct
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard

from lossrun.llm import queries
from lossrun.llm.warc.archives import read_archives, resolve_revisits, write_archives
from lossrun.llm.warc.frames import FrameReader
from lossrun.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
FIXED_TIMESTAMP = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)

# Synthetic pages, including a payload that mimics a WARC record and a URL with an injected header.
PAGES = [
    *((i, f"http://example.org/{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *((page_id, None, "é" * 50) for page_id in (22, 21, 23, 23, None)),
    *((page_id, "", "s" * 99) for page_id in (30, 31)),
    (
        40,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1",
    ),
    (
        41,
        "http://example.org/long",
        " ".join(generate_words(random.Random(0), 700_000)),
    ),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> tuple[Path, list]:
    output_dir = tmp_path_factory.mktemp("archives") / "with space"
    pages_df = with_clashing_columns(
        create_local_df(spark, PAGES, SCHEMA), "payload", "digest", "revisit"
    )
    return (
        output_dir,
        write_archives(
            pages_df, str(output_dir), captured_at=FIXED_TIMESTAMP
        ).collect(),
    )


def test_round_trip_preserves_all_payloads(spark, archives):
    records_df = read_archives(spark, str(archives[0]))
    rows = resolve_revisits(records_df, ["page_id", "payload"]).collect()
    assert Counter(
        (row.page_id, bytes((row.original or row).payload)) for row in rows
    ) == Counter((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    revisits = [
        (row.page_id, row.original.page_id)
        for row in rows
        if row.record_type == "revisit"
    ]
    assert sorted(revisits) == [(22, 21), (23, 21), (23, 21)]
    assert sorted((row.archive, row.offset) for row in rows) == sorted(
        (entry.archive, entry.offset) for entry in archives[1]
    )
    for row in rows:
        digest = hashlib.sha256((row.original or row).payload).hexdigest()
        assert row.fields["warc-payload-digest"] == f"sha256:{digest}"
        assert row.fields["warc-date"] == "2024-05-06T07:08:09Z"


def test_record_decompresses_from_its_frame_and_header_dictionary(archives):
    entry = next(entry for entry in archives[1] if entry.page_id == 3)
    content = Path(entry.archive.removeprefix("file:")).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    frame = content[entry.offset : entry.offset + entry.length]
    record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert magic == 0x184D2A5D
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert record.endswith(b"Content-Length: 3\r\n\r\none\r\n\r\n")
    assert len(frame) < 0.6 * len(zstandard.compress(record))
    with pytest.raises(ValueError, match="ends within"):
        list(FrameReader(io.BytesIO(content[:-1])).records())


def test_output_files_are_independent_of_input_order(spark, archives, tmp_path):
    pages_df = create_local_df(spark, PAGES[::-1], SCHEMA).repartition(3)
    write_archives(pages_df, str(tmp_path), captured_at=FIXED_TIMESTAMP)
    expected, actual = (
        {file.name: file.read_bytes() for file in output_dir.glob("*.warc.zst")}
        for output_dir in (archives[0], tmp_path)
    )
    assert expected.keys() == actual.keys()
    assert all(expected[name] == actual[name] for name in expected)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


@pytest.mark.parametrize("pages", [[], [(1, None, None)]])
def test_round_trip_handles_empty_and_single_row_inputs(spark, tmp_path, pages):
    write_archives(create_local_df(spark, pages, SCHEMA), str(tmp_path / "new"))
    assert len(read_archives(spark, str(tmp_path / "new")).collect()) == len(pages)
