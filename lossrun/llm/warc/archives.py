"""Read and write dictionary-compressed WARC files."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossrun.files import SharedPath
from lossrun.llm.common.exchange import group_by_shard, compute_shard_count
from lossrun.llm.common.joins import join_as_struct, materialize, with_group_aggregates
from lossrun.llm.common.task_files import create, open_file
from lossrun.llm.warc.frames import (
    FrameReader,
    create_compressor,
    build_dictionary_frame,
    train_dictionary,
)
from lossrun.llm.warc.records import PAGE_ID_FIELD, build_record, parse_record
from lossrun.operators.joins import join_salted

ARCHIVE_SUFFIX = ".warc.zst"

# Maximum number of bytes per sampled record used to train the compression dictionary.
SAMPLE_BYTES = 16 * 1024

_INDEX_SCHEMA = "page_id long, archive string, offset long, length long"
_RECORD_SCHEMA = (
    "archive string, offset long, fields map<string, string>, payload binary"
)
_BATCH_BYTES = 4 * 1024 * 1024
_HEADER_BYTES = 512


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 * 1024 * 1024,
    dictionary_bytes: int = 110 * 1024,
    dictionary_samples: int = 1000,
    level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as WARC files to a shared folder.

    The folder must not already contain archives. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response record
    and the others become revisit records that refer to it. Each file holds about ``archive_bytes``
    of uncompressed records. The compression dictionary is trained on at most
    ``dictionary_samples`` records. ``captured_at`` sets the record date and defaults to now.

    Returns the record index: ``page_id``, ``archive``, ``offset`` and ``length``.

    Every row produces one record, including duplicate rows. A null ``html`` is written as an empty
    payload, a missing ``url`` as ``about:blank``, and a page with a null id is always a response.
    Other columns are ignored, pages may be of any length, and empty input produces no archives.
    File names and contents are deterministic, so a retried task only overwrites its own file.
    """
    spark = pages.sparkSession
    output_dir = SharedPath(pages.sparkSession, folder)
    if output_dir.matches(f"*{ARCHIVE_SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    output_uri = output_dir.uri()
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    digests = materialize(
        pages.select("page_id", "digest", F.length("payload").alias("size"))
    )
    n_pages, n_bytes = digests.agg(
        F.count("*"), F.sum(F.col("size") + _HEADER_BYTES)
    ).first()
    revisits = materialize(
        _find_revisits(digests.where(F.col("size") >= min_revisit_bytes))
    )
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)

    def build_records(df: DataFrame) -> DataFrame:
        columns = map(
            F.col, ("page_id", "url", "payload", "digest", "revisit.original")
        )
        record = build_record(*columns, F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}"))
        joined = join_as_struct(df, revisits, "revisit", key="page_id")
        return joined.select("page_id", record.alias("record"))

    sample_hash = F.xxhash64("page_id", "url")
    sampled = build_records(
        pages.where(F.pmod(sample_hash, max(n_pages, 1)) < dictionary_samples)
    )
    samples = _sample_record_prefixes(
        sampled, dictionary_samples
    ) or _sample_record_prefixes(build_records(pages), 1)
    dictionary = train_dictionary(samples, dictionary_bytes, level) if samples else b""
    index_schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        archive_path = f"{output_uri}/part-{key[0].as_py():06d}{ARCHIVE_SUFFIX}"
        compressor = create_compressor(dictionary, level)
        with create(archive_path) as stream:
            offset = stream.write(build_dictionary_frame(dictionary))
            for batch in batches:
                index_rows = []
                for page_id, record in zip(
                    batch["page_id"].to_pylist(), batch["record"]
                ):
                    length = stream.write(compressor.compress(record.as_buffer()))
                    index_rows.append((page_id, archive_path, offset, length))
                    offset += length
                yield pa.record_batch(list(zip(*index_rows)), index_schema)

    n_archives = compute_shard_count(spark, n_bytes or 0, archive_bytes)
    shard = F.pmod(F.hash(F.substring("record", 1, _HEADER_BYTES)), n_archives)
    sharded = group_by_shard(
        build_records(pages).withColumn("shard", shard), n_archives, "page_id", "record"
    )
    index = materialize(sharded.applyInArrow(write_shard, _INDEX_SCHEMA))
    SharedPath(spark, f"{folder}/_SUCCESS").write_text("")
    return index


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the ``.warc.zst`` files in a folder. A corrupt file fails the job.

    Returns ``archive``, ``offset``, ``fields`` (headers keyed by lowercase name), ``payload``
    (empty for a revisit), and the header-derived columns ``record_type``, ``record_id``,
    ``refers_to``, ``url`` and ``page_id``. Files are streamed, so they may be of any size.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path in batch["path"].to_pylist():
                yield from _read_archive(archive_path, schema)

    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    fields = F.col("fields")
    header_cols = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields["warc-refers-to"],
        "url": fields["warc-target-uri"],
        "page_id": fields[PAGE_ID_FIELD.lower()].try_cast("long"),
    }
    return (
        files.select("path")
        .mapInArrow(read_partition, _RECORD_SCHEMA)
        .withColumns(header_cols)
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to.

    The struct is null for other record types and for revisits whose response is not in ``records``.
    """
    records = materialize(records)
    responses = records.where(F.col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    originals = responses.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    has_reference = F.isnotnull("refers_to")
    resolved = join_salted(
        records.where(has_reference), originals, ["refers_to"], ["record_id"]
    )
    return records.where(~has_reference).unionByName(resolved, allowMissingColumns=True)


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return duplicate pages, each with the smallest page id for its digest as ``original``."""
    aggregates = {"original": (F.min, "page_id")}
    grouped = with_group_aggregates(digests, ["digest"], ["page_id"], aggregates)
    return grouped.where(F.col("original") < F.col("page_id"))[
        "page_id", "original"
    ].distinct()


def _sample_record_prefixes(records: DataFrame, count: int) -> list[bytes]:
    prefixes = records.select(F.substring("record", 1, SAMPLE_BYTES).alias("start"))
    return [
        bytes(row.start)
        for row in prefixes.orderBy(F.xxhash64("start")).limit(count).collect()
    ]


def _read_archive(archive_path: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    with open_file(archive_path) as stream:
        for offset, record in FrameReader(stream).records():
            rows.append((archive_path, offset, *parse_record(record)))
            n_bytes += len(record)
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema)
                rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema)
