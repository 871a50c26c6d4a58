"""Build WARC 1.1 records with Spark expressions and parse them on executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WARC 1.1 profile for revisit records whose payload is unchanged.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

PAGE_ID_FIELD = "Page-ID"
DIGEST_PREFIX = "sha256:"

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"


def record_id(page_id: Column, digest: Column) -> Column:
    """Return a name-based UUID, so a revisit can reference its response without a lookup."""
    hashed = F.sha1(F.concat_ws(":", page_id.cast("string"), digest))
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$"
    return F.regexp_replace(hashed, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def build_record(
    page_id: Column,
    url: Column,
    payload: Column,
    digest: Column,
    original_id: Column,
    date: Column,
) -> Column:
    """Serialize a response record, or a revisit of page ``original_id`` if that is not null."""
    is_revisit = original_id.isNotNull()
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length(payload),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(payload)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": F.concat(F.lit(DIGEST_PREFIX), digest),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, record_id(original_id, digest)),
        PAGE_ID_FIELD: page_id,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return F.concat(
        _build_header_block("WARC/1.1", fields), http_header, body, F.lit(_BLANK_LINE)
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields (keyed by lowercase name) and payload."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split(_LINE_END)
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(rest):
        raise ValueError(f"not a whole WARC record: {header[:80]!r}")
    block = rest[:length]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END)).cast(
        "binary"
    )


def _escape_uri(url: Column) -> Column:
    """Percent-encode whitespace that would break a header line."""
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))
