"""Read and write web archives (WARC 1.1), storing each payload once and its duplicate captures as revisit records.

Only headers are shuffled by payload digest. Each payload's original capture is found with map-side partial aggregation
and joined from a materialized table, so Spark can split a skewed key, such as a payload shared by a third of all pages.
Payloads are shuffled once, by capture hash, which distributes them evenly across the archives.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import SLICE_SIZE, Columns, map_slices
from tillhouse.operators.frames import aggregate
from tillhouse.storage import files
from tillhouse.storage.scratch import materialize

RECORD_SCHEMA = (
    "record_type STRING, record_id STRING, page_id BIGINT, url STRING, date STRING, payload_digest STRING, "
    "original_id STRING, http_headers BINARY, payload BINARY"
)

# Defined by WARC 1.1: the terminator of a record's headers and block, and the identical-payload revisit profile URI.
_HEADER_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_http_responses(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert each row of `page_id`, `url` and `html` to an HTTP response whose payload is the UTF-8 encoded HTML.

    A null `html` becomes an empty payload, and a null `url` becomes `about:blank`. Line breaks in a URL are
    percent-encoded. Other columns are ignored, and empty input results in archives with no records.
    """
    return pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A') AS url",
        f"'{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}' AS date",
        r"""CAST(concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ',
                        coalesce(octet_length(html), 0), '\r\n\r\n') AS BINARY) AS http_headers""",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    )


def _record_id(capture_expr: str, copy_expr: str) -> str:
    """Return a SQL expression for a deterministic, name-based UUID, so that a retried task writes the same records."""
    md5_expr = f"md5(concat({capture_expr}, '/', {copy_expr}))"
    return f"regexp_replace({md5_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def deduplicate(responses: DataFrame, min_payload_bytes: int = 100) -> DataFrame:
    """Return one record for `write_archives` per row of `build_http_responses`, with a new id and payload digest.

    Among identical payloads of at least `min_payload_bytes`, the one with the lowest `page_id` stays a response and
    the others become revisits of it. Null ids sort last; ties are broken by date and URL. A duplicate row counts as
    another capture and becomes a revisit. Resolved responses and revisits from existing archives can be deduplicated
    in the same way.
    """
    captures = responses.selectExpr(
        "page_id",
        "url",
        "date",
        "http_headers",
        "payload",
        "sha2(payload, 256) AS payload_digest",
    ).withColumn(
        "capture", expr("md5(to_json(struct(page_id, url, date, payload_digest)))")
    )
    headers = materialize(
        captures.where(f"length(payload) >= {min_payload_bytes}").drop(
            "http_headers", "payload"
        )
    )
    by_payload = aggregate(
        headers,
        ["payload_digest"],
        original="min(struct(page_id IS NULL AS unnumbered, page_id, date, url, capture))",
        captures="count(*)",
    )
    duplicates = headers.join(
        materialize(by_payload.where("captures > 1")), "payload_digest"
    )
    originals = duplicates.select("capture", "original").dropDuplicates(["capture"])

    numbered = captures.selectExpr(
        "*", "row_number() OVER (PARTITION BY capture ORDER BY capture) AS copy"
    )
    flagged = numbered.join(originals, "capture", "left").selectExpr(
        "*",
        "original IS NOT NULL AND (capture <> original.capture OR copy > 1) AS revisits",
    )
    return flagged.selectExpr(
        "IF(revisits, 'revisit', 'response') AS record_type",
        f"{_record_id('capture', 'copy')} AS record_id",
        "page_id",
        "url",
        "date",
        "payload_digest",
        f"IF(revisits, {_record_id('original.capture', '1')}, NULL) AS original_id",
        "IF(revisits, original.url, NULL) AS original_url",
        "IF(revisits, original.date, NULL) AS original_date",
        "http_headers",
        "IF(revisits, X'', payload) AS payload",
    )


def _compress_records(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Compress each record to a gzip member, dropping the trailing zero byte that Spark restores as the line separator.

    That byte is the most significant byte of the uncompressed size (ISIZE). It is nonzero for records of 16 MiB or
    more, in which case an empty member is appended.
    """
    members = (
        gzip.compress(record + _HEADER_TERMINATOR, 1, mtime=0)
        for record in batch["record"].to_numpy(False)
    )
    yield [
        [
            (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            for member in members
        ]
    ]


def write_archives(
    records: DataFrame, folder: str, records_per_archive: int = 50_000
) -> None:
    """Write the records from `deduplicate` to a new folder of `.warc.gz` files.

    Each record is compressed separately, as the standard recommends, to allow random access through an index.
    The files are written by Spark's own writer, so any file system works and a failed task leaves no partial archive.
    """
    fields = {
        "WARC-Type": "record_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "url",
        "WARC-Page-ID": "page_id",
        "WARC-Payload-Digest": "concat('sha256:', payload_digest)",
        "WARC-Profile": f"IF(record_type = 'revisit', '{_REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": "original_id",
        "WARC-Refers-To-Target-URI": "original_url",
        "WARC-Refers-To-Date": "original_date",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "length(http_headers) + length(payload)",
    }
    header_lines = ", ".join(
        f"concat('{name}: ', {value})" for name, value in fields.items()
    )
    header_expr = (
        rf"CAST(concat_ws('\r\n', 'WARC/1.1', {header_lines}, '\r\n') AS BINARY)"
    )
    serialized = records.selectExpr(
        f"concat({header_expr}, http_headers, payload) AS record"
    )
    members = map_slices(serialized, _compress_records, "member BINARY").selectExpr(
        "CAST(member AS STRING)"
    )
    members.write.option("maxRecordsPerFile", records_per_archive).text(
        folder, compression="none", lineSep="\0"
    )

    spark = records.sparkSession
    for name in files.list_folder(spark, folder):
        if name.endswith(".txt"):
            file_system, source_path = files.locate(spark, f"{folder}/{name}")
            _, archive_path = files.locate(
                spark, f"{folder}/{name.removesuffix('.txt')}.warc.gz"
            )
            if not file_system.rename(source_path, archive_path):
                raise OSError(f"Could not give {name} the name of an archive.")


def _split_records(
    archive: str, chunks: Iterable[bytes]
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and block. Blocks are read by Content-Length, so they may contain any bytes."""
    buffer, fields = bytearray(), None
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is None:
                while buffer.startswith(b"\r\n"):
                    del buffer[:2]
                if (end := buffer.find(_HEADER_TERMINATOR)) < 0:
                    break
                version, *lines = buffer[:end].decode(errors="replace").split("\r\n")
                fields = {
                    name.lower(): value.strip(" \t")
                    for name, _, value in (line.partition(":") for line in lines)
                }
                if (
                    not version.startswith("WARC/")
                    or not fields.get("content-length", "").isdecimal()
                ):
                    raise ValueError(
                        f"{archive} holds something that is not a WARC record."
                    )
                del buffer[: end + len(_HEADER_TERMINATOR)]
            length = int(fields["content-length"])
            if len(buffer) < length + len(_HEADER_TERMINATOR):
                break
            yield fields, bytes(buffer[:length])
            del buffer[:length]
            fields = None
    if fields is not None or buffer:
        raise ValueError(f"{archive} ends inside a record.")


def _record_to_row(fields: dict[str, str], block: bytes) -> tuple:
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, separator, payload = (
        block.partition(_HEADER_TERMINATOR) if is_http else (b"", b"", block)
    )
    page_id = fields.get("warc-page-id", "")
    return (
        fields.get("warc-type"),
        fields.get("warc-record-id"),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
        fields.get("warc-refers-to"),
        http_headers + separator,
        None if fields.get("warc-type") == "revisit" else payload,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `.warc.gz` and `.warc` files as `RECORD_SCHEMA` rows. A corrupt archive fails the job.

    Revisits have a null payload. Each archive is read by one task: streamed if compressed, otherwise loaded whole.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            pair
            for batch in batches
            for pair in zip(*(column.to_numpy(False) for column in batch.columns))
        )
        rows, size = [], 0
        for archive, archive_chunks in groupby(chunks, itemgetter(0)):
            for fields, block in _split_records(
                archive, map(itemgetter(1), archive_chunks)
            ):
                rows.append(_record_to_row(fields, block))
                size += len(block) + sum(map(len, fields.values()))
                if size >= SLICE_SIZE:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    compressed = spark.read.text(
        folder, lineSep=_HEADER_TERMINATOR.decode(), pathGlobFilter="*.warc.gz"
    ).selectExpr(
        "_metadata.file_name AS archive",
        f"concat(CAST(value AS BINARY), X'{_HEADER_TERMINATOR.hex()}') AS chunk",
    )
    uncompressed = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc"
    ).select("path", "content")
    return compressed.union(uncompressed).mapInArrow(parse_archives, schema)


def resolve_revisits(
    records: DataFrame, carry: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `carry` columns from the response with the same digest, whose `page_id` becomes `refers_to`.

    If several responses match, the one with the lowest `page_id` is used. Unmatched revisits and all other records
    keep their values and get a null `refers_to`. `records` is scanned more than once, so materialize it first.
    """
    carry = list(carry)
    is_revisit = expr("record_type <=> 'revisit'")
    originals = aggregate(
        records.where("record_type = 'response'"),
        ["payload_digest"],
        original=f"min(struct(page_id IS NULL AS unnumbered, page_id, {', '.join(carry)}))",
    )
    base_records = records.drop("refers_to")
    revisits = base_records.where(is_revisit).selectExpr(
        "payload_digest", "struct(*) AS record"
    )
    record = col("record")
    for name in carry:
        record = record.withField(name, coalesce(f"original.{name}", f"record.{name}"))
    resolved = revisits.join(
        materialize(originals), "payload_digest", "left"
    ).withColumn("record", record)
    return resolved.selectExpr("record.*", "original.page_id AS refers_to").union(
        base_records.where(~is_revisit).selectExpr("*", "NULL")
    )
