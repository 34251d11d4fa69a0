"""Test exact WARC round trips, and revisit records against manually grouped payloads. All pages are synthetic."""

import gzip
import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import make_edge_case_rows, random_text, with_conflicting_columns
from tillhouse.llm import jobs, warc

SCHEMA = "page_id BIGINT, url STRING, html STRING"
THIRD_PARTY_RECORDS = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:LOST\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
)


def write(pages, output_dir, **options):
    warc.write_archives(
        warc.deduplicate(warc.build_http_responses(pages, jobs.CAPTURED_AT)),
        str(output_dir),
        **options,
    )
    return warc.resolve_revisits(
        warc.read_archives(pages.sparkSession, str(output_dir))
    )


def test_duplicates_refer_to_lowest_page_id_and_all_payloads_round_trip(
    spark, many_partitions, tmp_path
):
    html_100_bytes = "é" * 50
    html_99_bytes = "x" * 99
    # This payload imitates the end of a record and the start of another.
    fake_boundary = "\ufeffa\r\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nb\r\n\r"
    rows = [
        (5, "http://a.example/", html_100_bytes),
        (3, "http://b.example/\r\nX: y", html_100_bytes),
        (None, None, html_100_bytes),
    ]
    rows += [
        (10, "u", html_99_bytes),
        (11, "u", html_99_bytes),
        (12, "u", fake_boundary),
        *((n, "u", random_text(0, 99)) for n in range(100, 160)),
    ]
    rows += [(page_id, None, html) for page_id, html in make_edge_case_rows(300_000)]
    pages = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "*", "1 AS payload", "2 AS capture"
    )
    records = write(pages, tmp_path / "first", records_per_archive=9).collect()

    expected_payloads = Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert Counter((r.page_id, r.payload) for r in records) == expected_payloads
    revisits = [r for r in records if r.record_type == "revisit"]
    expected_revisits = [
        (5, 3),
        (None, 3),
        (9005, 9005),
        *((n, 100) for n in range(101, 160)),
    ]
    assert Counter((r.page_id, r.refers_to) for r in revisits) == Counter(
        expected_revisits
    )
    records_by_id = {r.record_id: r for r in records}
    assert len(records_by_id) == len(rows)
    assert all(
        records_by_id[r.original_id][:3:2] == ("response", r.refers_to)
        for r in revisits
    )

    archives = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "first").glob("*.warc.gz")
    ]
    assert len(archives) > 8 and all(
        data.startswith(b"WARC/1.1\r\nWARC-Type: re") for data in archives
    )
    assert b"".join(archives).count(html_100_bytes.encode()) == 1

    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "first"))
    )
    lower_threshold_df = warc.deduplicate(resolved_df, min_payload_bytes=99)
    assert (
        lower_threshold_df.filter("record_type = 'revisit'").count()
        == len(expected_revisits) + 1
    )


def test_each_record_is_a_separate_gzip_member_regardless_of_size(spark, tmp_path):
    htmls = [None, random_text(1, 50), "x" * (17 << 20), random_text(2, 5000)]
    pages = spark.createDataFrame(
        [(n, "u", html) for n, html in enumerate(htmls)], SCHEMA
    )
    sizes = (
        write(pages, tmp_path / "archives")
        .selectExpr("page_id", "length(payload)")
        .collect()
    )
    assert dict(sizes) == {n: len(html or "") for n, html in enumerate(htmls)}

    records = []
    for archive in (tmp_path / "archives").glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            records.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    payloads = [
        record.split(b"\r\n\r\n", 2)[2].decode() for record in records if record
    ]
    assert sorted(payloads) == sorted(f"{html or ''}\r\n\r\n" for html in htmls)


def test_reads_third_party_archives_uncompressed_or_gzipped_per_record(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).collect()
    actual = Counter(
        (r.record_type, r.payload_digest, r.payload, r.refers_to) for r in records
    )
    assert actual == {
        ("warcinfo", None, b"info", None): 2,
        ("revisit", "LOST", None, None): 2,
    }


def test_truncated_archive_raises_error(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_RECORDS[0][:-6])
    with pytest.raises(Exception, match="ends inside a record"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_archive_job_reports_full_payload_for_every_page(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/pages.parquet")
    pages = [
        (page["page_id"], (page["html"] or "").encode()) for page in table.to_pylist()
    ]
    rows = jobs.archived_pages(spark, corpus_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (page_id, len(payload), hashlib.sha256(payload).hexdigest())
        for page_id, payload in pages
    )
    assert Counter(row[3:] for row in rows) == {
        ("response", None): len(pages) - 1,
        ("revisit", 9005): 1,
    }
