import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from driftline.llm.jobs import archived_pages
from driftline.llm.revisits import deduplicate_records, resolve_revisits
from driftline.llm.warc import read_archives, records_from_pages, write_archives
from tests.llm.support import sort_rows, with_conflicting_columns
from tests.support import frame, collect_sorted_rows

LONG, SHORT = "é" * 500, "x" * 999
# Synthetic page content that mimics WARC record boundaries.
FORGED_RECORDS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\x00" * 30
)
PAGES = [
    *[(page_id, f"http://example.org/{page_id}", LONG) for page_id in (1, 9, 10, None)],
    *[
        (page_id, "http://example.org/a b\r\nPage-ID: 7", FORGED_RECORDS)
        for page_id in (-5, -5, 2, 2)
    ],
    *[(page_id, "http://example.org/é", SHORT) for page_id in (3, 4)],
    (5, None, None),
    (6, "", ""),
    (6, "http://example.org/huge", "ab" * 9_000_000),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        frame(spark, "page_id bigint, url string, html string", rows)
    )


def read_gzip_members(directory):
    """Yield the WARC headers and content block of each gzip member, without using the reader under test."""
    for path in directory.glob("*.warc.gz"):
        data = path.read_bytes()
        while data:
            decompressor = zlib.decompressobj(31)
            header, block = decompressor.decompress(data).split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            assert (
                version == "WARC/1.1"
                and block.endswith(b"\r\n\r\n")
                and decompressor.eof
            )
            yield dict(line.split(": ", 1) for line in lines), block[:-4]
            data = decompressor.unused_data


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd pages", "no pages"])
def test_pages_round_trip_as_response_or_revisit_records(spark, tmp_path, rows):
    create_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = {LONG: 10, FORGED_RECORDS: 2}.get(html, page_id)
        outcome = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *outcome)
        )
    assert collect_sorted_rows(archived_pages(spark, str(tmp_path))) == sort_rows(
        expected
    )


def test_writes_one_gzip_member_and_recomputed_header_per_record(spark, tmp_path):
    records_df = records_from_pages(
        create_pages_df(spark, PAGES[:2]), datetime(2024, 1, 2, tzinfo=UTC)
    )
    write_archives(deduplicate_records(records_df).coalesce(1), str(tmp_path))
    (revisit, http_header), (response, response_block) = sorted(
        read_gzip_members(tmp_path), key=lambda member: member[0]["Page-ID"]
    )

    assert (
        response_block == http_header + LONG.encode()
        and b"Content-Length: 1000\r\n" in http_header
    )
    for fields, block in ((revisit, http_header), (response, response_block)):
        assert (int(fields["Content-Length"]), fields["WARC-Date"]) == (
            len(block),
            "2024-01-02T00:00:00Z",
        )
        assert (
            base64.b32decode(fields["WARC-Block-Digest"][5:])
            == hashlib.sha1(block).digest()
        )
        assert (
            base64.b32decode(fields["WARC-Payload-Digest"][5:])
            == hashlib.sha1(LONG.encode()).digest()
        )
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://example.org/9"


def test_merging_crawls_updates_revisit_references(spark, either_join):
    first_crawl_df = read_archives(
        spark,
        write_archives(
            deduplicate_records(records_from_pages(create_pages_df(spark, PAGES[:2])))
        ),
    )
    merged_df = deduplicate_records(
        first_crawl_df.unionByName(
            records_from_pages(create_pages_df(spark, PAGES[2:3]))
        )
    )
    records = {
        row.page_id: row
        for row in read_archives(spark, write_archives(merged_df)).collect()
    }
    assert records[1].refers_to_id == records[9].refers_to_id == records[10].record_id
    assert [records[page_id].payload for page_id in (1, 9, 10)] == [
        b"",
        b"",
        LONG.encode(),
    ]

    unresolved_df = resolve_revisits(first_crawl_df.filter("record_type = 'revisit'"))
    assert collect_sorted_rows(
        unresolved_df["page_id", "payload_bytes", "original"]
    ) == [(1, None, None)]


def test_reads_third_party_archives_and_reports_corrupt_files(spark, tmp_path):
    # Handwritten records, deliberately truncated below to simulate corruption.
    archive = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://example.org/\r\ncontent-length: 23\r\n\r\n"
        b"HTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(archive)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(archive))
    records_df = read_archives(spark, str(tmp_path))["page_id", "url", "payload"]
    assert (
        collect_sorted_rows(records_df) == [(None, "http://example.org/", b"body")] * 2
    )

    (tmp_path / "cut.warc").write_bytes(archive[:-6])
    with pytest.raises(PySparkException, match="cut.warc is damaged"):
        read_archives(spark, str(tmp_path)).collect()
