"""Test that WARC archives round-trip and use the layout that other readers expect."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from musterline.llm import warc_records
from musterline.llm.queries import archived_pages
from musterline.llm.warc import read_archives, restore_pages, write_archives
from tests.llm.support import LONG_TEXT, read_input_rows, table, with_extra_columns
from tests.support import measured, rows

pytestmark = pytest.mark.usefixtures("side_by_side")

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def written(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    captured_at = datetime(2025, 3, 3, tzinfo=UTC)
    write_archives(
        pages_df, str(output_dir), captured_at=captured_at, archive_bytes=100_000
    )
    return output_dir


def test_records_decompress_independently_with_embedded_dictionary(
    spark, data_dir, written
):
    pages = dict(read_input_rows(data_dir, "pages", "page_id", "html"))
    archives = {path.name: path.read_bytes() for path in written.glob("*.warc.zst")}
    assert len(archives) > 1
    locations = rows(
        read_archives(spark, str(written)), "page_id", "archive", "offset", "length"
    )
    assert [row[0] for row in locations] == sorted(pages)
    bytes_without_dictionary = 0
    for page_id, path, offset, length in locations:
        archive = archives[path.rpartition("/")[2]]
        magic, size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        frame = archive[offset : offset + length]
        assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"\r\nWARC-Date: 2025-03-03T00:00:00Z\r\n" in record
        assert record.endswith(f"\r\n\r\n{pages[page_id]}\r\n\r\n".encode())
        bytes_without_dictionary += len(zstandard.compress(record, 6))
    assert sum(row[3] for row in locations) < 0.8 * bytes_without_dictionary


def test_archive_is_valid_zstd_stream_and_corruption_is_detected(written):
    archive = min(written.glob("*.warc.zst")).read_bytes()
    records = list(warc_records.iter_records(archive))
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : records[0][0]])
    )
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        archive, read_across_frames=True
    )
    assert stream.read() == b"".join(record for *_, record in records)
    assert b"WARC-Type: warcinfo" in records[0][2]
    # Simulate a truncated archive and a corrupted one.
    with pytest.raises(ValueError, match="cut off"):
        list(warc_records.iter_records(archive[:-50]))
    with pytest.raises(zstandard.ZstdError):
        list(warc_records.iter_records(archive[:-50] + b"x" * 10 + archive[-40:]))


@pytest.mark.parametrize("route", ["broadcast", "shuffle"])
def test_edge_case_pages_round_trip_and_duplicates_refer_to_max_id(
    sessions, route, tmp_path
):
    session = sessions[route]
    # The URL and payload that mimic WARC headers are synthetic header injection cases.
    unique = [
        (
            1,
            "http://a.example/é x\r\nWARC-Type: revisit",
            "WARC/1.1\r\n\r\n\x00😀\r\n\r\n",
        ),
        (2, None, LONG_TEXT),
        (3, "", "a" * 400_000),
        *[(4, "http://twice.example/", "repeated row")] * 2,
        (None, "http://nameless.example/", "no id"),
    ]
    duplicates = [
        (page_id, f"http://copy.example/{page_id}", "same")
        for page_id in (None, *range(10, 30))
    ]
    pages = [
        *unique,
        *duplicates,
        (-5, "http://b.example/", ""),
        (0, "http://c.example/", None),
    ]
    write_archives(
        with_extra_columns(table(session, PAGES_SCHEMA, pages), "payload"),
        str(tmp_path / "out"),
    )

    def build_expected_row(page_id, _, html):
        canonical_id = {"same": 29, "": 0}.get(html, page_id)
        payload = (html or "").encode()
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        return (page_id, len(payload), digest(html), *record_fields)

    result = read_archives(session, str(tmp_path / "out")).toArrow()
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sorted(rows(result, *columns), key=str) == sorted(
        (build_expected_row(*p) for p in pages), key=str
    )
    urls = dict(rows(result, "page_id", "url"))
    assert urls[1] == "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    assert urls[2] == "about:blank"

    restored = rows(restore_pages(session, str(tmp_path / "out")), "page_id", "payload")
    assert Counter(restored) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in pages
    )

    archives = [path.read_bytes() for path in tmp_path.glob("out/*.warc.zst")]
    content = b"".join(
        record
        for archive in archives
        for *_, record in warc_records.iter_records(archive)
    )
    references = set(re.findall(rb"WARC-Refers-To: (\S+)", content))
    assert len(references & set(re.findall(rb"WARC-Record-ID: (\S+)", content))) == 2


@pytest.fixture
def few_copies(strained):
    """Return 5,000 pages where the first 100 duplicate the payloads of the last 100."""
    html_expr = "sha2(string(id % 4900), 256) AS html"
    return strained.range(5_000, numPartitions=2).selectExpr(
        "id AS page_id", "'u' AS url", html_expr
    )


def test_unique_payloads_are_rarely_shuffled(strained, few_copies, tmp_path):
    with measured(strained) as metrics:
        write_archives(few_copies, str(tmp_path / "out"))
    # The digests alone account for 5,000 shuffled rows.
    assert metrics["shuffled"] < 5_600
    revisits_df = read_archives(strained, str(tmp_path / "out")).filter(
        "record_type = 'revisit'"
    )
    assert rows(revisits_df, "page_id", "refers_to") == [
        (i, i + 4_900) for i in range(100)
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "é"), (2, "u", "é"), (3, "u", "e"), (4, "u", "e")],
    )
    write_archives(pages_df, str(tmp_path / "out"), min_revisit_bytes=2)
    result = rows(read_archives(spark, str(tmp_path / "out")), "page_id", "refers_to")
    assert result == [(1, 2), (2, None), (3, None), (4, None)]


def test_write_is_atomic_and_never_overwrites(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    pages_df = spark.range(1).selectExpr("id AS page_id", "'u' AS url")
    with pytest.raises(PySparkException, match="stopped"):
        write_archives(
            pages_df.withColumn("html", F.raise_error("stopped").cast("string")),
            output_dir,
        )
    write_archives(table(spark, PAGES_SCHEMA, []), output_dir)
    assert read_archives(spark, output_dir).isEmpty()
    assert restore_pages(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGES_SCHEMA, []), output_dir)


def test_archived_pages_match_recorded_pages(spark, data_dir):
    pages = sorted(read_input_rows(data_dir, "pages", "page_id", "html"))
    expected = [
        (page_id, len(html.encode()), digest(html), "response", None)
        for page_id, html in pages
    ]
    assert rows(archived_pages(spark, data_dir)) == expected
