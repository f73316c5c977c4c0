"""Read and write web archives (`.warc.zst`) with per-record dictionary compression.

One frame per record allows random access to a page by offset, but small frames compress poorly.
A Zstandard dictionary trained on the records restores the compression ratio. It is stored in a
skippable frame at the start of each archive, so every file is self-contained.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from musterline.llm import warc_records
from musterline.llm.frames import join_lookup, bounded_sample
from musterline.sources.files import Location
from musterline.sources.scratch import materialize

SUFFIX = ".warc.zst"
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_MAX_SAMPLE_PAYLOAD_BYTES = 64 << 10
_READ_BATCH_BYTES = 16 << 20
_MAX_CONCURRENT_RENAMES = 32


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    sample_records: int = 1_000,
    dictionary_bytes: int = 110 << 10,
    level: int = 6,
    archive_bytes: int = 64 << 20,
) -> None:
    """Write one record per page to archives of about `archive_bytes` in the new directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    integer id is written as a response, and the others as revisits that refer to it. The dictionary
    is trained on up to `sample_records` records, and is omitted if there are too few to train on.

    Text payloads are stored as UTF-8, and null payloads as empty. A null URL becomes `about:blank`,
    and characters not allowed in a header are percent-encoded. Duplicate rows produce identical
    records. A null id is never the largest. Other columns are not read. The output directory
    appears only once the write is complete.
    """
    spark = pages.sparkSession
    target = Location(spark, path)
    if target.exists():
        raise FileExistsError(f"{path} exists; archives are written to a new folder")
    captures = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"),
        F.coalesce(url, F.lit(_PLACEHOLDER_URL)).alias("url"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    crawl = _CrawlContext(uuid.uuid4(), f"{capture_time:%Y-%m-%dT%H:%M:%SZ}")
    dictionary = _train_dictionary(captures, crawl, sample_records, dictionary_bytes)
    serialize = partial(
        _serialize_archives,
        crawl=crawl,
        dictionary=dictionary,
        level=level,
        size=archive_bytes,
    )
    archives = _with_originals(captures, min_revisit_bytes).mapInArrow(
        serialize, "content binary"
    )

    # Use Spark's writer, which supports every file system and discards output from failed attempts.
    staging = Location(spark, f"{target.uri}.{crawl.identity.hex}.draft")
    text_rows = archives.select(F.col("content").cast("string"))
    text_rows.write.option("maxRecordsPerFile", 1).text(
        staging.uri, compression="none", lineSep="\n"
    )
    _rename_archives(staging)
    staging.rename(target)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the responses and revisits written to `path` by `write_archives`, as `RECORD_SCHEMA`.

    `offset` and `length` locate the record's frame in its `archive`. The size and digest describe
    the full payload, even for a revisit, whose `payload` is null. If `payloads` is false, that
    column is always null. A payload that does not match its digest fails the job.
    """
    files = spark.read.load(path, format="binaryFile", pathGlobFilter=f"*{SUFFIX}")
    deserialize = partial(_deserialize_archives, payloads=payloads)
    return files.select("path", "content").mapInArrow(
        deserialize, from_arrow_schema(RECORD_SCHEMA)
    )


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return `page_id, url, payload` for every record in `path`, resolving revisit payloads.

    A page written with a null payload is read back with an empty one. A revisit whose response is
    missing from the archives has a null payload. Only revisited payloads are shuffled.
    """
    records = read_archives(spark, path)
    is_revisit = F.col("record_type") == "revisit"
    join_key = F.struct(
        F.coalesce("refers_to", "page_id").alias("page_id"), "payload_digest"
    )
    responses = records.where(~is_revisit).select(
        "page_id", "url", "payload", join_key.alias("key")
    )
    revisits = materialize(
        records.where(is_revisit).select("page_id", "url", join_key.alias("key"))
    )
    revisit_counts = revisits.groupBy("key").agg(F.count("*").alias("rows"))
    originals = (
        join_lookup(responses, F.col("key"), revisit_counts, "wanted", sparse=True)
        .where(F.col("wanted").isNotNull())
        .select("key", "wanted.rows", "payload")
        .dropDuplicates(["key"])
    )
    resolved_revisits = join_lookup(revisits, F.col("key"), originals, "original")
    return responses.drop("key").union(
        resolved_revisits.select("page_id", "url", "original.payload")
    )


@dataclass(frozen=True)
class _CrawlContext:
    """Metadata shared by all records of one write, from which any task can derive any record id."""

    identity: uuid.UUID
    date: str

    def info_record(self) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": self.date,
            "Content-Type": "application/warc-fields",
        }
        return warc_records.record(fields, b"format: WARC File Format 1.1\r\n")

    def page_record(
        self,
        page_id: int | None,
        url: str,
        payload: bytes,
        original: dict | None = None,
    ) -> bytes:
        digest = warc_records.digest(payload)
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": self._record_id(page_id, url, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": _encode_url(url),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        http_header = warc_records.header(
            "HTTP/1.1 200 OK",
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": len(payload),
            },
        )
        if not original:
            return warc_records.record(fields, http_header + payload)
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(
                original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_url(original["url"]),
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": original["page_id"],
        }
        return warc_records.record(fields | revisit_fields, http_header)

    def _record_id(self, page_id: int | None, url: str, digest: str) -> str:
        return f"<{uuid.uuid5(self.identity, f'{page_id} {digest} {url}').urn}>"


def _encode_url(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _rename_archives(directory: Location) -> None:
    """Rename part files to end in `SUFFIX`, concurrently because each rename is a storage call."""

    def rename(name: str) -> None:
        (directory / name).rename(directory / f"{name.removesuffix('.txt')}{SUFFIX}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename, [name for name in directory.names() if name.endswith(".txt")]
            )
        )


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original`: the id and URL of the page that a revisit refers to, or null for a response.

    Most payloads are unique and are written without a shuffle.
    """
    payload_hash = F.unhex(F.sha2("payload", 256))
    originals = (
        captures.where(F.length("payload") >= min_bytes)
        .groupBy(payload_hash.alias("key"))
        .agg(
            F.count("*").alias("rows"), F.max(F.struct("page_id", "url")).alias("page")
        )
        .where((F.col("rows") > 1) & F.col("page.page_id").isNotNull())
    )
    original_page = F.col("original.page")
    return join_lookup(
        captures, payload_hash, originals, "original", sparse=True
    ).withColumn(
        "original",
        F.when(~original_page["page_id"].eqNullSafe(F.col("page_id")), original_page),
    )


def _train_dictionary(
    captures: DataFrame, crawl: _CrawlContext, sample_records: int, size: int
) -> bytes | None:
    # Large pages benefit little from a dictionary, so sample only their headers.
    is_small = F.length("payload") <= _MAX_SAMPLE_PAYLOAD_BYTES
    candidates = captures.withColumn(
        "payload", F.when(is_small, F.col("payload")).otherwise(F.lit(b""))
    )
    sample = bounded_sample(
        candidates, F.struct("page_id", "url"), sample_records
    ).collect()
    training_records = [crawl.page_record(*row) for row in sample]
    try:
        return zstandard.train_dictionary(size, training_records).as_bytes()
    except zstandard.ZstdError:
        return None


def _serialize_archives(
    batches: Iterable[pa.RecordBatch],
    crawl: _CrawlContext,
    dictionary: bytes | None,
    level: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    """Serialize pages into one row per archive, omitting the archive's trailing newline."""
    compressor = zstandard.ZstdCompressor(
        level=level,
        dict_data=dictionary and zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    dictionary_frame = b""
    if dictionary:
        compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary
        )
        dictionary_frame = warc_records.skippable_frame(
            warc_records.DICTIONARY_MAGIC, compressed_dictionary
        )
    # The text writer appends a newline to each row, which becomes the content of this frame.
    trailer = warc_records.skippable_frame(warc_records.SKIPPABLE_MAGIC, b"\n")[:-1]

    pages = (page for batch in batches for page in batch.to_pylist())
    frames = (compressor.compress(crawl.page_record(**page)) for page in pages)
    for archive_frames in _batch_by_size(
        ((frame, len(frame)) for frame in frames), size
    ):
        archive = b"".join(
            [
                dictionary_frame,
                compressor.compress(crawl.info_record()),
                *archive_frames,
                trailer,
            ]
        )
        yield pa.record_batch({"content": pa.array([archive], pa.binary())})


def _deserialize_archives(
    batches: Iterable[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows = (
        (
            _parse_record(content, payloads)
            | {"archive": path, "offset": offset, "length": length},
            len(content),
        )
        for batch in batches
        for path, archive in zip(batch["path"].to_pylist(), batch["content"])
        for offset, length, content in warc_records.iter_records(archive.as_py())
    )
    pages = ((row, size) for row, size in rows if row["record_type"] != "warcinfo")
    for batch_rows in _batch_by_size(pages, _READ_BATCH_BYTES):
        yield pa.RecordBatch.from_pylist(batch_rows, RECORD_SCHEMA)


def _parse_record(content: bytes, payloads: bool) -> dict:
    fields, block = warc_records.split_record(content)
    record_type = fields["WARC-Type"]
    if record_type == "warcinfo":
        return {"record_type": record_type}
    http_fields, payload = warc_records.split_header(block)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == "response" and warc_records.digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "record_type": record_type,
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if payloads and record_type == "response" else None,
    }


def _batch_by_size[T](
    sized_items: Iterable[tuple[T, int]], target_size: int
) -> Iterator[list[T]]:
    """Group items into batches, yielding each once its total size reaches `target_size`."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
