"""Write pages to WARC files with payload deduplication, and read WARC files into DataFrames.

Tasks stream the files through Arrow file systems, so archives can be any size but must be stored
on a shared disk, HDFS, S3, Google Cloud Storage or Azure.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickwork.llm.batches import CHUNK_BYTES, slice_batches
from wickwork.llm.tables import MAX_BROADCAST_KEYS, null_to_empty, salted_join
from wickwork.llm.warc_records import (
    decode_records,
    encode_record,
    compute_labelled_digest,
)
from wickwork.operators.rows import repartition_if_small
from wickwork.session import materialize
from wickwork.sources.files import Location

PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("http_fields", pa.map_(pa.string(), pa.string())),
        ("stored_bytes", pa.int64()),
        ("fault", pa.string()),
        ("payload", pa.binary()),
    ]
)
_FILE_BUFFER_BYTES = 8 << 20
_RECORD_OVERHEAD_BYTES = 1024
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to ``output_dir``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id gets
    a ``response`` record and the others a ``revisit`` that refers to it. Smaller payloads, rows
    with a null id and duplicates of a response row are always responses. Null html becomes an
    empty payload, a null url becomes ``about:blank``, and other columns are ignored.

    Each task writes one archive to a hidden temporary file and renames it when complete, so a
    retried task overwrites its own output. Returns ``(path, n_records)`` for each archive.
    """
    if Location(pages.sparkSession, output_dir).exists():
        raise FileExistsError(f"{output_dir} exists already")
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    crawl_id = uuid.uuid4()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            b.to_pylist() for b in slice_batches(batches, "payload", CHUNK_BYTES)
        )
        path = f"{output_dir.rstrip('/')}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        if count := _write_file(
            path, (_encode_page_record(row, crawl_id, date) for row in rows)
        ):
            yield pa.record_batch({"path": [path], "n_records": [count]})

    marked_pages = _mark_revisits(pages, min_revisit_bytes)
    return materialize(
        marked_pages.mapInArrow(write_partition, "path string, n_records long"),
        "warc-files",
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` of each ``*.warc.gz`` in a directory without opening any."""
    reader = spark.read.format("binaryFile")
    files = reader.load(directory, pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return files.select("path")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the files listed in ``path`` into one row per record. Each file is read by one task.

    Block and payload digests are verified. ``fault`` is null for a valid record, and otherwise
    ``bad_gzip``, ``truncated``, ``bad_header``, ``bad_length``, ``bad_block_digest`` or
    ``bad_payload_digest``; reading continues after a corrupt record. For a revisit,
    ``payload_bytes`` and ``payload_digest`` describe the original payload.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].drop_null().to_pylist():
                yield from _read_file(path, with_payload)

    paths = archives.select("path").repartition(max(archives.count(), 1))
    records = paths.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    fields = F.col("fields")
    content_length = F.col("http_fields")["content-length"].try_cast("long")
    size = F.when(fields["warc-type"] == "revisit", content_length).otherwise(
        F.col("stored_bytes")
    )
    return records.select(
        "path",
        "offset",
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        fields[REFERS_TO_PAGE_FIELD.lower()].try_cast("long").alias("refers_to"),
        size.alias("payload_bytes"),
        F.upper(F.substring_index(fields["warc-payload-digest"], ":", -1)).alias(
            "payload_digest"
        ),
        "fault",
        "fields",
        "http_fields",
        *(["payload"] if with_payload else []),
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``. Groups only hashes, using SHA-256 as SHA-1 collisions can be forged."""
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    pages = repartition_if_small(pages).withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    )
    eligible = pages.where(F.length("payload") >= min_revisit_bytes)
    hashes = materialize(eligible.select("page_id", "content"), "warc-contents")
    groups = hashes.groupBy("content").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last_id")
    )
    originals = groups.where("refers_to < last_id").drop("last_id")
    duplicates = salted_join(hashes, originals, ["content"], ["page_id"], "inner")
    revisits = materialize(
        duplicates.where("page_id > refers_to").distinct(), "warc-revisits"
    )
    lookup = (
        F.broadcast(revisits)
        if revisits.count() <= MAX_BROADCAST_KEYS
        else revisits.hint("merge")
    )
    return pages.join(lookup, ["page_id", "content"], "left")


def _encode_page_record(page: dict, crawl_id: uuid.UUID, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['content'].hex()}"
        return (
            f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(crawl_id, name)).urn}>"
        )

    payload = page["payload"]
    original_id = page["refers_to"]
    url = _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original_id is None:
        return encode_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
        REFERS_TO_PAGE_FIELD: original_id,
    }
    return encode_record(fields | revisit_fields, http_header)


def _write_file(uri: str, members: Iterator[bytes]) -> int:
    """Write the gzip members and return their count. No file is created for empty input."""
    if (first := next(members, None)) is None:
        return 0
    file_system, path = _resolve(uri)
    directory = path.rpartition("/")[0]
    temp_path = f"{directory}/_{uuid.uuid4().hex}.open"
    file_system.create_dir(directory)
    with file_system.open_output_stream(temp_path, None, _FILE_BUFFER_BYTES) as file:
        for count, member in enumerate(chain([first], members), 1):
            file.write(member)
    file_system.move(temp_path, path)
    return count


def _read_file(uri: str, with_payload: bool) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve(uri)
    rows, size = [], 0
    with io.BufferedReader(
        file_system.open_input_file(path), _FILE_BUFFER_BYTES
    ) as file:
        for record in decode_records(file):
            payload = record.get("payload")
            record |= {
                "path": uri,
                "stored_bytes": None if payload is None else len(payload),
            }
            rows.append(record if with_payload else record | {"payload": None})
            size += len(payload or b"") + _RECORD_OVERHEAD_BYTES
            if size >= _FILE_BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, rest = re.fullmatch(r"(?:(\w+):)?(.*)", uri, re.DOTALL).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), re.sub("^/+", "/", rest)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
