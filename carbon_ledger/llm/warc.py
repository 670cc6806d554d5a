"""Distributed reader and writer for Zstandard-compressed WARC archives of web pages."""

import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha1,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbon_ledger.llm.warc_format import (
    Record,
    encode_dictionary_frame,
    encode_record,
    format_digest,
    parse_digest,
    read_records,
)
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.scratch import materialize, materialize_with_cleanup
from carbon_ledger.sources.filesystem import exists, qualify_path

ARCHIVE_SUFFIX = ".warc.zst"

_RECORD_SCHEMA = (
    "archive string, offset long, error string, record_type string, url string, page_id long, refers_to long, "
    "payload_bytes long, payload_digest string, headers map<string, string>, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_DICTIONARY_BYTES = 110 * 2**10
_BATCH_BYTES = 2**22

# Maximum number and size of the pages sampled to train the compression dictionary.
_SAMPLE_PAGES = 1000
_SAMPLE_PAGE_BYTES = 2**17


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    revisit_bytes: int = 1000,
    archive_bytes: int = 2**25,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html`. Executors write and commit the files.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and whitespace and control characters in URLs
    are percent-encoded. Pages with a null ID are never revisit targets. Duplicate rows produce duplicate records.

    Args:
        pages: Pages to archive. Extra columns are ignored.
        output_dir: A new directory on a file system accessible to both Spark and `pyarrow.fs` from all executors.
            Failed tasks may leave dot-prefixed temporary files, which readers ignore.
        revisit_bytes: Minimum payload size to deduplicate. Among identical payloads, only the one with the largest
            `page_id` is stored as a response. The others become revisit records that refer to it.
        archive_bytes: Size at which to roll over to a new archive.
        captured_at: Capture timestamp for all records. Defaults to the current time.

    Returns:
        The `name`, `records` and `bytes` of each archive. Empty input leaves the directory empty.
    """
    spark = pages.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(
            f"{output_dir} exists; archives are written to a new folder."
        )
    location = quote(qualify_path(spark, output_dir), safe=":/@")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )

    def write_and_commit() -> DataFrame:
        duplicates = pages.where(length("payload") >= revisit_bytes).groupBy("digest")
        duplicates = duplicates.agg(
            F.max("page_id").alias("response_id"), count("*").alias("left_rows")
        )
        duplicates = materialize(duplicates.where("left_rows > 1"))
        records = balanced_join(
            pages,
            duplicates,
            ["digest"],
            "left",
            left_id=["page_id", "url"],
            sizes=duplicates,
        )
        options = {
            "dictionary": _train_dictionary(pages, date),
            "date": date,
            "archive_bytes": archive_bytes,
        }
        schema = "name string, records long, bytes long"
        # Spark commits the manifest from only one attempt per task, and only the files it lists are made visible.
        manifest = materialize(
            records.mapInArrow(
                partial(_write_temp_archives, location=location, **options), schema
            )
        )
        return manifest.mapInArrow(partial(_commit_archives, location=location), schema)

    filesystem, root = _resolve_filesystem(location)
    filesystem.create_dir(root)
    return materialize_with_cleanup(spark, write_and_commit)


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    streamed: bool = False,
    max_record_bytes: int = 2**28,
) -> DataFrame:
    """Recursively read all records from the `.warc.zst` files at `path`, validating headers, lengths and digests.

    Args:
        spark: The Spark session.
        path: A file, directory or glob pattern.
        streamed: Stream files through `pyarrow.fs` on the executors, for archives too large for task memory.
            Otherwise Spark loads each file fully into memory, from any file system it supports.
        max_record_bytes: Maximum record size. Larger records are reported as corrupt instead of being decompressed.

    Returns:
        One row per record with `archive`, the frame `offset`, `record_type`, `url`, `headers` (lowercase keys) and
        `payload`. Records from `write_archives` also have `page_id` and, for revisits, `refers_to`. `payload_bytes` and
        the hex SHA-1 `payload_digest` describe the payload, or the referenced payload for a revisit. Corrupt records
        have only `archive`, `offset` and `error` set, and do not prevent later records from being read.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    files = reader.load(path).select(
        col("_metadata.file_path").alias("archive"), *(() if streamed else ["content"])
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    return files.mapInArrow(
        partial(
            _read_files, schema=to_arrow_schema(schema), max_bytes=max_record_bytes
        ),
        schema,
    )


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    """Train a Zstandard dictionary on sampled records. Return empty bytes if there are too few pages."""
    pages = pages.drop("digest")
    num_buckets = max(pages.count() // _SAMPLE_PAGES, 1)
    in_sample = xxhash64("page_id", "url") % num_buckets == 0
    sample = (
        pages.where(in_sample & (length("payload") <= _SAMPLE_PAGE_BYTES))
        .orderBy("page_id")
        .take(_SAMPLE_PAGES)
    )
    records = [
        _encode_page_record({**page.asDict(), "digest": b"", "response_id": None}, date)
        for page in sample
    ]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def _encode_page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id) + page['digest'].hex()).urn}>"

    is_revisit = page["response_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7F]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": format_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(page["response_id"])
        headers["Refers-To-Page-ID"] = page["response_id"]
    http_headers = _HTTP_HEADER_TEMPLATE.format(len(page["payload"]))
    return encode_record(
        headers, http_headers.encode() + (b"" if is_revisit else page["payload"])
    )


def _write_temp_archives(
    batches: Iterator[pa.RecordBatch],
    location: str,
    dictionary: bytes,
    date: str,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(location)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    frames = (
        compressor.compress(_encode_page_record(page, date)) for page in _rows(batches)
    )
    for first_frame in frames:
        name = f"{uuid.uuid4().hex}{ARCHIVE_SUFFIX}"
        with filesystem.open_output_stream(
            f"{root}/.{name}", compression=None, buffer_size=2**20
        ) as stream:
            bytes_written = stream.write(encode_dictionary_frame(dictionary))
            for record_count, frame in enumerate(
                itertools.chain([first_frame], frames), 1
            ):
                bytes_written += stream.write(frame)
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {"name": [name], "records": [record_count], "bytes": [bytes_written]}
        )


def _commit_archives(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(location)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if filesystem.get_file_info(f"{root}/{name}").type == FileType.NotFound:
                filesystem.move(f"{root}/.{name}", f"{root}/{name}")
        yield batch


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in _rows(batches):
        with (
            io.BytesIO(file["content"]) if "content" in file else _open(file["archive"])
        ) as stream:
            for record in read_records(stream, max_bytes):
                rows.append({"archive": file["archive"], **_record_to_row(record)})
                buffered_bytes += len(record.block) + 2**10
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path, mapping Hadoop's `s3a:` scheme to `s3:`."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


def _open(location: str) -> io.BufferedReader:
    filesystem, path = _resolve_filesystem(location)
    return io.BufferedReader(filesystem.open_input_file(path), buffer_size=2**20)


def _record_to_row(record: Record) -> dict:
    if record.error:
        return {"offset": record.offset, "error": record.error}
    headers = record.headers
    http_headers, payload = record.split_block()
    if headers["warc-type"] == "revisit":
        size_match = re.search(
            rb"(?im)^content-length:[ \t]*([0-9]{1,18})\s*$", http_headers
        )
        algorithm, digest = parse_digest(headers.get("warc-payload-digest", ""))
        payload = None
        size = size_match and int(size_match[1])
        digest = digest.hex() if algorithm == "sha1" else None
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "offset": record.offset,
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "page_id": _try_parse_long(headers.get("page-id", "")),
        "refers_to": _try_parse_long(headers.get("refers-to-page-id", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "headers": headers,
        "payload": payload,
    }


def _try_parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over rows as Python dicts, converting lazily because each row may be large."""
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
