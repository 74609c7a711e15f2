"""Write pages to WARC archives, make the archives seekable, and read them in parallel.

An archive stored as a single gzip stream can only be read sequentially, by one task. ``normalise_archives``
decompresses it once, rewrites each record as a separate gzip member, and stores the member offsets in
a sidecar index. The result is still a standard ``.warc.gz``, but any task can fetch any record.

A DataFrame of archives has one row per file, with its ``path``.
"""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlens.files import Location
from patronlens.llm.errors import CorruptFileError
from patronlens.llm.storage import (
    create_file,
    open_file,
    part_file_name,
    require_empty_folder,
)
from patronlens.llm.texts import SLICE_BYTES, Batches, map_batches, text_or_empty
from patronlens.llm.warc_format import (
    RECORD_END,
    base32_sha1,
    compose_record,
    extract_payload,
    read_block,
    read_header,
)
from patronlens.operators.frames import get_parallelism, create_small_df
from patronlens.operators.joins import lookup_join
from patronlens.scratch import materialize

ARCHIVE_BYTES = 1 << 30
GZIP_LEVEL = 4
INDEX_SUFFIX = ".index.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARCHIVE_SCHEMA = "path string, n_records bigint, n_bytes bigint"
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_RECORD_SCHEMA = """record_type string, record_id string, date string, url string, page_id bigint, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary"""
# Number of rows converted to Python objects at a time.
_ROW_BATCH_SIZE = 100


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write each row of ``page_id``, ``url`` and ``html`` as a WARC record, in single-stream gzip archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    a response record, and the others are revisit records that refer to it and store no payload. Null ids
    sort last, and rows tied for the smallest id are all responses. Null html is treated as empty, a null url
    is omitted, spaces and control characters in a url are percent-encoded, and other columns are ignored.
    Archives roll over after ``archive_bytes`` of uncompressed records, and empty input produces none.
    ``captured_at`` defaults to the current time.
    """
    folder = require_empty_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        records = (
            _build_page_record(page, date, folder) for page in _iter_rows(batches)
        )
        for file_index, first_record in enumerate(records):
            path = f"{folder}/{part_file_name(file_index, '.warc.gz')}"
            yield _write_whole_stream(
                path, chain([first_record], records), archive_bytes
            )

    return materialize(
        map_batches(
            _mark_revisits(pages, min_revisit_bytes), write_partition, _ARCHIVE_SCHEMA
        )
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return a DataFrame of the archive paths matching a glob pattern, without reading file contents."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives into a new shared folder with one member per record and a sidecar index each.

    Records are preserved byte for byte and streamed in bounded chunks regardless of size. Multi-member
    archives are also accepted. Paths are deduplicated, and null paths are skipped. A corrupt archive
    raises ``CorruptFileError`` with its path.
    """
    spark = archives.sparkSession
    folder = require_empty_folder(spark, folder)

    def normalise_partition(batches: Batches) -> Batches:
        for archive in _iter_rows(batches):
            # Append a hash of the path, since archives from different folders may have the same name.
            stem = (
                posixpath.basename(archive["path"])
                .removesuffix(".warc.gz")
                .lstrip("._")
            )
            name = (
                f"{stem}-{base32_sha1(archive['path'].encode())[:16].lower()}.warc.gz"
            )
            yield _rewrite_as_members(archive["path"], f"{folder}/{name}")

    paths = archives.select("path").dropna().distinct()
    return materialize(
        map_batches(
            paths.repartition(get_parallelism(spark)),
            normalise_partition,
            _ARCHIVE_SCHEMA,
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecars: each record's ``archive``, ``offset``, ``length``, type, id and url."""
    location = Location(spark, folder)
    if not location.exists():
        return create_small_df(spark, [], _INDEX_SCHEMA)
    entries = spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return entries.withColumn(
        "archive", concat(lit(f"{location.qualified}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by the given ``read_index`` rows and verify their digests.

    ``payload_bytes`` and ``payload_digest`` (a base32 SHA-1) describe the full payload. For a revisit record
    they come from the header, ``payload`` is null, and ``refers_to`` is the id of the original page.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        records, buffered_bytes = [], 0
        for record in _fetch_records(_iter_rows(batches)):
            records.append(record)
            buffered_bytes += len(record["payload"] or b"")
            if buffered_bytes >= SLICE_BYTES or len(records) >= 10_000:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    # Keep adjacent records in one partition so that each task reads long contiguous ranges from few archives.
    bucket = expr(f"offset DIV {SLICE_BYTES}")
    entries = index.select("archive", "offset", "length").repartition(
        get_parallelism(index.sparkSession), "archive", bucket
    )
    return map_batches(
        entries.sortWithinPartitions("archive", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the rows to write. ``original`` holds the original page's id and url for revisits, otherwise null."""
    payloads = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # SHA-1 has known collisions, so compare payloads by SHA-256.
    keyed = payloads.withColumn("content", unhex(sha2("payload", 256)))
    sort_key = struct(isnull("page_id").alias("lacks_id"), "page_id", "url")
    groups = keyed.where(length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = materialize(
        groups.agg(F.min(sort_key).alias("original"), count("*").alias("copies")).where(
            "copies > 1"
        )
    )
    joined = lookup_join(keyed, duplicates, ["content"], "left", key_size="copies")
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    # Sort deterministically so that a retried task writes the same records to the same archives.
    sorted_pages = joined.sortWithinPartitions("page_id", "url", "content")
    return sorted_pages.select(
        "page_id", "url", "payload", when(is_revisit, col("original")).alias("original")
    )


def _build_page_record(page: dict, date: str, collection: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = base32_sha1(payload)

    def make_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([collection, row['page_id'], row['url'], digest])).urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
            "Payload-Length": len(payload),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return compose_record(fields, http_header.encode() + (b"" if original else payload))


def _escape_header_url(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)


def _write_whole_stream(
    path: str, records: Iterable[bytes], archive_bytes: int
) -> pa.RecordBatch:
    n_records = 0
    with create_file(path) as stream:
        with gzip.GzipFile("", "wb", GZIP_LEVEL, stream, mtime=0) as gzip_writer:
            for record in records:
                gzip_writer.write(record)
                n_records += 1
                archive_bytes -= len(record)
                if archive_bytes <= 0:
                    break
        return _listed(path, n_records, stream.tell())


def _rewrite_as_members(source: str, target: str) -> pa.RecordBatch:
    n_records = 0
    # The sidecar is committed last so that it never references a missing archive.
    with create_file(target + INDEX_SUFFIX) as sidecar, create_file(
        target
    ) as output, _opened(source) as stream:
        gzip_reader = gzip.GzipFile("", "rb", fileobj=stream)
        while parsed_header := read_header(gzip_reader):
            header, fields = parsed_header
            offset, compressor = output.tell(), zlib.compressobj(GZIP_LEVEL, wbits=31)
            for chunk in chain([header], read_block(gzip_reader, fields), [RECORD_END]):
                output.write(compressor.compress(chunk))
            output.write(compressor.flush())
            entry = {
                "archive": posixpath.basename(target),
                "offset": offset,
                "length": output.tell() - offset,
            }
            sidecar.write(
                json.dumps(entry | _extract_identity_fields(fields)).encode() + b"\n"
            )
            n_records += 1
        return _listed(target, n_records, output.tell())


def _fetch_records(entries: Iterable[dict]) -> Iterator[dict]:
    for path, archive_entries in groupby(entries, lambda entry: entry["archive"]):
        with _opened(path) as stream:
            reader = io.BufferedReader(stream, 1 << 18)
            for entry in archive_entries:
                reader.seek(entry["offset"])
                yield _parse_record(
                    io.BytesIO(zlib.decompress(reader.read(entry["length"]), wbits=31))
                )


def _parse_record(member: io.BytesIO) -> dict:
    _, fields = read_header(member)
    block = b"".join(read_block(member, fields))
    expected_digest = fields.get("warc-block-digest", "")
    if (
        re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
        and expected_digest != f"sha1:{base32_sha1(block)}"
    ):
        raise CorruptFileError("a record fails its digest")
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _get_int_field(fields, "payload-length")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        payload = extract_payload(fields, block)
        size, digest = len(payload), base32_sha1(payload)
    return _extract_identity_fields(fields) | {
        "date": fields.get("warc-date"),
        "page_id": _get_int_field(fields, "page-id"),
        "refers_to": _get_int_field(fields, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


@contextmanager
def _opened(path: str) -> Iterator[pa.NativeFile]:
    """Open an archive, re-raising corruption errors from reading it as ``CorruptFileError`` with its path."""
    with open_file(path) as stream:
        try:
            yield stream
        except (CorruptFileError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptFileError(f"{path}: {error}") from error


def _extract_identity_fields(fields: dict[str, str]) -> dict[str, str | None]:
    header_names = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {column: fields.get(name) for column, name in header_names.items()}


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _listed(path: str, n_records: int, n_bytes: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"path": path, "n_records": n_records, "n_bytes": n_bytes}]
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(offset, _ROW_BATCH_SIZE).to_pylist()
