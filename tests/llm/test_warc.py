"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import io
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from patronlens.llm import (
    list_archives,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from patronlens.llm.errors import CorruptFileError
from patronlens.llm.warc_format import MAX_HEADER_BYTES, read_header
from patronlens.operators.frames import create_small_df
from tests.llm.support import nulls_last, generate_text
from tests.support import collect_rows

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    (5, "http://a.example/", "<p>été</p>"),
    (3, "http://b.example/", "<p>été</p>"),
    (3, "http://b.example/", "<p>été</p>"),
    (None, "http://c.example/", "<p>été</p>"),
    (None, "http://d.example/", "alone"),
    (0, None, None),
    (1, "", ""),
    (7, "http://e.example/a b\r\nContent-Length: 0\r\n\r\né", RECORD_LIKE_PAYLOAD),
    (8, "http://f.example/", generate_text(1, 300_000)),
    *[
        (100 + i, f"http://g.example/{i}", "hot" if i % 2 else f"page {i}")
        for i in range(40)
    ],
]


def make_pages_df(spark, rows):
    pages_df = create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return pages_df.selectExpr("*", "1 AS payload", "2 AS content", "3 AS original")


def expected_records(min_revisit_bytes):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            (
                other_id
                for other_id, _, other_html in PAGES
                if (other_html or "") == (html or "")
            ),
            key=nulls_last,
        )
        record_fields = ("response", None, payload)
        if canonical_id != page_id and len(payload) >= min_revisit_bytes:
            record_fields = ("revisit", canonical_id, None)
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *record_fields


@pytest.mark.parametrize("smallest_revisit", [0, 4])
def test_pages_round_trip_through_index(
    spark, no_broadcasts, tmp_path, smallest_revisit
):
    archives_df = write_archives(
        make_pages_df(spark, PAGES),
        f"{tmp_path}/whole",
        smallest_revisit,
        archive_bytes=5000,
    )
    seekable_df = normalise_archives(archives_df, f"{tmp_path}/seekable")
    assert sum(n_records for _, n_records, _ in collect_rows(seekable_df)) == len(PAGES)
    index_df = read_index(spark, f"{tmp_path}/seekable")
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert Counter(collect_rows(read_records(index_df).select(*columns))) == Counter(
        expected_records(smallest_revisit)
    )

    def decompress_archives(folder):
        return sorted(
            gzip.decompress(path.read_bytes())
            for path in (tmp_path / folder).glob("*.warc.gz")
        )

    assert decompress_archives("whole") == decompress_archives("seekable")
    ids_by_type = {"response": set(), "revisit": set()}
    for archive, offset, length, record_type, record_id, _ in collect_rows(index_df):
        gzip_member = Path(archive.removeprefix("file:")).read_bytes()[
            offset : offset + length
        ]
        record = gzip.decompress(gzip_member).decode()
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\n"
        )
        ids_by_type[record_type].update(
            re.findall("WARC-Refers-To: (<.*>)", record) or [record_id]
        )
    assert ids_by_type["revisit"] <= ids_by_type["response"]


def test_reads_third_party_archives(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    resource = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: ftp://x\r\nContent-Length: 1\r\n\r\n\xff\r\n\r\n"
    single_member = gzip.compress(warcinfo + b"\r\n" + resource)
    multi_member = gzip.compress(warcinfo) + gzip.compress(resource)
    for i, content in enumerate([single_member, multi_member, gzip.compress(b"")]):
        (tmp_path / f"crawl {i}").mkdir()
        (tmp_path / f"crawl {i}" / "same.warc.gz").write_bytes(content)
    archives_df = list_archives(spark, f"{tmp_path}/crawl*/*.warc.gz")
    normalise_archives(archives_df.union(archives_df), f"{tmp_path}/seekable")
    records_df = read_records(read_index(spark, f"{tmp_path}/seekable")).select(
        "record_type", "url", "payload"
    )
    assert Counter(collect_rows(records_df)) == {
        ("warcinfo", None, b"hi"): 2,
        ("resource", "ftp://x", b"\xff"): 2,
    }


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"),
        gzip.compress(b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n")[:-6],
        b"no gzip at all",
    ],
    ids=["wrong length", "cut off", "not compressed"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="CorruptFileError: .*bad.warc.gz"):
        normalise_archives(
            list_archives(spark, f"{tmp_path}/*.gz"), f"{tmp_path}/seekable"
        )
    assert list((tmp_path / "seekable").iterdir()) == []


@pytest.mark.parametrize("opening", [b"", b"WARC/1.1\r\nNote: "])
def test_rejects_oversized_header_line_without_reading_it_fully(opening):
    stream = io.BytesIO(opening + b"x" * (MAX_HEADER_BYTES + 100))
    with pytest.raises(CorruptFileError):
        read_header(stream)
    assert stream.read(1)


def test_handles_empty_input(spark, tmp_path):
    normalise_archives(
        write_archives(make_pages_df(spark, []), f"{tmp_path}/whole"),
        f"{tmp_path}/seekable",
    )
    assert collect_rows(read_records(read_index(spark, f"{tmp_path}/seekable"))) == []
