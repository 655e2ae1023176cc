"""Tests that archives are valid WARC and round-trip their contents exactly. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows
from tests.llm import corpus
from tillhouse.llm import queries, warc

LONG_PAGE, SHORT_PAGE = "é" * 50, "x" * 99

# Pairs of (page, ID of the original page it revisits, or None).
PAGES = [
    ((5, "http://a.example/5", LONG_PAGE), 3),
    ((3, "http://a.example/3 \r\nWARC-Type: revisit", LONG_PAGE), None),
    ((3, "http://a.example/ü", LONG_PAGE), None),
    ((None, None, LONG_PAGE), 3),
    ((6, "", SHORT_PAGE), None),
    ((7, "http://a.example/7", SHORT_PAGE), None),
    ((8, None, None), None),
    ((9, "http://a.example/9", "\r\n\r\nWARC/1.1\r\n\x00" * 100_000), None),
    *(
        ((page_id, "http://b.example/", "hot " * 30), 100 if page_id > 100 else None)
        for page_id in range(100, 700)
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "an [odd] ü 100%"


@pytest.fixture(scope="module")
def archive(spark, folder):
    archive = warc.WarcArchive(spark, str(folder))
    archive.write(corpus.table(spark, [page for page, _ in PAGES], corpus.PAGES_SCHEMA))
    return archive


def test_revisit_records_reference_lowest_page_id_with_same_payload(archive):
    expected = []
    for (page_id, url, html), original_id in PAGES:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (
                page_id,
                url,
                record_type,
                original_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                stored_payload,
            )
        )
    assert_same_rows(archive.read_records(archive.index()), expected)


def test_read_pages_resolves_revisits_when_originals_are_filtered_out(archive):
    selected_df = archive.read_pages(
        archive.index().filter("page_id IN (5, 8, 9, 650)")
    )
    assert_same_rows(
        selected_df,
        [(*page[:2], page[2] or "") for page, _ in PAGES if page[0] in (5, 8, 9, 650)],
    )


def test_files_can_be_read_sequentially_without_index(archive, folder):
    record_types = []
    for path in Path(folder).glob("*.warc.gz"):
        stream = io.BytesIO(gzip.decompress(path.read_bytes()))
        while version := stream.readline():
            headers = dict(
                line.decode().rstrip().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            stream.read(int(headers["Content-Length"]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            assert {"WARC-Record-ID", "WARC-Date"} <= set(headers)
            record_types.append(headers["WARC-Type"])
    assert (record_types.count("response"), record_types.count("revisit")) == (7, 601)


def test_coalesce_ranges_respects_max_gap_and_read_size():
    far_offset = 2 * warc.MAX_GAP_BYTES
    byte_ranges = [
        (0, 10),
        (10, 10),
        (500, 10),
        (far_offset, 10),
        (far_offset + 10, warc.MAX_READ_BYTES),
    ]
    groups = warc.coalesce_ranges(
        {"offset": offset, "length": length} for offset, length in byte_ranges
    )
    assert [len(group) for group in groups] == [3, 1, 1]


def test_digest_mismatch_with_index_raises(archive):
    with pytest.raises(Exception, match="indexed digest"):
        archive.read_records(
            archive.index().filter("page_id = 7").withColumn("payload_digest", lit("0"))
        ).collect()


def test_write_rejects_overwrite_and_allows_empty_input(spark, archive, tmp_path):
    empty_df = corpus.table(spark, [], corpus.PAGES_SCHEMA)
    empty_archive = warc.WarcArchive(spark, str(tmp_path))
    with pytest.raises(Exception, match="already exists"):
        archive.write(empty_df)
    empty_archive.write(empty_df)
    assert empty_archive.read_pages(empty_archive.index()).count() == 0


def test_rebuilt_index_matches_original(spark, archive, folder, tmp_path):
    archive_copy = warc.WarcArchive(
        spark,
        str(
            shutil.copytree(folder, tmp_path / folder.name, ignore=lambda *_: ["index"])
        ),
    )
    archive_copy.index_files()
    assert_same_rows(archive_copy.index().drop("url"), archive.index().drop("url"))


def make_legacy_record(record_type, page_id, block, digest_payload=None):
    """Build a record in the older WARC/1.0 format used by crawlers."""
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Target-URI: <http://c.example/{page_id}>",
    ]
    if digest_payload:
        lines.append(
            f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(digest_payload).digest()).decode()}"
        )
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_indexes_and_reads_external_crawler_files(spark, tmp_path):
    html = corpus.generate_text(1, 30_000)
    http_records = [
        make_legacy_record("request", 1, b"GET /1 HTTP/1.1\r\n\r\n"),
        make_legacy_record(
            "response",
            1,
            b"HTTP/1.0 200 OK\nServer: \xff\n\n" + html.encode(),
            html.encode(),
        ),
        make_legacy_record("response", 2, b"HTTP/1.1 200 OK\r\n\r\ncaf\xe9"),
    ]
    revisit_records = [
        make_legacy_record("revisit", page_id, b"", payload)
        for page_id, payload in ((3, html.encode()), (4, b"gone"), (5, None))
    ]
    for name, records in {
        "a b": http_records,
        "c": revisit_records,
        "empty": [],
    }.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    crawl = warc.WarcArchive(spark, str(tmp_path))
    crawl.index_files()
    expected = enumerate([html, "caf\ufffd", html, None, None], 1)
    assert_same_rows(
        crawl.read_pages(crawl.index()),
        [(None, f"http://c.example/{n}", text) for n, text in expected],
    )


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(make_legacy_record("response", 1, b"x") * 2),
        gzip.compress(make_legacy_record("response", 1, b"x"))[:-9],
        b"plain text",
    ],
    ids=["compressed as a whole", "cut off", "not compressed"],
)
def test_corrupt_file_error_includes_filename(spark, tmp_path, content):
    (tmp_path / "damaged.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match="Cannot index damaged.warc.gz"):
        warc.WarcArchive(spark, str(tmp_path)).index_files()


def test_archived_pages_query_matches_sql(spark, small_folder):
    corpus.assert_matches_sql(
        queries.archived_pages(spark, small_folder),
        queries.ARCHIVED_PAGES_SQL,
        small_folder,
    )
