import base64
import hashlib
import io
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from filmloom.llm.queries import archive_pages
from filmloom.llm.seekable import SeekableReader
from filmloom.llm.warc import Archive, write_archive
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import records, rows, sample_dir, table

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. Some deliberately mimic WARC syntax.
PAGE_ROWS = [
    *(
        (n, f"http://a.example/{n}", f"<p>{generate_text(n, 150)}</p>")
        for n in range(10, 70)
    ),
    *((n, f"http://copy.example/{n}", "<p>é shared</p>") for n in range(140, 99, -1)),
    (
        3,
        "http://a.example/a b\r\nWARC-Type: fake",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (5, None, None),
    (4, "", ""),
    (6, "http://a.example/long", "long " * 300_000),
]


@pytest.fixture(scope="module")
def archive(large_scale, tmp_path_factory):
    pages_df = with_clashing_columns(
        table(large_scale, PAGES_SCHEMA, PAGE_ROWS).repartition(3), "payload", "sha1"
    )
    return write_archive(
        pages_df,
        str(tmp_path_factory.mktemp("archive")),
        frame_bytes=4_000,
        bundle_bytes=3_000,
    )


def list_bundles(archive):
    return sorted(Path(archive.folder.removeprefix("file:"), "bundles").iterdir())


def test_pages_round_trip_with_revisits_resolved(archive):
    expected = {}
    for page_id, _, html in PAGE_ROWS:
        payload = (html or "").encode()
        first_id = min(n for n, _, other in PAGE_ROWS if (other or "") == (html or ""))
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[page_id] = (
            payload,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )
    actual = rows(
        archive.pages(),
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert (
        len(actual) == len(PAGE_ROWS)
        and {row[0]: row[1:] for row in actual} == expected
    )


def test_index_locates_records_in_independent_frames(archive):
    entries = records(archive.index)
    assert len({entry["record_id"] for entry in entries}) == len(PAGE_ROWS)
    assert len(list_bundles(archive)) > 3 and any(
        entry["frame"] and entry["offset"] for entry in entries
    )
    for path in list_bundles(archive):
        reader = SeekableReader(pa.OSFile(str(path)))
        frames = [reader.frame(frame_index) for frame_index in range(len(reader))]
        stream = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(path.read_bytes()), read_across_frames=True
        )
        assert stream.read() == b"".join(frames) and b"WARC-Type: warcinfo" in frames[0]
        for entry in (entry for entry in entries if entry["bundle"] == path.name):
            record = frames[entry["frame"]][entry["offset"] :][: entry["length"]]
            assert (
                record.startswith(b"WARC/1.1\r\n")
                and f"WARC-Record-ID: {entry['record_id']}".encode() in record
            )


def test_fetches_records_by_id(archive):
    (record_id,) = archive.index.filter("page_id = 3").select("record_id").first()
    ids_df = table(
        archive.spark,
        "record_id string",
        [(record_id,), (record_id,), ("<urn:uuid:unknown>",), (None,)],
    )
    assert rows(archive.fetch(ids_df), "url") == [
        ("http://a.example/a%20b%0D%0AWARC-Type:%20fake",)
    ]


def test_detects_corrupt_bundles(archive):
    # Simulate a truncated bundle and a bundle with a flipped bit.
    content = list_bundles(archive)[0].read_bytes()
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))
    with pytest.raises(ValueError, match="frame 0"):
        SeekableReader(
            pa.BufferReader(content[:60] + bytes([content[60] ^ 1]) + content[61:])
        ).frame(0)


def test_duplicate_rows_and_null_ids_yield_one_response_per_payload(spark, out):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (None, "u", "a"),
            (7, "u", "a"),
            (7, "u", "a"),
            (None, "u", "b"),
            (None, "v", "b"),
        ],
    )
    assert rows(
        write_archive(pages_df, out).pages(),
        "payload",
        "page_id",
        "record_type",
        "refers_to",
    ) == [
        (b"a", None, "revisit", 7),
        (b"a", 7, "response", None),
        (b"a", 7, "revisit", 7),
        (b"b", None, "response", None),
        (b"b", None, "revisit", None),
    ]


def test_empty_archive_is_readable_but_incomplete_archive_raises(spark, out, tmp_path):
    assert write_archive(table(spark, PAGES_SCHEMA, []), out).pages().count() == 0
    with pytest.raises(FileNotFoundError):
        Archive(spark, str(tmp_path / "unfinished")).read()


def test_round_trip_preserves_sample_page_sizes(spark):
    pages_df = spark.read.parquet(f"{sample_dir('sf0.001')}/pages.parquet")
    sizes = rows(
        archive_pages(spark, sample_dir("sf0.001")), "page_id", "payload_bytes"
    )
    assert sizes == rows(pages_df.selectExpr("page_id", "octet_length(html)"))
