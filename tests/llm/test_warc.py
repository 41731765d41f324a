"""Tests for WARC reading and writing. Pages and URLs are synthetic, and some files are deliberately corrupted."""

import struct
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1
from io import BytesIO

import pyarrow as pa
import pytest
import zstandard

from hallwatch.llm.files import create_file
from hallwatch.llm.jobs import archived_pages
from hallwatch.llm.warc import read_warc, write_warc
from hallwatch.llm.warc_records import parse_record, read_records
from tests.llm.corpora import count_rows_by, corpus_dir, prose, read_corpus_table, table

LONG_TEXT = prose(1, 200_000)
PAGES = [
    *(
        (page_id, f"http://a.invalid/{page_id}", f"<p>{prose(page_id % 50, 80)}</p>")
        for page_id in range(199, 99, -1)
    ),
    *[
        (1, None, None),
        (2, "", ""),
        (3, "http://a.invalid/é x\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n😀"),
    ],
    *[
        (4, "u", LONG_TEXT),
        (5, "u", LONG_TEXT),
        (6, "u", "twice"),
        (6, "u", "twice"),
        (None, "u", "twice"),
        (None, "u", "alone"),
    ],
]
COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def expected_records(rows, min_revisit_bytes=0):
    page_id_by_payload, records = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        metadata = page_id, len(payload), b32encode(sha1(payload).digest()).decode()
        if payload in page_id_by_payload and len(payload) >= min_revisit_bytes:
            records.append((*metadata, "revisit", page_id_by_payload[payload], None))
        else:
            records.append((*metadata, "response", None, payload))
            page_id_by_payload[payload] = page_id
    return records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web") / "an archive"
    write_warc(
        pages(spark, PAGES),
        str(archive_dir),
        captured_at=datetime(2024, 1, 1, tzinfo=UTC),
        dictionary_bytes=4096,
    )
    return archive_dir


@pytest.fixture(scope="module")
def files(archive):
    return [path.read_bytes() for path in sorted(archive.glob("*.warc.zst"))]


def test_pages_round_trip(spark, archive):
    records_df = read_warc(spark, str(archive))
    assert count_rows_by(records_df, *COLUMNS, "payload") == Counter(
        expected_records(PAGES)
    )
    urls = dict(records_df.select("page_id", "url").collect())
    assert [urls[1], urls[3]] == [
        "about:blank",
        "http://a.invalid/%C3%A9%20x%0D%0AWARC-Type:%20forged",
    ]


def test_file_has_dictionary_frame_and_one_frame_per_record(files):
    size_with_dictionary = size_without_dictionary = 0
    for data in files:
        magic, dictionary_size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + dictionary_size])
        assert magic == 0x184D2A5D and dictionary.dict_id()
        for offset, record in read_records(BytesIO(data)):
            frame = zstandard.get_frame_parameters(data[offset:])
            assert (frame.dict_id, frame.content_size, frame.has_checksum) == (
                dictionary.dict_id(),
                len(record),
                True,
            )
            assert (
                zstandard.ZstdDecompressor(dictionary).decompress(data[offset:])
                == record
            )
            assert next(read_records(BytesIO(data), offset)) == (offset, record)
            if len(record) < 2000:
                size_with_dictionary += len(
                    zstandard.ZstdCompressor(dict_data=dictionary).compress(record)
                )
                size_without_dictionary += len(zstandard.compress(record))
    assert size_with_dictionary < 0.7 * size_without_dictionary


def test_record_ids_are_unique_and_revisits_reference_original_response(files):
    headers = [
        parse_record(record)[0]
        for data in files
        for _, record in read_records(BytesIO(data))
    ]
    headers_by_id = {header["warc-record-id"]: header for header in headers}
    assert len(headers_by_id) == len(PAGES) and {
        header["warc-date"] for header in headers
    } == {"2024-01-01T00:00:00Z"}
    for revisit in (header for header in headers if header["warc-type"] == "revisit"):
        original = headers_by_id[revisit["warc-refers-to"]]
        assert (original["warc-type"], original["warc-payload-digest"]) == (
            "response",
            revisit["warc-payload-digest"],
        )


def test_rejects_truncated_or_corrupted_files(files):
    data = files[0]
    for corrupted in (
        data[:-3],
        data[:100],
        data[:-20] + bytes([data[-20] ^ 1]) + data[-19:],
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(read_records(BytesIO(corrupted)))


def test_small_payloads_skip_deduplication_and_files_roll_over(spark, tmp_path):
    manifest = write_warc(
        pages(spark, PAGES[100:]), f"{tmp_path}/web", min_revisit_bytes=5, file_bytes=1
    )
    assert [row.records for row in manifest.collect()] == [1] * 9
    assert count_rows_by(
        read_warc(spark, f"{tmp_path}/web"), *COLUMNS, "payload"
    ) == Counter(expected_records(PAGES[100:], 5))


def test_does_not_overwrite_existing_archive(spark, archive):
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(archive))


def test_file_writes_are_atomic_and_retryable(tmp_path):
    with pytest.raises(ConnectionError), create_file(
        f"file:{tmp_path}/part.warc.zst"
    ) as file:
        file.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "part.warc.zst").exists()
    for _ in range(2):
        with create_file(f"file:{tmp_path}/part.warc.zst") as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("*.warc.zst")] == [b"whole"]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(pages(spark, []), f"{tmp_path}/web").isEmpty()
    assert read_warc(spark, f"{tmp_path}/web").isEmpty()


def test_job_matches_brute_force(spark):
    expected = expected_records(
        [
            (row["page_id"], row["url"], row["html"])
            for row in read_corpus_table("pages")
        ]
    )
    assert count_rows_by(archived_pages(spark, corpus_dir()), *COLUMNS) == Counter(
        record[:-1] for record in expected
    )
