"""Tests for WARC round trips and corruption reporting. All corrupt archives are synthetic test data."""

import hashlib
import io
import struct
from random import Random

import pytest
import zstandard

from carbon_ledger.llm.warc import ARCHIVE_SUFFIX, read_archives, write_archives
from carbon_ledger.llm.warc_format import read_records
from carbon_ledger.sources.tables import create_literal_df
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.compare import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"

RECORD_HEADER = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
VALID_RECORD = RECORD_HEADER + b"content-length:\r\n 5\r\n\r\nhello\r\n\r\n"


def read_blocks_or_errors(archive: bytes) -> list[str | bytes]:
    return [
        record.error or record.block
        for record in read_records(io.BytesIO(archive), 2**20)
    ]


def test_round_trips_edge_case_pages(spark, either_plan, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = generate_text(Random(1), 400_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    cases = [
        *((page_id, large_html, 2**63 - 1) for page_id in (-3, 1, 1, None)),
        *[(2**63 - 1, large_html, None)] * 2,
        *(
            (page_id, html, None)
            for page_id, html in enumerate(
                [small_html, small_html, None, "", warc_like_html, huge_html], start=10
            )
        ),
    ]
    urls = [None, "", "https://a.example/ü b\r\nX: y"]
    pages_df = create_literal_df(
        spark,
        [(page_id, urls[i % 3], html) for i, (page_id, html, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    output_dir = str(tmp_path / "my archives")
    assert write_archives(with_conflicting_columns(pages_df), output_dir).groupBy().sum(
        "records"
    ).first()[0] == len(cases)

    expected = []
    for page_id, html, refers_to in cases:
        payload = (html or "").encode()
        record_fields = (
            ("response", None, payload)
            if refers_to is None
            else ("revisit", refers_to, None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *record_fields,
                None,
            )
        )
    for streamed in (False, True):
        records_df = read_archives(spark, output_dir, streamed=streamed)
        columns = (
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "payload",
            "error",
        )
        assert_rows(records_df.select(*columns), expected)
    all_headers = [row.headers for row in records_df.collect()]
    assert {headers["warc-target-uri"] for headers in all_headers} == {
        "about:blank",
        "https://a.example/ü%20b%0D%0AX:%20y",
    }
    assert {headers.get("warc-refers-to") for headers in all_headers} - {None} < {
        headers["warc-record-id"] for headers in all_headers
    }


def test_archives_start_with_dictionary_and_store_one_record_per_frame(spark, tmp_path):
    rng = Random(2)
    pages = [
        (
            page_id,
            f"https://a.example/{page_id}",
            f"<html><p>{generate_text(rng, 80)}</p></html>",
        )
        for page_id in range(400)
    ]
    manifest_df = write_archives(
        create_literal_df(spark, pages, PAGES_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
        archive_bytes=60_000,
    )
    files = sorted((tmp_path / "out").iterdir())
    assert len(files) > 1 and [file.name for file in files] == sorted(
        row.name for row in manifest_df.collect()
    )

    content = files[0].read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + dict_size])
    )
    assert magic == 0x184D2A5D
    assert (
        zstandard.get_frame_parameters(content[8 + dict_size :]).dict_id
        == dictionary.dict_id()
        > 0
    )
    record = (
        zstandard.ZstdDecompressor(dictionary)
        .decompressobj()
        .decompress(content[8 + dict_size :])
    )
    assert record.count(b"WARC/1.1\r\n") == 1 and record.endswith(b"</html>\r\n\r\n")

    files[0].with_name(f".left-by-a-lost-task{ARCHIVE_SUFFIX}").write_bytes(content)
    assert_rows(
        read_archives(spark, str(tmp_path / "out")).selectExpr(
            "page_id", "url", "string(payload)"
        ),
        pages,
    )
    with pytest.raises(FileExistsError):
        write_archives(
            create_literal_df(spark, pages, PAGES_SCHEMA), str(tmp_path / "out")
        )


@pytest.mark.parametrize(
    "record, complaint",
    [
        (VALID_RECORD.replace(b"1.0", b"9.9"), "version"),
        (VALID_RECORD.replace(b"WARC-Date: ", b"WARC Date "), "malformed header"),
        (VALID_RECORD.replace(b"WARC-Type", b"Other"), "missing header warc-type"),
        (VALID_RECORD.replace(b" 5", b" 4"), "Content-Length"),
        (VALID_RECORD.replace(b" 5", b" -4"), "Content-Length"),
        (VALID_RECORD + VALID_RECORD, "Content-Length"),
        (
            VALID_RECORD.replace(
                RECORD_HEADER,
                RECORD_HEADER + b"WARC-Block-Digest: sha1:" + b"A" * 32 + b"\r\n",
            ),
            "does not match",
        ),
        (
            VALID_RECORD.replace(
                RECORD_HEADER, RECORD_HEADER + b"WARC-Payload-Digest: sha1:?\r\n"
            ),
            "malformed digest",
        ),
        (bytes(2**21), "exceeds"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_record_does_not_affect_adjacent_records(record, complaint):
    before, error, after = read_blocks_or_errors(
        b"".join(map(zstandard.compress, [VALID_RECORD, record, VALID_RECORD]))
    )
    assert before == after == b"hello" and complaint in error


def test_handles_uncompressed_dictionaries_skippable_frames_and_corrupt_frames():
    dictionary = zstandard.ZstdCompressionDict(RECORD_HEADER)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True, write_content_size=False
    )
    frame = compressor.compress(VALID_RECORD)
    prefix = (
        struct.pack("<II", 0x184D2A5D, len(RECORD_HEADER))
        + RECORD_HEADER
        + frame
        + struct.pack("<II", 0x184D2A50, 1)
        + b"?"
    )
    assert (
        read_blocks_or_errors(prefix + frame) == [b"hello"] * 2
        and read_blocks_or_errors(b"") == []
    )
    assert read_blocks_or_errors(prefix + frame[:-1]) == [
        b"hello",
        "the archive ends within a frame",
    ]
    assert read_blocks_or_errors(prefix + b"junk" + frame) == [
        b"hello",
        "no Zstandard frame starts here",
        b"hello",
    ]
    _, error, after = read_blocks_or_errors(
        prefix + frame[:-1] + bytes([frame[-1] ^ 1]) + frame
    )
    assert "checksum" in error and after == b"hello"


def test_bit_flip_in_frame_does_not_affect_other_records():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    for bit in range(8 * len(frame)):
        corrupt_frame = (int.from_bytes(frame) ^ 1 << bit).to_bytes(len(frame))
        records = list(
            read_records(io.BytesIO(frame + corrupt_frame + frame * 3), 2**20)
        )
        affected = [record for record in records if record.offset // len(frame) == 1]
        assert affected and all(
            record.error or record.block == b"hello" for record in affected
        )
        unaffected = [
            (record.offset, record.block)
            for record in records
            if record not in affected
        ]
        assert unaffected == [
            (frame_index * len(frame), b"hello") for frame_index in (0, 2, 3, 4)
        ]


@pytest.mark.parametrize("gap", [*range(2**16 - 5, 2**16 + 3), 300_000])
def test_reader_resyncs_after_long_gap_with_spurious_magic_numbers(gap):
    frame = zstandard.compress(VALID_RECORD)
    junk = (b"junk" + frame[:4] + zstandard.compress(b"no record")).ljust(gap, b"\0")
    assert read_blocks_or_errors(frame + junk + frame) == [
        b"hello",
        "no Zstandard frame starts here",
        b"hello",
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_reads_records_after_truncated_frame(spark, tmp_path, streamed):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    (tmp_path / f"resumed{ARCHIVE_SUFFIX}").write_bytes(frame[:20] + frame + frame[:20])
    records_df = read_archives(spark, str(tmp_path), streamed=streamed).selectExpr(
        "offset", "payload", "error IS NULL"
    )
    assert_rows(
        records_df,
        [(0, None, False), (20, b"hello", True), (20 + len(frame), None, False)],
    )


def test_reports_corrupt_file_and_still_reads_valid_file(spark, tmp_path):
    (tmp_path / f"sound{ARCHIVE_SUFFIX}").write_bytes(zstandard.compress(VALID_RECORD))
    (tmp_path / f"bad{ARCHIVE_SUFFIX}").write_bytes(b"no archive")
    records_df = read_archives(spark, str(tmp_path)).select(
        "record_type", "page_id", "payload", "error"
    )
    assert_rows(
        records_df,
        [
            ("resource", None, b"hello", None),
            (None, None, None, "no Zstandard frame starts here"),
        ],
    )
