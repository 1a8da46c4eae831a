"""Tests for WARC I/O. All pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import hashlib
import io
import random
import tracemalloc
from collections import Counter

import pytest
import zstandard

from tests.llm.corpus import EDGE_CASE_ROWS, create_df, prose
from tests.support import collect_sorted_tuples
from wattledger.llm.warc import read_archives, resolve_revisits, write_archives
from wattledger.llm.warc_format import (
    DICTIONARY_MAGIC,
    format_record,
    read_records,
    build_skippable_frame,
)

SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}
RECORD = format_record(FIELDS, b"content")
ZSTD_FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(spark, tmp_path):
    texts = [
        *EDGE_CASE_ROWS,
        *((n, "x" * 99) for n in (30, 31)),
        *((n, "é" * 50) for n in (42, 41, None, 43)),
    ]
    pages = [
        (page_id, f"https://example.com/{page_id}", html) for page_id, html in texts
    ]
    pages += [
        (50, None, "\r\n\r\nWARC/1.1\r\n"),
        (51, "https://example.com/\r\nWARC-Type: x", ""),
    ]
    write_archives(
        create_df(spark, pages, SCHEMA), folder := str(tmp_path / "archives")
    )
    rows = resolve_revisits(read_archives(spark, folder), ["payload", "url"]).collect()

    assert Counter(
        (row.fields.get("page-id"), row.original.payload.decode()) for row in rows
    ) == Counter(
        (None if page_id is None else str(page_id), html or "")
        for page_id, _, html in pages
    )
    revisits = [
        (row.payload, row.original.url) for row in rows if row.record_type == "revisit"
    ]
    assert revisits == [(b"", "https://example.com/41")] * 3
    assert {"about:blank", "https://example.com/%0D%0AWARC-Type: x"} <= {
        row.url for row in rows
    }


def test_archive_starts_with_dictionary_and_frames_decompress_independently(
    spark, tmp_path
):
    pages_df = create_df(
        spark, [(n, "https://example.com/", prose(n)) for n in range(300)], SCHEMA
    )
    write_archives(pages_df, str(tmp_path / "archives"))
    file = max(
        tmp_path.glob("archives/*.warc.zst"), key=lambda file: file.stat().st_size
    )
    archive = file.read_bytes()
    assert int.from_bytes(archive[:4], "little") == DICTIONARY_MAGIC
    dictionary = zstandard.decompress(
        archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
    )
    decoder = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

    byte_ranges = collect_sorted_tuples(
        read_archives(spark, str(file)), "offset", "length"
    )
    frames = [archive[offset : offset + length] for offset, length in byte_ranges]
    decompressed = decoder.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).read()
    assert b"".join(
        map(decoder.decompress, frames)
    ) == decompressed and decompressed.count(b"WARC/1.1\r\n") == len(frames)
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(frames[0])


def test_reads_third_party_format_variants():
    block = random.Random(0).randbytes(300_000) + bytes(300_000)
    digest = base64.b32encode(hashlib.sha1(block).digest())
    header = b"WARC/1.0\r\nwarc-type:resource\r\nWARC-Record-ID: <urn:test:2>\r\nWARC-Date: 2025\r\nNote: one\r\n two\r\n"
    record = (
        header
        + b"WARC-Block-Digest: sha1:%s\r\nContent-Length: 600000\r\n\r\n%s\r\n\r\n"
        % (digest, block)
    )
    dictionary = zstandard.train_dictionary(
        2000, [prose(seed).encode() for seed in range(50)]
    )
    unsized_frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(record)
    archive = (
        build_skippable_frame(dictionary.as_bytes(), DICTIONARY_MAGIC)
        + unsized_frame
        + build_skippable_frame(b"index")
        + unsized_frame
    )
    assert [
        (parsed.payload, parsed.fields["note"]) for parsed in read_records(archive)
    ] == [(block, "one two")] * 2


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (zstandard.compress(RECORD.replace(b"WARC/1.1", b"HTTP/1.1")), "version line"),
        (zstandard.compress(RECORD.replace(b"WARC-Date", b"Date")), "lacks warc-date"),
        (zstandard.compress(RECORD.replace(b"WARC-Type:", b"WARC-Type")), "no field"),
        (
            zstandard.compress(RECORD.replace(b"Length: 7", b"Length: 8")),
            "Content-Length",
        ),
        (
            zstandard.compress(RECORD.replace(b"Length: 7", b"Length: -7")),
            "Content-Length",
        ),
        (
            zstandard.compress(RECORD.replace(b"Length: 7", b"Length: 9999999999")),
            "Content-Length",
        ),
        (zstandard.compress(b""), "version line"),
        (zstandard.compress(RECORD[:-4]), "Content-Length"),
        (zstandard.compress(RECORD * 2), "Content-Length"),
        (zstandard.compress(RECORD.replace(b"content", b"contort")), "digest"),
        (ZSTD_FRAME[:-1] + bytes([ZSTD_FRAME[-1] ^ 1]), "checksum"),
        (b"rubbish", "no Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_reads_adjacent_records(damaged, error):
    before, corrupt, after = read_records(ZSTD_FRAME + damaged + ZSTD_FRAME)
    assert before.payload == after.payload == b"content"
    assert error in corrupt.error and (corrupt.offset, corrupt.length) == (
        len(ZSTD_FRAME),
        len(damaged),
    )


def test_rejects_frame_exceeding_content_length_without_full_decompression():
    archive = zstandard.compress(RECORD + bytes(200 << 20)) + ZSTD_FRAME
    tracemalloc.start()
    oversized, after = read_records(archive)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        "Content-Length" in oversized.error
        and after.payload == b"content"
        and peak_bytes < 1 << 20
    )


def test_reads_one_megabyte_header():
    url = "https://example.com/" + "x" * 2**20
    (record,) = read_records(
        zstandard.compress(format_record(FIELDS | {"WARC-Target-URI": url}, b"content"))
    )
    assert (record.fields["warc-target-uri"], record.payload) == (url, b"content")


@pytest.mark.parametrize(
    ("header", "body", "joined"),
    [
        (
            b"Transfer-Encoding: chunked",
            b"2\r\nab\r\nA;note\r\n\r\n0\r\n56789\r\n0\r\n\r\n",
            b"ab\r\n0\r\n56789",
        ),
        (b"transfer-encoding:Chunked", b"0\r\nTrailer: x\r\n\r\n", b""),
        (b"Transfer-Encoding: chunked", b"joined by the crawler", None),
        (
            b"Transfer-Encoding: chunked",
            b"2\r\nab\r\nffffffffffffffffff\r\ncut off",
            None,
        ),
        (b"X-Original-Transfer-Encoding: chunked", b"2\r\nab\r\n0\r\n\r\n", None),
    ],
)
def test_decodes_only_complete_chunked_bodies(header, body, joined):
    fields = FIELDS | {"Content-Type": "application/http;msgtype=response"}
    (record,) = read_records(
        zstandard.compress(
            format_record(fields, b"HTTP/1.1 200\r\n%s\r\n\r\n%s" % (header, body))
        )
    )
    assert record.payload == (body if joined is None else joined)


def test_reports_archive_truncation_at_any_offset(spark, tmp_path):
    for size in range(1, len(ZSTD_FRAME)):
        assert [
            record.error is None
            for record in read_records(ZSTD_FRAME + ZSTD_FRAME[:size])
        ] == [True, False]
    (tmp_path / "cut.warc.zst").write_bytes(ZSTD_FRAME + ZSTD_FRAME[:40])
    assert collect_sorted_tuples(
        read_archives(spark, str(tmp_path), strict=False), "error"
    ) == [(None,), ("the frame is cut off",)]
    with pytest.raises(Exception, match=f"cut.warc.zst at byte {len(ZSTD_FRAME)}"):
        read_archives(spark, str(tmp_path)).collect()
