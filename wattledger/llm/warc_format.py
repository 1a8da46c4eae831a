"""WARC 1.1 records and the .warc.zst format: an optional dictionary followed by one Zstandard frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Buffer, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers from RFC 8878, and for the skippable frame that .warc.zst files reserve for their dictionary.
ZSTD_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
HEADER_TERMINATOR = b"\r\n\r\n"

# Size limits for a record's header and block. The block limit is the maximum size of a Spark value.
MAX_HEADER_BYTES = 1 << 24
MAX_BLOCK_BYTES = 2**31 - 1
READ_BUFFER_BYTES = 1 << 16

CHUNKED_ENCODING_PATTERN = re.compile(
    rb"\r\ntransfer-encoding:[^\r]*chunked", re.IGNORECASE
)
CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\A|\r\n)([0-9a-f]+)[ \t]*(?:;[^\r]*)?\r\n", re.IGNORECASE
)


class CorruptRecordError(ValueError):
    pass


@dataclass(frozen=True)
class Record:
    """A record's frame location, with either its header fields (keyed by lowercase name) and payload, or an error."""

    offset: int
    length: int
    fields: Mapping[str, str]
    payload: bytes | None
    error: str | None = None


def build_skippable_frame(
    content: bytes = b"", magic: int = SKIPPABLE_MAGICS[0]
) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in {**fields, **block_fields}.items()),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR]
    )


def read_records(archive: Buffer) -> Iterator[Record]:
    """Yield every record in an archive. On a corrupt frame, yield an error and resume at the next magic number."""
    archive = memoryview(archive).cast("B")
    decoder = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            end, magic = _find_frame_end(archive, offset), _read_uint_le(
                archive, offset, 4
            )
            if magic == DICTIONARY_MAGIC and offset == 0:
                decoder = _load_dictionary(bytes(archive[8:end]))
            elif magic not in SKIPPABLE_MAGICS:
                yield Record(
                    offset,
                    end - offset,
                    *_parse_frame(decoder.stream_reader(archive[offset:end])),
                )
        except (CorruptRecordError, zstandard.ZstdError) as error:
            next_frame = re.compile(re.escape(ZSTD_FRAME_MAGIC)).search(
                archive, offset + 1
            )
            end = next_frame.start() if next_frame else len(archive)
            yield Record(offset, end - offset, {}, None, str(error))
        offset = end


def _read_uint_le(archive: memoryview, offset: int, width: int) -> int:
    if offset + width > len(archive):
        raise CorruptRecordError("the frame is cut off")
    return int.from_bytes(archive[offset : offset + width], "little")


def _find_frame_end(archive: memoryview, offset: int) -> int:
    """Return the frame's end offset. Zstandard frames do not store their compressed size, so scan the block headers."""
    if _read_uint_le(archive, offset, 4) in SKIPPABLE_MAGICS:
        end = offset + 8 + _read_uint_le(archive, offset + 4, 4)
    elif archive[offset : offset + 4] == ZSTD_FRAME_MAGIC:
        frame_header = archive[offset : offset + 18]
        end = offset + zstandard.frame_header_size(frame_header)
        is_last = False
        while not is_last:
            block_header = _read_uint_le(archive, end, 3)
            is_last = block_header & 1
            is_rle = (block_header >> 1) & 3 == 1
            size = block_header >> 3
            end += 3 + (1 if is_rle else size)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise CorruptRecordError("no Zstandard frame begins here")
    if end > len(archive):
        raise CorruptRecordError("the frame is cut off")
    return end


def _load_dictionary(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(ZSTD_FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _parse_frame(frame: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Parse the fields and payload, stopping soon after Content-Length so a corrupt frame cannot exhaust memory."""
    buffer = frame.read(READ_BUFFER_BYTES)
    while (
        HEADER_TERMINATOR not in buffer
        and len(buffer) < MAX_HEADER_BYTES
        and (chunk := frame.read(len(buffer)))
    ):
        buffer += chunk
    header, _, rest = buffer.partition(HEADER_TERMINATOR)
    fields = _parse_header(header)
    length_match = re.fullmatch("0*([0-9]{1,10})", fields["content-length"])
    if not length_match or (length := int(length_match[1])) > MAX_BLOCK_BYTES:
        raise CorruptRecordError(
            f"the Content-Length is no number up to {MAX_BLOCK_BYTES}"
        )

    rest += frame.read(max(0, length + len(HEADER_TERMINATOR) - len(rest)) + 1)
    if rest[length:] != HEADER_TERMINATOR:
        raise CorruptRecordError(
            "the frame does not hold one record of its Content-Length"
        )
    block = rest[:length]
    _check_digest(fields.get("warc-block-digest", ""), block)
    return fields, (
        _extract_http_body(block)
        if fields.get("content-type", "").startswith("application/http")
        else block
    )


def _parse_header(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        raise CorruptRecordError("the record has no WARC version line")
    parts = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in parts):
        raise CorruptRecordError("a header line is no field")
    fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise CorruptRecordError(f"the record lacks {', '.join(missing)}")
    return fields


def _extract_http_body(message: bytes) -> bytes:
    """Return the body, decoding any chunked transfer encoding. A malformed or truncated body is returned unchanged."""
    header, _, body = message.partition(HEADER_TERMINATOR)
    if not CHUNKED_ENCODING_PATTERN.search(header):
        return body
    chunks, offset = [], 0
    while offset < len(body) and (size_match := CHUNK_SIZE_PATTERN.match(body, offset)):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return body


def _check_digest(expected_digest: str, block: bytes) -> None:
    algorithm, _, value = expected_digest.lower().rstrip("=").partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if value != digest.hex() and value != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError("the block does not have its stated digest")
