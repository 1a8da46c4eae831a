"""Read and write Zstandard-compressed WARC archives on any file system that Spark supports."""

import datetime as dt
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.llm import warc_format
from wattledger.llm.frames import add_lookup_columns, prepare_skew_join, null_to_empty
from wattledger.sources.files import Location

HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
COMMON_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
}


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 100,
    level: int = 3,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to archives in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is stored as a
    response and the others as revisit records. Duplicate rows produce identical records. Null IDs sort last,
    null HTML is treated as empty, and null URLs become ``about:blank``. Each task writes one archive, using a
    compression dictionary trained on its first megabyte if there is enough data.
    """
    date = (
        (captured_at or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    by_digest = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")

    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": _escape_newlines(F.coalesce("url", F.lit("about:blank"))),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        PAGE_ID_FIELD: _escape_newlines(F.col("page_id").cast("string")),
        "Content-Type": F.lit("application/http;msgtype=response"),
    }
    block = F.when(is_revisit, F.lit(HTTP_RESPONSE_HEADER)).otherwise(
        F.concat(F.lit(HTTP_RESPONSE_HEADER), "payload")
    )
    records = payloads.join(
        prepare_skew_join(originals, "digest"), "digest", "left"
    ).select(
        F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            "fields"
        ),
        block.alias("block"),
    )
    chunks = records.mapInArrow(
        lambda batches: _compress_records(_serialize_records(batches), level),
        "piece binary",
    )
    # The text writer preserves raw bytes and commits each task once. Use an empty skippable frame as its separator.
    options = {
        "lineSep": warc_format.build_skippable_frame().decode(),
        "compression": "none",
        "maxRecordsPerFile": 0,
    }
    chunks.select(F.col("piece").cast("string")).write.options(**options).text(path)
    output_dir = Location(pages.sparkSession, path)
    for name in output_dir.matching("part-*.txt"):
        (output_dir / name).rename(output_dir / name.replace(".txt", ".warc.zst"))


def read_archives(
    spark: SparkSession, path: str | Sequence[str], strict: bool = True
) -> DataFrame:
    """Return one row per record with its frame location, ``fields``, ``payload`` and columns for common fields.

    The payload is the dechunked body for HTTP messages and the entire block otherwise.
    The read fails unless each frame decodes to one record with all mandatory fields and a matching length and
    digest. If ``strict`` is false, a corrupt frame produces a row with ``error`` set instead. Each task
    holds one compressed archive (at most 2 GiB) and a few megabytes of records in memory at a time.
    """

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                rows, size = [], 0
                for record in warc_format.read_records(content.as_buffer()):
                    if strict and record.error:
                        raise warc_format.CorruptRecordError(
                            f"{archive_path} at byte {record.offset}: {record.error}"
                        )
                    rows.append({"archive": archive_path, **vars(record)})
                    if (
                        size := size + record.length + len(record.payload or b"")
                    ) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    records = archives.mapInArrow(decode_archives, from_arrow_schema(RECORD_SCHEMA))
    return records.withColumns(
        {column: F.col("fields")[name] for column, name in COMMON_FIELDS.items()}
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from the referenced record for revisits, or from the record itself.

    The struct is null for a revisit whose referenced record is missing from ``records``.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(~is_revisit)
        .groupBy("record_id")
        .agg(F.first(F.struct(*columns)).alias("original"))
    )

    def build_original_column(match: Column) -> dict[str, Column]:
        return {
            "original": F.when(is_revisit, match["original"]).otherwise(
                F.struct(*columns)
            )
        }

    return add_lookup_columns(
        records, F.coalesce("refers_to", "record_id"), originals, build_original_column
    )


def _record_id(id_column: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same IDs."""
    name_hash = F.md5(F.concat_ws(" ", F.col(id_column).cast("string"), "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_newlines(value: Column) -> Column:
    return F.replace(
        F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _serialize_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for fields, block in zip(batch["fields"].to_pylist(), batch["block"]):
            non_null_fields = {
                name: value for name, value in fields.items() if value is not None
            }
            yield warc_format.format_record(non_null_fields, block.as_py())


def _take_bytes(items: Iterator[bytes], num_bytes: int) -> list[bytes]:
    batch = []
    while num_bytes > 0 and (item := next(items, None)) is not None:
        batch.append(item)
        num_bytes -= len(item)
    return batch


def _compress_records(records: Iterator[bytes], level: int) -> Iterator[pa.RecordBatch]:
    """Compress records into one archive, yielding chunks aligned to frame boundaries."""
    sample = _take_bytes(records, DICTIONARY_SAMPLE_BYTES)
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, sample, k=256, d=8, level=level
        )
        dictionary_frames = [
            warc_format.build_skippable_frame(
                zstandard.compress(dictionary.as_bytes()), warc_format.DICTIONARY_MAGIC
            )
        ]
    except zstandard.ZstdError:
        dictionary, dictionary_frames = None, []
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    frames = chain(dictionary_frames, map(compressor.compress, chain(sample, records)))
    while chunk := b"".join(_take_bytes(frames, BATCH_BYTES)):
        yield pa.record_batch({"piece": [chunk]})
