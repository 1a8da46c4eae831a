"""Predefined corpus queries. Each takes a Spark session and a dataset directory and returns per-row results for a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.decontamination import find_leaks
from wattledger.llm.frames import null_to_empty, word_count
from wattledger.llm.licenses import format_labels, scan_licenses
from wattledger.llm.mixing import MixResult, mix_sources, cycle_weights
from wattledger.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from wattledger.llm.quality import QualityClassifier
from wattledger.llm.sharding import assign_shards
from wattledger.llm.token_counts import count_tokens, resolve_tokenizer_path
from wattledger.llm.url_filter import UrlRule, filter_urls
from wattledger.llm.warc import (
    PAGE_ID_FIELD,
    read_archives,
    resolve_revisits,
    write_archives,
)
from wattledger.session import (
    checkpoint_to_shared_dir,
    get_scratch_dir,
    apply_default_tuning,
)
from wattledger.sources.datasets import get_input_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
TOKENIZER_FILENAME = "piece_bpe_32k.model"
MIN_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return (
        apply_default_tuning(spark)
        .read.schema(TABLE_SCHEMAS[table_name])
        .parquet(get_input_path(data_dir, table_name))
    )


def build_default_mix(docs: DataFrame) -> MixResult:
    """Build a mix targeting the word count of ``docs``, with source weights cycling 1, 2, 3 and up to 3 copies per document."""
    return mix_sources(
        docs,
        F.array("source"),
        word_count("text"),
        cycle_weights(1, 2, 3),
        max_repeats=3,
    )


def assign_default_shards(
    docs: DataFrame, size: Column, content_key: Column, target_bytes: int | None = None
) -> DataFrame:
    """Assign shards balanced by ``size`` and split on length, language and source, co-locating rows by ``content_key``.

    Uses eight shards, or more if ``target_bytes`` requires it.
    """
    return assign_shards(
        docs,
        size,
        [F.log(size), "lang", "source"],
        target_bytes,
        MIN_SHARDS,
        together=content_key,
    )


def stored_bytes(text_column: str) -> Column:
    """Return the size of the text in UTF-8 bytes, including its trailing separator."""
    return F.octet_length(null_to_empty(text_column)).cast("long") + 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    mix = build_default_mix(read_table(spark, data_dir, "documents"))
    quotas = mix.quotas.withColumnRenamed("source", "quota_source")
    documents = mix.documents.select(
        "doc_id", word_count("text").alias("size"), "source", "copies"
    )
    return documents.join(quotas, F.expr("source <=> quota_source")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the longest matching rule, falling back to models trained on the rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = filter_urls(pages, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = get_scratch_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir).select(
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_id",
        "record_type",
        "refers_to",
    )
    return resolve_revisits(
        checkpoint_to_shared_dir(records),
        ["page_id", "payload_bytes", "payload_digest"],
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, null) as refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good text, using a classifier trained on the unlabelled corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return QualityClassifier.fit(docs).classify(docs).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        limit=4096,
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. ``score`` is 1 for an exact phrase match, otherwise the highest containment."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    phrase_labels = F.col("phrases.label")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        format_labels(phrase_labels).alias("base_labels"),
        format_labels(phrase_labels, F.col("notices.label")).alias("labels"),
        F.greatest(
            (F.size("phrases") > 0).cast("double"), F.array_max("notices.containment")
        ).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and best match with its position."""
    scanned = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    best_match = F.expr(
        "get(leaks, int(array_position(leaks.similarity, array_max(leaks.similarity))) - 1)"
    )
    summary = scanned.select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        best_match.alias("closest"),
    )
    return summary.select("doc_id", "contaminated", "n_items", "closest.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on word bigrams."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so the shard count cannot grow in place."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        stored_bytes("text").alias("size"),
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    )
    return assign_default_shards(docs, F.col("size"), F.col("text_hash")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )
