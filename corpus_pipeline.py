"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. Every stage
except the last returns the same columns as its input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.decontamination import drop_contaminated
from wattledger.llm.frames import null_to_empty
from wattledger.llm.mixing import repeat_documents
from wattledger.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from wattledger.llm.quality import drop_low_quality
from wattledger.llm.queries import (
    read_table,
    build_default_mix,
    assign_default_shards,
    stored_bytes,
)
from wattledger.llm.sharding import write_shards
from wattledger.session import build_session, get_scratch_dir, apply_default_tuning

SHARD_BYTES = 1 << 30


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and blank texts, using a classifier trained on the input."""
    apply_default_tuning(spark)
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the lowest ID. Blank texts are kept."""
    apply_default_tuning(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark. Null and blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times, keeping its ID, so every source (including null) meets its target weight."""
    apply_default_tuning(spark)
    packed_df = docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    return repeat_documents(build_default_mix(packed_df)).select("document.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, using eight shards, or more if needed to limit each to about 1 GiB.

    Copies of a document are assigned to the same shard with distinct slots.
    """
    apply_default_tuning(spark)
    return assign_default_shards(
        docs, stored_bytes("text"), null_to_empty("text"), SHARD_BYTES
    )


PIPELINE_STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each output as Parquet in the shared directory."""
    scratch_dir = get_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "dataset", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), options.dataset), options.output)
