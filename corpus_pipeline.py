"""Pipeline that turns raw documents into a tokenised training mix.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.llm.jobs import encode_documents, build_training_mix
from scoreloom.llm.quality import filter_by_quality
from scoreloom.llm.simhash import drop_near_duplicates
from scoreloom.llm.suffix_dedup import remove_repeated_passages
from scoreloom.sources.tables import read_with_inferred_schema
from scoreloom.sources.workspace import resolve_output_folder, save_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or atypical for their language."""
    return filter_by_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in a document with a smaller id, and drop documents left empty."""
    return remove_repeated_passages(docs, min_words=50)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample at the target weights and shuffle into shards; upsampling yields duplicate rows."""
    return build_training_mix(docs).documents


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with hashes of the ids and of the decoded text."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, saving each result as Parquet."""
    output = resolve_output_folder(spark, "corpus_pipeline", output)
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
