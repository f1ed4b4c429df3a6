"""Jobs that run each corpus operator on a data directory with its production settings."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, crc32, lower, lpad, size, xxhash64

from scoreloom.llm.bpe import ROUND_TRIP_SCHEMA, compile_codec
from scoreloom.llm.html_text import extract_text
from scoreloom.llm.licences import scan_licences
from scoreloom.llm.mixing import Mix, mix_sources
from scoreloom.llm.multi_index import build_index
from scoreloom.llm.quality import evaluate_quality
from scoreloom.llm.simhash import near_duplicate_groups
from scoreloom.llm.suffix_dedup import find_repeated_passages
from scoreloom.llm.texts import with_struct_fields, word_count
from scoreloom.llm.token_shards import read_token_shards, write_token_shards
from scoreloom.llm.toxicity import fit_toxicity, score_toxicity
from scoreloom.operators.joins import lookup_join
from scoreloom.sources.tables import read_with_inferred_schema
from scoreloom.sources.workspace import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
NUM_FOLDS = 5


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR env var."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def encode_documents(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document as byte-level BPE ids, with digests of the ids and the decoded text."""
    codec = compile_codec(docs_df, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    texts_df = docs_df.select("doc_id", "text")
    return with_struct_fields(texts_df, codec.round_trip(), ROUND_TRIP_SCHEMA).drop(
        "text"
    )


def build_training_mix(docs_df: DataFrame, **options) -> Mix:
    """Plan a mix of 1.5x the corpus size in at most two epochs, cycling source weights 3, 1, 2."""

    def assign_weights(sources: list[str | None]) -> dict[str | None, int]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(docs_df, assign_weights, budget=1.5, max_epochs=2, **options)


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return encode_documents(_read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strongest licence and all detected licence notices."""
    return scan_licences(_read_documents(spark, data_dir)).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, deviations from its language baseline and keep flag."""
    return evaluate_quality(_read_documents(spark, data_dir, "lang")).drop(
        "text", "lang"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    docs_df = _read_documents(spark, data_dir, "source")
    mix = build_training_mix(docs_df)

    def summarise_text(text_col: str) -> list[Column]:
        return [xxhash64(text_col).alias("digest"), word_count(text_col).alias("size")]

    sizes_df = docs_df.select("doc_id", "source", *summarise_text("text"))
    epoch_counts_df = (
        mix.placed.select(
            "row.doc_id", "row.source", *summarise_text("row.text"), "epoch"
        )
        .groupBy(*sizes_df.columns)
        .agg(size(collect_set("epoch")).alias("uses"))
    )
    usage_df = lookup_join(
        sizes_df, epoch_counts_df, sizes_df.columns, nulls_match=True
    ).fillna(0, ["uses"])
    return lookup_join(usage_df, mix.sources, ["source"], nulls_match=True).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * uses AS taken",
        "source",
        "uses",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return find_repeated_passages(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity lexicon on an 80% training split of the labels and score every document."""
    docs_df = _read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
    model = fit_toxicity(
        docs_df,
        read_with_inferred_schema(spark, data_dir, "labels").filter(~is_held_out),
    )
    return score_toxicity(docs_df.withColumn("held_out", is_held_out), model).drop(
        "text"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors_df = read_with_inferred_schema(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    index = build_index(vectors_df)
    return index.search(
        queries_df, NUM_NEIGHBOURS, index.probes_for_recall(queries_df, NUM_NEIGHBOURS)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text, preserving block, list and table layout."""
    pages_df = read_with_inferred_schema(spark, data_dir, "pages")
    return extract_text(pages_df).select("page_id", "url", "text")


def token_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as compressed token shards, then read them back with token id checksums."""
    output = resolve_output_folder(spark, "token_dataset", output)
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    write_token_shards(
        _read_documents(spark, data_dir), output, tokenizer_path, END_OF_DOCUMENT_ID
    )
    return (
        read_token_shards(spark, output)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        quality_verdicts,
        toxicity_scores,
        licence_scan,
        near_duplicates,
        repeated_passages,
        source_mix,
        bpe_round_trip,
        token_dataset,
        nearest_neighbours,
    )
}
