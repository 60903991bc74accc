"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage is a function of `(spark, docs, sf_dir)`. Its result is written as Parquet under `spark.checkpoint.dir`
and read back as the next stage's `docs`, so losing an executor only requires recomputing part of one stage. All
stages except the last preserve the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, length, lit, sha2, size, struct

from tillhouse.llm import bpe, minhash, mixing, pii, quality, queries
from tillhouse.llm.columns import unused_column_name
from tillhouse.runtime import materialize_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the trusted documents in `labels` and drop documents below the score threshold."""
    model = quality.fit_quality_model(docs, queries.read_trusted_ids(spark, sf_dir))
    score_column = unused_column_name(docs, "score")
    return (
        quality.score_quality(docs, model, score_column=score_column)
        .filter(col(score_column) >= queries.SCORE_THRESHOLD)
        .drop(score_column)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 over five-word shingles, keeping the lowest id in each group."""
    return minhash.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `<EMAIL>` and recompute `n_chars`."""
    return pii.mask_personal_data(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample oversized sources to their temperature-scaled weights and sort documents by position in the mix."""
    nested_df = docs.select("source", struct("*").alias("doc"))
    mixed_df = mixing.mix_sources(nested_df, mixing.tempered_mixture(docs))
    return mixed_df.orderBy("position").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it decodes to exactly the input text. Null text is treated as empty."""
    vocabulary = queries.load_multilingual_vocabulary()
    hashed_df = docs.withColumn("text_sha256", sha2(coalesce("text", lit("")), 256))
    encoded_df = bpe.encode(
        hashed_df, vocabulary, keep=("doc_id", "lang", "source", "text_sha256")
    )
    check_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": expr("sha2(decoded, 256) = text_sha256"),
    }
    return bpe.decode(encoded_df, vocabulary).withColumns(check_columns).drop("decoded")


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each stage's checkpoint is released as soon as the next one is written."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return queries.read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
