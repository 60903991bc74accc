"""Predefined queries that run the operators, each a function of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents`, `labels`, `embeddings` and `pages`.
"""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    split,
    transform,
)

from tillhouse.llm import (
    bpe,
    embedding_dedup,
    minhash,
    mixing,
    neighbours,
    pii,
    quality,
    toxicity,
    urls,
)
from tillhouse.llm.pii.patterns import PATTERN_KINDS

SCORE_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
STATIC_URL_RULES = (
    urls.StaticRule(urls.ALLOW, "com"),
    urls.StaticRule(urls.BLOCK, "example.com", "/en/"),
    urls.StaticRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.StaticRule(urls.BLOCK, "net", "/es/"),
    urls.StaticRule(urls.BLOCK, "net", "/fr/"),
)
# Hostname keywords that indicate adult, gambling, drug-selling and abusive sites.
BLOCKED_HOST_WORDS = "adult porn xxx casino poker bets betting pills viagra spam warez malware phishing".split()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids labelled as high quality, excluding the 20% held out to evaluate the quality classifier."""
    return (
        read_table(spark, data_dir, "labels")
        .filter((col("quality") == 1) & ~_in_fold(0, 5))
        .select("doc_id")
    )


@cache
def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.95, its duplicate group, and whether it is kept."""
    return embedding_dedup.embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), 0.95
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_trusted_ids(spark, data_dir))
    return _select_predictions(quality.score_quality(docs, model), _in_fold(0, 5))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% three-word shingle similarity, and whether it is kept."""
    return minhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of pattern-matched PII spans, and all its spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    summary_cols = sha2(format_spans(pattern_spans), 256).alias(
        "base_sha256"
    ), format_spans(col("spans")).alias("spans")
    spans_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return spans_df.select("doc_id", *map(count_matches, PATTERN_KINDS), *summary_cols)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary()
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from the static rules, falling back to mined rules.

    Pages are unlabelled, so rule mining uses weak labels: a page is labelled as blocked if a static rule blocks it or
    its host contains a word from `BLOCKED_HOST_WORDS`, and as allowed otherwise.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    has_blocked_word = arrays_overlap(split("host", "[^a-z]+"), lit(BLOCKED_HOST_WORDS))
    is_blocked = col("verdict").eqNullSafe(urls.BLOCK) | has_blocked_word
    mined_rules = urls.mine_rules(
        urls.apply_static_rules(pages, STATIC_URL_RULES).withColumn(
            "blocked", is_blocked
        )
    )
    classified_df = urls.classify_urls(pages, STATIC_URL_RULES, mined_rules)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document training order, downweighting oversized sources with square-root tempering."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "n_chars"
    )
    return mixing.mix_sources(docs, mixing.tempered_mixture(docs))
