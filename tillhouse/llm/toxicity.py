"""A toxicity classifier that mitigates identity-term bias with counterfactual logit pairing.

Some identity terms are far more frequent in abusive text, so a naive classifier learns to treat them as evidence of
toxicity. Here every labelled sentence with an identity term is paired with copies in which the terms are swapped, and
any score difference within a pair is penalised (Garg et al., "Counterfactual Fairness in Text Classification through
Robustness", 2019).

The model is a logistic regression on capped counts of words and word stems. Its weights are sparse and non-negative,
so a score neither drifts with text length nor drops when abuse is padded with benign text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from tillhouse.llm.arrays import (
    to_list_array,
    expand_runs,
    lengths_to_offsets,
    run_offsets,
)
from tillhouse.llm.texts import (
    find_words,
    hash_ranges,
    map_texts,
    iter_text_slices,
    text_bytes,
    sanitize_text,
)
from tillhouse.llm.training import (
    sample_by_id,
    clean_labels,
    minimise_with_adam,
    sigmoid,
)
from tillhouse.operators.projection import aggregate
from tillhouse.runtime import materialize, scratch_scope

# English identity terms. Terms on the same line are interchangeable; the last is a neutral, non-identity term.
IDENTITY_TERMS = (
    "gay lesbian bisexual transgender queer homosexual heterosexual straight local",
    "muslim jewish christian catholic hindu buddhist sikh atheist ordinary",
    "black white asian african european latino hispanic arab indigenous nearby",
    "mexican american chinese indian japanese german french nigerian regional",
    "male female nonbinary deaf blind disabled elderly average",
    "muslims jews christians catholics hindus buddhists sikhs atheists neighbours",
    "gays lesbians women men immigrants refugees arabs asians africans mexicans americans residents",
    "woman man girl boy jew immigrant refugee resident",
)
_STEM_LENGTHS = (5, 6, 7, 8)
# A feature has a separate weight for each of its first few occurrences in a text.
_WEIGHTS_PER_FEATURE = 3
_SWAPS_PER_SENTENCE = 4
# Critical value of the G-test at p = 0.001.
_G_TEST_THRESHOLD = 10.83
_PREFILTER_BUCKETS = 1 << 20
_TRAINING_STEPS = 600


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every occurrence of a lowercased word or stem."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    is_word_byte = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    # These UTF-8 lead bytes start spaces, quotes, dashes, symbols and emoji, which are treated as delimiters.
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        is_word_byte[
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)
        ] = False
    starts, lengths, word_offsets = find_words(is_word_byte, offsets)
    word_to_text = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    text_indices = [word_to_text]
    hashes = [hash_ranges(data, starts, lengths)]
    for num_bytes in _STEM_LENGTHS:
        word_idx = np.flatnonzero(lengths >= num_bytes)
        text_indices.append(word_to_text[word_idx])
        hashes.append(
            ~hash_ranges(data, starts[word_idx], np.full(len(word_idx), num_bytes))
        )
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _active_weight_indices(texts: pa.Array, vocabulary: np.ndarray) -> pa.ListArray:
    """Return each text's active weight indices, up to `_WEIGHTS_PER_FEATURE` per feature in the sorted `vocabulary`."""
    text_idx, hashes = _extract_features(texts)
    prefilter = np.zeros(_PREFILTER_BUCKETS, bool)
    prefilter[vocabulary & (_PREFILTER_BUCKETS - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes & (_PREFILTER_BUCKETS - 1)])
    feature_idx = np.searchsorted(vocabulary, hashes[candidates])
    in_vocabulary = vocabulary.take(feature_idx, mode="clip") == hashes[candidates]
    pairs, counts = np.unique(
        (text_idx[candidates] * len(vocabulary) + feature_idx)[in_vocabulary],
        return_counts=True,
    )
    pair_idx, occurrence = expand_runs(np.minimum(counts, _WEIGHTS_PER_FEATURE))
    text_idx, feature_idx = np.divmod(pairs[pair_idx], len(vocabulary) or 1)
    weight_idx = (feature_idx * _WEIGHTS_PER_FEATURE + occurrence).astype(np.int32)
    return to_list_array(
        lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))), weight_idx
    )


class _SparseBinaryMatrix:
    """A sparse binary matrix built from each row's list of non-zero column indices."""

    def __init__(self, indices_by_row: pa.Array, columns: int):
        self._shape = len(indices_by_row), columns
        self._row, _ = expand_runs(indices_by_row.value_lengths().to_numpy())
        self._column = indices_by_row.flatten().to_numpy().astype(np.intp)

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._row, column_weights[self._column], self._shape[0])

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._column, row_weights[self._row], self._shape[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature hashes, their weights, and the bias (the logit when no feature is present)."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        feature_matrix = _SparseBinaryMatrix(
            _active_weight_indices(texts, self.vocabulary), len(self.weights)
        )
        return pa.array(sigmoid(self.bias + feature_matrix.row_sums(self.weights)))


def generate_counterfactuals(
    text: str, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield (original, counterfactual) pairs by swapping the identity terms in each lowercased sentence with any."""
    substitutes = {
        term: line.split() for line in identity_terms for term in line.split()[:-1]
    }
    for sentence in re.split(r"[.!?\n]", text.lower()):
        tokens = re.split(r"(\W+)", sentence)
        if positions := [
            position for position, token in enumerate(tokens) if token in substitutes
        ]:
            seed = zlib.crc32(sentence.encode())
            for swap_idx in range(seed, seed + _SWAPS_PER_SENTENCE):
                swapped = tokens.copy()
                for position in positions:
                    alternatives = [
                        term
                        for term in substitutes[tokens[position]]
                        if term != tokens[position]
                    ]
                    swapped[position] = alternatives[swap_idx % len(alternatives)]
                yield sentence, "".join(swapped)


def _select_features(
    examples: DataFrame, num_toxic: int, num_examples: int, max_features: int
) -> np.ndarray:
    """Select up to `max_features` features that a G-test finds significantly more frequent in toxic examples."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], 1 << 22):
                text_idx, hashes = _extract_features(batch["text"][text_slice])
                features, feature_idx = np.unique(hashes, return_inverse=True)
                pairs = np.sort(text_idx * len(features) + feature_idx)
                text_idx, feature_idx = np.divmod(
                    pairs[run_offsets(pairs)[:-1]], len(features) or 1
                )
                toxic_counts = np.bincount(
                    feature_idx, batch["label"][text_slice].to_numpy()[text_idx]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "feature": features,
                        "seen": np.bincount(feature_idx),
                        "hits": toxic_counts,
                    }
                )

    partial_counts = examples.mapInArrow(
        count_features, "feature long, seen long, hits long"
    )
    counts = aggregate(partial_counts, "feature", seen="sum(seen)", hits="sum(hits)")
    counts = counts.filter(f"hits > 1 AND hits * {num_examples} > seen * {num_toxic}")

    def log_likelihood(successes: str, trials: str) -> str:
        terms = (
            f"if({count} = 0, 0, {count} * ln({count} / {trials}))"
            for count in (successes, f"({trials} - {successes})")
        )
        return f"({' + '.join(terms)})"

    split_log_likelihood = f"{log_likelihood('hits', 'seen')} + {log_likelihood(f'({num_toxic} - hits)', f'({num_examples} - seen)')}"
    g_scores = counts.selectExpr(
        "feature",
        f"2 * ({split_log_likelihood} - {log_likelihood(str(num_toxic), str(num_examples))}) AS g",
    )
    selected = (
        g_scores.filter(f"g >= {_G_TEST_THRESHOLD}")
        .orderBy(desc("g"), "feature")
        .limit(max_features)
    )
    return np.sort(selected.toArrow()["feature"].to_numpy())


def _counterfactual_feature_diffs(
    examples: DataFrame,
    vocabulary: np.ndarray,
    identity_terms: Sequence[str],
    max_diffs: int,
) -> pa.Table:
    """Return the features removed and added by identity-term swaps, with the number of sentence pairs per diff."""

    def compute_diffs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identity_pattern = (
            r"(?i)\b("
            + "|".join(term for line in identity_terms for term in line.split()[:-1])
            + r")\b"
        )
        schema = pa.schema(dict.fromkeys(("lost", "gained"), pa.list_(pa.int32())))
        for batch in batches:
            for text in (
                batch["text"]
                .filter(pc.match_substring_regex(batch["text"], identity_pattern))
                .to_pylist()
            ):
                if pairs := list(generate_counterfactuals(text, identity_terms)):
                    original, swapped = (
                        _active_weight_indices(
                            pa.array(sentences), vocabulary
                        ).to_pylist()
                        for sentences in zip(*pairs, strict=True)
                    )
                    lost = [
                        sorted({*before} - {*after})
                        for before, after in zip(original, swapped, strict=True)
                    ]
                    gained = [
                        sorted({*after} - {*before})
                        for before, after in zip(original, swapped, strict=True)
                    ]
                    yield pa.record_batch([lost, gained], schema)

    diffs = (
        examples.select("text")
        .mapInArrow(compute_diffs, "lost array<int>, gained array<int>")
        .filter("lost != gained")
    )
    return (
        diffs.groupBy("lost", "gained")
        .count()
        .orderBy(desc("count"), "lost", "gained")
        .limit(max_diffs)
        .toArrow()
    )


def _fit_weights(
    examples: pa.Table,
    diffs: pa.Table,
    num_weights: int,
    fairness: float,
    sparsity: float,
) -> np.ndarray:
    """Minimise log loss + `fairness` * mean squared logit difference + an L1 penalty. The last weight is the bias."""
    labels = examples["label"].to_numpy()
    feature_matrix = _SparseBinaryMatrix(
        examples["features"].combine_chunks(), num_weights
    )
    lost, gained = (
        _SparseBinaryMatrix(diffs[name].combine_chunks(), num_weights)
        for name in ("lost", "gained")
    )
    pair_counts = diffs["count"].to_numpy()

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(feature_matrix.row_sums(weights) + weights[-1]) - labels
        ) / len(labels)
        penalty_grad = (
            2
            * fairness
            * pair_counts
            / max(pair_counts.sum(), 1)
            * (lost.row_sums(weights) - gained.row_sums(weights))
        )
        weight_grad = (
            feature_matrix.column_sums(errors)
            + lost.column_sums(penalty_grad)
            - gained.column_sums(penalty_grad)
        )
        return np.append(weight_grad + sparsity / np.sqrt(len(labels)), errors.sum())

    return minimise_with_adam(
        compute_gradient,
        np.zeros(num_weights + 1),
        _TRAINING_STEPS,
        0.2,
        least=np.append(np.zeros(num_weights), -np.inf),
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    fairness: float = 5.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    sparsity: float = 0.003,
    max_examples: int = 10_000,
    max_features: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on up to `max_examples` labelled documents, using the `max_features` most predictive words and stems.

    `fairness` scales the counterfactual penalty (0 disables it) and `sparsity` scales the L1 penalty. Null and
    conflicting labels are ignored, and examples are deduplicated. If fewer than two classes are present, the model
    scores every text with the smoothed fraction of toxic examples.
    """
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sampled_labels = sample_by_id(
        clean_labels(labels, id_column, label_column).join(texts, "id", "left_semi"),
        max_examples,
    )
    with scratch_scope():
        examples = aggregate(
            texts.join(broadcast(sampled_labels), "id"), "id", "label", text="max(text)"
        )
        examples = materialize(examples.drop("id").distinct())
        num_toxic, num_examples = examples.selectExpr(
            "count_if(label = 1)", "count(*)"
        ).first()
        if num_toxic in (0, num_examples):
            return ToxicityModel(
                np.empty(0, np.int64),
                np.empty(0),
                float(np.log((num_toxic + 0.1) / (num_examples - num_toxic + 1))),
            )
        vocabulary = _select_features(examples, num_toxic, num_examples, max_features)
        features = map_texts(
            partial(_active_weight_indices, vocabulary=vocabulary), "text", "array<int>"
        ).alias("features")
        training_data = (
            examples.select("label", features, xxhash64("text", "label").alias("draw"))
            .toArrow()
            .sort_by("draw")
        )
        diffs = _counterfactual_feature_diffs(
            examples, vocabulary, identity_terms, max_examples
        )
    coefficients = _fit_weights(
        training_data, diffs, _WEIGHTS_PER_FEATURE * len(vocabulary), fairness, sparsity
    )
    weights = coefficients[:-1].reshape(-1, _WEIGHTS_PER_FEATURE)
    is_used = weights.any(axis=1)
    return ToxicityModel(
        vocabulary[is_used], weights[is_used].ravel(), float(coefficients[-1])
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a score from 0 to 1 (higher is more toxic) based only on each row's full text. Requires no shuffle.

    Null or empty text gets the model's minimum score. All rows are preserved, including duplicates, and an existing
    `score_column` is overwritten.
    """
    return docs.withColumn(score_column, map_texts(model.score, text_column, "double"))
