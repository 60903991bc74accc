"""Detect and mask PII in full documents. Neither operation requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from tillhouse.llm.pii.examples import generate_examples
from tillhouse.llm.pii.patterns import Span, find_pattern_spans
from tillhouse.llm.pii.semi_crf import SemiCrfModel, train
from tillhouse.llm.texts import map_texts, sanitize_text

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


@cache
def default_recogniser() -> SemiCrfModel:
    """Return a recogniser for `examples.KINDS`, trained deterministically on synthetic sentences in a few seconds."""
    return train(generate_examples(6000))


def fit_recogniser(
    annotated_df: DataFrame, *, max_examples: int = 20_000, steps: int = 1000
) -> SemiCrfModel:
    """Train a recogniser on at most `max_examples` rows of `text` and `spans`, an array of (kind, start, end).

    Null spans are ignored. If there are no spans, the recogniser detects nothing beyond the pattern matches.
    """
    spans = "filter(spans, span -> span.kind IS NOT NULL AND span.start >= 0 AND span.end <= length(text)) AS spans"
    examples_df = annotated_df.select(
        sanitize_text("text").alias("text"), "spans"
    ).selectExpr("text", spans)
    rows = examples_df.orderBy(xxhash64("text", "spans")).take(max_examples)
    return train(
        [
            (text, [(span.kind, span.start, span.end) for span in spans or ()])
            for text, spans in rows
        ],
        steps,
    )


def _scan(
    texts: Sequence[str], recogniser: SemiCrfModel
) -> list[tuple[list[Span], list[Span]]]:
    """Return each text's pattern-matched spans and the additional spans predicted by the recogniser."""
    pattern_spans = list(map(find_pattern_spans, texts))
    return list(zip(pattern_spans, recogniser.find(texts, pattern_spans), strict=True))


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame,
    recogniser: SemiCrfModel | None = None,
    *,
    text_column: str = "text",
    spans_column: str = "spans",
) -> DataFrame:
    """Add an array of each full text's PII spans: `kind`, `start` and `end` in code points, and a `by_pattern` flag.

    Spans from `find_pattern_spans` come first and are always kept. The recogniser segments the remaining text, and its
    spans follow, sorted by kind and start. Null or empty text yields an empty array. All rows are preserved, including
    duplicates, and an existing `spans_column` is overwritten.
    """
    recogniser = recogniser or default_recogniser()

    def find_spans(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            [
                *((*span, True) for span in pattern_spans),
                *((*span, False) for span in sorted(model_spans)),
            ]
            for pattern_spans, model_spans in _scan(texts.to_pylist(), recogniser)
        ]
        span_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "by_pattern": pa.bool_(),
            }
        )
        return pa.array(spans_per_text, pa.list_(span_type))

    return docs.withColumn(
        spans_column, map_texts(find_spans, text_column, _SPANS_SCHEMA)
    )


def mask_personal_data(
    docs: DataFrame,
    recogniser: SemiCrfModel | None = None,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans share one placeholder. Null text stays null, and all rows and other columns are preserved.
    """
    recogniser = recogniser or default_recogniser()

    def mask(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        spans_per_text = (
            pattern_spans + model_spans
            for pattern_spans, model_spans in _scan(texts, recogniser)
        )
        return pa.array(map(_mask_spans, texts, spans_per_text), pa.string())

    return docs.withColumn(
        text_column,
        when(col(text_column).isNotNull(), map_texts(mask, text_column, "string")),
    )
