"""Compute digests from parsed ChatML segments to verify that formatting is lossless."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.chat import parse_chatml, unescape

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _compute_digest(segments: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for segment in segments:
        counts["formatted_chars"] += len(segment["text"])
        for message in parse_chatml(segment["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{message['role']}\n{message['content']}\n".encode())
        for span in segment["turns"]:
            if span["in_loss"]:
                loss_text = unescape(
                    segment["text"][span["content_start"] : span["content_end"]]
                )
                counts["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums for reconciliation against the source.

    All values are derived from the formatted text and its loss mask. `turns_sha256` covers the role and content of
    each of the `n_turns` turns, both newline-terminated. `loss_chars` and `loss_sha256` cover the unescaped text
    included in the loss, and `formatted_chars` counts the output's code points. Only multi-segment conversations are
    shuffled, and they are hashed incrementally, one segment at a time.
    """
    schema = StructType(
        [segments.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            {"conv_id": key, **_compute_digest(group)}
            for key, group in groupby(rows, lambda row: row["conv_id"])
        )
        for chunk in batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    is_single_segment = "first_turn = 0 AND is_last"
    multi_segment = (
        segments.where(f"NOT ({is_single_segment})")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return (
        segments.where(is_single_segment)
        .mapInArrow(digest_partition, schema)
        .union(multi_segment.mapInArrow(digest_partition, schema))
    )
