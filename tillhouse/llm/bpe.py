"""Byte-level BPE encoding and decoding with Spark higher-order functions, matching the output of tiktoken.

`merge_word` folds the ranked merges over a word's byte array, looking up ranks in a literal map. It runs on distinct
words only: each block of documents is dictionary-encoded first, and the corpus's most frequent words are encoded once
and shared across tasks. The documents themselves are never shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    arrow_udf,
    col,
    desc,
    explode,
    flatten,
    get,
    lit,
    raise_error,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tillhouse.functions.literals import Sql
from tillhouse.llm.arrays import to_list_array
from tillhouse.llm.columns import quoted_col, unused_column_name
from tillhouse.llm.pretokenizer import character_classes, split_words
from tillhouse.llm.texts import iter_text_slices, text_bytes, sanitize_text

# The fold is quadratic in a word's byte length. Longer words use an equivalent heap-based merge.
LONGEST_FOLDED_WORD = 256
_BLOCK_BYTES = 1 << 21
_SHARED_WORDS_TASK_THRESHOLD = 6
_ID_BITS = 24
_WORD_TABLE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})


def _merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return a word's token ids after all BPE merges except any that would collapse it into a single token."""
    size = len(word)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = []

    def push_merge_candidate(start: int) -> None:
        if start >= 0 and next_start[start] < size:
            end = next_start[next_start[start]]
            if end - start < size and (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, next_start[start], end))

    for start in range(size):
        push_merge_candidate(start)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if next_start[start] == boundary and next_start[boundary] == end:
            next_start[start], next_start[boundary], prev_start[end] = end, None, start
            push_merge_candidate(prev_start[start])
            push_merge_candidate(start)
    return [
        ranks[word[start:end]]
        for start, end in enumerate(next_start[:size])
        if end is not None
    ]


class Vocabulary:
    """A BPE vocabulary that maps byte sequences to ranks, which are also their token ids.

    A merged token is always formed from the same two smaller tokens. `merges` maps each such pair of ids to its rank.
    `unreachable` lists the tokens that no merge produces, which are used only when they match a whole word.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        subtoken_ids = {token: tuple(_merge_by_heap(token, ranks)) for token in ranks}
        self.merges = {
            ids: ranks[token] for token, ids in subtoken_ids.items() if len(ids) == 2
        }
        self.unreachable = [
            token for token, ids in subtoken_ids.items() if len(ids) > 2
        ]

    @classmethod
    def from_file(cls, path: str | PathLike) -> Vocabulary:
        """Read a `.tiktoken` file, which has a base64-encoded token and its rank on each line."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def _with_literal(df: DataFrame, name: str, values: pa.Array) -> DataFrame:
    """Add a large constant array column as a scalar subquery, which Spark replaces with a literal at query start.

    Unlike one created with `lit`, this literal is a single compact buffer and is omitted from all query plan strings.
    """
    constant_df = df.sparkSession.createDataFrame(
        pa.table({name: to_list_array([0, len(values)], values)})
    )
    return df.withColumn(name, constant_df.scalar())


def _let(body: Sql, **bindings: Sql) -> Sql:
    """Build a SQL let expression in which each binding is evaluated once and visible to later bindings and `body`.

    Uses `aggregate` because, unlike `transform`, it does not copy the values.
    """
    for name, value in reversed(bindings.items()):
        body = f"aggregate(array(), {value}, (held, nothing) -> held, {name} -> {body})"
    return body


def _with_rank_map(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the literal `rank_map` column, which maps each mergeable pair to the packed entry used by `merge_word`.

    Spark map lookups are linear, so the map is split into small shards by the XOR of both ids, keyed by the left id.
    """
    shards = [{} for _ in range(1 << max(vocabulary.ranks.values()).bit_length())]
    for (left, right), rank in vocabulary.merges.items():
        shards[left ^ right][left] = rank << _ID_BITS | left
    shard_maps = pa.array(
        [shard or None for shard in shards], pa.map_(pa.int32(), pa.int64())
    )
    return _with_literal(df, "rank_map", shard_maps)


def merge_word(byte_ids: str, rank_map: str) -> Sql:
    """Build a SQL expression that applies all possible BPE merges to a word's byte ids and returns its token ids.

    The accumulator has one packed entry per token: its id in the low bits, and the rank of merging it with the next
    token in the high bits. The minimum entry (leftmost on ties) is therefore the next merge. Each step applies that
    merge and re-ranks the two adjacent pairs.
    """
    id_mask = (1 << _ID_BITS) - 1
    no_merge_sentinel = f"{id_mask << _ID_BITS}L"

    def lookup_entry(left: Sql, right: Sql) -> Sql:
        return f"coalesce({rank_map}[{left} ^ {right}][{left}], {no_merge_sentinel} + {left})"

    def unpack_id(entry: Sql) -> Sql:
        return f"int({entry} & {id_mask}L)"

    reranked_entries = f"array({lookup_entry('before', 'merged')}, {lookup_entry('merged', unpack_id('get(pieces, at + 1)'))})"
    merge_expr = _let(
        f"flatten(array(slice(pieces, 1, at - 2), {reranked_entries}, slice(pieces, at + 2, {LONGEST_FOLDED_WORD})))",
        at="int(array_position(pieces, best))",
        merged=f"int(shiftright(best, {_ID_BITS}))",
        before=unpack_id("pieces[at - 2]"),
    )
    # Prepend a null sentinel so that every merge has a left neighbour.
    initial_state = f"array_prepend(transform({byte_ids}, (id, at) -> {lookup_entry('id', f'get({byte_ids}, at + 1)')}), bigint(NULL))"
    step_expr = _let(
        f"if(best < {no_merge_sentinel}, {merge_expr}, pieces)",
        best="array_min(pieces)",
    )
    ids_expr = f"transform(slice(pieces, 2, {LONGEST_FOLDED_WORD}), piece -> {unpack_id('piece')})"
    return f"aggregate({byte_ids}, {initial_state}, (pieces, turn) -> {step_expr}, pieces -> {ids_expr})"


def _as_byte_ids(words: pa.Array, byte_ids: np.ndarray) -> pa.ListArray:
    data, offsets = text_bytes(words)
    return to_list_array(offsets, byte_ids.take(data))


def _encode_frequent_words(
    texts_df: DataFrame, vocabulary: Vocabulary, sample_rows: int, max_words: int
) -> pa.Table:
    """Return up to `max_words` of the most frequent short words in a sample of the texts, with their token ids."""
    char_classes = character_classes()
    byte_ids = vocabulary.byte_ids

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    {
                        "word": split_words(batch["text"][row_slice], char_classes)
                        .flatten()
                        .unique()
                    }
                )

    def to_byte_ids(words: pa.Array) -> pa.Array:
        return _as_byte_ids(words, byte_ids)

    sample_df = texts_df.sample(
        min(1.0, sample_rows / max(texts_df.count(), 1)), seed=0
    )
    word_counts_df = (
        sample_df.mapInArrow(extract_distinct_words, "word binary")
        .filter("length(word) <= 32")
        .groupBy("word")
        .count()
    )
    top_words_df = (
        word_counts_df.filter("count > 1")
        .orderBy(desc("count"), "word")
        .limit(max_words)
        .repartition(_SHARED_WORDS_TASK_THRESHOLD)
    )
    unmerged_df = top_words_df.select(
        "word", arrow_udf(to_byte_ids, "array<int>")("word").alias("bytes")
    )
    ids_expr = _let(merge_word("bytes", "ranks"), ranks="rank_map")
    return (
        _with_rank_map(unmerged_df, vocabulary)
        .selectExpr("word", f"{ids_expr} AS ids")
        .toArrow()
        .cast(_WORD_TABLE_SCHEMA)
    )


def _encode_unfolded_words(
    words: Sequence[bytes], ranks: Mapping[bytes, int]
) -> pa.Table:
    """Compute token ids in Python for the few words that bypass the SQL fold."""
    ids = [
        [ranks[word]] if word in ranks else _merge_by_heap(word, ranks)
        for word in words
    ]
    return pa.table([words, ids], schema=_WORD_TABLE_SCHEMA)


class _BlockEncoder:
    """Dictionary-encodes documents into a block: the distinct words that still need merging, and their positions."""

    def __init__(self, vocabulary: Vocabulary, frequent_words: pa.Table):
        self._ranks = vocabulary.ranks
        self._byte_ids = vocabulary.byte_ids
        self._classes = character_classes()
        self._known = pa.concat_tables(
            [
                _encode_unfolded_words(vocabulary.unreachable, self._ranks),
                frequent_words,
            ]
        ).combine_chunks()

    def block(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return a single-row batch containing the `docs` and their uncached `words` as byte ids.

        Each document is a list of segments. A segment is either the index of an uncached word or a run of cached ids.
        """
        doc_words = split_words(batch["text"], self._classes)
        dict_encoded = doc_words.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        word_indices = dict_encoded.indices.to_numpy()
        cache = self._known
        if long_words := words.filter(
            pc.greater(pc.binary_length(words), LONGEST_FOLDED_WORD)
        ).to_pylist():
            cache = pa.concat_tables(
                [cache, _encode_unfolded_words(long_words, self._ranks)]
            )
        cache_indices = pc.index_in(words, cache["word"].combine_chunks())
        cached_ids = (
            cache["ids"].take(cache_indices).combine_chunks().take(word_indices)
        )
        is_uncached = cache_indices.is_null().to_numpy(zero_copy_only=False)

        is_boundary = np.append(is_uncached[word_indices], True) | np.insert(
            is_uncached[word_indices], 0, True
        )
        is_boundary[doc_words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        cached_runs = to_list_array(
            cached_ids.offsets.take(boundaries), cached_ids.values
        )
        uncached_indices = np.where(
            is_uncached, np.cumsum(is_uncached, dtype=np.int32) - 1, -1
        )[word_indices[boundaries[:-1]]]
        docs = batch.drop_columns("text")
        doc_offsets = np.searchsorted(boundaries, doc_words.offsets)
        for name, values in {"runs": cached_runs, "indexes": uncached_indices}.items():
            docs = docs.append_column(name, to_list_array(doc_offsets, values))
        columns = {
            "docs": docs.to_struct_array(),
            "words": _as_byte_ids(words.filter(is_uncached), self._byte_ids),
        }
        return pa.record_batch(
            {
                name: to_list_array([0, len(values)], values)
                for name, values in columns.items()
            }
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    shared_words: int = 400_000,
    sample_rows: int = 30_000,
) -> DataFrame:
    """Tokenize each row's full text without special tokens, returning the `keep` columns and `token_ids`.

    Texts are split into words by `pretokenizer.PATTERN`. Up to `shared_words` frequent words, sampled from about
    `sample_rows` rows, are encoded once and broadcast. This is only an optimization: all other words are encoded
    within their block, and neither setting affects the token ids.

    Null or empty text produces an empty array. Duplicate rows and rows with null ids are encoded normally. Columns
    not in `keep` are dropped, and empty input produces empty output.
    """
    aliases = [f"kept_{i}" for i in range(len(keep))]
    texts_df = docs.select(*map(quoted_col, keep), sanitize_text(text_column)).toDF(
        *aliases, "text"
    )
    frequent_words = _encode_frequent_words(
        texts_df.select("text"), vocabulary, sample_rows, shared_words
    )
    encoder = _BlockEncoder(vocabulary, frequent_words)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _BLOCK_BYTES):
                yield encoder.block(batch[row_slice])

    int_array_type = ArrayType(IntegerType())
    doc_schema = (
        StructType(texts_df.schema.fields[:-1])
        .add("runs", ArrayType(int_array_type))
        .add("indexes", int_array_type)
    )
    blocks_df = texts_df.mapInArrow(
        to_blocks,
        StructType()
        .add("docs", ArrayType(doc_schema))
        .add("words", ArrayType(int_array_type)),
    )
    segments_expr = "zip_with(doc.runs, doc.indexes, (run, index) -> if(index < 0, run, ids[index])) AS stretches"
    encoded_docs_expr = _let(
        f"transform(docs, doc -> struct({''.join(f'doc.{alias} AS {alias}, ' for alias in aliases)}{segments_expr}))",
        ranks="rank_map",
        ids=f"transform(words, word -> {merge_word('word', 'ranks')})",
    )
    encoded_df = _with_rank_map(blocks_df, vocabulary).selectExpr(
        f"inline({encoded_docs_expr})"
    )
    passthrough_cols = [
        col(alias).alias(name)
        for alias, name in zip(aliases, keep, strict=True)
        if name != "token_ids"
    ]
    return encoded_df.select(*passthrough_cols, flatten("stretches").alias("token_ids"))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_column: str = "token_ids",
    bytes_column: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids into a binary column. Cast it to string to get text.

    Null input produces null, an unknown id raises an error, and an existing `bytes_column` is overwritten.
    """
    tokens_by_id = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        tokens_by_id[rank] = token
    has_unknown_id = (array_min(ids_column) < 0) | (
        array_max(ids_column) >= len(tokens_by_id)
    )
    if unassigned_ids := [
        rank for rank, token in enumerate(tokens_by_id) if token is None
    ]:
        has_unknown_id |= arrays_overlap(ids_column, lit(unassigned_ids))
    lookup_column = unused_column_name(df, "pieces")
    # A token may be a partial UTF-8 character. Spark strings preserve such bytes, and `array_join` requires strings.
    joined_tokens = array_join(
        transform(ids_column, lambda rank: get(lookup_column, rank)).cast(
            "array<string>"
        ),
        "",
    )
    decoded = when(
        has_unknown_id, raise_error(lit("A token id is not in the vocabulary."))
    ).otherwise(joined_tokens)
    # The explode stops Spark from collapsing this into an earlier projection, which would copy the literal per row.
    barrier_df = df.withColumn(ids_column, explode(array(ids_column)))
    with_lookup_df = _with_literal(
        barrier_df, lookup_column, pa.array(tokens_by_id, pa.binary())
    )
    return with_lookup_df.withColumn(bytes_column, decoded.cast("binary")).drop(
        lookup_column
    )
