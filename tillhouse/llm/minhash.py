"""Detect near-duplicate documents using MinHash LSH, odd sketches and exact verification.

1. Compute every document's signature in one pass, and deduplicate documents with identical shingle sets.
2. Bucket documents by band hash. Within each bucket, filter pairs by the Hamming distance of their odd sketches, so
   that only the text of candidate documents is shuffled.
3. Verify the candidates on their full shingle sets, and emit only links that merge two components.

A bucket too large for one task is split into slightly overlapping blocks. Each block is first searched on its own,
which connects a group of near-duplicates in linear time. Members still outside their bucket's largest component are
then compared with all others, tile by tile. Buckets are never truncated.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64

from tillhouse.llm.arrays import count_bits, lengths_to_offsets
from tillhouse.llm.columns import row_hash, unused_column_name
from tillhouse.llm.odd_sketch import SIGNATURE_SCHEMA, Sketcher, shingle_sets
from tillhouse.llm.texts import map_texts, iter_text_slices, sanitize_text
from tillhouse.llm.tiles import replicate_to_tiles, skew_aware_join, map_tiles
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import build_key_filter, union_by_name
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.runtime import materialize, materialize_result

_TILE_KEYS = ("bucket", "low", "high")
_MEMBER_COLUMNS = (*_TILE_KEYS, "block", "id", "label", "text_hash", "bands", "sketch")
# When sizing blocks, a document counts as one row, plus one more per this many shingles.
_SHINGLES_PER_PLACE = 8192
# One in this many members is replicated to a second block of its bucket.
_BRIDGE_INTERVAL = 8


def _find_candidate_pairs(
    tile: pa.RecordBatch, max_odd_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's pairs that are not yet connected, have close sketches, and match on no earlier band."""
    labels = tile["label"].to_numpy()
    blocks = tile["block"].to_numpy()
    sketches, bands = (
        tile[name].flatten().to_numpy().reshape(len(tile), -1)
        for name in ("sketch", "bands")
    )
    pair_mask = labels[:, None] < labels
    if tile["low"][0] != tile["high"][0]:
        pair_mask &= blocks[:, None] != blocks
    left, right = np.nonzero(pair_mask)
    is_close = (
        count_bits((sketches[left] ^ sketches[right]).view(np.uint64)) <= max_odd_bits
    )
    left, right = left[is_close], right[is_close]
    is_first_match = (
        bands[left, (bands[left] == bands[right]).argmax(axis=1)]
        == tile["bucket"][0].as_py()
    )
    return left[is_first_match], right[is_first_match]


def _find_candidates(tile: pa.RecordBatch, max_odd_bits: int) -> dict | None:
    left, right = _find_candidate_pairs(tile, max_odd_bits)
    if not len(left):
        return None
    return dict(
        zip(tile.schema.names, tile.take(np.union1d(left, right)).columns, strict=True)
    )


def _verify_tile_links(
    tile: pa.RecordBatch, sketcher: Sketcher, threshold: Fraction
) -> dict | None:
    """Verify candidate pairs by exact Jaccard similarity and return a spanning forest over the matched labels."""
    left, right = _find_candidate_pairs(tile, sketcher.max_odd_bits)
    sets = []
    for text_slice in iter_text_slices(tile["text"]):
        shingles, offsets = shingle_sets(tile["text"][text_slice], sketcher.width)
        sets += np.split(shingles, offsets[1:-1])
    sizes = np.array([len(shingles) for shingles in sets])
    labels = tile["label"].to_numpy()
    merged_labels = labels.copy()
    for row in np.unique(left):
        candidates = right[
            np.searchsorted(left, row) : np.searchsorted(left, row, "right")
        ]
        if len(
            candidates := candidates[merged_labels[candidates] != merged_labels[row]]
        ):
            candidate_shingles = np.concatenate(
                [sets[candidate] for candidate in candidates]
            )
            is_shared = (
                sets[row].take(
                    np.searchsorted(sets[row], candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
            linked = candidates[
                threshold.denominator * intersection_sizes
                >= threshold.numerator * union_sizes
            ]
            merged_labels[np.isin(merged_labels, merged_labels[linked])] = (
                merged_labels[row]
            )
    is_relabeled = merged_labels != labels
    return (
        {"node": labels[is_relabeled], "parent": merged_labels[is_relabeled]}
        if is_relabeled.any()
        else None
    )


def _find_links(
    tiled: DataFrame, texts: DataFrame, sketcher: Sketcher, threshold: Fraction
) -> DataFrame:
    """Select candidates by sketch distance, fetch text for those candidates only, and verify their links."""
    tiled = tiled.select(*_MEMBER_COLUMNS)
    screen_tile = partial(_find_candidates, max_odd_bits=sketcher.max_odd_bits)
    candidates = materialize(
        map_tiles(
            tiled, _TILE_KEYS, screen_tile, ", ".join(map(" ".join, tiled.dtypes))
        )
    )
    if candidates.isEmpty():
        return project(candidates, node="id", parent="id")
    candidate_texts = with_columns(
        build_key_filter(candidates, "id")(texts), text_hash="xxhash64(text)"
    ).distinct()
    verify_tile = partial(_verify_tile_links, sketcher=sketcher, threshold=threshold)
    return map_tiles(
        candidates.join(candidate_texts, ["id", "text_hash"]),
        _TILE_KEYS,
        verify_tile,
        "node long, parent long",
    )


def _bucket_members(unique_sets: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per member of each `bucket` with two or more sets, along with the bucket's number of `blocks`.

    A small group of similar documents collides in most bands, so buckets with identical members are deduplicated,
    keeping the one from the earliest band.
    """
    entries = project(
        unique_sets,
        "posexplode(bands) AS (band, bucket)",
        "set_id",
        places=f"1 + n_shingles DIV {_SHINGLES_PER_PLACE}",
    )
    agg_exprs = {
        "size": "count(*)",
        "places": "sum(places)",
        "members": "bit_xor(xxhash64(set_id))",
        "band": "min(band)",
    }
    shared_buckets = aggregate(entries, "bucket", **agg_exprs).filter("size > 1")
    unique_buckets = aggregate(
        shared_buckets, "members", "size", "places", bucket="min_by(bucket, band)"
    )
    buckets = materialize(
        project(unique_buckets, "bucket", blocks=f"ceil(places / {block_rows})")
    )
    entries = build_key_filter(buckets, "bucket")(entries.select("bucket", "set_id"))
    return materialize(skew_aware_join(entries, buckets, "bucket", "inner", "set_id"))


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block. Some members of block n are replicated to block n // 2 to link the blocks in a tree."""
    assigned = with_columns(
        members, home="pmod(xxhash64(id, bucket), blocks)", label="id"
    )
    is_bridge = f"home > 0 AND pmod(xxhash64(bucket, id), {_BRIDGE_INTERVAL}) = 0"
    replicated = with_columns(
        assigned,
        block=f"explode(if({is_bridge}, array(home, home DIV 2), array(home)))",
    )
    return with_columns(replicated, low="block", high="block")


def _build_unmatched_member_tiles(
    members: DataFrame, roots: DataFrame, block_rows: int
) -> DataFrame:
    """Build tiles that compare the members outside a bucket's largest component with every other member."""
    members = members.join(roots.toDF("id", "label"), "id", "left")
    members = with_columns(
        members,
        label="coalesce(label, id)",
        places=f"1 + n_shingles DIV {_SHINGLES_PER_PLACE}",
    )
    members = materialize(members)
    component_sizes = aggregate(members, "bucket", "label", places="sum(places)")
    buckets = aggregate(
        component_sizes,
        "bucket",
        main="max_by(label, struct(places, label))",
        main_blocks=f"ceil(max(places) / {block_rows})",
        stray_blocks=f"ceil((sum(places) - max(places)) / {block_rows})",
    )
    members = skew_aware_join(
        members, buckets.filter("stray_blocks > 0"), "bucket", "inner", "id"
    )
    hash_expr = "xxhash64(id, bucket)"
    block_expr = f"if(label = main, stray_blocks + pmod({hash_expr}, main_blocks), pmod({hash_expr}, stray_blocks))"
    return replicate_to_tiles(
        with_columns(members, block=block_expr),
        "stray_blocks + if(label = main, 0, main_blocks)",
    )


def _find_components(
    texts: DataFrame, sketcher: Sketcher, threshold: Fraction, block_rows: int
) -> DataFrame:
    signature_col = map_texts(sketcher.sign, "text", SIGNATURE_SCHEMA).alias(
        "signature"
    )
    doc_signatures = texts.select(
        "id", xxhash64("text").alias("text_hash"), signature_col
    )
    doc_signatures = materialize(
        doc_signatures.select("id", "text_hash", "signature.*")
    )
    valid = doc_signatures.filter("id IS NOT NULL AND n_shingles > 0")
    first_doc_expr = "min_by(struct(id, text_hash, n_shingles, bands, sketch), struct(id, text_hash))"
    unique_sets = aggregate(
        valid, "fingerprint", first=first_doc_expr, copies="count(*)"
    ).select("fingerprint", "copies", "first.*")
    unique_sets = materialize(
        with_columns(unique_sets, set_id="monotonically_increasing_id()")
    )

    duplicates = project(unique_sets.filter("copies > 1"), "fingerprint", parent="id")
    exact_links = skew_aware_join(
        project(valid, "fingerprint", node="id"),
        duplicates,
        "fingerprint",
        "inner",
        "node",
    )
    members = _bucket_members(unique_sets, block_rows)
    signatures = build_key_filter(members, "set_id")(
        unique_sets.drop("fingerprint", "copies")
    )
    links = _find_links(
        _build_intra_block_tiles(members.join(signatures, "set_id")),
        texts,
        sketcher,
        threshold,
    )
    roots = find_component_roots(
        union_by_name([exact_links.drop("fingerprint"), links]), "node", "parent"
    )

    if not (oversized := members.filter("blocks > 1")).isEmpty():
        tiled = _build_unmatched_member_tiles(
            oversized.join(signatures, "set_id"), roots, block_rows
        )
        roots = find_component_roots(
            union_by_name([roots, _find_links(tiled, texts, sketcher, threshold)]),
            "node",
            "parent",
        )

    labeled = skew_aware_join(
        doc_signatures.select("id", "n_shingles"),
        roots.toDF("id", "root"),
        "id",
        "left",
        "n_shingles",
    )
    return project(
        labeled,
        "id",
        "n_shingles",
        component_id="coalesce(root, id)",
        kept="root IS NULL",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    miss_rate: float = 1e-6,
    block_rows: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each row's id, `n_shingles`, `component_id` (the component's smallest id) and `kept` (true for that id).

    Documents are linked if the Jaccard similarity of their word shingle sets is at least `threshold`, using exact
    integer arithmetic. Text is split on ASCII whitespace, A-Z is lowercased, and shingles are identified by 64-bit
    hashes. No pair below the threshold is linked; a pair exactly at it is missed with probability about twice
    `miss_rate`. `block_rows` bounds a task's memory and does not change the result.

    A text with fewer than `shingle_words` words is one shingle. Null or blank text has no shingles and is never linked.
    A row with a null id is also never linked, and is kept with a null component. Rows with the same id count as one
    document with the links of all its texts, and each gets a result row. Other columns are ignored, and empty input
    returns an empty result.
    """
    sketcher = Sketcher(shingle_words, threshold, miss_rate)
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    groups = materialize_result(
        docs.sparkSession,
        lambda: _find_components(texts, sketcher, exact_threshold, block_rows),
    )
    return groups.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep one row of `docs` per group from `near_duplicate_groups`, preserving all columns.

    If several rows share a kept id, the row hash is used as a tiebreaker. All rows with a null id are kept.
    """
    dropped_ids = (
        near_duplicate_groups(docs, id_column=id_column, **options)
        .filter("NOT kept")
        .select(id_column)
    )
    rank_column = unused_column_name(docs, "copy")
    has_id = col(id_column).isNotNull()
    id_window = Window.partitionBy(id_column).orderBy(row_hash(docs))
    deduplicated = (
        docs.filter(has_id)
        .withColumn(rank_column, row_number().over(id_window))
        .filter(col(rank_column) == 1)
        .drop(rank_column)
    )
    return docs.filter(~has_id).unionByName(
        deduplicated.join(dropped_ids.distinct(), id_column, "left_anti")
    )
