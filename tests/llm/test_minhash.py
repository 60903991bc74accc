import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    WORDS,
    make_conflicting_columns,
    make_documents_df,
    get_component_min_ids,
    run_sql,
)
from tests.support import collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.arrays import count_bits
from tillhouse.llm.expected_sql import TEXT_DUPLICATES_SQL
from tillhouse.llm.minhash import drop_near_duplicates, near_duplicate_groups
from tillhouse.llm.odd_sketch import Sketcher, shingle_sets


def reference_shingles(text, shingle_words):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_words])
        for start in range(max(len(words) - shingle_words + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts, shingle_words, threshold_percent):
    doc_shingles = [reference_shingles(text, shingle_words) for text in texts]
    pairs = combinations(
        (doc_id for doc_id, shingles in enumerate(doc_shingles) if shingles), 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(doc_shingles[a] & doc_shingles[b])
        >= threshold_percent * len(doc_shingles[a] | doc_shingles[b])
    ]
    return [
        (doc_id, len(doc_shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(
            get_component_min_ids(len(doc_shingles), edges)
        )
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(WORDS)
    return words


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x1c\xa0\0", max_size=30), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, shingle_words):
    shingles, offsets = shingle_sets(pa.array(texts), shingle_words)
    hashed_sets = list(map(set, np.split(shingles, offsets[1:-1])))
    reference_sets = [reference_shingles(text, shingle_words) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@pytest.mark.parametrize("shared, tolerance", [(170, 0.03), (190, 0.02), (200, 1e-9)])
def test_odd_sketches_estimate_high_similarities(shared, tolerance):
    sketcher = Sketcher(1, 0.85, 1e-6)
    unique_per_doc = (200 - shared) // 2
    word_ranges = range(shared + unique_per_doc), range(unique_per_doc, 200)
    texts = [
        " ".join(f"{pair}-{word}" for word in word_range)
        for pair in range(200)
        for word_range in word_ranges
    ]
    sketches = (
        sketcher.sign(pa.array(texts))
        .field("sketch")
        .flatten()
        .to_numpy()
        .reshape(200, 2, -1)
    )
    odd_bits = count_bits((sketches[:, 0] ^ sketches[:, 1]).view(np.uint64))
    assert (
        np.sqrt(np.mean((sketcher.similarity(odd_bits) - shared / 200) ** 2))
        < tolerance
    )
    assert odd_bits.max() <= sketcher.max_odd_bits


def test_chains_dense_clusters_and_borderline_pairs_match_brute_force(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    base_words = rng.sample(WORDS, 100)
    shared_prefix = rng.sample(WORDS, 60)
    texts = [
        apply_random_edits(rng, base_words, rng.choice([0, 1, 1, 2, 3, 4]))
        for _ in range(120)
    ]
    texts += [
        shared_prefix + rng.sample(WORDS, rng.choice([4, 6, 9, 40])) for _ in range(60)
    ]
    chain = [rng.sample(WORDS, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    # The last two pairs share 17 of 20 shingles (exactly the threshold) and 16 of 19 (just below it).
    texts += [*chain, WORDS[:22], WORDS[:19], WORDS[100:121], WORDS[100:118]]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    result_df = near_duplicate_groups(
        make_documents_df(spark, texts), 3, 0.85, block_rows=8
    )
    assert collect_sorted_tuples(result_df) == brute_force_duplicate_groups(
        texts, 3, 85
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    texts = [
        None,
        None,
        "",
        " \n",
        "Hi",
        "hI\t",
        "É",
        "é",
        "hi there",
        long_text,
        long_text + " more",
        "x" * 10**6,
    ]
    docs = make_documents_df(
        spark,
        texts,
        **make_conflicting_columns(
            len(texts), "id", "kept", "bucket", "signature", "n_shingles"
        ),
    )
    assert collect_sorted_tuples(
        near_duplicate_groups(docs)
    ) == brute_force_duplicate_groups(texts, 5, 80)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (3, "c"),
        (3, "d"),
        (4, "d"),
        (None, "c"),
        (None, "c"),
        (5, None),
    ]
    ids, texts = zip(*rows)
    docs = make_documents_df(
        spark, texts, ids, **make_conflicting_columns(len(rows), "copy", "kept")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "copy") == [
        (doc_id, "clash") for doc_id in (None, None, 1, 3, 5)
    ]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(near_duplicate_groups(make_documents_df(spark, []))) == []
    )


def test_text_duplicates_match_reference_sql(spark, data_dir):
    assert collect_sorted_tuples(queries.text_duplicates(spark, data_dir)) == sorted(
        run_sql(TEXT_DUPLICATES_SQL, data_dir).fetchall()
    )
