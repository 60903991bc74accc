import numpy as np
import pyarrow as pa

from tests.llm.support import (
    make_conflicting_columns,
    make_embeddings_df,
    get_component_min_ids,
    run_sql,
)
from tests.support import collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.embedding_dedup import (
    SignSketcher,
    SpillForest,
    embedding_duplicate_groups,
)
from tillhouse.llm.expected_sql import EMBEDDING_DUPLICATES_SQL
from tillhouse.llm.vectors import normalize_rows


def test_dense_clusters_duplicates_and_borderline_pairs_match_brute_force(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.standard_normal((300, 32)))
    dense_cluster = base_vectors[0] + rng.normal(0, 0.035, (250, 32))
    borderline = base_vectors[1:150] + rng.normal(0, 0.058, (149, 32))
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                borderline,
                dense_cluster[:3].repeat(9, 0),
                7 * base_vectors[200:203],
            ]
        )
    )
    unit_vectors = normalize_rows(vectors.astype(np.float32).astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = get_component_min_ids(
        len(unit_vectors), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(component_ids)
    ]
    assert (
        collect_sorted_tuples(
            embedding_duplicate_groups(
                make_embeddings_df(spark, vectors.astype(np.float32)), leaf_rows=32
            )
        )
        == expected
    )


def test_deep_forest_recalls_threshold_pairs_with_few_false_positives():
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.standard_normal((2000, 64)))
    unrelated = rng.standard_normal((2000, 64))
    orthogonal = normalize_rows(
        unrelated - base_vectors * (base_vectors * unrelated).sum(axis=1, keepdims=True)
    )
    forest = SpillForest(
        10**7, 64, 0.95, leaf_rows=512, spill=0.08, miss_rate=0.01, seed=0
    )
    leaves = [
        forest.leaves(pa.array(list(vectors))).to_pylist()
        for vectors in (base_vectors, 0.95 * base_vectors + 0.3122 * orthogonal)
    ]
    assert np.mean([bool({*a} & {*b}) for a, b in zip(*leaves)]) >= 0.985
    assert np.mean([bool({*a} & {*b}) for a, b in zip(leaves[0], leaves[0][1:])]) < 0.05


def test_sketches_accept_threshold_pairs_and_reject_unrelated_pairs():
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((5000, 64)))
    unrelated = rng.standard_normal((5000, 64))
    orthogonal = normalize_rows(
        unrelated - base_vectors * (base_vectors * unrelated).sum(axis=1, keepdims=True)
    )
    sketcher = SignSketcher(64, 0.95, miss_rate=1e-6, seed=0)
    base_sketches, similar_sketches, unrelated_sketches = (
        [
            int.from_bytes(sketch)
            for sketch in sketcher.sketches(pa.array(list(vectors))).to_pylist()
        ]
        for vectors in (
            base_vectors,
            0.95 * base_vectors + 0.3122 * orthogonal,
            unrelated,
        )
    )
    assert (
        max((a ^ b).bit_count() for a, b in zip(base_sketches, similar_sketches))
        <= sketcher.max_distance
    )
    assert (
        np.mean(
            [
                (a ^ b).bit_count() <= sketcher.max_distance
                for a, b in zip(base_sketches, unrelated_sketches)
            ]
        )
        < 0.001
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (7, [3e38, 0]),
        (8, [1e-40]),
        (8, [1e-40]),
        (9, None),
        (9, [0, 1]),
        (None, [0, 1]),
    ]
    ids, vectors = zip(*rows)
    result_df = embedding_duplicate_groups(
        make_embeddings_df(
            spark,
            vectors,
            ids,
            **make_conflicting_columns(len(rows), "id", "vector", "kept")
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (None, *range(7))]
    assert collect_sorted_tuples(result_df) == [
        *singletons,
        (7, 1, 7, True),
        (8, 1, 7, False),
        (9, 0, 9, True),
    ]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(embedding_duplicate_groups(make_embeddings_df(spark, [])))
        == []
    )


def test_embedding_duplicates_match_reference_sql(spark, data_dir):
    expected = sorted(run_sql(EMBEDDING_DUPLICATES_SQL, data_dir).fetchall())
    assert (
        collect_sorted_tuples(queries.embedding_duplicates(spark, data_dir)) == expected
    )
