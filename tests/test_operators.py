import random
from collections import Counter

import pytest

from tests.support import make_df, override_spark_conf, collect_sorted_tuples
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.dedupe import keep_first, keep_latest
from tillhouse.operators.joins import salted_join, exclude_existing_keys
from tillhouse.operators.numbering import number_in_groups, number_rows, top_values
from tillhouse.operators.ranges import KeyRanges
from tillhouse.operators.skew import find_hot_keys

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows share one hot key and a fifth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 < 7 THEN string(id % 500) END AS key"
    return spark.range(0, NUM_ROWS, 1, 5).selectExpr(
        "id", key_expr, "string(id % 2) AS side", "hash(id) AS shuffled"
    )


def max_partition_fraction(df):
    return (
        max(Counter(collect_sorted_tuples(df, "spark_partition_id()")).values())
        / NUM_ROWS
    )


def test_keep_first_and_keep_latest_preserve_entire_rows(spark):
    df = make_df(
        spark,
        key=["a", "a", "a", None, None],
        _ord=[9, 2**40, -3, 5, 4],
        day=["2", "2", "1", None, "0"],
    )
    assert collect_sorted_tuples(keep_first(df, "key", copies="count(*)")) == [
        (None, 4, "0", 2),
        ("a", -3, "1", 3),
    ]
    assert collect_sorted_tuples(keep_latest(df, "key", by="day")) == [
        (None, 4, "0"),
        ("a", 9, "2"),
    ]


def test_only_dominant_keys_are_hot(skewed, as_on_a_cluster):
    hot_keys = find_hot_keys(skewed, "key", "id")
    assert (len(hot_keys["key"]), len(hot_keys["id"])) == (2, 0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(
    spark, skewed, as_on_a_cluster, how
):
    lookup_df = make_df(spark, key=["hot", "1", None], value=[1, 2, 3])
    salted_df = salted_join(
        skewed, lookup_df, "key", how, find_hot_keys(skewed, "key")["key"], "id"
    )
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(salted_df) < 0.25


def test_ordered_numbering_spans_partitions(skewed, as_on_a_cluster):
    numbered_df = number_rows(
        skewed, "n", ["shuffled", "id"], start=2**33, skip="key IS NULL"
    )
    assert len(numbered_df.inputFiles()) == 8
    row_numbers = [
        n
        for _, _, n in collect_sorted_tuples(
            numbered_df.filter("key IS NOT NULL"), "shuffled", "id", "n"
        )
    ]
    assert row_numbers == list(range(2**33, 2**33 + len(row_numbers)))
    assert numbered_df.filter("n IS NULL").count() == NUM_ROWS - len(row_numbers)


def test_unordered_numbering_has_no_gaps_despite_empty_partitions(skewed):
    numbered_df = number_rows(skewed.filter("id BETWEEN 700 AND 800 OR id > 2900"), "n")
    assert collect_sorted_tuples(numbered_df, "n") == [(n,) for n in range(1, 201)]
    assert number_rows(skewed.filter("false"), "n", ["id"]).count() == 0


def test_huge_group_numbering_matches_standard_and_balances_partitions(
    skewed, as_on_a_cluster
):
    group_keys = {"in_key": ["key"], "in_side": ["key", "side"]}
    standard_df, huge_mode_df = (
        number_in_groups(skewed, group_keys, ["shuffled", "id"], huge=huge)
        for huge in (False, True)
    )
    assert collect_sorted_tuples(huge_mode_df) == collect_sorted_tuples(standard_df)
    assert (
        max_partition_fraction(huge_mode_df)
        < 0.25
        < max_partition_fraction(standard_df)
    )


def test_exclude_existing_keys_is_null_safe(spark):
    df = make_df(spark, a=[1, 1, None, None], b=["x", None, "x", None])
    assert collect_sorted_tuples(
        exclude_existing_keys(df, df.filter("b IS NULL"), "a", "b")
    ) == [(None, "x"), (1, "x")]


def test_top_values_break_ties_with_nulls_last(spark):
    df = make_df(spark, kind=[None, None, "b", "b", "B", "B", "c"])
    assert collect_sorted_tuples(top_values(df, "kind", 3)) == [
        (1, "B", 2),
        (2, "b", 2),
        (3, None, 2),
    ]


@pytest.mark.parametrize("edges_per_task", [7, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, as_on_a_cluster, edges_per_task
):
    rng = random.Random(5)
    nodes = [f"n{n}" for n in rng.sample(range(10**6), 900)]
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((node, "zz") for node in nodes[300:600]),
        ("self", "self"),
    ]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(200)] * 2
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))

    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        edges_df = make_df(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
        roots_df = find_component_roots(edges_df, "a", "b", edges_per_task)

    assert collect_sorted_tuples(roots_df) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.mark.parametrize(
    "keys",
    [[], [None], ["", "a", None, "O'1\\"], [f"O{n**4:012d}" for n in range(999)]],
)
def test_bounded_number_of_ranges_covers_all_keys(spark, keys):
    df = spark.createDataFrame([(key,) for key in keys], "id string")
    ranges = KeyRanges.of(df, "id")
    assert len(ranges.spans) <= 32 and df.filter(ranges.condition("id")).count() == len(
        keys
    )
