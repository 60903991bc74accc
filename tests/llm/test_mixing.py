from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_conflicting_columns, make_documents_df
from tests.support import collect_sorted_tuples
from tillhouse.llm import mixing, queries
from tillhouse.llm.mixing import Mixture, mix_sources, schedule_period, tempered_mixture


def assert_always_within_one_block(schedule, weights):
    block_counts = Counter()
    for num_slots, source in enumerate(schedule, 1):
        block_counts[source] += 1
        assert all(
            abs(
                block_counts[name] - Fraction(num_slots * weight, sum(weights.values()))
            )
            < 1
            for name, weight in weights.items()
        )


def make_corpus(spark, **source_sizes):
    sources = [
        None if name == "unknown" else name
        for name, size in source_sizes.items()
        for _ in range(size)
    ]
    return make_documents_df(spark, ["text"] * len(sources), source=sources)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=8))
def test_schedule_keeps_sources_within_one_block_of_target_share(weights):
    assert_always_within_one_block(
        [stream for stream, _ in schedule_period(weights)] * 2, dict(enumerate(weights))
    )


def test_blocks_stay_in_windows_until_source_exhausted_regardless_of_partitioning(
    spark, as_on_a_cluster
):
    docs = make_corpus(spark, web=900, books=61, code=50, unknown=40)
    mixture = Mixture({"web": 7, "books": 2}, others=1)
    rows = mix_sources(docs, mixture, block_rows=3).orderBy("position").collect()
    assert [row.position for row in rows] == list(
        range(len({row.doc_id for row in rows}))
    )
    assert all(
        row.release <= row.slot < row.deadline and row.slot == row.position // 3
        for row in rows
    )
    streams = [row.source if row.source in mixture.parts else "others" for row in rows]
    assert (
        streams[::3] == streams[1::3] == streams[2::3] and streams.count("books") == 60
    )
    assert_always_within_one_block(streams[::3], {**mixture.parts, "others": 1})
    assert (
        mix_sources(docs.repartition(3), mixture, block_rows=3)
        .orderBy("position")
        .collect()
        == rows
    )


def test_longer_mix_oversamples_small_sources_by_epoch(spark):
    mixed_df = mix_sources(
        make_corpus(spark, web=100, books=4, junk=9),
        Mixture({"web": 1, "books": 1}),
        slots=20,
    )
    counts = Counter(
        (source, epoch)
        for source, epoch, _ in set(
            collect_sorted_tuples(mixed_df, "source", "epoch", "doc_id")
        )
    )
    assert counts == {("web", 0): 10, ("books", 0): 4, ("books", 1): 4, ("books", 2): 2}


def test_tempering_downsamples_only_large_sources_regardless_of_period_length(
    spark, monkeypatch
):
    docs = make_corpus(spark, web=400, books=90, a=3, b=3, unknown=4)
    assert tempered_mixture(docs) == Mixture(
        {"web": 200, "books": 90, "a": 3, "b": 3}, others=4
    )
    monkeypatch.setattr(mixing, "_BATCH_SLOTS", 30)
    assert tempered_mixture(docs) == Mixture(
        {"web": 200, "books": 90, "a": 3, "b": 3}, others=4
    )


def test_large_corpus_fills_every_source_quota(spark):
    docs = make_corpus(spark, web=200_000, books=40_001, code=5, tiny=1, unknown=1)
    mixed = (
        mix_sources(docs, tempered_mixture(docs))
        .toArrow()
        .sort_by("position")
        .to_pydict()
    )
    quotas = {"web": 97_982, "books": 40_001, "code": 5, "tiny": 1, None: 1}
    assert Counter(mixed["source"][: sum(quotas.values())]) == quotas
    assert mixed["position"] == list(range(len(set(mixed["doc_id"]))))
    assert_always_within_one_block(mixed["source"], quotas)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4) | st.integers(0, 90), min_size=1, max_size=14),
    st.integers(1, 60),
)
def test_backlog_at_batch_boundaries_matches_full_schedule(weights, batch_size):
    schedule = schedule_period(weights)
    backlog = [False] * len(weights)
    for start in range(0, len(schedule), batch_size):
        batch = range(start, min(start + batch_size, len(schedule)))
        backlog = mixing._next_backlog(
            weights, batch, backlog, mixing._local_backlog(weights, batch)
        )
        pending_streams = {
            stream
            for stream, block in schedule[batch.stop :]
            if block * len(schedule) // weights[stream] < batch.stop
        }
        assert backlog.tolist() == [
            stream in pending_streams for stream in range(len(weights))
        ]


def test_batched_scheduling_matches_unbatched_mix(spark, as_on_a_cluster, monkeypatch):
    docs = make_corpus(
        spark, unknown=2, **{f"source{rank}": 601 // rank for rank in range(1, 90)}
    )
    mixture = tempered_mixture(docs)
    expected = collect_sorted_tuples(mix_sources(docs, mixture))
    monkeypatch.setattr(mixing, "_BATCH_SLOTS", 30)
    assert collect_sorted_tuples(mix_sources(docs, mixture)) == expected


def test_handles_edge_case_rows(spark):
    conflicting_columns = make_conflicting_columns(
        4, "slot", "doc", "draw", "stream", "rank"
    )
    docs = make_documents_df(
        spark,
        [None, "", "x" * 10**6, "x" * 10**6],
        [None, 1, 2, 2],
        source=[None, "", "a", "a"],
        **conflicting_columns,
    )
    mixed_df = mix_sources(docs, tempered_mixture(docs))
    assert collect_sorted_tuples(mixed_df, "slot", "doc", "`odd.``name`") == [
        (slot, "clash", "clash") for slot in range(4)
    ]
    assert collect_sorted_tuples(mixed_df, "doc_id") == [(None,), (1,), (2,), (2,)]
    for mixture in (tempered_mixture(docs.limit(0)), Mixture({"a": 1})):
        assert collect_sorted_tuples(mix_sources(docs.limit(0), mixture)) == []
    with pytest.raises(ValueError, match="no rows: books"):
        mix_sources(docs, Mixture({"books": 1}))


def test_equal_sized_sources_are_interleaved(spark, data_dir):
    sources = [
        source
        for _, source in collect_sorted_tuples(
            queries.source_mix(spark, data_dir), "position", "source"
        )
    ]
    assert len(sources) == 1000
    assert_always_within_one_block(sources, Counter(sources))
