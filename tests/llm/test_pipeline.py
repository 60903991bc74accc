"""The documents and the email address here are synthetic test data."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import make_conflicting_columns, make_documents_df, generate_text
from tests.llm.test_mixing import assert_always_within_one_block
from tests.support import collect_sorted_tuples
from tillhouse.runtime import materialize


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("corpus")
    clean_texts = [
        generate_text(rng, rng.randint(120, 300))
        + " Mail kim@example.org now." * (i % 5 == 0)
        for i in range(240)
    ]
    near_duplicates = [text + " Thanks." for text in clean_texts[:20]]
    low_quality_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[:60]]
    texts = clean_texts + near_duplicates + low_quality_texts
    sources = ["web" if i % 3 else f"small{i % 4}" for i in range(len(texts))]
    docs_df = make_documents_df(
        spark,
        texts,
        lang=["en"] * len(texts),
        source=sources,
        n_chars=list(map(len, texts)),
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    docs_df.filter("doc_id < 150").selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_pipeline_filters_deduplicates_masks_mixes_and_tokenizes(spark, folder):
    outputs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder)))
    input_df, filtered_df, deduplicated_df, masked_df, mixed_df, tokens_df = outputs

    assert all(df.dtypes == input_df.dtypes for df in outputs[:-1])
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(i,) for i in range(260)]
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        input_df.filter("doc_id < 240")
    )
    mask_expr = "replace(text, 'kim@example.org', '<EMAIL>')"
    assert collect_sorted_tuples(
        masked_df, "doc_id", "text", "n_chars"
    ) == collect_sorted_tuples(
        deduplicated_df, "doc_id", mask_expr, f"length({mask_expr})"
    )
    # With 160 web documents and a mean of 48 per source, square-root scaling gives web a weight of 88.
    source_order = [row.source for row in mixed_df.collect()]
    assert_always_within_one_block(
        source_order, {"web": 88, **{f"small{i}": 20 for i in range(4)}}
    )
    assert len(source_order) - source_order.count("web") == 80
    assert collect_sorted_tuples(
        tokens_df, "doc_id", "round_trips"
    ) == collect_sorted_tuples(mixed_df, "doc_id", "true")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, folder, name, stage):
    columns = {
        "lang": [None, *"abcd"],
        "source": [None, *"aabb"],
        "n_chars": [None, 0, 4, 4, 9],
    }
    conflicting_columns = make_conflicting_columns(
        5, "score", "kept", "doc", "position", "spans", "token_ids"
    )
    docs_df = make_documents_df(
        spark,
        [None, "", "same", "same", "Long one. " * 99_000],
        [1, None, 2, 2, 3],
        **columns,
        **conflicting_columns,
    )
    result_df = stage(spark, docs_df, folder)
    assert set(collect_sorted_tuples(result_df, "doc_id")) <= set(
        collect_sorted_tuples(docs_df, "doc_id")
    )
    if name != "tokens":
        assert result_df.dtypes == docs_df.dtypes and set(
            collect_sorted_tuples(result_df, "score", "doc", "position")
        ) <= {("clash",) * 3}


def test_empty_corpus_returns_no_rows(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
