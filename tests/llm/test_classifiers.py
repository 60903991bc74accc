"""Tests for the quality and toxicity classifiers. The low-quality and abusive examples are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    make_conflicting_columns,
    make_documents_df,
    generate_text,
    run_sql,
)
from tests.support import make_df, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.quality import (
    fit_quality_model,
    fit_from_statistics,
    score_quality,
    text_statistics,
)
from tillhouse.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity_model,
    score_toxicity,
)

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$# "),
    lambda text: text[:30] * 20,
    lambda text: text.replace(" ", ""),
)


def generate_web_texts(rng, num_texts, good_share):
    good_mask = np.arange(num_texts) < num_texts * good_share
    texts = [generate_text(rng, rng.randint(40, 300)) for _ in good_mask]
    return (
        pa.array(
            [
                text if is_good else rng.choice(TEXT_CORRUPTIONS)(text)
                for text, is_good in zip(texts, good_mask)
            ]
        ),
        good_mask,
    )


@pytest.mark.parametrize("good_share", [0.3, 0.85, 1.0])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(good_share):
    rng = random.Random(0)
    (trusted, _), (unlabelled, _), (held_out, good_mask) = (
        generate_web_texts(rng, 700, share) for share in (1, good_share, good_share)
    )
    model = fit_from_statistics(text_statistics(trusted), text_statistics(unlabelled))
    assert model.prior == pytest.approx(good_share, abs=0.06)
    assert np.mean((model.score(held_out).to_numpy() >= 0.3) == good_mask) > 0.99


def test_unlabelled_set_includes_all_documents_regardless_of_max_examples(spark):
    texts, _ = generate_web_texts(random.Random(0), 2500, 0.8)
    docs = make_documents_df(spark, texts.to_pylist())
    statistics = text_statistics(texts)
    model = fit_quality_model(docs, docs.where("doc_id < 200"), max_examples=200)
    reference_model = fit_from_statistics(statistics[:200], statistics)
    assert model.prior == pytest.approx(reference_model.prior, abs=1e-9)
    assert model.weights == pytest.approx(reference_model.weights, abs=1e-6)


@pytest.mark.parametrize(
    "query, label, accuracy",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.92),
    ],
)
def test_meets_held_out_accuracy_without_label_leakage(
    spark, data_dir, tmp_path, query, label, accuracy
):
    scores = query(spark, data_dir).toArrow().sort_by("doc_id").to_pandas()
    labels = run_sql("FROM labels", data_dir).df().merge(scores)
    held_out = labels[labels.held_out]
    assert (
        len(scores) == 1000
        and (held_out.predicted == held_out[label]).mean() >= accuracy
    )

    labels.loc[labels.held_out, label] ^= 1
    labels[["doc_id", label]].to_parquet(tmp_path / "labels.parquet")
    run_sql("SELECT doc_id, text FROM documents ORDER BY text", data_dir).to_parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        query(spark, str(tmp_path)).toArrow().sort_by("doc_id")["score"].to_pylist()
        == scores.score.tolist()
    )


def test_counterfactuals_change_only_identity_terms():
    pairs = list(
        generate_counterfactuals("Nice day. My Muslim friend, a woman! Blackboard.")
    )
    assert {sentence for sentence, _ in pairs} == {" my muslim friend, a woman"}
    assert len(set(pairs)) == 4 and not any(
        "muslim" in swapped or "woman" in swapped for _, swapped in pairs
    )
    assert all(
        swapped.startswith(" my ") and " friend, a " in swapped for _, swapped in pairs
    )


def test_fairness_penalty_removes_identity_false_positives_and_keeps_true_positives(
    spark,
):
    rng = random.Random(1)
    insults = ("idiot", "moron", "loser")
    # The identity term appears only in toxic examples, and in some of them it is the only toxicity signal.
    toxic_texts = [
        f"{generate_text(rng, 20)} You gay {rng.choice([*insults * 3, 'thing'])}."
        for _ in range(120)
    ]
    texts = toxic_texts + [
        f"{generate_text(rng, 20)} You kind thing." for _ in range(400)
    ]
    docs = make_documents_df(spark, texts)
    labels = docs.selectExpr("doc_id", f"int(doc_id < {len(toxic_texts)}) AS toxic")
    eval_texts = pa.array(
        [
            "I am a proud gay man.",
            "What an “IDIOT”!",
            f"{generate_text(rng, 5000)} moron",
        ]
    )
    baseline_preds, debiased_preds = (
        fit_toxicity_model(docs, labels, fairness=penalty).score(eval_texts).to_numpy()
        >= 0.3
        for penalty in (0, 5)
    )
    assert baseline_preds[0] and debiased_preds.tolist() == [False, True, True]


def fit_quality(docs, labels):
    return fit_quality_model(docs, labels.where("toxic = 0"))


@pytest.mark.parametrize(
    "fit, score", [(fit_quality, score_quality), (fit_toxicity_model, score_toxicity)]
)
def test_handles_edge_case_rows_and_empty_input(spark, fit, score):
    texts = [
        None,
        "",
        "Fine words.",
        "Fine words.",
        "😀\0",
        "long " * 500_000,
        "bad",
        "Fine words.",
    ]
    docs = make_documents_df(
        spark,
        texts,
        [0, 1, 2, 2, 3, 4, 5, None],
        **make_conflicting_columns(len(texts), "score", "id", "label", "row"),
    )
    labels = make_df(
        spark,
        doc_id=[0, 2, 2, 3, 4, 4, 5, None, 99],
        toxic=[0, 0, 0, None, 0, 1, 1, 1, 1],
    )
    scored_df = score(docs, fit(docs, labels))
    scores = [value for _, value in collect_sorted_tuples(scored_df, "doc_id", "score")]
    assert (
        scored_df.columns == docs.columns
        and len(scores) == len(texts)
        and all(0 <= value <= 1 for value in scores)
    )
    assert scores[1] == scores[2] and scores[0] == scores[3] == scores[4]

    empty_model = fit(docs.limit(0), labels.limit(0))
    assert (
        len(set(collect_sorted_tuples(score(docs, empty_model), "score"))) == 1
        and collect_sorted_tuples(score(docs.limit(0), empty_model)) == []
    )
