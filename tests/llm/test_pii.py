"""All names, addresses, numbers and credentials here are synthetic test data."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_conflicting_columns,
    make_documents_df,
    generate_text,
    run_sql,
)
from tests.support import collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.pii import (
    default_recogniser,
    find_personal_data,
    fit_recogniser,
    mask_personal_data,
)
from tillhouse.llm.pii.examples import generate_examples
from tillhouse.llm.pii.patterns import find_pattern_spans
from tillhouse.llm.pii.semi_crf import forward_backward


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits(text)[-2::-2]]
    return (
        13 <= len(digits(text)) <= 19
        and (sum(digits(text)[::-2]) + sum(doubled)) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text):
    candidates = (
        (kind, is_valid, re.finditer(pattern, text))
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
    )
    return [
        (kind, *match.span())
        for kind, is_valid, matches in candidates
        for match in matches
        if is_valid(match[0])
    ]


@settings(max_examples=3000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-_ +(0é",
                "a@b.c",
                "1.2.",
                "255",
                "256",
                "4111111111111111",
                "+1 555 0100",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def enumerate_segmentations(num_tokens, max_length, num_kinds, start=0):
    if start == num_tokens:
        yield []
    for length in range(1, min(max_length, num_tokens - start) + 1):
        for label in range(length > 1, num_kinds + 1):
            for rest in enumerate_segmentations(
                num_tokens, max_length, num_kinds, start + length
            ):
                yield [(start, length, label), *rest]


def path_score(path, scores, transitions):
    labels = [0, *(label for _, _, label in path), 0]
    entity_score = sum(
        scores[start, length - 1, label - 1] for start, length, label in path if label
    )
    return entity_score + transitions[labels[:-1], labels[1:]].sum()


@pytest.mark.parametrize("seed", range(5))
def test_best_segmentation_and_marginals_match_brute_force(seed):
    model = default_recogniser()
    rng = np.random.default_rng(seed)
    transitions = model.tables()[2][:3, :3].astype(float)
    scores = rng.normal(-transitions[0, 1:] - transitions[1:, 0], 4, (6, 3, 2))
    paths = list(enumerate_segmentations(*scores.shape))
    path_scores = np.array([path_score(path, scores, transitions) for path in paths])

    segments = [
        (start, start + length_idx + 1, kind, score)
        for (start, length_idx, kind), score in np.ndenumerate(scores)
    ]
    candidates = [segment for segment in segments if segment[1] <= len(scores)]
    expected = [
        (start, start + length, label - 1)
        for start, length, label in paths[path_scores.argmax()]
        if label
    ]
    assert model._best_segmentation(candidates) == expected

    marginals = np.zeros_like(scores)
    for path, probability in zip(
        paths, np.exp(path_scores - np.logaddexp.reduce(path_scores))
    ):
        for start, length, label in path:
            marginals[start, length - 1, label - 1] += probability * (label > 0)
    assert forward_backward(scores[None], transitions)[0][0] == pytest.approx(marginals)


def test_recogniser_is_accurate_on_held_out_examples_and_ignores_clean_text():
    examples = generate_examples(500, seed=99)
    model = default_recogniser()
    predictions = model.find([text for text, _ in examples], [[]] * len(examples))
    assert (
        np.mean(
            [spans == expected for spans, (_, expected) in zip(predictions, examples)]
        )
        > 0.9
    )
    # The generated text happens to contain the title "dr", after which a capitalised word is correctly tagged as a name.
    text_without_titles = re.sub(
        r"(?i)\bdr\b", "do", generate_text(random.Random(0), 50_000)
    )
    clean_texts = [
        text_without_titles,
        "Licensed under the Apache License, Version 2.0. " * 9,
        "At " * 99,
    ]
    assert model.find(clean_texts, [[]] * 3) == [[]] * 3


def test_pii_masking_and_detection_handle_edge_cases(spark):
    cases = {
        None: None,
        "": "",
        "😀 Dear Anna Okafor, write to anna@mail.example.org": "😀 Dear <NAME>, write to <EMAIL>",
        "she lives at 12 Maple Street and was born on 1984-03-19": "she lives at <ADDRESS> and was born on <BIRTHDATE>",
        "use password=3f9a1c77be04d2aa on 10.0.0.1 today": "use password=<SECRET> on <IP> today",
        "paid +4222222222222 twice": "paid <PHONE> twice",
        "x" * 10**6
        + " "
        + "7" * 10**6
        + "\n@ a@b.c": "x" * 10**6
        + " "
        + "7" * 10**6
        + "\n@ <EMAIL>",
    }
    texts = [*cases, *cases]
    docs_df = make_documents_df(
        spark,
        texts,
        [*range(len(cases))] * 2,
        **make_conflicting_columns(len(texts), "spans"),
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [text for _, text in collect_sorted_tuples(masked_df, "doc_id", "text")] == [
        text for text in cases.values() for _ in "ab"
    ]
    spans = [
        doc_spans
        for _, doc_spans in collect_sorted_tuples(
            find_personal_data(docs_df), "doc_id", "spans"
        )
    ][:6:2]
    assert spans == [[], [], [("email", 29, 50, True), ("name", 7, 18, False)]]
    assert collect_sorted_tuples(find_personal_data(docs_df.limit(0))) == []


def test_recogniser_learns_new_entity_type_from_annotations(spark):
    rng = random.Random(1)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [
        (
            f"on flight QX {rng.randint(100, 999)} {generate_text(rng, 9)}",
            [("flight", 10, 16)],
        )
        for _ in range(200)
    ]
    annotated_df = spark.createDataFrame(
        [*rows, (None, None), ("x", [None, (None, 0, 1), ("flight", 0, 99)])], schema
    )
    assert fit_recogniser(annotated_df, steps=40).find(
        ["we met on flight QX 71 too"], [[]]
    ) == [[("flight", 17, 22)]]
    assert fit_recogniser(annotated_df.limit(0)).find(["anything"], [[]]) == [[]]


def test_corpus_spans_include_all_pattern_matches_and_secrets(spark, data_dir):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", data_dir).fetchall())
    rows = collect_sorted_tuples(queries.personal_data_spans(spark, data_dir))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, serialized_spans in rows:
        spans = reference_spans(texts[doc_id])
        expected_prefix = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(
            expected_prefix.encode()
        ).hexdigest() and serialized_spans.startswith(expected_prefix)
        assert "secret" in serialized_spans or "password=" not in texts[doc_id]
        assert serialized_spans == "" or re.search("[0-9]", texts[doc_id])
