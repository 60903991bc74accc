import random
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.llm.support import make_conflicting_columns, make_documents_df, run_sql
from tests.support import collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.bpe import Vocabulary, decode, encode
from tillhouse.llm.pretokenizer import PATTERN, character_classes, split_words

CHARACTER_CLASSES = character_classes()
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_matches_reference_encoder(docs, vocabulary, **options):
    encoded_df = encode(docs, vocabulary, keep=["text"], **options)
    reference_encode = make_reference_encoder(vocabulary)
    rows = decode(encoded_df, vocabulary).toArrow().to_pylist()
    assert len(rows) == docs.count()
    for row in rows:
        assert (
            row["token_ids"] == reference_encode(row["text"] or "")
            and row["decoded"] == (row["text"] or "").encode()
        )


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.text("'' \n\tstrevmldS1½é😀.\x1c\x85\xa0\0", max_size=10),
        min_size=1,
        max_size=3,
    )
)
def test_split_words_matches_regex(texts):
    expected = [
        [word.encode() for word in regex.findall(PATTERN, text)] for text in texts
    ]
    assert split_words(pa.array(texts), CHARACTER_CLASSES).to_pylist() == expected


def test_multilingual_and_edge_case_texts_match_reference(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "same",
        "same",
        "He'll've  \n\n gone's <|endoftext|> 12345 ",
        "Привет, 世界! مرحبا 👩‍👩‍👧 é\x1c\0",
    ]
    texts += ["a" * size for size in (255, 256, 257, 20_000)] + [
        " " * 999,
        "word " * 300_000,
        "语言" * 400,
    ]
    texts += [
        "".join(chr(rng.randrange(0x20, 0x530)) for _ in range(300)) for _ in range(20)
    ]
    docs = make_documents_df(
        spark,
        texts,
        [None] * len(texts),
        **make_conflicting_columns(len(texts), "token_ids", "words", "kept_0"),
    )
    assert_matches_reference_encoder(docs, queries.load_multilingual_vocabulary())


def test_handles_ties_unordered_ranks_and_unreachable_tokens(spark):
    rng = random.Random(1)
    pieces = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)}
    )
    vocabulary = Vocabulary(
        BYTE_RANKS | dict(zip(rng.sample(pieces, len(pieces)), range(256, 999)))
    )
    texts = [
        "".join(rng.choices("aabc", k=rng.choice([3, 5, 30, 300]))) for _ in range(400)
    ]
    assert vocabulary.unreachable
    assert_matches_reference_encoder(
        make_documents_df(spark, texts + [*map(bytes.decode, pieces)]),
        vocabulary,
        shared_words=20,
    )
    assert_matches_reference_encoder(make_documents_df(spark, []), vocabulary)


def test_decode_raises_on_unknown_token_id(spark):
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        decode(
            spark.sql("SELECT array(65, 256) AS token_ids"), Vocabulary(BYTE_RANKS)
        ).collect()


def test_plan_has_no_shuffle_or_per_row_vocabulary(spark, capsys):
    vocabulary = Vocabulary(BYTE_RANKS)
    decode(encode(make_documents_df(spark, ["a"]), vocabulary), vocabulary).explain()
    assert not regex.search("Exchange|AS pieces", capsys.readouterr().out)


def test_corpus_round_trips(spark, data_dir):
    reference_encode = make_reference_encoder(queries.load_multilingual_vocabulary())

    def make_expected_row(doc_id, text):
        token_ids = reference_encode(text)
        return (
            doc_id,
            len(token_ids),
            *(
                sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, token_ids)), text)
            ),
        )

    rows = run_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", data_dir
    ).fetchall()
    assert collect_sorted_tuples(queries.token_round_trip(spark, data_dir)) == [
        make_expected_row(*row) for row in rows
    ]
