"""Test DataFrame builders and brute-force reference implementations. All text in these tests is synthetic."""

import random
import string

import duckdb
import pyarrow as pa

from tests.support import make_df

_RNG = random.Random(0)
WORDS = [
    "".join(_RNG.choices(string.ascii_lowercase, k=_RNG.randint(2, 8)))
    for _ in range(3000)
]


def generate_text(rng, num_words):
    """Generate sentences of synthetic words, skewed toward a few frequent ones."""
    words = [
        rng.choice(WORDS[:20] if rng.random() < 0.4 else WORDS)
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def make_documents_df(spark, texts, ids=None, **columns):
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return make_df(spark, doc_id=ids, text=pa.array(texts, pa.string()), **columns)


def make_embeddings_df(spark, vectors, ids=None, **columns):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return make_df(
        spark,
        vec_id=ids,
        embedding=pa.array(list(vectors), pa.list_(pa.float32())),
        **columns,
    )


def make_conflicting_columns(num_rows, *names):
    """Build extra columns that collide with an operator's internal column names, plus one that needs escaping."""
    return {name: ["clash"] * num_rows for name in (*names, "odd.`name")}


def get_component_min_ids(num_nodes, edges):
    components = {node: {node} for node in range(num_nodes)}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in range(num_nodes)]


def run_sql(statement, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "labels", "pages"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(statement)
