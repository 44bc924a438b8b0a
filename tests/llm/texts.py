"""Synthetic test texts and helpers for building document DataFrames."""

import random
import re

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "Two  words",
    "École école ß İ K\u00a0x\u2003y\u0085z\x1cw \x00 \U0001f600\U0001f600 日本語",
    "x" * 40 + " " + "X" * 40 + " " + "x" * 39 + "y",
    "echo " * 3000,
    "z" * 100_000,
    "same line\nsame line\n\n\n \n \nsame line\r\nother",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_words(seed, n_words):
    """Generate a deterministic sequence of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuéü", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def documents(spark, texts, ids=None):
    """Build a three-partition DataFrame from texts or word lists, adding columns that collide with operator internals."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    colliding_columns = [
        f"'other' AS `{name}`"
        for name in ("words", "spans", "row", "shard", "node", "ids", "a.b")
    ]
    return (
        spark.createDataFrame(table).repartition(3).selectExpr("*", *colliding_columns)
    )


def collect_by_key(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
