"""Fixtures of the corpus operator tests: the shared session and small tables of odd rows."""

from __future__ import annotations

import os

import pytest

from tests.conftest import odd_dir, small_dir, spark

SCHEMA = "doc_id long, text string, lang string, block long, id string, shard int"
LONG = " ".join(f"word{i % 977}x{i}" for i in range(30_000))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, blanks, a long text, repeats, near copies and clashing column names."""
    base = "the quick brown fox jumps over the lazy dog while seven wizards boil large pots of soup again " * 4
    texts = [
        None, "", " \n\t ", "one", "One two THREE", "one two three", LONG, LONG + " end", base, base.replace(" ", "\n\n"),
        base + "tail", "x " * 200, "é ü ñ   漢字", "a b c d", "a b c d e", "A  B\tC d",
        "it's O'Neil's 'll a'b <|endoftext|> x<|endoftext|>y <|ENDOFTEXT|> Ab<|EndOfText|>Cd <|startoftext|> <|STARTOFTEXT|> İstanbul ΣΑΣ € €. .€a ½ x² ª 9th a1b2 漢字。 don''t á.b K Å",
        " ".join(f"left{i}" for i in range(20)) + " " + base, " ".join(f"right{i}" for i in range(20)) + " " + base,
    ]
    rows = [(i, t, "en", 1, "x", 7) for i, t in enumerate(texts)]
    rows += [(100 + i, t, None, None, None, None) for i, t in enumerate(texts) if i % 3 == 0]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def table_docs(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.select(*columns).collect()), key=repr)
