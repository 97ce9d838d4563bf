"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from bridgewatch.llm.lexical_search import Query, accumulate, search
from tests.llm.conftest import LONG, rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
QUERIES = "item_id long, text string, doc_id long, rank string"


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k=10):
    terms = [(doc, Counter(terms_of(text))) for doc, text in docs]
    terms = [(doc, tf) for doc, tf in terms if tf]
    n, length = len(terms), sum(sum(tf.values()) for _, tf in terms)
    df = Counter(t for _, tf in terms for t in tf)
    out = []
    for item, text in set(queries):
        scored = []
        for doc, tf in terms:
            m = 25 + 75 * sum(tf.values()) * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                for t in terms_of(text) if t in tf
            )
            if score:
                scored.append((-score, doc is None, doc))
        out += [(item, i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=repr)


def compared(spark, docs, queries, **options):
    texts = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    got = search(docs, spark.createDataFrame([(i, t, 1, "x") for i, t in queries], QUERIES), **options)
    want = brute_force(texts, [q for q in queries if q[1] is not None])
    assert rows(got, "item_id", "rank", "doc_id", "score") == want
    return want


@pytest.fixture(scope="module")
def queries():
    return [
        (1, "The quick brown FOX, the soup!"), (2, "a b c d a b"), (3, None), (4, ""), (5, "nowhere-to-be-found"), (6, "漢字 é ½ ª"),
        (7, " ".join(LONG.split()[:3000])), (1, "The quick brown FOX, the soup!"), (8, "x " * 50), (None, "one two"), (9, "one two"),
    ]


@pytest.mark.parametrize("table", ["odd_docs", "no_docs", "table_docs"])
def test_every_document_scored_gives_the_same_ranking(spark, request, table, queries):
    assert bool(compared(spark, request.getfixturevalue(table), queries)) == (table != "no_docs")


def test_ties_repeats_and_several_passes(spark, queries):
    draw = random.Random(8)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(4000)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(400)]
    made = [(i, texts[i % 250]) for i in range(600)] + [(None, texts[0]), (5, texts[5])]
    asked = [(i, " ".join(draw.choices(words, k=12))) for i in range(40)] + queries
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(3)
    assert len(compared(spark, docs, asked, query_bytes=5000)) > 300


def test_benchmark_items_over_documents(spark, small_dir):
    docs, items = (spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    compared(spark, docs, [(r["item_id"], r["text"]) for r in items.collect()])


def test_no_accumulator_is_made_that_cannot_reach_the_best():
    # Term 0 is in documents 0 and 1, term 1 in all ten with a small part.
    first, doc = np.array([0, 2, 12]), np.concatenate([[0, 1], np.arange(10)])
    parts, scores = np.array([100, 90] + [5] * 10), np.zeros(10, np.int64)
    docs, totals = accumulate(Query(np.array([0, 1]), np.array([2, 1])), first, np.array([100, 5]), doc, parts, scores, 1, 2)
    assert dict(zip(docs.tolist(), totals.tolist())) == {0: 205, 1: 185} and not scores.any()
