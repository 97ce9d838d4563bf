"""Ranked lexical search, one term at a time with a limited set of accumulators.

Documents are scored task by task.  For each query the postings of its terms
are added to accumulators, one a document, rarest term first.  Once the terms
left cannot lift a new document to the k-th best partial score, no further
accumulator is made, and those that exist are updated to their exact score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import RunStore
from .words import NOT_ALPHANUMERIC, Words, in_small_batches, slices, words_of

# Query text sent to the tasks at once; more takes further passes over the
# documents.  A single longer query goes alone.
QUERY_BYTES = 8 << 20

# Share of a document's length in its scores, in per cent, and the weight of
# that length against repeats of a term.
LENGTH_SHARE, LENGTH_WEIGHT = 75, 8
UNIT = 1000

_POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<long>"


@dataclass(frozen=True)
class Vocabulary:
    """The terms of the queries, ordered by hash."""

    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Query:
    """Terms of a query, rarest first, each with its weight times its repeats."""

    terms: np.ndarray
    weights: np.ndarray


def search(docs: DataFrame, queries: DataFrame, k: int = 10, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents of each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``.  Terms are runs of letters, digits and characters beyond ASCII,
    with A-Z in lower case.  A term that df of N documents hold weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``.  With tf occurrences in a
    document it adds that times ``10^9 tf div (1000 tf + 8m)``, where m is
    ``25 + 75 n N div L`` for a document of n terms and L terms in all; a term
    counts as often as the query repeats it.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, for
    scores above 0.  Equal scores are ordered by ``doc_id``, a null one last.
    Null and empty texts have no terms: such documents do not count and such
    queries find nothing.  A document given twice is ranked twice.  A query given twice
    counts once; different texts under one id are ranked apart.
    """
    store = RunStore(docs.sparkSession, "lexical-search")
    asked = queries.where("text IS NOT NULL").select("item_id", "text").distinct()
    store.write(asked.withColumn("part", F.xxhash64("item_id", "text")), "queries")
    asked = store.read("queries")
    passes = math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / query_bytes)
    found = T.StructType([asked.schema["item_id"]]).add("rank", "integer").add("doc_id", "long").add("score", "long")
    store.write(docs.sparkSession.createDataFrame([], found), "found/pass=0")
    for number in range(passes):
        block = asked.where(F.pmod("part", F.lit(passes)) == number).orderBy("part").toArrow()
        if block.num_rows:
            store.write(_search_block(docs, block, k, store, number), f"found/pass={number + 1}")
    return docs.sparkSession.read.schema(found).parquet(store.path("found")).drop("pass")


def _search_block(docs: DataFrame, block: pa.Table, k: int, store: RunStore, number: int) -> DataFrame:
    """The best documents of a bounded number of queries."""
    spark = docs.sparkSession
    vocabulary, texts = _vocabulary(block["text"])
    postings = in_small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        lambda batches: _postings(batches, vocabulary), _POSTINGS
    )
    store.write(postings, f"postings-{number}")
    postings = store.read(f"postings-{number}", postings.schema)
    # One row a term of the queries.
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary.hashes), np.int64)
    df[held["term"].to_numpy()] = held["count"].to_numpy()
    n, length = postings.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    asked = [_query(terms, df, n) for terms in texts]

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = (
        in_small_batches(postings.where("size(terms) > 0"))
        .mapInArrow(lambda batches: _best(batches, asked, n, length, k), "query int, doc_id long, score long")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    )
    ids = spark.createDataFrame(block.select(["item_id"]).append_column("query", pa.array(range(block.num_rows), pa.int32())))
    # One row a query of this pass.
    return best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def _terms_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    return words_of(data, offsets, NOT_ALPHANUMERIC, True)


def _vocabulary(texts: pa.ChunkedArray) -> tuple[Vocabulary, list[np.ndarray]]:
    """The distinct terms of all texts, and each text's terms as places in them."""
    terms, of_text = {}, []
    for _, data, offsets in slices(texts):
        words = _terms_of(data, offsets)
        whole = words.data.tobytes()
        spelled = [whole[a:b] for a, b in zip(words.starts, words.ends)]
        of_text += [spelled[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        terms.update(dict.fromkeys(spelled))
    spelled = list(terms)
    ends = np.cumsum([len(t) for t in spelled], dtype=np.int64)
    starts = np.concatenate([[0], ends])[:-1].astype(np.int64)
    data = np.frombuffer(b"".join(spelled), np.uint8)
    hashes = Words(data, np.array([0, len(data)]), starts, ends, np.array([0, len(starts)])).hashes()
    order = np.argsort(hashes, kind="stable")
    place = {spelled[term]: i for i, term in enumerate(order)}
    return Vocabulary(hashes[order], data, starts[order], ends[order]), [np.array([place[t] for t in text], np.int64) for text in of_text]


def _known(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Words that are in the vocabulary, and their places there.  Hashes find
    candidates and their letters are compared."""
    words_found, places = [], []
    if len(vocabulary.hashes) and len(words.starts):
        hashes = words.hashes()
        place = np.searchsorted(vocabulary.hashes, hashes)
        rows = np.arange(len(hashes))
        while len(rows):
            inside = place < len(vocabulary.hashes)
            rows, place = rows[inside], place[inside]
            alike = vocabulary.hashes[place] == hashes[rows]
            rows, place = rows[alike], place[alike]
            same = _equal_bytes(words, rows, vocabulary, place)
            words_found.append(rows[same])
            places.append(place[same])
            # Another term may have the same hash.
            rows, place = rows[~same], place[~same] + 1
    if not words_found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(words_found), np.concatenate(places)


def _equal_bytes(words: Words, rows: np.ndarray, vocabulary: Vocabulary, place: np.ndarray) -> np.ndarray:
    sizes = words.ends[rows] - words.starts[rows]
    same = sizes == vocabulary.ends[place] - vocabulary.starts[place]
    at = np.flatnonzero(same)
    sizes = sizes[at]
    owner = np.repeat(at, sizes)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    differs = words.data[words.starts[rows[owner]] + step] != vocabulary.data[vocabulary.starts[place[owner]] + step]
    same[owner[differs]] = False
    return same


def _postings(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Length of each document, and the query terms in it with their counts."""
    size = max(1, len(vocabulary.hashes))
    for batch in batches:
        lengths, held, terms, counts = [], [], [], []
        for _, data, offsets in slices(batch["text"]):
            words = _terms_of(data, offsets)
            found, place = _known(words, vocabulary)
            text = np.searchsorted(words.first, found, "right") - 1
            pairs, count = np.unique(text * size + place, return_counts=True)
            lengths.append(words.counts())
            held.append(np.bincount(pairs // size, minlength=words.n_texts))
            terms.append(pairs % size)
            counts.append(count)
        if not lengths:
            continue
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(held))]).astype(np.int32)
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_terms": np.concatenate(lengths).astype(np.int64),
            "terms": pa.ListArray.from_arrays(offsets, np.concatenate(terms).astype(np.int32)),
            "counts": pa.ListArray.from_arrays(offsets, np.concatenate(counts).astype(np.int64)),
        })


def _query(terms: np.ndarray, df: np.ndarray, n: int) -> Query:
    distinct, repeats = np.unique(terms, return_counts=True)
    held = df[distinct] > 0
    distinct, repeats = distinct[held], repeats[held]
    order = np.argsort(df[distinct], kind="stable")
    weights = [r * math.floor(UNIT * math.log((2 * n + 2) / (2 * int(df[t]) + 1))) for t, r in zip(distinct[order], repeats[order])]
    return Query(distinct[order], np.array(weights, np.int64))


def _best(batches: Iterator[pa.RecordBatch], queries: list[Query], n: int, length: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task for each query."""
    none = np.zeros(0, np.int64)
    best = [(none, none)] * len(queries)
    for batch in batches:
        terms, counts = (batch[c].flatten().to_numpy() for c in ("terms", "counts"))
        doc = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
        share = (100 - LENGTH_SHARE) + LENGTH_SHARE * batch["n_terms"].to_numpy() * n // length
        parts = UNIT**3 * counts // (UNIT * counts + LENGTH_WEIGHT * share[doc])
        order = np.argsort(terms, kind="stable")
        terms, doc, parts = terms[order], doc[order], parts[order]
        # A null id sorts last.
        ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        first = np.searchsorted(terms, np.arange(int(terms[-1]) + 2)) if len(terms) else none
        highest = np.maximum.reduceat(parts, first[:-1]) if len(terms) else none
        scores = np.zeros(batch.num_rows, np.int64)
        for number, query in enumerate(queries):
            kept_scores, kept_ids = best[number]
            needed = kept_scores[k - 1] if len(kept_scores) >= k else 1
            docs, totals = accumulate(query, first, highest, doc, parts, scores, needed, k)
            if len(docs):
                totals, found = np.concatenate([kept_scores, totals]), np.concatenate([kept_ids, ids[docs]])
                top = np.lexsort((found, -totals))[:k]
                best[number] = totals[top], found[top]
    numbers = np.repeat(np.arange(len(queries), dtype=np.int32), [len(scores) for scores, _ in best])
    ids = np.concatenate([ids for _, ids in best] or [none])
    yield pa.record_batch({
        "query": numbers, "doc_id": pa.array(ids, mask=ids == np.iinfo(np.int64).max),
        "score": np.concatenate([scores for scores, _ in best] or [none]),
    })


def accumulate(query, first, highest, doc, parts, scores, needed, k) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best, with exact scores of at least ``needed``.

    The postings of term t are ``doc`` and ``parts`` from ``first[t]`` to
    ``first[t + 1]``, none above ``highest[t]``.  ``scores`` holds a zero for each document and does so again at the end.
    """
    here = query.terms < len(first) - 1
    terms, weights = query.terms[here], query.weights[here]
    begins, ends = first[terms], first[terms + 1]
    some = (ends > begins) & (weights > 0)
    terms, weights, begins, ends = terms[some], weights[some], begins[some], ends[some]
    # The most that a document can get from this term and those after it.
    left = np.cumsum((weights * highest[terms])[::-1])[::-1]
    made: list[np.ndarray] = []
    open_to_new = True
    for i, (a, b) in enumerate(zip(begins, ends)):
        docs, gains = doc[a:b], weights[i] * parts[a:b]
        if open_to_new and left[i] < needed:
            open_to_new = False
        held = scores[docs]
        if open_to_new:
            made.append(docs[(held == 0) & (gains > 0)])
            scores[docs] = held + gains
            if i + 1 < len(begins):
                partial = scores[np.concatenate(made)]
                if len(partial) >= k:
                    needed = max(needed, np.partition(partial, len(partial) - k)[len(partial) - k])
        else:
            old = held > 0
            scores[docs[old]] = held[old] + gains[old]
    survivors = np.concatenate(made) if made else np.zeros(0, np.int64)
    totals = scores[survivors]
    scores[survivors] = 0
    good = totals >= needed
    return survivors[good], totals[good]
