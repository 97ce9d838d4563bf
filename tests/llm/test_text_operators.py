"""Operators on whole texts against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from bridgewatch.llm import jaccard_join
from bridgewatch.llm.decontamination import find_benchmark_items
from bridgewatch.llm.exact_dedup import exact_duplicates
from bridgewatch.llm.jaccard_join import join_similar
from bridgewatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.conftest import rows

BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(params=["odd_docs", "no_docs", "table_docs"])
def docs(request):
    return request.getfixturevalue(request.param)


def pairs_of(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def test_similar_documents_are_linked_as_by_comparing_all_sets(docs):
    sets = {}
    for doc, text in pairs_of(docs):
        words = BLANK_WORD.findall(folded(text))
        sets[doc] = frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()
    lowest = {doc: doc for doc in sets}

    def root(x):
        while lowest[x] != x:
            x = lowest[x]
        return x

    distinct = defaultdict(list)
    for doc in sorted(sets):
        distinct[sets[doc]].append(doc)
    for same in distinct.values():
        for doc in same if sets[same[0]] else []:
            lowest[root(doc)] = root(same[0])
    kept = [(s, d[0]) for s, d in distinct.items() if s]
    links = Counter()
    for i, (a, x) in enumerate(kept):
        for b, y in kept[i + 1 :]:
            if 100 * min(len(a), len(b)) >= 85 * max(len(a), len(b)) and 100 * len(a & b) >= 85 * len(a | b):
                links.update([a, b])
                low, high = sorted((root(x), root(y)))
                lowest[high] = low
    want = sorted(((d, len(s), root(d), links[s]) for d, s in sets.items()), key=repr)
    assert rows(join_similar(docs, size=4, percent=85), "doc_id", "n_shingles", "component_id", "n_links") == want


def test_every_link_of_a_group_is_counted(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    words = [f"w{i}" for i in range(100)]
    # Fifteen texts that are all similar to each other, and two more.
    texts = [" ".join(words + [f"end{i}"]) for i in range(15)] + [" ".join(words[::-1] + [f"end{i}"]) for i in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert rows(join_similar(docs), "doc_id", "n_links") == sorted([(i, 14 if i < 15 else 1) for i in range(17)], key=repr)




def test_repeated_windows_are_removed_as_by_counting_tuples(docs):
    for size in (3, 35):
        texts = [(doc, BLANK_WORD.findall(text or "")) for doc, text in pairs_of(docs)]
        seen = Counter(tuple(w[i : i + size]) for _, w in texts for i in range(len(w) - size + 1))
        want = []
        for doc, words in texts:
            gone = set()
            for i in range(len(words) - size + 1):
                if seen[tuple(words[i : i + size])] > 1:
                    gone.update(range(i, i + size))
            kept = " ".join(w for i, w in enumerate(words) if i not in gone)
            want.append((doc, len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
        got = remove_repeated_passages(docs, size)
        assert rows(got, "doc_id", "n_words", "n_removed", "kept_text", "kept_sha256") == sorted(want, key=repr)
        cut = {r["doc_id"]: sum(s["last_word"] - s["first_word"] + 1 for s in r["removed"]) for r in got.collect()}
        assert cut == {w[0]: w[2] for w in want}


def test_exact_duplicates_as_by_comparing_texts(docs):
    groups = defaultdict(list)
    for doc, text in pairs_of(docs):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    want = [
        (doc, min(ids), len(ids), doc == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for doc in ids
    ]
    got = exact_duplicates(docs)
    assert rows(got, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(want, key=repr)


def test_benchmark_windows_as_by_searching_each(docs, spark):
    texts = [t for _, t in pairs_of(docs) if t]
    items = [(i, t[len(t) // 3 : len(t) // 3 + 150]) for i, t in enumerate(texts[::9])]
    items += [(900, None), (901, "..."), (902, "one two"), (902, "Wizards, boil"), (None, "lazy dog"), (903, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = LETTER_WORD.findall(folded(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    want = []
    for doc, text in pairs_of(docs):
        words, hit, found = LETTER_WORD.findall(folded(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        want.append((doc, len(words), len(hit), sorted(str(f) for f in found - {None}), bool(hit)))
    got = find_benchmark_items(docs, benchmark)
    assert rows(got, "doc_id", "n_words", "n_hit", "items", "contaminated") == sorted(want, key=repr)
    text_of = dict(pairs_of(docs))
    for r in got.collect():
        inside = [w for s in r["spans"] for w in LETTER_WORD.findall(folded(text_of[r["doc_id"]][s["start"] : s["end"]]))]
        assert len(inside) == r["n_hit"]
