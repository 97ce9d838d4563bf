"""Shards, packed sequences and archives: laws and exact round trips."""

from __future__ import annotations

import hashlib
import os
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bridgewatch.llm import warc
from bridgewatch.llm.jobs import tokenizer_file
from bridgewatch.llm.packing import fill_sequences, pack_documents
from bridgewatch.llm.sharding import best_fit_decreasing, shard_by_bytes
from bridgewatch.sources.store import RunStore


@pytest.fixture(params=["odd_docs", "no_docs", "table_docs"])
def docs(request):
    return request.getfixturevalue(request.param)


def test_best_fit_takes_the_tightest_shard():
    sizes = [7, 6, 5, 4, 4, 3, 1]
    placed = best_fit_decreasing([(s, i) for i, s in enumerate(sizes)], 10)
    assert [(item[0], shard) for item, shard in placed] == [(7, 0), (6, 1), (5, 2), (4, 1), (4, 2), (3, 0), (1, 2)]


def test_shards_are_even_gapless_and_keep_equal_texts_together(docs):
    text_of = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = shard_by_bytes(docs, shards=5).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(text_of)
    slots, loads, shards_of = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        data = text_of[r["doc_id"]].encode()
        assert r["size"] == len(data) + 8 and r["text_crc32"] == zlib.crc32(data)
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
        shards_of[text_of[r["doc_id"]]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if len(got) > 500:
        assert all(len(s) == 1 for s in shards_of.values())
        assert max(loads.values()) - min(loads.values()) < 0.001 * sum(loads.values())


def test_capacity_bounds_every_shard(docs):
    got = shard_by_bytes(docs, capacity=600_000).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()
    assert all(r["bytes"] <= 600_000 for r in got)


def test_a_group_larger_than_a_shard_takes_the_fewest_shards(spark):
    rows = [(i, "copied text " * 10) for i in range(300)] + [(1000 + i, f"text {i} " * 13) for i in range(300)]
    got = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), shards=10).collect()
    assert {r["doc_id"] for r in got if r["cut_group"]} == set(range(300))
    loads = defaultdict(int)
    for r in got:
        loads[r["shard"]] += r["size"]
    room = sum(loads.values()) / 10
    copies = sum(r["size"] for r in got if r["cut_group"])
    assert len({r["shard"] for r in got if r["cut_group"]}) <= copies // room + 2
    assert max(loads.values()) - min(loads.values()) < 0.1 * room


def test_packed_ids_are_those_of_whole_texts(docs):
    from tokenizers import Tokenizer

    data = tokenizer_file()
    whole = Tokenizer.from_str(data.decode())
    got = pack_documents(docs, data, window=512).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        of_doc[r["doc_id"]].append(r)
        of_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    texts = docs.select("doc_id", "text").collect()
    assert len(of_doc) == len(texts)
    for doc, text in texts:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(of_doc[doc], key=lambda r: r["piece"])
        assert [i for p in pieces for i in p["ids"]] == ids
        assert all(p["length"] == 512 for p in pieces[:-1]) and [p["start"] for p in pieces] == list(range(0, len(ids), 512))
        assert all(p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes()) for p in pieces)
    for pieces in of_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    if len(texts) > 500:
        assert len(of_sequence) <= 1.005 * sum(r["length"] for r in got) / 512 + 1


def test_every_capacity_holds():
    lengths = {3: 50, 10: 40, 25: 7, 60: 5, 100: 2}
    places = fill_sequences(lengths, 100, 6, 5_000, (1.0, 0.1, 0.1))
    pieces, cost = defaultdict(int), defaultdict(int)
    for length, _, repeats, first, _ in places.tolist():
        for sequence in range(first, first + repeats):
            pieces[sequence] += 1
            cost[sequence] += length**2
    assert sum(r[2] for r in places.tolist()) == sum(lengths.values())
    assert max(pieces.values()) <= 6
    assert all(c <= 5_000 or pieces[s] == 1 for s, c in cost.items())


@pytest.mark.parametrize("max_pieces, max_attention, sequences", [(100, 10_000, 5), (1, 10_000, 10), (100, 4_999, 10), (2, 5_000, 5)])
def test_each_capacity_can_bind_alone(max_pieces, max_attention, sequences):
    places = fill_sequences({50: 10}, 100, max_pieces, max_attention, (1.0, 1e-6, 1e-6))
    assert len({s for _, _, repeats, first, _ in places.tolist() for s in range(first, first + repeats)}) == sequences


def test_archives_give_back_every_page(spark, odd_dir):
    pages = spark.read.parquet(os.path.join(odd_dir, "pages.parquet")).select("page_id", "url", "html").dropDuplicates(["page_id"])
    # Made-up payloads that hold whole records, half records and bare version lines.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    big = "<p>" + "x" * 2000
    odd = [
        (10_001, None, inner * 3), (10_002, "u\nv", "WARC/1.1\r\n"), (10_003, "u", inner[:-20]), (10_004, "u", None),
        (10_005, "u", big), (10_006, "u", big), (10_007, None, big), (10_008, "u", ""), (10_009, "u", inner.replace(": 3", ": 99999")),
        (10_013, "u", (inner.replace(": 3", ": 999999") + inner) * 300), (10_010, "u", "\r\n\r\n" + inner), (10_011, "u", "short"), (10_012, "u", "short"),
    ]
    pages = pages.unionByName(spark.createDataFrame(odd, "page_id long, url string, html string"))
    html = {r["page_id"]: (r["html"] or "") for r in pages.collect()}
    store = RunStore(spark, "warc-test")
    warc.write_archives(pages.withColumn("refers_to", F.lit(5)).repartition(3), store.path("archives"), store)
    got = {r["page_id"]: r for r in warc.read_archives(spark, store.path("archives"), store).collect()}
    assert sorted(got) == sorted(html)
    groups = defaultdict(list)
    for page, text in html.items():
        groups[text].append(page)
    for page, text in html.items():
        r, last = got[page], max(groups[text])
        revisit = len(text.encode()) >= 1000 and page != last
        assert r["record_type"] == ("revisit" if revisit else "response") and r["refers_to"] == (last if revisit else None)
        assert r["payload_bytes"] == len(text.encode()) and r["payload_digest"] == hashlib.sha1(text.encode()).hexdigest()
        assert r["payload"] == (None if revisit else text)


def test_false_headers_take_no_more_memory_than_their_page():
    # A made-up page of headers that all claim the rest of the file.
    header = "WARC-Type: response\r\nContent-Length: 900000000\r\n\r\n" + "x" * 100
    pieces = [""] + ["WARC-Type: response\r\nContent-Length: 1700000\r\n\r\n"] + [header] * 10_000
    batches = [
        pa.record_batch({"value": [v.encode() for v in pieces[i : i + 500]], "file": ["f"] * len(pieces[i : i + 500]), "block": [0] * len(pieces[i : i + 500])})
        for i in range(0, len(pieces), 500)
    ]
    tracemalloc.start()
    found = sum(len(out) for out in warc._candidates(True)(iter(batches)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 10_001 and peak < 3 * sum(map(len, pieces))


def test_no_pages(spark):
    store = RunStore(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), store.path("archives"), store)
    assert warc.read_archives(spark, store.path("archives"), store).count() == 0
