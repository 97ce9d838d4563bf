"""Web pages as WARC archives, and back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import RunStore
from .words import in_small_batches

VERSION = b"WARC/1.1\r\n"
END = "\r\n\r\n"
# Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CANDIDATES = (
    "file string, block long, at long, next long, page_id long, url string, record_type string, "
    "refers_to long, payload_digest string, payload_bytes long, payload string, complete boolean, head long, piece binary"
)
_WHOLE = "file string, at long, payload_digest string, payload string"
_FIELD = re.compile(rb"(?m)^([A-Za-z-]+):[ \t]*(.*?)\r?$")


def write_archives(pages: DataFrame, path: str, store: RunStore, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest id is a response and the others revisit it, without a payload.  A
    null html is an empty payload; a null url or id is left out of the header;
    rows that repeat the largest id are responses too.  Spark's text writer
    puts the blank lines between records, so ``path`` may be on any file
    system that it reaches; every file is a gzip-compressed archive.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    shared = (
        digests.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest", "bytes")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    # Written first, so that the planner knows its size before it joins the pages.
    store.write(
        digests.join(shared, ["digest", "bytes"]).where("page_id != refers_to").select("page_id", "refers_to").distinct(),
        "revisits",
    )
    revisits = store.read("revisits", "page_id long, refers_to long")
    revisit = F.col("refers_to").isNotNull()

    def field(name: str, value, present=F.lit(True)):
        return F.when(present, F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    record = F.concat(
        F.lit(VERSION.decode()),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">")), F.col("page_id").isNotNull()),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", ""), F.col("url").isNotNull()),
        field("WARC-Date", F.lit(date)),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(html.cast("binary")))),
        field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")), revisit),
        field("WARC-Profile", F.lit(_SAME_PAYLOAD), revisit),
        F.lit("Content-Type: text/html\r\n"),
        field("Content-Length", F.when(revisit, 0).otherwise(F.octet_length(html)).cast("string")),
        F.lit("\r\n"), F.when(revisit, "").otherwise(html),
    )
    pages.select("page_id", "url", "html").join(revisits, "page_id", "left").select(record.alias("value")).write.option(
        "lineSep", END
    ).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str, store: RunStore, keep_payload: bool = True) -> DataFrame:
    """Records of the gzip-compressed archives under ``path``.

    The version line that opens a record may also stand inside a payload, so
    every occurrence is only a candidate.  Tasks emit each candidate with the
    offset that its length gives for the next record; only candidates on the
    chain of such offsets that begins at the start of the file are records.
    A payload that holds version lines itself is put together afterwards, and
    only for records, so a page full of false headers takes no more memory than
    other pages of its size.  A last record that the file cuts short is left out.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (SHA-1, lower-case hex; those of
    the page referred to for a revisit), and ``payload`` (null for a revisit
    and unless ``keep_payload``).
    """
    fragments = spark.read.option("lineSep", VERSION.decode()).text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    store.write(in_small_batches(fragments).mapInArrow(_candidates(keep_payload), _CANDIDATES), "candidates")
    candidates = store.read("candidates", _CANDIDATES)
    store.write(_on_chain(candidates.where("next IS NOT NULL"), store).drop("piece"), "chain")
    chain = store.read("chain", _CANDIDATES).drop("piece")
    whole = _put_together(chain, candidates, keep_payload)
    records = chain.where("complete").drop("complete", "head").unionByName(
        chain.where("NOT complete").drop("complete", "head", "payload_digest", "payload").join(whole, ["file", "at"])
    )
    # Written, so that adaptive execution can split a page that many revisit.
    store.write(
        records.where("record_type != 'revisit'").groupBy(F.col("page_id").alias("refers_to"))
        .agg(F.max("payload_bytes").alias("full_bytes"), F.max("payload_digest").alias("full_digest")),
        "responses",
    )
    responses = store.read("responses", "refers_to long, full_bytes long, full_digest string")
    columns = "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"
    revisits = records.where("record_type = 'revisit'").join(responses, "refers_to", "left")
    revisits = revisits.withColumn("payload_bytes", F.coalesce("full_bytes", "payload_bytes"))
    revisits = revisits.withColumn("payload_digest", F.coalesce("full_digest", "payload_digest"))
    return records.where("record_type != 'revisit'").select(*columns).unionByName(revisits.select(*columns))


def _on_chain(candidates: DataFrame, store: RunStore) -> DataFrame:
    """The candidates that the chain from the start of their file reaches.

    Candidates that follow each other without a gap form a stretch, which is
    left only at its end; pointers are jumped over stretches, doubling the
    distance each time, so an ordinary file takes one step.
    """
    order = Window.partitionBy("file", "block").orderBy("at")
    opens = F.coalesce(F.lag("next").over(order) != F.col("at"), F.lit(True))
    links = candidates.select("file", "block", "at", "next", opens.alias("opens"))
    stretches = links.select("file", "at", "next", F.max(F.when(F.col("opens"), F.col("at"))).over(order).alias("stretch"))
    store.write(stretches, "stretches")
    stretches = store.read("stretches", "file string, at long, next long, stretch long")
    exits = stretches.groupBy("file", "stretch").agg(F.max("at").alias("last"), F.max_by("next", "at").alias("entry"))
    entries = stretches.select("file", F.col("at").alias("entry"), F.col("stretch").alias("to"))
    store.write(exits.join(entries, ["file", "entry"]).select("file", "stretch", "to", "entry"), "jumps-0")
    steps = store.read("jumps-0", "file string, stretch long, to long, entry long")

    jumps = steps.select("file", "stretch", "to")
    reached = stretches.where("at = 0").select("file", "stretch")
    known, step = reached.count(), 0
    while True:
        step += 1
        ahead = reached.join(jumps, ["file", "stretch"]).select("file", F.col("to").alias("stretch"))
        store.write(reached.unionByName(ahead).distinct(), f"reached-{step}")
        reached = store.read(f"reached-{step}", "file string, stretch long")
        now = reached.count()
        if now == known:
            break
        known = now
        onward = jumps.select("file", F.col("stretch").alias("to"), F.col("to").alias("beyond"))
        store.write(jumps.join(onward, ["file", "to"]).select("file", "stretch", F.col("beyond").alias("to")), f"jumps-{step}")
        jumps = store.read(f"jumps-{step}", "file string, stretch long, to long")

    entered = reached.join(steps, ["file", "stretch"]).groupBy("file", F.col("to").alias("stretch")).agg(F.min("entry").alias("entry"))
    entered = entered.unionByName(stretches.where("at = 0").select("file", "stretch", F.lit(0).cast("long").alias("entry")))
    good = stretches.join(entered, ["file", "stretch"]).where("at >= entry").select("file", "at")
    return candidates.join(good, ["file", "at"], "left_semi")


def _put_together(chain: DataFrame, candidates: DataFrame, keep_payload: bool) -> DataFrame:
    """Digest and payload of the records whose payload holds version lines.

    Each piece of a file belongs to the last record that begins at or before it.
    """
    record = F.struct("at", "next", "head", "payload_bytes", "complete")
    pieces = candidates.where("piece IS NOT NULL")
    before = Window.partitionBy("file").orderBy("at")
    owned = (
        pieces.select("file", "at").join(chain.select("file", "at", record.alias("record")), ["file", "at"], "left")
        .withColumn("record", F.last("record", ignorenulls=True).over(before))
        .where("NOT record.complete AND at < record.next")
    )

    def join(table: pa.Table) -> pa.Table:
        record = table["record"][0].as_py()
        start, size = record["head"], record["payload_bytes"]
        payload = b"".join(table.sort_by("at")["piece"].to_pylist())[start : start + size]
        digest, text = _content(payload, keep_payload)
        whole = {"file": table["file"][0].as_py(), "at": record["at"], "payload_digest": digest, "payload": text}
        return pa.Table.from_pylist([whole] if len(payload) == size else [], schema=_WHOLE_SCHEMA)

    return pieces.select("file", "at", "piece").join(owned, ["file", "at"]).groupBy("file", F.col("record.at").alias("of")).applyInArrow(join, _WHOLE)


def _content(payload: bytes, keep_payload: bool) -> tuple[str, str | None]:
    return hashlib.sha1(payload).hexdigest(), payload.decode(errors="replace") if keep_payload else None


def _candidates(keep_payload: bool):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each piece of text follows a version line, apart from a file's first.

        A piece is kept as it is where a candidate's payload runs on into it.
        """
        source, at, open_until = None, 0, 0
        for batch in batches:
            out = []
            for value, file, block in zip(*(batch[name].to_pylist() for name in ("value", "file", "block"))):
                if (file, block) != source:
                    source, at, open_until = (file, block), 0, 0
                start = at - len(VERSION)
                at += len(value) + len(VERSION)
                if start < 0:
                    continue
                row = _parsed(value) or {}
                if row:
                    body = row.pop("body")
                    row["head"] = len(VERSION) + len(value) - len(body)
                    row["next"] = start + row["head"] + row["payload_bytes"] + len(END)
                    row["complete"] = len(body) >= row["payload_bytes"]
                    if not row["complete"]:
                        open_until = max(open_until, row["next"])
                    elif row["record_type"] != "revisit":
                        row["payload_digest"], row["payload"] = _content(body[: row["payload_bytes"]], keep_payload)
                if start < open_until:
                    row["piece"] = VERSION + value
                if row:
                    out.append(row | {"file": file, "block": block, "at": start})
            columns = {name: [r.get(name) for r in out] for name in _SCHEMA.names}
            yield pa.RecordBatch.from_pydict(columns, schema=_SCHEMA)

    return parse


def _parsed(value: bytes) -> dict | None:
    """Header fields and body of a candidate, or None if it cannot be a record."""
    head, blank, body = value.partition(END.encode())
    fields = {k.lower(): v for k, v in _FIELD.findall(head)}
    length = fields.get(b"content-length", b"")
    if not blank or not re.fullmatch(rb"[0-9]{1,18}", length) or b"warc-type" not in fields:
        return None
    return {
        "page_id": _page(fields.get(b"warc-record-id")),
        "url": fields[b"warc-target-uri"].decode(errors="replace") if b"warc-target-uri" in fields else None,
        "record_type": fields[b"warc-type"].decode(errors="replace"),
        "refers_to": _page(fields.get(b"warc-refers-to")),
        "payload_digest": fields.get(b"warc-payload-digest", b"").decode(errors="replace").removeprefix("sha1:"),
        "payload_bytes": int(length),
        "body": body,
    }


def _page(value: bytes | None) -> int | None:
    found = re.fullmatch(rb"<urn:page:(-?[0-9]{1,19})>", value or b"")
    return int(found[1]) if found else None


_SCHEMA = pa.schema([
    ("file", pa.string()), ("block", pa.int64()), ("at", pa.int64()), ("next", pa.int64()), ("page_id", pa.int64()),
    ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.string()), ("complete", pa.bool_()), ("head", pa.int64()),
    ("piece", pa.binary()),
])
_WHOLE_SCHEMA = pa.schema([_SCHEMA.field(name) for name in ("file", "at", "payload_digest", "payload")])
