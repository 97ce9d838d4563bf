"""Even shards of a corpus that keep equal texts together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import RunStore
from .ranks import with_rank
from .treap import Treap

# Groups smaller than this part of a shard are packed in bundles, so what is
# packed one by one never exceeds twice this number for each shard.
PARTS_OF_SHARD = 256
# Bytes that a document's id takes besides its text.
ROW_BYTES = 8


def shard_by_bytes(docs: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Put documents into shards by best-fit-decreasing bin packing.

    Documents with equal texts form a group, which stays in one shard.  Groups
    enter by falling size the shard with the least room that still holds them,
    found in a balanced tree of remaining room.  Give ``shards`` for that many
    shards of near equal bytes, or ``capacity`` for as few shards as it takes
    of at most that many bytes.  Small groups travel in bundles chosen by
    hash, so the packing step sees a bounded number of items.

    A group larger than a whole shard cannot stay together while bytes stay
    even.  It is cut into parts of one shard each, so it takes as few shards as
    can hold it, and its rows say so in ``cut_group``.  A document larger than
    ``capacity`` has a shard of its own.

    Takes columns ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``size`` (bytes of text plus 8), ``text_crc32``, ``shard``,
    ``slot`` (place in the shard, gapless from 0) and ``cut_group``.  A null text has no
    bytes; null ids and repeated rows are rows like others.
    """
    store = RunStore(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    store.write(
        docs.select(
            "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
        ),
        "rows",
    )
    rows = store.read("rows", "doc_id long, size long, text_crc32 long, group long")
    total = rows.agg(F.sum("size")).first()[0] or 0
    room = capacity or -(-total // shards)
    count = shards or max(1, -(-total // room))
    bundles = count * PARTS_OF_SHARD

    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.first("size").alias("each"))
    # Rows of equal texts have equal sizes, so a cut group's parts are counted in rows.
    in_part = F.when(F.col("bytes") > room, F.greatest(F.lit(1), F.floor(room / F.col("each"))))
    store.write(groups.where(F.col("bytes") * PARTS_OF_SHARD >= room).select("group", in_part.alias("in_part")), "large-groups")
    # At most PARTS_OF_SHARD rows for each shard.
    large = F.broadcast(store.read("large-groups", "group long, in_part long").withColumn("large", F.lit(True)))
    known = rows.join(large, "group", "left")
    item = F.when(F.col("large"), F.col("group")).otherwise(F.pmod("group", F.lit(bundles))).alias("item")
    cut = with_rank(known.where("in_part IS NOT NULL"), "group", F.col("doc_id"), ["doc_id"], "rank")
    columns = "doc_id", "size", "text_crc32", item, F.col("in_part").isNotNull().alias("cut_group")
    placed = known.where("in_part IS NULL").select(*columns, F.lit(0).cast("long").alias("part")).unionByName(
        cut.select(*columns, F.expr("rank div in_part").alias("part"))
    )
    items = placed.groupBy("item", "part").agg(F.sum("size").alias("bytes")).collect()
    chosen = best_fit_decreasing([(r["bytes"], r["item"], r["part"]) for r in items], room, shards)
    where = docs.sparkSession.createDataFrame(
        [(item, part, shard) for (_, item, part), shard in chosen], "item long, part long, shard int"
    )
    return with_rank(
        placed.join(F.broadcast(where), ["item", "part"]), "shard", F.col("doc_id"), ["doc_id", "text_crc32"], "slot"
    ).select("doc_id", "size", "text_crc32", "shard", "slot", "cut_group")


def best_fit_decreasing(items: list[tuple], room: int, shards: int | None = None) -> list[tuple[tuple, int]]:
    """Shard of each item, whose first element is its size.

    Without ``shards`` a new one opens whenever an item fits none; with it,
    such an item enters the shard with most room.
    """
    free = Treap((room, shard) for shard in range(shards or 0))
    opened, out = shards or 0, []
    for item in sorted(items, reverse=True):
        fit = free.at_least((item[0], -1))
        if fit is None and shards:
            fit = free.largest()
        if fit is None:
            fit = (room, opened)
            opened += 1
        else:
            free.discard(fit)
        free.add((fit[0] - item[0], fit[1]))
        out.append((item, fit[1]))
    return out
