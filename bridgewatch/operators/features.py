"""Per-window traffic features of the detector.

A window is an epoch-aligned tumbling interval [start, end) of event time.
A flood can put most of the traffic into one window, so no operator here
gathers a window's raw rows in one task.  Rows are first reduced to *cells*,
one per (keys, window, sender, receiver, millisecond) with a count; every
feature is then an aggregate of cells along one of two branches:

* the address branch counts per pair, per sender and per receiver, and
  rolls those up to the window (counts, shares, entropy, top talkers);
* the time branch counts per millisecond -- at most 60,000 rows in a
  60-second window, however large the flood -- and takes neighbour gaps
  there, which gives the gap minimum and deviation exactly.

Batch jobs build cells from the clean transfer table; the streaming detector
builds the same cells in its state store and calls the same roll-up.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..constants import (
    FEATURES,
    LONE_EVENT_GAP,
    MISSING_HOUR_BASELINE,
    RATE_DIVISOR,
    SERVING_BASELINE,
    WINDOW_SECONDS,
)

WIDE = "decimal(38,0)"


def epoch_ms(ts) -> Column:
    """Event time as whole epoch milliseconds (floored)."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return ((us - F.pmod(us, F.lit(1000))) / 1000).cast("long")


def window_start_ms(ms: Column, window_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window holding each millisecond."""
    size = int(window_seconds) * 1000
    return ms - F.pmod(ms, F.lit(size))


def unit_cells(
    transfers: DataFrame,
    keys: Sequence[str] = (),
    window_seconds: int = WINDOW_SECONDS,
    with_first: bool = True,
) -> DataFrame:
    """Each transfer as a cell of count 1.  The roll-up's first aggregates
    (per pair and per millisecond) combine map-side anyway, so batch jobs
    skip a separate cell shuffle."""
    ms = epoch_ms("ts")
    cols = [
        *keys,
        window_start_ms(ms, window_seconds).alias("ws"),
        "sender",
        "receiver",
        ms.alias("ms"),
        F.lit(1).cast("long").alias("cnt"),
    ]
    if with_first:
        cols.append(F.struct("transaction_hash", "log_index").alias("first"))
    return transfers.select(*cols)


def transfer_cells(
    transfers: DataFrame,
    keys: Sequence[str] = (),
    window_seconds: int = WINDOW_SECONDS,
    with_first: bool = True,
) -> DataFrame:
    """Reduce transfers to counted cells (keys, ws, sender, receiver, ms).

    ``first`` is the smallest (transaction_hash, log_index) of the cell,
    used to break ties on first appearance.  Partial aggregation collapses a
    flood before the shuffle.
    """
    ms = epoch_ms("ts")
    t = transfers.select(
        *keys,
        window_start_ms(ms, window_seconds).alias("ws"),
        "sender",
        "receiver",
        ms.alias("ms"),
        "transaction_hash",
        "log_index",
    )
    aggs = [F.count(F.lit(1)).alias("cnt")]
    if with_first:
        aggs.append(F.min(F.struct("transaction_hash", "log_index")).alias("first"))
    return t.groupBy(*keys, "ws", "sender", "receiver", "ms").agg(*aggs)


def _baseline_for_hour(hour: Column, baseline) -> Column:
    values = SERVING_BASELINE if baseline is None else baseline
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), hour + 1)


def hour_columns(
    window_end: Column, n: Column, baseline: Sequence[float] | None = None, baseline_value: Column | None = None
) -> list[Column]:
    """hour, sin_hour, cos_hour and rate_deviation of a window."""
    h = F.hour(window_end)
    angle = F.lit(2 * math.pi) * h / F.lit(24.0)
    base = baseline_value if baseline_value is not None else _baseline_for_hour(h, baseline)
    return [
        h.alias("hour"),
        F.sin(angle).alias("sin_hour"),
        F.cos(angle).alias("cos_hour"),
        (n.cast("double") - F.coalesce(base, F.lit(MISSING_HOUR_BASELINE))).alias("rate_deviation"),
    ]


TALKERS = ["top_sender", "sender_count", "top_receiver", "receiver_count"]
# Results that need a grouping of their own, besides the number of transfers.
_BY_SENDER = {"unique_senders", "top_sender_share", "sender_entropy", "top_sender", "sender_count"}
_BY_RECEIVER = {"unique_receivers", "top_receiver", "receiver_count"}
_BY_PAIR = {"active_pairs", "same_pair_ratio"}
_BY_TIME = {"max_tx_in_1sec", "min_interarrival", "std_interarrival"}


def features_from_cells(
    cells: DataFrame,
    keys: Sequence[str] = (),
    window_seconds: int = WINDOW_SECONDS,
    baseline: Sequence[float] | None = None,
    baseline_table: DataFrame | None = None,
    with_talkers: bool = False,
    rate_divisor: float = RATE_DIVISOR,
    lone_gap: float = LONE_EVENT_GAP,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """The 14 features (and optionally the top talkers) of every window
    that has cells, or ``only`` some of them, for which only the groupings
    that they need are built.  ``cells`` may carry counts from any source."""
    k = list(keys)
    wk = [*k, "ws"]
    names = list(only or [*FEATURES, *(TALKERS if with_talkers else [])])
    wanted = set(names)

    pair_aggs = [F.sum("cnt").alias("c")]
    if with_talkers:
        pair_aggs.append(F.min(F.struct("ms", "first.transaction_hash", "first.log_index")).alias("first"))
    pairs = cells.groupBy(*wk, "sender", "receiver").agg(*pair_aggs)

    def by_party(party: str, alias: str) -> DataFrame:
        aggs = [F.sum("c").alias("c")]
        if with_talkers:
            aggs.append(F.min("first").alias("first"))
        per = pairs.groupBy(*wk, party).agg(*aggs)
        out = [F.count(F.lit(1)).alias(f"unique_{alias}s")]
        if alias == "sender":
            out += [
                F.sum("c").alias("n"),
                F.max("c").alias("top_c"),
                F.sum(F.col("c") * F.log2("c")).alias("clogc"),
            ]
        if with_talkers:
            out.append(F.max(F.struct("c", "first", F.col(party).alias("addr"))).alias(f"top_{alias}"))
        return per.groupBy(*wk).agg(*out)

    pair_stats = pairs.groupBy(*wk).agg(
        F.count(F.lit(1)).alias("active_pairs"), F.max("c").alias("top_pair")
    )

    times = cells.groupBy(*wk, "ms").agg(F.sum("cnt").alias("c_ms"))
    in_window = Window.partitionBy(*wk).orderBy("ms")
    in_second = Window.partitionBy(*wk, "sec")
    gaps = (
        times.withColumn("g", F.col("ms") - F.lag("ms").over(in_window))
        .withColumn("sec", F.floor(F.col("ms") / 1000))
        .withColumn("c_sec", F.sum("c_ms").over(in_second))
    )
    time_stats = gaps.groupBy(*wk).agg(
        F.max("c_sec").alias("max_tx_in_1sec"),
        F.max("c_ms").alias("max_ms"),
        F.min("g").alias("min_g"),
        F.sum("g").cast(WIDE).alias("s1"),
        F.sum(F.col("g").cast(WIDE) * F.col("g").cast(WIDE)).cast(WIDE).alias("s2"),
        *([] if wanted & _BY_SENDER else [F.sum("c_ms").alias("n")]),
    )

    groupings = [by_party("sender", "sender")] if wanted & _BY_SENDER else []
    groupings += [by_party("receiver", "receiver")] if wanted & _BY_RECEIVER else []
    groupings += [pair_stats] if wanted & _BY_PAIR else []
    groupings += [time_stats] if wanted & _BY_TIME or not wanted & _BY_SENDER else []
    w = functools.reduce(lambda left, right: left.join(right, wk), groupings)
    n = F.col("n")
    m = (n - 1).cast(WIDE)
    spread = (m * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
    window_start = F.timestamp_millis("ws")
    window_end = F.timestamp_millis(F.col("ws") + F.lit(int(window_seconds) * 1000))

    base_value = None
    if baseline_table is not None:
        w = w.join(
            F.broadcast(baseline_table.select(F.col("hour").alias("_h"), F.col("value").alias("_base"))),
            F.hour(window_end) == F.col("_h"),
            "left",
        )
        base_value = F.col("_base")

    hour, sin_h, cos_h, rate_dev = hour_columns(window_end, n, baseline, base_value)
    columns = {
        "tx_count": n.cast("long"),
        "unique_senders": F.col("unique_senders").cast("long"),
        "unique_receivers": F.col("unique_receivers").cast("long"),
        "active_pairs": F.col("active_pairs").cast("long"),
        "avg_tx_per_sec": n / F.lit(float(rate_divisor)),
        "max_tx_in_1sec": F.col("max_tx_in_1sec").cast("long"),
        "min_interarrival": F.when(n == 1, F.lit(float(lone_gap)))
        .when(F.col("max_ms") > 1, F.lit(0.0))
        .otherwise(F.col("min_g") / 1000.0),
        "std_interarrival": F.when(n == 1, F.lit(0.0)).otherwise(
            F.sqrt(F.greatest(spread, F.lit(0.0))) / m.cast("double") / 1000.0
        ),
        "top_sender_share": F.col("top_c") / n,
        "same_pair_ratio": F.col("top_pair") / n,
        "sender_entropy": F.greatest(F.lit(0.0), F.log2(n) - F.col("clogc") / n),
        "sin_hour": sin_h,
        "cos_hour": cos_h,
        "rate_deviation": rate_dev,
        "top_sender": F.col("top_sender.addr"),
        "sender_count": F.col("top_sender.c").cast("long"),
        "top_receiver": F.col("top_receiver.addr"),
        "receiver_count": F.col("top_receiver.c").cast("long"),
    }
    return w.select(
        *k, window_start.alias("window_start"), window_end.alias("window_end"), *[columns[name].alias(name) for name in names]
    )


FEATURE_FRAME = ["window_start", "window_end", *FEATURES]


def origin(transfers: DataFrame) -> DataFrame:
    """Transfers of the origin chain, the traffic the detector watches."""
    return transfers.where(F.col("chain") == "origin")


def window_features(
    transfers: DataFrame,
    keys: Sequence[str] = (),
    window_seconds: int = WINDOW_SECONDS,
    baseline: Sequence[float] | None = None,
    baseline_table: DataFrame | None = None,
    with_talkers: bool = False,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """The 14 features of every non-empty window of ``transfers``, per
    ``keys``, or ``only`` some of them.  Callers pass the rows they want
    windowed (the detector passes origin rows)."""
    cells = unit_cells(transfers, keys, window_seconds, with_first=with_talkers)
    return features_from_cells(
        cells, keys, window_seconds, baseline, baseline_table, with_talkers=with_talkers, only=only
    )


def top_talkers(transfers: DataFrame, keys: Sequence[str] = (), window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Busiest sender and receiver of each window, chosen independently.  A
    tie goes to the address whose first row in the window is latest, then to
    the larger address."""
    return window_features(transfers, keys, window_seconds, with_talkers=True, only=TALKERS)


def hour_features(
    transfers: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    baseline: Sequence[float] | None = None,
    baseline_table: DataFrame | None = None,
) -> DataFrame:
    """Hour of each window's end, its sine and cosine, and the count's
    deviation from the hourly baseline."""
    ms = epoch_ms("ts")
    counts = transfers.groupBy(window_start_ms(ms, window_seconds).alias("ws")).agg(
        F.count(F.lit(1)).alias("n")
    )
    window_end = F.timestamp_millis(F.col("ws") + F.lit(int(window_seconds) * 1000))
    base_value = None
    if baseline_table is not None:
        counts = counts.join(
            F.broadcast(baseline_table.select(F.col("hour").alias("_h"), F.col("value").alias("_base"))),
            F.hour(window_end) == F.col("_h"),
            "left",
        )
        base_value = F.col("_base")
    return counts.select(
        F.timestamp_millis("ws").alias("window_start"),
        window_end.alias("window_end"),
        *hour_columns(window_end, F.col("n"), baseline, base_value),
    )


def interarrival_gaps(transfers: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Seconds since the previous transfer of the same window, per row, in
    (ms, transaction_hash, log_index) order; null for a window's first row.

    Gaps are taken between distinct milliseconds (a bounded table per
    window); a row that is not the first of its millisecond has gap 0.
    """
    ms = epoch_ms("ts")
    rows = transfers.select(
        "chain",
        "transaction_hash",
        "log_index",
        ms.alias("ms"),
        window_start_ms(ms, window_seconds).alias("ws"),
    )
    per_ms = rows.groupBy("ws", "ms").agg(F.min(F.struct("transaction_hash", "log_index")).alias("first"))
    per_ms = per_ms.withColumn("prev", F.lag("ms").over(Window.partitionBy("ws").orderBy("ms")))
    joined = rows.join(per_ms, ["ws", "ms"])
    is_first = (F.col("first.transaction_hash") == F.col("transaction_hash")) & (
        F.col("first.log_index") == F.col("log_index")
    )
    gap = F.when(is_first, (F.col("ms") - F.col("prev")) / 1000.0).otherwise(F.lit(0.0))
    return joined.select(
        "chain", "transaction_hash", "log_index", F.timestamp_millis("ws").alias("window_start"), gap.alias("gap")
    )


def signature_flags(
    features: DataFrame,
    bot_std: float = 0.05,
    bot_min_count: int = 10,
    loop_ratio: float = 0.9,
    loop_min_count: int = 10,
    target_min_count: int = 20,
    burst_factor: float = 10.0,
) -> DataFrame:
    """Rule-based attack signatures per window: a steady bot cadence, one
    pair looping, one receiver targeted, a burst far above the average rate."""
    n = F.col("tx_count")
    bot = (F.col("std_interarrival") < bot_std) & (n >= bot_min_count)
    looping = (F.col("same_pair_ratio") >= loop_ratio) & (n >= loop_min_count)
    targeting = (F.col("unique_receivers") == 1) & (n >= target_min_count)
    burst = F.col("max_tx_in_1sec") >= F.lit(burst_factor) * F.greatest(F.col("avg_tx_per_sec"), F.lit(1.0))
    return features.select(
        "window_start",
        bot.alias("bot"),
        looping.alias("looping"),
        targeting.alias("targeting"),
        burst.alias("burst"),
        (bot | looping | targeting | burst).alias("any_flag"),
    )


def hourly_baseline(features: DataFrame) -> DataFrame:
    """Mean tx_count of non-empty windows per UTC hour of the window end."""
    return features.groupBy(F.hour("window_end").alias("hour")).agg(
        F.avg("tx_count").alias("baseline"), F.count(F.lit(1)).alias("windows")
    )
