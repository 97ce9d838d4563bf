"""Live watch over deposits whose mint is overdue.

A deposit is due a mint of the same amount to the same user.  Each (user,
amount) has a small queue in the state store: equal deposits are settled in
their order, and one that is still open at its limit is reported then, not when
the stream ends.  Queues are kept in groups, as each call of a group costs far
more than a queue.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import BRIDGE, BRIDGE_TOKENS, STATE_GROUPS, STREAM_LATENESS, ZERO
from ..functions.amounts import hex_uint256_text
from ..schemas import SETTLED_LOGS
from ..session import configure_streaming
from ..sources.logs import bridge_token_logs

OVERDUE = "transaction_hash string, log_index long, ts timestamp, account string, amount string, due_at timestamp"
MINT_LIMIT_SECONDS = 300
_REPORT = "transaction_hash string, log_index long, us long, account string, data string"


def settled_log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Settled Transfer logs that land as Parquet files in ``path``."""
    configure_streaming(spark)
    reader = spark.readStream.schema(SETTLED_LOGS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def overdue_mints(
    logs: DataFrame, limit_seconds: int = MINT_LIMIT_SECONDS, lateness: str = STREAM_LATENESS,
    tokens: Mapping[str, str] = BRIDGE_TOKENS, bridge: str = BRIDGE, zero: str = ZERO, groups: int = STATE_GROUPS,
) -> DataFrame:
    """Deposits without a mint within ``limit_seconds``, each reported once.

    Within each (user, amount) the k-th mint settles the k-th deposit, also if
    it came first; one that comes after the limit withdraws no report.  Logs may
    arrive out of order by up to ``lateness``.  Traffic of any token moves the
    clock, so a quiet bridge does not hold reports back.  Queues are dealt over
    ``groups`` groups by hash; a checkpoint keeps the number it began with.
    """
    sender, receiver = F.lower("sender"), F.lower("receiver")
    nobody = [bridge.lower(), zero.lower()]
    deposit = (F.col("chain") == "origin") & (receiver == bridge.lower()) & ~sender.isin(nobody)
    mint = (F.col("chain") == "destination") & (sender == zero.lower()) & ~receiver.isin(nobody)
    account = F.when(deposit, sender).when(mint, receiver)
    # A filter that reads the event time stays behind the watermark, which then sees all rows.
    watched = F.when(F.col("ts").isNotNull(), account.isNotNull() & bridge_token_logs(tokens))
    events = logs.withWatermark("ts", lateness).where(watched).select(
        account.alias("account"), F.lower("data").alias("data"), deposit.alias("deposit"),
        F.lower("transaction_hash").alias("transaction_hash"), "log_index", "ts",
    )
    grouped = events.withColumn("group", F.pmod(F.xxhash64("account", "data"), F.lit(groups)))
    reports = grouped.groupBy("group").applyInPandasWithState(
        _queues(limit_seconds * 1_000_000), _REPORT, "queues string", "append", "EventTimeTimeout"
    )
    return reports.select(
        "transaction_hash", "log_index", F.timestamp_micros("us").alias("ts"), "account",
        hex_uint256_text(F.substring("data", 3, 64)).alias("amount"),
        F.timestamp_micros(F.col("us") + limit_seconds * 1_000_000).alias("due_at"),
    )


def _advance(queue: list, events: list, now: int, limit: int) -> tuple[list, list]:
    """The queue of one (user, amount) after all events up to ``now``, and the
    deposits that became overdue.  A queue holds the number of reported deposits
    whose mint may still come, the number of mints that came before their
    deposit, the open deposits, and the events after ``now``."""
    unsettled, spare, open_deposits, early = queue
    waiting, events, overdue = deque(open_deposits), sorted([*early, *events]), []

    def report_before(time: int) -> int:
        before = len(overdue)
        while waiting and waiting[0][0] + limit < time:
            overdue.append(waiting.popleft())
        return len(overdue) - before

    # Nothing older than the watermark comes any more, so the order up to it is final.
    settled = sum(us <= now for us, *_ in events)
    for event in events[:settled]:
        if event[3] and spare:
            spare -= 1
        elif event[3]:
            waiting.append(event)
        else:
            unsettled += report_before(event[0])
            if unsettled:
                unsettled -= 1
            elif waiting:
                waiting.popleft()
            else:
                spare += 1
    unsettled += report_before(now)
    return [unsettled, spare, list(waiting), events[settled:]], overdue


def _queues(limit: int):
    def advance(key, frames: Iterator, state):
        import pandas as pd

        queues = {(account, data): queue for account, data, queue in json.loads(state.get[0])} if state.exists else {}
        events = defaultdict(list)
        if not state.hasTimedOut:
            for frame in frames:
                times = frame["ts"].astype("datetime64[us]").astype("int64").tolist()
                rest = (frame[c].tolist() for c in ("transaction_hash", "log_index", "deposit"))
                for pair, event in zip(zip(frame["account"], frame["data"]), zip(times, *rest)):
                    events[pair].append(list(event))
        now = state.getCurrentWatermarkMs() * 1000
        overdue, wake = [], []
        for pair in queues.keys() | events.keys():
            queue, late = _advance(queues.pop(pair, [0, 0, [], []]), events.get(pair, []), now, limit)
            overdue += [(tx, index, us, *pair) for us, tx, index, _ in late]
            if any(queue):
                queues[pair] = queue
                wake += [us for us, *_ in queue[3][:1]] + [us + limit for us, *_ in queue[2][:1]]
        if queues:
            state.update((json.dumps([[*pair, queue] for pair, queue in queues.items()]),))
            if wake:
                state.setTimeoutTimestamp(max(min(wake) // 1000, now // 1000 + 1))
        elif state.exists:
            state.remove()
        if overdue:
            yield pd.DataFrame(overdue, columns=["transaction_hash", "log_index", "us", "account", "data"])

    return advance


def start_overdue_mints(
    logs: DataFrame, out_path: str, checkpoint: str, limit_seconds: int = MINT_LIMIT_SECONDS, available_now: bool = True
):
    """Reports as a checkpointed file sink: a restart neither loses nor
    repeats one."""
    writer = (
        overdue_mints(logs, limit_seconds).writeStream.outputMode("append").format("parquet")
        .option("path", out_path).option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")).start()
