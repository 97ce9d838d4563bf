"""Declared schemas of every table the jobs read or write.

Schemas are never inferred: each reader passes one of these.
"""

from pyspark.sql import types as T

from .constants import FEATURES, INTEGER_FEATURES

RETURN_VALUES = T.StructType(
    [
        T.StructField("from", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# One landed copy of a transfer event, as either feed delivers it.
FEED = T.StructType(
    [
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("chain", T.StringType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("return_values", RETURN_VALUES),
    ]
)

CHAIN_LOGS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("data", T.StringType()),
    ]
)

TOKEN_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("chain", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("caller", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("counterparty", T.StringType()),
        T.StructField("amount", T.DecimalType(38, 0)),
        T.StructField("succeeded", T.BooleanType()),
    ]
)

SEND_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("chain", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("amount_text", T.StringType()),
    ]
)

ALERT_FEED = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def _feature_fields():
    return [
        T.StructField(name, T.LongType() if name in INTEGER_FEATURES else T.DoubleType())
        for name in FEATURES
    ]


LABELLED_WINDOWS = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + _feature_fields()
    + [T.StructField("label", T.IntegerType()), T.StructField("attack_type", T.StringType())]
)

MODEL_TERMS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("vector", T.ArrayType(T.DoubleType())),
    ]
)

CHAIN_CURSORS = T.StructType(
    [T.StructField("chain", T.StringType()), T.StructField("last_block", T.LongType())]
)

# An alert as JSON text: the detector's payload.  Numbers are read as doubles
# first so that an integer 1 ratio and a fractional one parse alike.
ALERT_JSON = T.StructType(
    [
        T.StructField("prediction", T.DoubleType()),
        T.StructField("label", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("txCount", T.DoubleType()),
        T.StructField("uniqueSenders", T.DoubleType()),
        T.StructField("samePairRatio", T.DoubleType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("topSender", T.StringType()),
        T.StructField("topReceiver", T.StringType()),
    ]
)

# The clean transfer table every ledger, routing and feature job reads.
TRANSFERS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("first_landed_at", T.TimestampType()),
        T.StructField("sender", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("amount", T.DecimalType(38, 0)),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("alert_ts", T.TimestampType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("unique_senders", T.LongType()),
        T.StructField("same_pair_ratio", T.DoubleType()),
        T.StructField("top_sender", T.StringType()),
        T.StructField("top_receiver", T.StringType()),
    ]
)

SETTLED_LOGS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("sender", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)

# Named input tables and their schemas.
TABLES = {
    "pushed_transfers": FEED,
    "polled_transfers": FEED,
    "chain_logs": CHAIN_LOGS,
    "settled_logs": SETTLED_LOGS,
    "token_calls": TOKEN_CALLS,
    "send_requests": SEND_REQUESTS,
    "alert_feed": ALERT_FEED,
    "labelled_windows": LABELLED_WINDOWS,
    "model_terms": MODEL_TERMS,
    "chain_cursors": CHAIN_CURSORS,
}
