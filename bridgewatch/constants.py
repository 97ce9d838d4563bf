"""Fixed values of the bridge and its detector.

The two addresses are defaults; every operator that uses them takes them as
parameters so one job can watch another bridge.
"""

# The bridge wallet: 0x followed by forty lower-case b.
BRIDGE = "0x" + "b" * 40
# The zero address: mints come from it, burns go to it.
ZERO = "0x" + "0" * 40

# Contract of the bridge's own token on each chain.
BRIDGE_TOKENS = {"origin": "0x" + "1f0e" * 10, "destination": "0x" + "2d7c" * 10}

# Event signature hashes (topic 0) of the two token events we decode.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
APPROVAL_TOPIC = "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"

# Expected transfers per window by UTC hour 0..23, as the live detector uses them.
SERVING_BASELINE = (4, 4, 5, 5, 4, 5, 8, 12, 18, 22, 28, 32, 35, 34, 30, 26, 22, 18, 15, 12, 10, 8, 6, 5)
# Expected transfers per window by UTC hour 0..23, as the training-data generator uses them.
TRAINING_BASELINE = (8, 6, 5, 4, 4, 5, 8, 12, 18, 25, 30, 32, 35, 33, 30, 28, 26, 24, 22, 20, 18, 15, 12, 10)
# Baseline used for an hour that a supplied baseline table does not cover.
MISSING_HOUR_BASELINE = 15.0

# The 14 window features, in the order the model consumes them.
FEATURES = (
    "tx_count",
    "unique_senders",
    "unique_receivers",
    "active_pairs",
    "avg_tx_per_sec",
    "max_tx_in_1sec",
    "min_interarrival",
    "std_interarrival",
    "top_sender_share",
    "same_pair_ratio",
    "sender_entropy",
    "sin_hour",
    "cos_hour",
    "rate_deviation",
)
INTEGER_FEATURES = ("tx_count", "unique_senders", "unique_receivers", "active_pairs", "max_tx_in_1sec")

# Window length in seconds, and the divisor of the rate and the gap of a lone
# event, which the detector keeps at 60 whatever the window length.
WINDOW_SECONDS = 60
RATE_DIVISOR = 60.0
LONE_EVENT_GAP = 60.0

# Allowed event-time lateness of the streaming jobs.
STREAM_LATENESS = "2 minutes"

# Groups that share the keys of a stateful Python operator out by hash.
STATE_GROUPS = 1024

# Default inclusive block span of a range scan: head - 5000 .. head.
RANGE_SPAN = 5000

# Gas limit of an approve; a release is padded by this factor over its estimate.
APPROVE_GAS_LIMIT = 60000
RELEASE_GAS_FACTOR = 1.2

# Amounts carry 18 implied decimals.
DECIMALS = 18

# Number of newest alerts the monitoring view keeps.
RECENT_ALERTS = 500
