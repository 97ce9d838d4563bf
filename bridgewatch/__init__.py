"""bridgewatch: Spark jobs for the transfer logs of a two-chain token bridge.

The package ingests and deduplicates transfer feeds, routes bridge events and
lists the settlement actions they owe, derives balances, supply and
allowances, reconciles deposits with mints and redemptions with releases,
summarises origin traffic into per-window features, and trains, evaluates and
applies a radial-kernel classifier that flags attack windows.  It only reads
and writes tables; it holds no keys and sends no transactions.
"""

__all__ = ["constants", "schemas", "session"]
