"""DuckDB statements that state independently what some jobs return.

Each file is a plain query over the named input tables; the clean transfer
table is available to them as ``transfers``.  Tests run them next to the
Spark jobs and compare the results.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The text of one statement file."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def over_transfers(name: str) -> str:
    """The named statement with the clean transfer table defined in front."""
    return f"WITH transfers AS ({statement('clean_transfers')})\nSELECT * FROM ({statement(name)})"


def over_payouts(name: str) -> str:
    """The named statement with bridge requests and payouts, each with its
    place among the equal ones of its user, defined in front."""
    return (
        f"WITH transfers AS ({statement('clean_transfers')}),\n"
        f"legs AS ({statement('bridge_legs')})\nSELECT * FROM ({statement(name)})"
    )


def over_alerts(name: str) -> str:
    """The named statement with the accepted feed alerts defined in front."""
    return f"WITH alerts AS ({statement('parse_alerts')})\nSELECT * FROM ({statement(name)})"


def over_scores(name: str) -> str:
    """The named statement with the stored model's scores defined in front."""
    return f"WITH scored AS ({statement('score_windows')})\nSELECT * FROM ({statement(name)})"


def over_features(name: str) -> str:
    """The named statement with the origin window features defined in front."""
    return (
        f"WITH transfers AS ({statement('clean_transfers')}),\n"
        f"features AS (SELECT * FROM ({statement('window_features')}))\n"
        f"SELECT * FROM ({statement(name)})"
    )


def merged_alerts() -> str:
    """Accepted feed alerts and the detector's alerts, duplicates kept."""
    cols = ("prediction, verdict, confidence, tx_count, unique_senders, same_pair_ratio, alert_ts, "
            "top_sender, top_receiver")
    return (
        f"WITH transfers AS ({statement('clean_transfers')}),\n"
        f"features AS (SELECT * FROM ({statement('window_features')})),\n"
        f"detected AS (SELECT * FROM ({statement('detect_traffic_windows')})),\n"
        f"feed AS (SELECT * FROM ({statement('parse_alerts')}))\n"
        f"SELECT alert_id, source, {cols} FROM feed\n"
        f"UNION ALL SELECT CAST(NULL AS BIGINT) AS alert_id, 'detected' AS source, {cols} FROM detected"
    )


def projected(query: str, columns) -> str:
    """Some columns of a statement."""
    return f"SELECT {', '.join(columns)} FROM ({query})"


_WINDOW = ["window_start", "window_end"]


def oracles() -> dict[str, str]:
    """Independent statements of what jobs return, by job name."""
    return {
        "ingest_transfers": statement("clean_transfers"),
        "normalize_transfers": statement("normalize_transfers"),
        "merge_feeds": statement("merge_feeds"),
        "feed_coverage": statement("feed_coverage"),
        "late_events": statement("late_events"),
        "quarantine_summary": statement("quarantine_summary"),
        "route_origin": over_transfers("route_origin"),
        "route_destination": over_transfers("route_destination"),
        "settle_bridge_transfers": over_transfers("settle_bridge_transfers"),
        "settlement_actions": over_transfers("settlement_actions"),
        "balances": over_transfers("balances"),
        "total_supply": over_transfers("total_supply"),
        "running_balances": over_transfers("running_balances"),
        "allowances": statement("allowances"),
        "unauthorized_calls": statement("unauthorized_calls"),
        "to_base_amounts": statement("to_base_amounts"),
        "to_token_amounts": over_transfers("to_token_amounts"),
        "missed_mints": over_transfers("missed_mints"),
        "stuck_redemptions": over_transfers("stuck_redemptions"),
        "unbacked_payouts": over_payouts("unbacked_payouts"),
        "settlement_latency": over_payouts("settlement_latency"),
        "bridge_usage": over_payouts("bridge_usage"),
        "reorg_losses": over_payouts("reorg_losses"),
        "feature_drift": over_features("feature_drift"),
        "recovery_candidates": over_transfers("recovery_candidates"),
        "scan_block_range": over_transfers("scan_block_range"),
        "bridge_supply_check": over_transfers("bridge_supply_check"),
        "poll_new_blocks": statement("poll_new_blocks"),
        "score_windows": statement("score_windows"),
        "accuracy": over_scores("accuracy"),
        "confusion_matrix": over_scores("confusion_matrix"),
        "roc_auc": over_scores("roc_auc"),
        "class_counts": statement("class_counts"),
        "attack_type_counts": statement("attack_type_counts"),
        "class_feature_means": statement("class_feature_means"),
        "recovery_report": over_transfers("recovery_report"),
        "recover_missed_deposits": over_transfers("recover_missed_deposits"),
        "next_cursors": statement("next_cursors"),
        "validate_requests": over_transfers("validate_requests"),
        "model_roundtrip": projected(statement("score_windows"), ["row_id", "margin", "p_attack"]),
        "assemble_features": statement("assemble_features"),
        "training_csv_roundtrip": "SELECT * FROM labelled_windows",
        "reconcile_logs_with_feeds": over_transfers("reconcile_logs_with_feeds"),
    }
