"""Physical plans keep the work spread and on the JVM: no Python
evaluation and no single-partition exchange over data-sized inputs."""

from __future__ import annotations

import pytest

from bridgewatch.operators import features as FT
from bridgewatch.plans.common import clean_transfers
from bridgewatch.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chain_filter_reaches_the_scans(spark, small_dir):
    t = FT.origin(clean_transfers(spark, small_dir))
    text = plan_text(t)
    assert text.count("EqualTo(chain,origin)") >= 2


@pytest.mark.parametrize("only, joins", [(["avg_tx_per_sec", "max_tx_in_1sec"], 0), (["min_interarrival"], 0), (["sender_entropy", "same_pair_ratio"], 1), (FT.TALKERS, 1)])
def test_only_the_groupings_needed_are_built(spark, small_dir, only, joins):
    t = read_table(spark, small_dir, "settled_logs").select("ts", "sender", "receiver", "transaction_hash", "log_index")
    got = FT.window_features(t, with_talkers=True, only=only)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join") == joins
    whole = FT.window_features(t, with_talkers=True).select(*got.columns)
    assert got.exceptAll(whole).count() == whole.exceptAll(got).count() == 0
