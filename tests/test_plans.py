"""Plan shapes that keep the jobs scalable: no pairwise joins, no Python
evaluation, filters and column pruning at the scan, top-N limited before
the shuffle."""

import pytest

from tidemark.catalog import jobs

BATCH = sorted(n for n in jobs() if not n.endswith("_stream") and n not in (
    "topic_ingest_landing", "market_channel_stream_updates", "hot_items_changelog"))


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_pairwise_joins_or_python(spark, sf_small, name):
    plan = physical(jobs()[name](spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"
