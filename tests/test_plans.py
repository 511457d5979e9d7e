"""Plan shapes: one parse per record, broadcast lookups, pruned scans, no pairwise joins."""

import pytest

from museflow.plans import checks, feed, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transform_parses_each_record_once(spark, small_dir):
    plan = plan_of(feed.feed_facts(spark, small_dir))
    assert plan.count("parseJson") == 1
    assert "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_validation_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(feed.validate_messages(spark, small_dir))
    assert "ReadSchema: struct<msg_id:bigint,value:binary>" in plan


@pytest.mark.parametrize("job", [
    feed.row_accounting, feed.transform_events, reports.rating_summary_by_exhibition,
    reports.kiosk_quality_report, reports.redelivery_report, reports.sampled_reject_audit,
    reports.reconcile_stored_facts, checks.check_unique, checks.check_foreign_keys,
])
def test_no_pairwise_joins(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_lookups_are_broadcast_after_a_size_check(spark, small_dir):
    plan = plan_of(checks.check_foreign_keys(spark, small_dir))
    assert "BroadcastHashJoin" in plan
