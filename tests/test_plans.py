"""Plan shape: built-in expressions only, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

from delaycast.plans import service_jobs, table_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_jobs(spark, sf001):
    for job in (table_jobs.flight_weather_join, table_jobs.decode_events,
                table_jobs.validate_submissions, table_jobs.channel_id_gaps,
                table_jobs.streamed_board):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cursor_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(table_jobs.changes_since(spark, sf001, 100, 10))
    assert "PushedFilters" in plan and "row_id" in plan.split("PushedFilters")[1][:300]


def test_report_reads_only_needed_columns(spark, sf001):
    plan = _plan(table_jobs.confusion_counts(spark, sf001))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "prediction" in schema and "carrier" not in schema


def _plan_nodes(plan):
    found = [plan]
    name = plan.getClass().getSimpleName()
    if name.endswith("QueryStageExec"):
        found += _plan_nodes(plan.plan())
    elif name == "AdaptiveSparkPlanExec":
        found += _plan_nodes(plan.executedPlan())
    elif name == "ReusedExchangeExec":
        found += _plan_nodes(plan.child())
    children = plan.children()
    for i in range(children.size()):
        found += _plan_nodes(children.apply(i))
    return found


def _narrow_exchange_records(df) -> list[tuple[str, int]]:
    """(partitioning, records written) of every shuffle into one partition or keyed by channel
    alone, after running ``df`` itself."""
    df.collect()
    out = []
    for node in _plan_nodes(df._jdf.queryExecution().executedPlan()):
        if node.getClass().getSimpleName() != "ShuffleExchangeExec":
            continue
        part = node.outputPartitioning().toString()
        narrow = part.startswith("SinglePartition") or (
            part.startswith("hashpartitioning(streamed#") and part.count("#") == 1)
        if narrow:
            out.append((part, node.metrics().get("shuffleRecordsWritten").get().value()))
    return out


def test_range_numbering_never_funnels_input_rows(spark, sf001):
    jobs = (table_jobs.board_order, table_jobs.channel_id_gaps, table_jobs.replay_holdout,
            table_jobs.accuracy_ratio, service_jobs.status_boards, service_jobs.wind_stump)
    for job in jobs:
        df = job(spark, sf001)
        rows = df.count()
        narrow = _narrow_exchange_records(df)
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Only per-range summaries (at most two channels times the ranges) may meet in one task.
        assert all(records <= 2 * shuffle_partitions for _, records in narrow), (job, narrow, rows)
