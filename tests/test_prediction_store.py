"""The compacted prediction table: loads, late files, and which files a poll opens."""

from __future__ import annotations

from delaycast.plans import prediction_store, table_jobs
from delaycast.sources.tables import read_table
from tests.conftest import rows_of


def _files_read(df) -> int:
    """Files opened by the scans of ``df`` once it has run."""
    df.collect()

    def leaves(plan):
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return leaves(plan.executedPlan())
        if name.endswith("QueryStageExec"):
            return leaves(plan.plan())
        children = plan.children()
        return [x for i in range(children.size()) for x in leaves(children.apply(i))] or [plan]

    return sum(p.metrics().apply("numFiles").value() for p in leaves(df._jdf.queryExecution().executedPlan())
               if p.metrics().contains("numFiles"))


def test_several_loads_equal_one_and_polls_open_recent_files(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "prediction_log")
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    whole = prediction_store.compact_predictions(spark, sf001, ids_per_range=100)
    for part in range(3):
        log.filter(f"pmod(hash(row_id, carrier), 3) = {part}").write.mode("append").parquet(
            f"{landing}/prediction_log.parquet")
        loaded = prediction_store.compact_predictions(spark, landing, store, ids_per_range=100)
    assert rows_of(loaded) == rows_of(whole)
    again = prediction_store.compact_predictions(spark, landing, store, ids_per_range=100)
    assert rows_of(again) == rows_of(whole)
    last = {r["streamed"]: r[1] for r in table_jobs.channel_cursors(spark, sf001).collect()}
    cursors = last["1"] - 50, last["0"] - 50
    poll = prediction_store.new_predictions(spark, store, *cursors, ids_per_range=100)
    assert rows_of(poll.drop("copies")) == rows_of(table_jobs.changes_since(spark, sf001, *cursors).distinct())
    everything = _files_read(prediction_store.stored_predictions(spark, store))
    assert 0 < _files_read(poll) <= 12 < everything
