"""Plan shape: no Python in the hot path, no pair products, pruned scans."""

from __future__ import annotations

import threading

import pytest

from gridlens import jobs
from gridlens.plans import events, readings
from gridlens.plans.lake import GridLake

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["score_grid_events", "pair_outages", "meter_consumption_deltas",
                                  "consumption_peer_scores", "fraud_scores", "feeder_scorecard",
                                  "losses_with_health", "continuity_summary", "feeder_label_conflicts"])
def test_no_python_or_pair_products(spark, sample_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, sample_dir))
    for op in BANNED:
        assert op not in plan, f"{name} plans {op}"


def test_decode_reads_only_the_value_column(spark, sample_dir):
    plan = plan_of(jobs.reading_profile(spark, sample_dir))
    assert "ReadSchema: struct<value:binary>" in plan


def test_per_meter_windows_are_partitioned(spark, sample_dir):
    plan = plan_of(jobs.meter_consumption_deltas(spark, sample_dir))
    assert "SinglePartition" not in plan


def test_curated_events_read_and_deduplicate_the_feed_once(spark, sample_dir):
    inputs = jobs.Inputs(spark, sample_dir)
    plan = plan_of(events.curate_events(inputs.decoded_events, inputs.table("substations")))
    assert plan.count("grid_event_feed.parquet") == 1
    assert plan.count("max_by(") <= 2  # one partial and one final aggregate


def test_pairing_shuffles_by_feeder_bucket_not_by_feeder(spark, sample_dir):
    plan = plan_of(jobs.pair_outages(spark, sample_dir))
    assert "hashpartitioning(_part" in plan


@pytest.mark.parametrize("name", ["event_class_matrix", "fraud_losses_by_feeder", "flag_rates"])
def test_reports_parse_no_messages(spark, sample_dir, name):
    """They read the stored curated tables, which are written once."""
    for _ in range(2):
        report = getattr(jobs, name)(spark, sample_dir)
        assert report.inputFiles() and all("/curated/" in f for f in report.inputFiles())


def test_curated_readings_are_kept_once_on_the_way(spark, sample_dir):
    """Every kept copy of the wide rows costs a pass over them."""
    kept = []
    readings.curate_readings(jobs.Inputs(spark, sample_dir).decoded_readings, stage=lambda df: kept.append(df) or df)
    assert len(kept) == 1


def test_feeds_are_brought_up_to_date_at_the_same_time(spark, sample_dir, tmp_path, monkeypatch):
    class BothBegan(Exception):
        pass

    begun = threading.Barrier(2)

    def step(lake, spec):
        begun.wait(timeout=20)
        raise BothBegan

    monkeypatch.setattr(GridLake, "up_to_date_curated", step)
    with pytest.raises(BothBegan):
        GridLake(spark, sample_dir, root=str(tmp_path)).up_to_date("feeder_commercial_losses")


def test_a_failing_step_ends_the_refresh_by_its_name(spark, sample_dir, tmp_path, monkeypatch):
    built = []

    def fail(lake):
        raise ValueError("no space")

    monkeypatch.setattr(GridLake, "ingest", lambda lake, spec: None)
    monkeypatch.setattr(GridLake, "build_curated_events", lambda lake: spark.range(1))
    monkeypatch.setattr(GridLake, "build_curated_readings", fail)
    monkeypatch.setattr(GridLake, "build_continuity", lambda lake: built.append(1))
    with pytest.raises(RuntimeError, match="refresh stopped at step curated_meter_readings: no space"):
        GridLake(spark, sample_dir, root=str(tmp_path)).refresh_all()
    assert not built
