"""Tests for the physical plan properties that determine how a query scales."""

import re

import pytest

from barloom.plans import bars, coverage, overlays, raw_files, responses

# Maximum number of shuffles allowed per query.
EXPECTED_SHUFFLE_COUNTS = {
    responses.payload_explode: 1,
    overlays.changed_overlap_bars: 2,
    overlays.overlay_counters: 3,
    overlays.approx_overlay_size: 1,
    raw_files.bar_revision_history: 1,
    raw_files.approx_volume_quantiles: 1,
    coverage.intraday_gaps: 1,
    bars.bar_sanity: 1,
    bars.resample_5m: 2,
    bars.resample_1d: 2,
    bars.request_validation: 0,
}


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_plan_limits_shuffles_and_avoids_expensive_operators(
    spark, sample_dir, capsys, query
):
    plan = get_query_plan(query(spark, sample_dir), capsys)
    assert len(re.findall(r"\bExchange ", plan)) <= EXPECTED_SHUFFLE_COUNTS[query]
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)


def test_duplicate_bars_are_dropped_before_shuffle(spark, sample_dir, capsys):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_query_plan(overlays.overlay_counters(spark, sample_dir), capsys),
    )


def test_resample_is_lazy_and_deduplicates_before_shuffle(spark, awkward_dir, capsys):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    plan = get_query_plan(bars.resample_5m(spark, awkward_dir), capsys)
    assert set(get_job_ids()) <= job_ids_before
    assert re.search(
        r"Exchange hashpartitioning\([^)]*timestamp.*\n.*HashAggregate", plan
    )


def test_coverage_reads_only_key_columns(spark, sample_dir, capsys):
    plan = get_query_plan(coverage.observed_days(spark, sample_dir), capsys)
    assert (
        "ReadSchema: struct<symbol:string,exchange:string,timestamp:timestamp_ntz>"
        in plan
    )
