"""Test the physical plan properties that job performance depends on at scale."""

import re

import pytest

from rollbook.config import DEFAULT_RUN_DATE
from rollbook.operators.counts import (
    ALL_DAY,
    CLASS,
    daily_absences,
    compute_roster_counts,
)
from rollbook.operators.joins import materialize_lookup
from rollbook.operators.scope import SingleRun
from rollbook.plans import audits, comparisons, messages, rates, report
from rollbook.plans.trace.grid import marks_by_date
from rollbook.sources.district import District
from rollbook.sources.storage import checkpointed, replace_table
from tests.support import (
    checked_plans,
    override_config,
    job_name,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_dir,
    session_settings,
)


def find_attendance_scans(plan: str) -> list[str]:
    return [
        section for section in plan.split("\n\n") if "attendance.parquet" in section
    ]


def test_school_and_day_filters_are_pushed_down_to_attendance_scan(spark):
    (scan,) = find_attendance_scans(
        get_physical_plan(
            report.week_marks(spark, get_sample_dir("sf0.001"), schools=[16, 11])
        )
    )
    for pushed_filter in (
        "GreaterThanOrEqual(day_no,",
        "LessThanOrEqual(day_no,",
        "In(school_id",
    ):
        assert pushed_filter in scan


def test_all_day_counts_use_single_scan_and_prune_period_columns(spark):
    counts_df = compute_roster_counts(
        District(spark, get_sample_dir("sf0.001")),
        SingleRun(DEFAULT_RUN_DATE),
        [ALL_DAY],
    )
    (scan,) = find_attendance_scans(get_physical_plan(counts_df))
    assert "all_day:string" in scan and "p1:string" not in scan


def test_calendar_join_uses_shuffled_hash_join_above_broadcast_threshold(
    spark, messy_dir
):
    def run_join(threshold: str) -> tuple[str, list[tuple]]:
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            daily_df = daily_absences(
                District(spark, messy_dir),
                SingleRun(DEFAULT_RUN_DATE),
                [ALL_DAY, CLASS],
            )
            return re.search(
                r"(\w+Join).*\nLeft keys \[2\].*att_date", get_physical_plan(daily_df)
            )[1], collect_sorted_rows(daily_df)

    join_strategy, rows = run_join("10m")
    assert join_strategy == "BroadcastHashJoin" and rows
    assert run_join("1") == ("ShuffledHashJoin", rows)


def test_template_routing_does_not_scan_attendance(spark):
    assert not find_attendance_scans(
        get_physical_plan(messages.template_routing(spark, get_sample_dir("sf0.001")))
    )


def test_absence_rates_avoid_student_level_joins(spark):
    plan = get_physical_plan(
        rates.chronic_absence_tiers(spark, get_sample_dir("sf0.1"))
    )
    join_keys = re.findall(r"Left keys \[\d+\]: (.*)", plan)
    assert join_keys and not any("student_no" in keys for keys in join_keys)


def test_marks_by_date_shuffles_by_student_month_instead_of_date(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_keys = re.findall(
            r"hashpartitioning\((.*)\)",
            get_physical_plan(marks_by_date(spark, get_sample_dir("sf0.001"))),
        )
    assert not any("att_date" in keys or "cal_date" in keys for keys in shuffle_keys)
    assert (
        sum("student_no" in keys and "month_start" in keys for keys in shuffle_keys)
        == 1
    )


@pytest.mark.parametrize(
    "job", [comparisons.counselor_watchlist, audits.audit_sample], ids=job_name
)
def test_top_n_jobs_apply_group_limit_before_shuffle(spark, job):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial",
        get_physical_plan(job(spark, get_sample_dir("sf0.001"))),
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, limit, is_broadcast):
    with override_config(spark, broadcast_rows=limit), session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        plan = get_physical_plan(
            spark.range(100).join(materialize_lookup(spark.range(10)), "id")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


@pytest.mark.parametrize(
    "job", [report.absence_counts, rates.chronic_absence_tiers], ids=job_name
)
def test_year_start_filter_is_pushed_down_to_attendance_scan(spark, job):
    (scan,) = find_attendance_scans(
        get_physical_plan(job(spark, get_sample_dir("sf0.001")))
    )
    assert "GreaterThanOrEqual(att_date," in scan


def test_plan_check_detects_cross_join_in_write_or_checkpoint(spark, tmp_path):
    for materialize in (
        checkpointed,
        lambda df: replace_table(df, str(tmp_path / "table")),
    ):
        with checked_plans(), pytest.raises(AssertionError, match="NestedLoopJoin"):
            materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
