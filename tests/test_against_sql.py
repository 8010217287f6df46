"""Test that each job matches its reference SQL query and has a scalable physical plan."""

import pytest

from rollbook.operators import scope
from rollbook.plans import corrections, messages, report, roster
from rollbook.streaming import follow_up
from tests.messy_district import generate_messy_tables
from tests.statements import BATCH_JOBS, STREAMING_JOBS, TRACE_VIEWS
from tests.support import (
    assert_matches_sql,
    assert_scalable_plan,
    checked_plans,
    override_config,
    job_name,
    get_sample_dir,
    session_settings,
    write_district,
)

REFERENCE_QUERIES = BATCH_JOBS | STREAMING_JOBS | TRACE_VIEWS


@pytest.mark.parametrize("job", BATCH_JOBS | TRACE_VIEWS, ids=job_name)
def test_matches_sql_with_scalable_plan_on_messy_data(spark, messy_dir, job):
    with checked_plans():
        result_df = job(spark, messy_dir)
    assert_scalable_plan(result_df)
    assert assert_matches_sql(result_df, REFERENCE_QUERIES[job], messy_dir) > 0


@pytest.mark.parametrize("job", BATCH_JOBS | STREAMING_JOBS, ids=job_name)
def test_matches_sql_on_sample_data(spark, job):
    data_dir = get_sample_dir("sf0.001")
    assert_matches_sql(job(spark, data_dir), REFERENCE_QUERIES[job], data_dir)


@pytest.mark.parametrize(
    "job",
    [
        roster.active_roster,
        corrections.mark_history,
        corrections.corrections_after_send,
        follow_up.stream_excuse_matches,
    ],
    ids=job_name,
)
def test_matches_sql_when_skewed_groups_are_split(spark, messy_dir, job):
    no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with override_config(spark, hot_group_rows=3), session_settings(spark, no_coalesce):
        assert_matches_sql(job(spark, messy_dir), REFERENCE_QUERIES[job], messy_dir)


@pytest.mark.parametrize(
    "job", [report.weekly_report, messages.mail_outbox], ids=job_name
)
def test_matches_sql_with_broadcast_disabled(spark, messy_dir, monkeypatch, job):
    monkeypatch.setattr(scope, "MAX_LISTED_SCHOOLS", 1)
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with override_config(spark, broadcast_rows=0), session_settings(
        spark, no_broadcast
    ):
        assert_matches_sql(job(spark, messy_dir), REFERENCE_QUERIES[job], messy_dir)


@pytest.mark.parametrize(
    "job",
    [
        roster.active_roster,
        corrections.absence_totals_refresh,
        follow_up.stream_illness_windows,
    ],
    ids=job_name,
)
def test_matches_sql_in_non_utc_time_zone(spark, messy_dir, job):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_sql(job(spark, messy_dir), REFERENCE_QUERIES[job], messy_dir)


def test_report_is_unaffected_by_row_order_partitioning_and_duplicate_enrollments(
    spark, messy_dir, tmp_path
):
    tables = {name: rows[::-1] for name, rows in generate_messy_tables(seed=1).items()}
    data_dir = write_district(
        tmp_path, **tables | {"enrollments": tables["enrollments"] * 3}
    )
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        assert_matches_sql(
            report.weekly_report(spark, data_dir),
            REFERENCE_QUERIES[report.weekly_report],
            messy_dir,
        )


@pytest.mark.parametrize(
    "emptied", ["attendance", "calendar", "absence_codes", "code_map", "templates"]
)
def test_messages_match_sql_with_empty_table(spark, tmp_path, emptied):
    data_dir = write_district(tmp_path, **generate_messy_tables(seed=1) | {emptied: []})
    assert_matches_sql(
        messages.render_messages(spark, data_dir),
        REFERENCE_QUERIES[messages.render_messages],
        data_dir,
    )


def test_reports_match_sql_when_anchor_school_has_no_calendar(spark, tmp_path):
    tables = generate_messy_tables(seed=1)
    calendar = [row for row in tables["calendar"] if row.get("school_id") != 16]
    data_dir = write_district(tmp_path, **tables | {"calendar": calendar})
    job = report.send_week_reports
    assert (
        assert_matches_sql(job(spark, data_dir), REFERENCE_QUERIES[job], data_dir) > 0
    )
