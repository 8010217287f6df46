"""Tests for jobs that persist tables: reruns, mid-run failures and out-of-order batches."""

import random
from datetime import date, datetime
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from rollbook.plans import corrections, corrections_sql, messages, rates, report_history
from rollbook.sources.arrivals import IncrementalReader
from rollbook.sources.district import District
from rollbook.sources.storage import get_shared_dir
from rollbook.sources.upsert_table import UpsertTable
from tests.builders import (
    contact,
    enrollment,
    january,
    make_attendance_row,
    make_school_tables,
    student,
)
from tests.statements import BATCH_JOBS
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    override_config,
    list_data_files,
    job_name,
    collect_sorted_rows,
    write_district,
)

RUN_DATE = january(30)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def two_schools(directory, **overrides) -> str:
    """Write a test district where school 16 is scheduled on Tuesdays and school 11 is never scheduled."""
    tables = make_school_tables(schools=(16, 11)) | {
        "cohort_schedule": make_school_tables()["cohort_schedule"],
        "students": [student(1), student(2, school_id=11)],
        "enrollments": [enrollment(1), enrollment(2, school_id=11)],
        "attendance": [
            make_attendance_row(1, january(22), "A"),
            make_attendance_row(1, january(29), "A"),
        ],
    }
    return write_district(directory, **tables | overrides)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_mock_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_mock_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session({}))


def test_failed_upsert_preserves_committed_state_and_retry_is_idempotent(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), "id bigint, value string", ["id"])
    assert table.read().count() == 0
    table.upsert(spark.range(2).withColumn("value", lit("old")), "first")

    failing_expr = when(col("id") < 2, "new").otherwise(raise_error("stopped"))
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(spark.range(1, 3).withColumn("value", failing_expr), "second")
    # Simulate a killed job's partial write: data files without a success marker.
    append_parquet_file(
        tmp_path / "000000002-changes-second-killed", "schools", [{"school_id": 1}]
    )
    assert collect_sorted_rows(table.read()) == [(0, "old"), (1, "old")]

    for value in ("new", "ignored"):
        table.upsert(spark.range(1, 3).withColumn("value", lit(value)), "second")
    assert collect_sorted_rows(table.read()) == [(0, "old"), (1, "new"), (2, "new")]


def test_marks_merge_is_independent_of_batch_order_and_compaction(
    spark, messy_dir, tmp_path
):
    batches = District(spark, messy_dir).attendance.randomSplit([1.0] * 4, seed=1)
    marks = corrections.CurrentMarks(spark, str(tmp_path))
    with override_config(spark, max_live_commits=2):
        for batch_id, batch_df in enumerate(
            random.Random(1).sample(batches + batches[:2], 6)
        ):
            marks.merge(batch_df, f"delivery_{batch_id}")
    assert marks.table.superseded()
    assert_matches_sql(marks.read(), corrections_sql.CURRENT_MARKS, messy_dir)


def test_rerun_merges_only_the_quarter_with_new_rows(spark, tmp_path):
    october_row = make_attendance_row(1, date(2023, 10, 2), "A")
    data_dir = two_schools(
        tmp_path / "data",
        attendance=[october_row, make_attendance_row(1, RUN_DATE, "A")],
    )
    output_dir = tmp_path / "out"
    corrections.attendance_upsert(spark, data_dir, output_dir=str(output_dir))

    append_parquet_file(
        data_dir, "attendance", [make_attendance_row(1, RUN_DATE, "A", deleted=1)]
    )
    current_df = corrections.attendance_upsert(
        spark, data_dir, output_dir=str(output_dir)
    )
    assert collect_sorted_rows(current_df, "entry_id") == [(october_row["entry_id"],)]
    assert len(list(output_dir.glob("current_marks/*-2023_10_*"))) == 1


def test_totals_refresh_writes_only_affected_students_and_is_idempotent(
    spark, tmp_path
):
    corrected_row = make_attendance_row(
        1, january(22), "F", recorded_at=datetime(2024, 1, 25)
    )
    attendance = [
        make_attendance_row(1, january(22), "A"),
        make_attendance_row(2, january(22), "A"),
        corrected_row,
        make_attendance_row(3, january(24), "I"),
    ]
    data_dir = two_schools(tmp_path / "data", attendance=attendance)
    output_dir = tmp_path / "out"
    for _ in range(2):
        totals_df = corrections.absence_totals_refresh(
            spark, data_dir, run_date=RUN_DATE, output_dir=str(output_dir)
        )
        assert collect_sorted_rows(totals_df) == [
            (16, 1, 1, 0, -1, True),
            (16, 2, 1, 1, 0, False),
            (16, 3, 0, 1, 1, True),
        ]
    (weekly_commit_dir,) = output_dir.glob("absence_totals/totals/*-since_*")
    assert collect_sorted_rows(
        spark.read.parquet(str(weekly_commit_dir)), "student_no"
    ) == [(1,), (3,)]


def test_next_weekly_refresh_is_incremental_and_includes_late_arriving_rows(
    spark, tmp_path
):
    attendance = [
        make_attendance_row(1, january(22), "A"),
        make_attendance_row(2, january(22), "A"),
        make_attendance_row(2, january(24), "A"),
    ]
    data_dir = two_schools(tmp_path / "data", attendance=attendance)
    output_dir = tmp_path / "out"
    corrections.absence_totals_refresh(
        spark, data_dir, run_date=RUN_DATE, output_dir=str(output_dir)
    )
    existing_files = list_data_files(output_dir / "absence_totals/days")

    append_parquet_file(
        data_dir,
        "attendance",
        [
            make_attendance_row(1, january(31), "A"),
            make_attendance_row(2, january(19), "A"),
        ],
    )
    totals_df = corrections.absence_totals_refresh(
        spark, data_dir, run_date=date(2024, 2, 6), output_dir=str(output_dir)
    )
    assert collect_sorted_rows(totals_df) == [
        (16, 1, 1, 2, 1, True),
        (16, 2, 3, 3, 0, False),
    ]
    new_files = list_data_files(output_dir / "absence_totals/days") - existing_files
    assert spark.read.parquet(*map(str, new_files)).count() == 2


@pytest.mark.parametrize(
    "job",
    [corrections.attendance_upsert, corrections.absence_totals_refresh],
    ids=job_name,
)
def test_correction_is_applied_when_row_count_is_unchanged(spark, tmp_path, job):
    absence_row = make_attendance_row(1, january(22), "A")
    unchanged_row = make_attendance_row(2, january(22), "A")
    for extract_id, code in enumerate("AFA"):
        data_dir = two_schools(
            tmp_path / f"data{extract_id}",
            attendance=[absence_row | {"all_day": code}, unchanged_row],
        )
        assert_matches_sql(
            job(spark, data_dir, output_dir=str(tmp_path / "out")),
            BATCH_JOBS[job],
            data_dir,
        )


def test_previous_totals_depend_on_run_date_not_on_earlier_runs(spark, tmp_path):
    data_dir = two_schools(
        tmp_path / "data",
        attendance=[
            make_attendance_row(1, january(22), "A"),
            make_attendance_row(1, january(24), "A"),
        ],
    )

    def run_refresh(run_date: date) -> list[tuple]:
        return collect_sorted_rows(
            corrections.absence_totals_refresh(
                spark, data_dir, run_date=run_date, output_dir=str(tmp_path)
            )
        )

    assert run_refresh(RUN_DATE) == [(16, 1, 1, 2, 1, True)]
    append_parquet_file(
        data_dir,
        "attendance",
        [
            make_attendance_row(2, january(19), "A"),
            make_attendance_row(2, january(25), "A"),
        ],
    )
    assert run_refresh(RUN_DATE) == [(16, 1, 1, 2, 1, True), (16, 2, 1, 2, 1, True)]
    assert run_refresh(january(28)) == [(16, 1, 0, 2, 2, True), (16, 2, 1, 2, 1, True)]


def test_refresh_skips_fully_processed_files(spark, tmp_path):
    data_dir = two_schools(
        tmp_path / "data", attendance=[make_attendance_row(1, date(2023, 10, 2), "A")]
    )
    append_parquet_file(
        data_dir, "attendance", [make_attendance_row(1, january(24), "A")]
    )
    corrections.absence_totals_refresh(
        spark, data_dir, run_date=RUN_DATE, output_dir=str(tmp_path)
    )
    append_parquet_file(
        data_dir, "attendance", [make_attendance_row(1, date(2023, 10, 3), "A")]
    )
    input_files = IncrementalReader(
        District(spark, data_dir), str(tmp_path / "absence_totals/files")
    ).unsettled.inputFiles()
    assert sorted(path.rpartition("/")[2] for path in input_files) == [
        "part-001.parquet",
        "part-002.parquet",
    ]


def test_initial_refresh_aggregates_history_once_and_rereads_only_recent_files(
    spark, tmp_path
):
    duplicate_row = make_attendance_row(1, january(22), "A")
    historical_rows = [
        duplicate_row,
        duplicate_row,
        make_attendance_row(2, january(22), "A"),
        make_attendance_row(3, january(22)),
        make_attendance_row(4, january(22), "A", day_no=None),
    ]
    tombstone = make_attendance_row(
        2, january(22), "A", deleted=1, recorded_at=datetime(2024, 1, 23)
    )
    data_dir = two_schools(tmp_path / "data", attendance=[])
    append_parquet_file(data_dir, "attendance", historical_rows)
    append_parquet_file(
        data_dir,
        "attendance",
        [
            make_attendance_row(1, january(24), "A"),
            tombstone,
            tombstone,
            make_attendance_row(None, january(24), "A"),
        ],
    )

    with patch.object(
        UpsertTable, "upsert", autospec=True, side_effect=UpsertTable.upsert
    ) as upsert_spy:
        totals_df = corrections.absence_totals_refresh(
            spark, data_dir, run_date=RUN_DATE, output_dir=str(tmp_path)
        )
    assert collect_sorted_rows(totals_df) == [
        (16, 1, 1, 2, 1, True),
        (16, 2, 1, 0, -1, True),
        (16, 3, 0, 0, 0, False),
    ]
    input_files = [
        path.rpartition("/")[2]
        for call in upsert_spy.call_args_list
        for path in call.args[1].inputFiles()
    ]
    assert (
        input_files.count("part-001.parquet"),
        input_files.count("part-002.parquet"),
    ) == (1, 2)


def test_refresh_recovers_from_failure_after_loading_baseline_totals(spark, tmp_path):
    data_dir = two_schools(
        tmp_path / "data",
        attendance=[
            make_attendance_row(1, january(22), "A"),
            make_attendance_row(1, january(24), "A"),
        ],
    )

    def run_refresh() -> list[tuple]:
        return collect_sorted_rows(
            corrections.absence_totals_refresh(
                spark, data_dir, run_date=RUN_DATE, output_dir=str(tmp_path)
            )
        )

    with patch.object(
        IncrementalReader, "unsettled_since", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        run_refresh()
    append_parquet_file(
        data_dir, "attendance", [make_attendance_row(2, january(19), "A")]
    )
    assert run_refresh() == [(16, 1, 1, 2, 1, True), (16, 2, 1, 1, 0, False)]


def test_batch_reads_and_compacts_only_its_own_partition(spark, tmp_path):
    def open_table() -> UpsertTable:
        return UpsertTable(
            spark,
            str(tmp_path),
            "day bigint, id bigint",
            ["day", "id"],
            divided_by=col("day"),
        )

    with override_config(spark, max_live_commits=2):
        open_table().upsert(spark.range(4).selectExpr("id AS day", "0 AS id"), "year")
        open_table().upsert(spark.range(0).selectExpr("id AS day", "id"), "nothing")
        for batch_id in (1, 2, 3):
            open_table().upsert(
                spark.sql(f"SELECT 3 AS day, {batch_id} AS id"), f"batch_{batch_id}"
            )
    affected_df = open_table().touched_by("batch_3", ["day"])
    assert collect_sorted_rows(affected_df) == [(3, row_id) for row_id in range(4)]
    assert all("/part=3/" in path for path in affected_df.inputFiles())
    assert [path.name for path in tmp_path.glob("*-snapshot-*/part=*")] == ["part=3"]
    assert (
        open_table().read().count() == 7
        and open_table().touched_by("nothing", ["day"]).isEmpty()
    )


def test_snapshot_overwrites_scheduled_school_partitions_even_when_result_is_empty(
    spark, tmp_path
):
    output_dir = tmp_path / "out"

    def run_refresh(data_dir: str) -> list[tuple]:
        snapshot_df = report_history.counts_snapshot_refresh(
            spark, data_dir, run_date=RUN_DATE, days=1, output_dir=str(output_dir)
        )
        assert collect_sorted_rows(
            spark.read.parquet(str(output_dir / "counts_snapshot")),
            *snapshot_df.columns,
        ) == collect_sorted_rows(snapshot_df)
        return collect_sorted_rows(
            snapshot_df, "school_id", "run_date", "num_all_day_abs"
        )

    assert run_refresh(two_schools(tmp_path / "full")) == [
        (11, january(23), 0),
        (16, RUN_DATE, 2),
    ]
    unscheduled_school_files = list_data_files(
        output_dir / "counts_snapshot/school_id=11"
    )
    assert run_refresh(two_schools(tmp_path / "emptied", students=[])) == [
        (11, january(23), 0)
    ]
    assert (
        list_data_files(output_dir / "counts_snapshot/school_id=11")
        == unscheduled_school_files
    )


def test_backfill_skips_completed_dates_and_reprocesses_incomplete_dates(
    spark, tmp_path, monkeypatch
):
    data_dir = two_schools(tmp_path / "data")
    history_dir = tmp_path / "out/report_history/students"

    def run_backfill():
        return report_history.report_backfill(
            spark,
            data_dir,
            first_date=january(22),
            last_date=january(31),
            dates_per_step=5,
            output_dir=str(tmp_path / "out"),
        )

    remaining_appends = [report_history.append_rows]

    def append_once_then_fail(*args):
        if not remaining_appends:
            raise SimulatedJobFailure
        remaining_appends.pop()(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(report_history, "append_rows", append_once_then_fail)
        run_backfill()
    completed_files, incomplete_files = (
        list_data_files(history_dir / f"run_date={day}")
        for day in (january(23), RUN_DATE)
    )

    assert collect_sorted_rows(
        run_backfill(), "run_date", "students", "total_absences"
    ) == [(january(23), 1, 1), (RUN_DATE, 1, 2)]
    assert completed_files and completed_files <= list_data_files(history_dir)
    assert incomplete_files and not incomplete_files & list_data_files(history_dir)


def test_outbox_appends_only_new_messages_and_records_rejected_addresses(
    spark, tmp_path
):
    # Synthetic addresses.
    contacts = [
        contact(1, " HOME1@example.org"),
        contact(1, "no address"),
        contact(1, " "),
    ]
    data_dir = two_schools(tmp_path / "data", contacts=contacts)
    output_dir = tmp_path / "out"

    def read_output(table: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(str(output_dir / "mail_outbox" / table)), *columns
        )

    messages.mail_outbox(spark, data_dir, run_date=RUN_DATE, output_dir=str(output_dir))
    append_parquet_file(data_dir, "contacts", [contact(1, "aunt@example.org")])
    append_parquet_file(data_dir, "attendance", [make_attendance_row(1, RUN_DATE, "A")])
    messages.mail_outbox(spark, data_dir, run_date=RUN_DATE, output_dir=str(output_dir))

    assert read_output("outbox", "address", "body") == [
        ("aunt@example.org", "Child 1: 3"),
        ("home1@example.org", "Child 1: 2"),
    ]
    assert read_output("rejected_addresses", "id", "address") == [(1, "no address")]


def test_rendering_escapes_values_and_reports_unknown_fields(spark, tmp_path, caplog):
    # Synthetic name crafted to test HTML and template injection.
    students = [
        student(1, first_name="<i>{{codes_used}}</i> & \"O'$1\\", last_name=None)
    ]
    body = "{{student.first_name}}|{{ln}}|{{d4_aL}}|{{d4_al}}|{{ ln }}|{{{MGU}}}|100%"
    templates = [{"template_name": "odd", "layout": "secondary", "body": body}]
    data_dir = two_schools(tmp_path / "data", students=students, templates=templates)
    rendered_df = messages.render_messages(
        spark, data_dir, run_date=RUN_DATE, output_dir=str(tmp_path / "out")
    )

    escaped_name = "&lt;i&gt;{{codes_used}}&lt;/i&gt; &amp; &quot;O&#x27;$1\\"
    assert collect_sorted_rows(rendered_df, "body") == [
        (escaped_name + "||A - Unverified||{{ ln }}|{2024-01-30-16-1}|100%",)
    ]
    missing_fields_df = spark.read.parquet(
        str(tmp_path / "out/rendered_messages/unsupplied_fields")
    )
    assert collect_sorted_rows(missing_fields_df) == [("odd", "d4_al")]
    assert "supplied by nothing" in caplog.text


def test_ledger_is_partitioned_by_month_and_overwrites_previous_output(spark, tmp_path):
    data_dir = two_schools(
        tmp_path / "data", **make_school_tables(last=date(2024, 2, 2))
    )

    def run_and_list_partitions(run_date: date) -> list[str]:
        rates.student_day_ledger(
            spark, data_dir, run_date=run_date, output_dir=str(tmp_path)
        )
        return sorted(
            path.name for path in tmp_path.glob("student_day_ledger/month_start=*")
        )

    assert run_and_list_partitions(date(2024, 2, 2)) == [
        "month_start=2024-01-01",
        "month_start=2024-02-01",
    ]
    assert run_and_list_partitions(RUN_DATE) == ["month_start=2024-01-01"]
