"""Test school filters, per-school medians and weekly publishing against hand-computed results for two schools."""

import csv
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from rollbook.models.message_effect import message_effect_estimate
from rollbook.plans import exports, loads, publishing, report, roster
from rollbook.plans.trace import counts as trace_counts
from rollbook.plans.trace import grid as trace_grid
from rollbook.plans.trace import roster as trace_roster
from rollbook.sources.change_log import ChangeLog
from rollbook.sources.csv_files import write_csv
from rollbook.sources.district import District
from rollbook.streaming import live_tables
from tests.builders import (
    enrollment,
    january,
    make_attendance_row,
    make_school_tables,
    student,
)
from tests.support import list_data_files, collect_sorted_rows, write_district

RUN_DATE = january(30)
# Student ID -> (school ID, days absent). The medians are 3 at school 16, 0.5 at school 11 and 1.5 overall.
STUDENT_ABSENCES = {1: (16, 4), 2: (16, 2), 3: (11, 1), 4: (11, 0)}


def two_schools(output_dir, **overrides) -> str:
    """Write a test district where school 16 is scheduled on Tuesdays and school 11 is never scheduled."""
    tables = make_school_tables(schools=(16, 11)) | {
        "cohort_schedule": make_school_tables()["cohort_schedule"],
        "students": [
            student(n, school_id=school) for n, (school, _) in STUDENT_ABSENCES.items()
        ],
        "enrollments": [
            enrollment(n, school_id=school)
            for n, (school, _) in STUDENT_ABSENCES.items()
        ],
        "attendance": [
            make_attendance_row(n, january(22 + day_offset), "A", school_id=school)
            for n, (school, absent_days) in STUDENT_ABSENCES.items()
            for day_offset in range(absent_days)
        ],
    }
    return write_district(output_dir, **tables | overrides)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return two_schools(tmp_path_factory.mktemp("two_schools"))


def test_median_respects_school_filter_and_grouping(spark, data_dir):
    def get_medians(job, **options) -> dict:
        return dict(
            collect_sorted_rows(
                job(spark, data_dir, run_date=RUN_DATE, **options),
                "id",
                "num_days_avg_miss",
            )
        )

    assert get_medians(report.cohort_comparison) == {1: 3, 2: 3}
    assert get_medians(report.cohort_comparison, schools=[11, 16]) == {
        1: 2,
        2: 2,
        3: 2,
        4: 2,
    }
    assert get_medians(report.weekly_report, schools=[11, 16], by=["school_id"]) == {
        1: 3,
        2: 3,
        3: 0,
        4: 0,
    }


def test_catalog_and_exports_respect_school_filter(spark, data_dir, tmp_path):
    codes = [
        {"school_id": school, "code": "A", "title": f"Away {school}", "deleted": 0}
        for school in (11, 16)
    ]
    catalog_df = report.absence_code_catalog(
        spark, two_schools(tmp_path / "codes", absence_codes=codes), schools=[11]
    )
    assert collect_sorted_rows(catalog_df) == [("A", "Away 11")]

    options = {"run_date": RUN_DATE, "output_dir": str(tmp_path)}
    cohort_df = exports.publish_weekly_report(spark, data_dir, **options)
    for job in (
        exports.report_csv,
        exports.report_preview,
        exports.report_snapshot,
        exports.publish_weekly_report,
    ):
        assert collect_sorted_rows(
            job(spark, data_dir, schools=[11], **options), "id"
        ) == [(3,), (4,)]
    assert collect_sorted_rows(cohort_df, "id") == [(1,), (2,)]


def test_roster_ranks_start_at_one_within_selected_schools(spark, tmp_path):
    transfer_dir = two_schools(
        tmp_path,
        students=[student(1), student(1, school_id=11, enter_date=january(25))],
    )
    assert collect_sorted_rows(
        roster.active_roster(spark, transfer_dir), "school_id", "rn"
    ) == [(11, 2), (16, 1)]
    assert collect_sorted_rows(
        roster.active_roster(spark, transfer_dir, schools=[11]), "school_id", "rn"
    ) == [(11, 1)]


def test_sorted_counts_orders_by_class_absences_ascending(spark, data_dir):
    sorted_df = trace_counts.sorted_counts(
        spark, data_dir, run_date=RUN_DATE, schools=[11, 16]
    )
    assert [row.student_id for row in sorted_df.collect()] == [4, 3, 2, 1]


def test_views_include_unscheduled_schools_autumn_marks_and_short_enrollments(
    spark, data_dir, tmp_path
):
    assert collect_sorted_rows(
        trace_roster.undeleted_records(spark, data_dir), "student_id"
    ) == [(1,), (2,), (3,), (4,)]
    assert collect_sorted_rows(
        trace_roster.undeleted_records(spark, data_dir, schools=[11]), "student_id"
    ) == [(3,), (4,)]

    effect_df = message_effect_estimate(spark, data_dir, run_date=RUN_DATE).filter(
        "comparison = 'unadjusted'"
    )
    assert collect_sorted_rows(
        effect_df, "messaged_students", "other_students", "effect"
    ) == [(2, 2, pytest.approx(5 / 14))]

    start_date = date(2023, 10, 2)
    end_date = date(2023, 10, 3)
    overrides = {
        "enrollments": [enrollment(1, start_date, end_date)],
        "attendance": [
            make_attendance_row(1, start_date, "a"),
            make_attendance_row(1, RUN_DATE, "A"),
        ],
    }
    daily_df = trace_grid.marks_by_date(
        spark,
        two_schools(tmp_path, **make_school_tables(start_date), **overrides),
        run_date=RUN_DATE,
    )
    assert collect_sorted_rows(daily_df, "att_date", "code") == [
        (start_date, "A"),
        (end_date, None),
    ]


def test_republish_overwrites_only_selected_school_partitions_even_with_empty_input(
    spark, data_dir, tmp_path
):
    reports_dir = tmp_path / "school_reports"

    def publish(source_dir: str, schools: list[int] | None) -> list[tuple]:
        options = {
            "run_date": RUN_DATE,
            "schools": schools,
            "output_dir": str(tmp_path),
        }
        return collect_sorted_rows(
            publishing.publish_school_reports(spark, source_dir, **options),
            "id",
            "num_days_avg_miss",
        )

    def read_csv_rows(school: int) -> list[tuple]:
        files = sorted(reports_dir.glob(f"report_csv/sc={school}/part-*"))
        return [
            (row["row_no"], row["id"])
            for file in files
            for row in csv.DictReader(file.read_text().split("\n"))
        ]

    assert publish(data_dir, None) == [(1, 3), (2, 3), (3, 0), (4, 0)]
    assert read_csv_rows(11) == [("0", "4"), ("1", "3")]
    original_files = list_data_files(reports_dir / "report/sc=16")
    no_students_dir = two_schools(tmp_path / "emptied", students=[])
    assert len(publish(no_students_dir, [])) == 4
    assert publish(no_students_dir, [11]) == [(1, 3), (2, 3)]
    assert (read_csv_rows(11), read_csv_rows(16)) == ([], [("0", "2"), ("1", "1")])
    assert list_data_files(reports_dir / "report/sc=16") == original_files


def test_weekly_refresh_loads_extract_delivery_and_code_sheet(
    spark, data_dir, tmp_path
):
    store_dir = str(tmp_path / "store")
    sheet_path = tmp_path / "sheet.csv"
    delivery_dir = str(tmp_path / "delivery")

    def run_refresh(**inputs) -> tuple:
        published_df = publishing.refresh_and_publish(
            spark, store_dir, run_date=RUN_DATE, output_dir=str(tmp_path), **inputs
        )
        return collect_sorted_rows(published_df, "id", "num_all_day_abs", "codes_used")[
            0
        ]

    def run_stream() -> tuple:
        totals_df = live_tables.stream_absence_totals(
            spark, store_dir, output_dir=str(tmp_path)
        )
        return collect_sorted_rows(totals_df, "student_no", "all_day_absences")[0]

    sheet_path.write_text("CD,TI,AD,TY\nA,Away,0,1\nA,Absent,0,1\nI,,0,\n")
    assert run_refresh(extract_dir=data_dir, sheet_path=str(sheet_path)) == (
        1,
        4,
        "A - Away",
    ) and run_stream() == (1, 4)

    source_dir = two_schools(
        tmp_path / "saves",
        attendance=[
            make_attendance_row(1, january(29), "I"),
            make_attendance_row(1, january(30), "?"),
        ],
    )
    write_csv(District(spark, source_dir).attendance, delivery_dir)
    assert (
        run_refresh(deliveries_dir=delivery_dir)
        == run_refresh(deliveries_dir=delivery_dir)
        == (1, 5, "A - Away, I")
    )
    assert run_stream() == (1, 5)

    sheet_path.write_text("CD,AD,TI,TY\nA,0,Away,1\n")
    with pytest.raises(Py4JJavaError, match="CSV header"):
        run_refresh(extract_dir=data_dir, sheet_path=str(sheet_path))
    assert District(spark, store_dir).attendance.count() == 8


def test_change_log_replay_reproduces_latest_extract(spark, tmp_path):
    day = january(22)
    first_extract = two_schools(
        tmp_path / "first",
        attendance=[
            make_attendance_row(1, day, "A"),
            make_attendance_row(2, day, "A"),
            make_attendance_row(3, day, "A"),
        ],
    )
    second_extract = two_schools(
        tmp_path / "second",
        attendance=[
            make_attendance_row(1, day, "a", p1=""),
            make_attendance_row(3, day, "A"),
            make_attendance_row(4, day),
        ],
    )

    def log_changes(extract_dir: str, run_date: date):
        return loads.log_mark_changes(
            spark, extract_dir, run_date=run_date, output_dir=str(tmp_path)
        )

    log_changes(first_extract, january(23))
    for _ in range(2):
        assert [
            row[2:3] + row[4:]
            for row in collect_sorted_rows(log_changes(second_extract, RUN_DATE))[3:]
        ] == [
            (1, "update", ["all_day", "p1"], "A", "a"),
            (2, "delete", [], "A", None),
            (4, "insert", [], None, None),
        ]
    replayed_df = ChangeLog(spark, str(tmp_path / "mark_changes")).replayed()
    assert collect_sorted_rows(replayed_df) == collect_sorted_rows(
        District(spark, second_extract).attendance, *replayed_df.columns
    )
    with pytest.raises(ValueError, match="later date"):
        log_changes(first_extract, RUN_DATE)
