"""Tests for the weekly report against manually calculated expected results."""

import pytest

from rollbook.plans import exports, report
from tests.builders import (
    enrollment,
    january,
    make_attendance_row,
    make_calendar_row,
    make_school_tables,
    student,
)
from tests.support import override_config, collect_sorted_rows, write_district

RUN_DATE = january(30)


def make_four_student_tables() -> dict:
    bell_schedules = {23: "135", 24: "246", 30: "135"}
    return make_school_tables() | {
        "calendar": [
            make_calendar_row(
                january(day),
                bell=bell_schedules.get(day, ""),
                holiday="#" if day == 25 else "",
            )
            for day in (22, 23, 24, 25, 26, 29, 30, 31)
        ],
        "students": [student(student_no) for student_no in (1, 2, 3, 4)],
        "enrollments": [
            enrollment(1),
            enrollment(2),
            enrollment(3, last=january(31)),
            enrollment(4),
            enrollment(4, january(26), january(29)),
        ],
        "attendance": [
            make_attendance_row(2, january(23), p1="T", p2="A", p3="A"),
            make_attendance_row(2, january(26), "E"),
            *[
                make_attendance_row(3, january(day), code)
                for day, code in zip((22, 24, 29, 30, 31), "AINMA", strict=True)
            ],
            *[
                make_attendance_row(4, january(day), "A")
                for day in (22, 23, 24, 26, 29)
            ],
        ],
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_district(tmp_path_factory.mktemp("four"), **make_four_student_tables())


@pytest.fixture(scope="module")
def reports(spark, data_dir):
    return {
        row.id: row.asDict()
        for row in report.weekly_report(spark, data_dir, run_date=RUN_DATE).collect()
    }


def test_counts_include_future_days_and_overlapping_enrollments(spark, data_dir):
    counts_df = report.absence_counts(spark, data_dir, run_date=RUN_DATE)
    assert collect_sorted_rows(
        counts_df, "student_id", "num_all_day_abs", "num_class_abs", "num_days_enr"
    ) == [
        (1, 0, 0, 6),
        (2, 1, 1, 6),
        (3, 4, 3, 7),
        (4, 7, 5, 6),
    ]


def test_bar_widths_and_color_bands_use_median_rounded_half_to_even(reports):
    columns = ["num_days_avg_miss", "stumiss_width", "avgmiss_width", "abs_graph_bg"]
    assert {
        student_id: [row[column] for column in columns]
        for student_id, row in reports.items()
    } == {
        1: [2, 0, 100, "greenbar"],
        2: [2, 50, 100, "greenbar"],
        3: [2, 100, 50, "yellowbar"],
        4: [2, 100, 29, "redbar"],
    }


def test_legend_lists_distinct_labels_in_order_of_appearance(reports):
    assert {student_id: row["codes_used"] for student_id, row in reports.items()} == {
        1: "",
        2: "T - Tardy, A - Unverified, E - Excused",
        3: "I - Illness, N - No show, M - Medical",
        4: "A - Unverified",
    }


def test_grid_skips_holidays_and_shows_unscheduled_periods(reports):
    assert len(reports[2]) == 86
    assert {
        column: value
        for column, value in reports[2].items()
        if column[1].isdigit() and value
    } == {
        "d1_date": "Tuesday 1/23",
        "d1_p1": "T",
        "d1_p1_bg": "yellowbg",
        "d1_p2": "A",
        "d1_p2_bg": "redbg",
        "d1_p3": "A",
        "d1_p3_bg": "redbg",
        "d2_date": "Wednesday 1/24",
        "d3_date": "Friday 1/26",
        "d3_al": "E - Excused",
        "d3_al_bg": "greenbg",
        "d4_date": "Monday 1/29",
        "d5_date": "Tuesday 1/30",
    }


def test_trailing_day_columns_are_blank_early_in_school_year(spark, data_dir):
    row = (
        report.weekly_report(spark, data_dir, run_date=january(23))
        .filter("id = 4")
        .first()
    )
    assert [row[f"d{day}_date"] for day in range(1, 6)] == [
        "Monday 1/22",
        "Tuesday 1/23",
        "",
        "",
        "",
    ]
    assert (row.d2_al, row.d3_al) == ("A - Unverified", "")


def test_returns_empty_report_with_full_schema_when_no_schools_are_scheduled(
    spark, data_dir
):
    result_df = report.weekly_report(spark, data_dir, run_date=january(29))
    assert (result_df.count(), len(result_df.columns)) == (0, 86)


def test_marks_are_scoped_to_school_and_unknown_codes_are_unformatted(spark, tmp_path):
    district_dir = write_district(
        tmp_path,
        **make_school_tables(schools=(16, 11)),
        students=[student(1), student(1, school_id=11)],
        enrollments=[enrollment(1), enrollment(1, school_id=11)],
        attendance=[
            make_attendance_row(1, RUN_DATE, "F"),
            make_attendance_row(1, RUN_DATE, "?", school_id=11),
        ],
    )
    result_df = report.weekly_report(spark, district_dir, run_date=RUN_DATE)
    assert collect_sorted_rows(result_df, "sc", "d5_al", "d5_al_bg") == [
        (11, "?", ""),
        (16, "F - Field trip", "greenbg"),
    ]


def test_rules_are_read_from_session_config(spark, data_dir):
    with override_config(spark, report_days=2, band_floor=1, all_day_exempt="N, A"):
        result_df = report.weekly_report(spark, data_dir, run_date=RUN_DATE)
    assert len(result_df.columns) == 11 + 2 * 15
    assert collect_sorted_rows(
        result_df, "id", "num_all_day_abs", "abs_graph_bg", "d1_date"
    )[2:] == [
        (3, 2, "yellowbar", "Monday 1/29"),
        (4, 0, "greenbar", "Monday 1/29"),
    ]


def test_publish_writes_sorted_numbered_rows_and_overwrites_previous_output(
    spark, data_dir, tmp_path
):
    report_dir = tmp_path / f"weekly_report/{RUN_DATE}"
    (report_dir / "report_csv").mkdir(parents=True)
    (report_dir / "report_csv/earlier.csv").write_text("from an earlier attempt")
    exports.publish_weekly_report(
        spark, data_dir, run_date=RUN_DATE, output_dir=str(tmp_path)
    )

    def read_csv_files(subdir: str) -> list[list[str]]:
        return [
            path.read_text().splitlines()
            for path in sorted(report_dir.glob(f"{subdir}/*.csv"))
        ]

    files = read_csv_files("report_csv")
    assert read_csv_files("report_preview") == files
    assert any(
        "1,,home1@example.org" in file for file in read_csv_files("mailing_list")
    )
    assert (
        spark.read.parquet(
            str(report_dir / "report_snapshot/counts/school_id=16")
        ).count()
        == 4
    )
    assert files[0][0].startswith("row_no,sc,id,ln,fn,cl,num_all_day_abs,")
    assert ",d1_date,d1_aL,d1_aL_bg,d1_p1," in files[0][0]
    lines = [line for file in files for line in file[1:]]
    assert [line.split(",")[:3] for line in lines] == [
        [str(n), "16", str(n + 1)] for n in range(4)
    ]
    assert ",greenbar,,Tuesday 1/23,,," in lines[0]
    assert '"T - Tardy, A - Unverified, E - Excused"' in lines[1]
