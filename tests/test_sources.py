"""Test CSV and JDBC round trips and how the loaders handle invalid input."""

import re
import uuid
from datetime import date
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit

from rollbook.plans import ad_hoc, audits, loads
from rollbook.sources.code_sheet_sql import validated_lines_sql
from rollbook.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    read_csv,
    read_csv_permissive,
    write_csv,
)
from rollbook.sources.deliveries import find_existing_entry_ids, filter_new_lines
from rollbook.sources.district import District
from rollbook.sources.schemas import SCHEMAS, SchemaError
from tests.builders import (
    enrollment,
    january,
    make_attendance_row,
    make_school_tables,
    student,
)
from tests.support import (
    assert_matches_sql,
    override_config,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    write_district,
)

ATTENDANCE_HEADER = ",".join(
    column.split()[0] for column in SCHEMAS["attendance"].split(", ")
)


@pytest.mark.parametrize("table", ["attendance", "students", "code_map"])
def test_csv_round_trip_preserves_values(spark, messy_dir, tmp_path, table):
    write_csv(District(spark, messy_dir).table(table), str(tmp_path / table))
    df = read_csv_permissive(spark, str(tmp_path / table), SCHEMAS[table])
    assert_matches_sql(
        df,
        f"SELECT *, CAST(NULL AS VARCHAR) AS {CORRUPT_RECORD_COLUMN} FROM {table}",
        messy_dir,
    )


def test_reads_spreadsheet_csv_with_bom_quotes_and_crlf(spark, tmp_path):
    text = '\ufeff"sheet_row","code","title","attended","code_type"\r\n"2","A","","0",""\r\n'
    (tmp_path / "sheet.csv").write_bytes(text.encode())
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), SCHEMAS["code_map"])) == [
        (2, "A", None, 0, None)
    ]


def test_code_sheet_is_validated_and_split_into_usable_and_rejected(
    spark, messy_dir, tmp_path
):
    sheet_path = str(tmp_path / "sheet")
    write_csv(District(spark, messy_dir).code_map, sheet_path)
    validated_df = loads.import_code_sheet(
        spark, messy_dir, sheet_path=sheet_path, output_dir=str(tmp_path)
    )
    assert_matches_sql(validated_df, validated_lines_sql("attendance"), messy_dir)

    usable_df, rejected_df = (
        spark.read.parquet(str(tmp_path / "code_sheet" / t))
        for t in ("usable", "rejected")
    )
    assert (
        usable_df.count()
        == usable_df.select("code").distinct().count()
        == validated_df.count() - rejected_df.count()
    )
    assert set(collect_sorted_rows(rejected_df, "status")) == {
        ("no_code",),
        ("shadowed",),
    }


def test_code_sheet_with_mismatched_header_is_rejected(spark, messy_dir, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "sheet_row,title,code,attended,code_type\n2,Away,A,0,1\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        loads.import_code_sheet(
            spark,
            messy_dir,
            sheet_path=str(tmp_path / "sheet.csv"),
            output_dir=str(tmp_path),
        )
    assert not (tmp_path / "code_sheet").exists()


def test_delivery_import_accepts_or_quarantines_rows_idempotently(spark, tmp_path):
    # Synthetic CSV records with deliberate errors.
    lines = [
        "1,16,1,1,2024-01-22,a ,,,,,,,,7,0,2024-01-22 09:00:00",
        "2,16,,1,2024-01-22,A,,,,,,,,7,0,2024-01-22 09:00:00",
        "3,16,1,1,2024-01-22,A,,,,,,,,7,2,2024-01-22 09:00:00",
        "4,16,1,2,2024-01-22,A,,,,,,,,7,0,2024-01-22 09:00:00",
        '5,16,1,1,2024-01-22,,"rang, said ""ill""\nlater",,,,,,,7,0,2024-01-22 09:00:00',
        "6,16,1,1,yesterday,A,,,,,,,,7,0,2024-01-22 09:00:00",
        ",16,1,1,2024-01-22,A,,,,,,,,7,0,2024-01-22 09:00:00",
        "torn line",
    ]
    data_dir = write_district(tmp_path / "data", **make_school_tables())
    deliveries_dir = tmp_path / "in"
    deliveries_dir.mkdir()

    def load_delivery(filename: str, csv_lines: list[str]) -> list[tuple]:
        (deliveries_dir / filename).write_text(
            "\n".join([ATTENDANCE_HEADER, *csv_lines, ""])
        )
        result = loads.import_deliveries(
            spark,
            data_dir,
            deliveries_dir=str(deliveries_dir),
            output_dir=str(tmp_path),
        )
        return collect_sorted_rows(result, "entry_id", "status")

    expected = list(
        enumerate(["accepted", "missing_key", "bad_flag", "bad_day", "unknown_code"], 1)
    )
    assert load_delivery("first.csv", lines) == expected
    corrected_line = lines[5].replace("yesterday", "2024-01-22")
    assert load_delivery("again.csv", [*lines, corrected_line]) == [
        *expected,
        (6, "accepted"),
    ]

    quarantine_df = spark.read.parquet(
        str(tmp_path / "attendance_deliveries/quarantine")
    )
    assert (
        quarantine_df.count(),
        quarantine_df.filter("status = 'unreadable'").count(),
    ) == (7, 3)
    assert (tmp_path / "attendance_deliveries/accepted/school_id=16").is_dir()
    assert collect_sorted_rows(District(spark, data_dir).attendance, "entry_id") == [
        (1,),
        (6,),
    ]

    table_paths = [
        str(tmp_path / "attendance_deliveries" / table)
        for table in ("accepted", "quarantine")
    ]
    parsed_df = District(spark, data_dir).attendance.withColumn(
        CORRUPT_RECORD_COLUMN, lit(None).cast("string")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_keys = re.findall(
            r"hashpartitioning\((\w+)",
            get_physical_plan(filter_new_lines(parsed_df, *table_paths)),
        )
    assert set(shuffle_keys) == {"entry_id"}


@pytest.mark.parametrize(
    ("delivered", "added"), [([3, 4, 4, 5, 6, None], [4, 6]), ([None], []), ([], [])]
)
def test_delivery_appends_new_ids_without_sort_merge_join(
    spark, tmp_path, delivered, added
):
    def make_rows(entry_ids: list) -> list[dict]:
        return [
            make_attendance_row(1, january(22), "A", entry_id=entry_id)
            for entry_id in entry_ids
        ]

    existing_ids = [None, 1, 3, 3, 5, 9]
    data_dir = write_district(
        tmp_path / "data", attendance=make_rows(existing_ids), **make_school_tables()
    )
    source_dir = write_district(tmp_path / "source", attendance=make_rows(delivered))
    write_csv(District(spark, source_dir).attendance, str(tmp_path / "in"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with patch.object(
            District, "extend", autospec=True, side_effect=District.extend
        ) as extend_spy:
            loads.import_deliveries(
                spark,
                data_dir,
                deliveries_dir=str(tmp_path / "in"),
                output_dir=str(tmp_path),
            )
        assert "SortMergeJoin" not in get_physical_plan(extend_spy.call_args.args[2])
    assert collect_sorted_rows(
        District(spark, data_dir).attendance, "entry_id"
    ) == collect_sorted_rows(
        spark.createDataFrame(
            [(entry_id,) for entry_id in existing_ids + added], "entry_id bigint"
        )
    )


def test_existing_id_lookup_pushes_down_id_range_and_bounds_partition_size(
    spark, tmp_path
):
    data_dir = write_district(
        tmp_path,
        attendance=[
            make_attendance_row(1, january(22), entry_id=n) for n in range(2000)
        ],
    )
    delivery_df = spark.createDataFrame([(500,), (500,), (1499,)], "entry_id bigint")
    with override_config(spark, task_rows=4), session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        existing_ids_df = find_existing_entry_ids(
            District(spark, data_dir).attendance, delivery_df
        )
        plan = get_physical_plan(existing_ids_df)
        assert collect_sorted_rows(existing_ids_df) == [(500,), (1499,)]
    assert "GreaterThanOrEqual(entry_id,500), LessThanOrEqual(entry_id,1499)" in plan
    assert set(re.findall(r"hashpartitioning\(entry_id#\w+, (\d+)\)", plan)) == {"250"}


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    spark.sql("SELECT '1' AS student_id").write.parquet(
        str(tmp_path / "students.parquet")
    )
    expected_message = "students: student_id should be bigint but is string; school_id should be bigint but is missing"
    with pytest.raises(SchemaError, match=expected_message):
        audits.source_key_audit(spark, str(tmp_path))


def test_statement_parameters_are_bound(spark, messy_dir):
    result = ad_hoc.run_statement(
        spark, messy_dir, run_date=date(2024, 4, 1), schools=[2, 11]
    )
    expected_sql = "SELECT student_id FROM students WHERE school_id IN (2, 11) AND enter_date <= '2024-04-01'"
    assert assert_matches_sql(result.select("student_id"), expected_sql, messy_dir) > 0
    assert ad_hoc.run_statement(spark, messy_dir, schools=[]).isEmpty()
