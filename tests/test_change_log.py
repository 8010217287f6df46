"""Test that the attendance change log detects changes exactly using a single shuffle of packed rows."""

import re
from itertools import product
from unittest.mock import patch

from pyspark.sql.functions import col

from rollbook.functions.text import packed, unpack_field
from rollbook.sources.change_log import EXTRACT_SCHEMA, ChangeLog
from rollbook.sources.district import District
from rollbook.sources.storage import row_count_upper_bound
from rollbook.sources.upsert_table import UpsertTable
from tests.builders import january, make_attendance_row
from tests.support import (
    append_parquet_file,
    override_config,
    get_physical_plan,
    collect_sorted_rows,
)


def test_packed_strings_round_trip_and_preserve_struct_sort_order(spark):
    # Synthetic values that include the separator, escape and marker characters.
    values = [
        None,
        "",
        " ",
        "=",
        "A",
        "é",
        "\0",
        "\1",
        "\2",
        "\0\2",
        "\1\1",
        "\1\2",
        "\1\0",
        "A\0",
    ]
    pairs_df = spark.createDataFrame(
        list(product(values, values)), "a string, b string"
    )
    sorted_df = pairs_df.select(packed(["a", "b"]).alias("both")).orderBy("both")
    unpacked_df = sorted_df.select(
        *(unpack_field(col("both"), index) for index in range(2))
    )
    assert [tuple(row) for row in unpacked_df.collect()] == collect_sorted_rows(
        pairs_df
    )


def test_add_extract_detects_changes_in_one_shuffle(spark, tmp_path):
    def make_extract(*marks: tuple):
        rows = [
            (16, student_no, 1, january(22), all_day, p0, *[None] * 6)
            for student_no, all_day, p0 in marks
        ]
        return spark.createDataFrame(rows, EXTRACT_SCHEMA)

    change_log = ChangeLog(spark, str(tmp_path))
    with patch.object(
        UpsertTable, "upsert", autospec=True, side_effect=UpsertTable.upsert
    ) as upsert_spy:
        change_log.add_extract(
            make_extract((1, "A", None), (1, None, "Z"), (2, "", None)), january(22)
        )
        change_log.add_extract(make_extract((1, None, "A")), january(23))
        change_log.add_extract(make_extract((1, None, "A"), (2, "", None)), january(24))
    assert (
        get_physical_plan(upsert_spy.call_args.args[1]).count("hashpartitioning(") == 1
    )
    assert collect_sorted_rows(change_log.summary().drop("school_id", "day_no")) == [
        (january(22), 1, "insert", [], None, "A"),
        (january(22), 2, "insert", [], None, ""),
        (january(23), 1, "update", ["all_day", "p0"], "A", None),
        (january(23), 2, "delete", [], "", None),
        (january(24), 2, "insert", [], None, ""),
    ]


def test_partitions_are_sized_without_full_scan_of_extract_or_log(spark, tmp_path):
    duplicate_row = make_attendance_row(1, january(22), "A")
    count_plans = []
    append_parquet_file(
        tmp_path,
        "attendance",
        [
            duplicate_row,
            duplicate_row,
            *(make_attendance_row(None, january(22), "A") for _ in range(198)),
        ],
    )
    append_parquet_file(tmp_path, "attendance", [])
    extract_df = District(spark, str(tmp_path)).attendance
    change_log = ChangeLog(spark, str(tmp_path / "log"))
    change_log.add_extract(extract_df, january(22))

    def count_spy(df, original_count=type(extract_df).count) -> int:
        count_plans.append(get_physical_plan(df.groupBy().count()))
        return original_count(df)

    with override_config(spark, task_rows=1), patch.object(
        type(extract_df), "count", count_spy
    ):
        with patch.object(
            UpsertTable, "upsert", autospec=True, side_effect=UpsertTable.upsert
        ) as upsert_spy:
            change_log.add_extract(extract_df, january(23))
    assert len(count_plans) == 1 and "PushedAggregation: [COUNT(*)]" in count_plans[0]
    assert re.search(
        r"hashpartitioning\(.*, 201\)", get_physical_plan(upsert_spy.call_args.args[1])
    )
    assert collect_sorted_rows(
        change_log.summary(), "extract_date", "student_no", "change_type"
    ) == [(january(22), 1, "insert")]


def test_row_count_upper_bound_handles_special_path_characters_and_non_file_sources(
    spark, tmp_path
):
    append_parquet_file(
        tmp_path / "a b%20[1]", "schools", [{"school_id": 1}, {"school_id": None}]
    )
    schools_df = spark.read.parquet(f"{tmp_path}/*/schools.parquet")
    assert (
        row_count_upper_bound(
            schools_df.filter("school_id = 1"), spark.range(3), spark.range(0)
        )
        == 5
    )
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
