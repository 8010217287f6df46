"""Transform raw attendance rows for the report days into the grid shown in the message.

The grid intentionally shows the data as entered. Unlike the counts, it keeps deleted rows, ignores
leave dates and joins marks on day number, so it can show a mark that the counts exclude.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from rollbook.config import BusinessRules
from rollbook.functions.dates import date_array, day_label
from rollbook.functions.display import cell_colour, code_label, is_marked
from rollbook.functions.records import all_not_null
from rollbook.operators.enrollment import filter_current_year, get_enrollment_spans
from rollbook.operators.joins import broadcast_if_small
from rollbook.operators.marks import deduplicate_code_map
from rollbook.operators.ordering import aggregate_by
from rollbook.operators.school_days import report_days
from rollbook.operators.scope import Scope
from rollbook.sources.district import District
from rollbook.sources.schemas import (
    ALL_CELLS,
    COUNTED_CELLS,
    STUDENT_SCHOOL_KEY,
    STUDENT_SCHOOL_JOIN_KEY,
    STUDENT_DAY_KEY,
)

ALL_DAY_SLOT = 0
RUN_STUDENT_KEY = ["student_id", "school_id", "run_date"]


@dataclass(frozen=True)
class ReportWeek:
    """The report days of a scope, with the calendar and attendance tables filtered to them.

    The few dates are collected to the driver up front. The dates and their day number range are then
    pushed down as literal predicates, so nearly all of the year's attendance files are skipped.
    """

    district: District
    scope: Scope
    # Each run date's report days, oldest first.
    dates: dict[date, list[date]]
    # Every school's calendar rows on those days, open or not, with ``run_date`` and ``report_day``.
    calendar: DataFrame
    # The attendance rows within the day number range of the report days.
    attendance: DataFrame

    @classmethod
    def of(cls, district: District, scope: Scope) -> Self:
        """Create a ``ReportWeek`` by looking up the scope's report days in the calendar."""
        calendar_stats = district.calendar.groupBy("cal_date").agg(
            count("*").alias("rows"),
            F.min("day_no").alias("low"),
            F.max("day_no").alias("high"),
        )
        days = report_days(district.calendar, scope.run_dates, district.rules)
        # Safe to collect: at most ``rules.report_days`` rows per run date.
        day_rows = days.join(calendar_stats, "cal_date").collect()
        dates = {
            run: sorted(d.cal_date for d in day_rows if d.run_date == run)
            for run in scope.run_dates
        }
        day_numbers = [
            number
            for day in day_rows
            for number in (day.low, day.high)
            if number is not None
        ]

        report_day = array_position(
            _lookup_by_run_date({r: date_array(d) for r, d in dates.items()}),
            col("cal_date"),
        )
        calendar = (
            scope.per_run(
                district.calendar.filter(
                    col("cal_date").isin([d.cal_date for d in day_rows])
                )
            )
            .withColumn("report_day", report_day.cast("int"))
            .filter(col("report_day") > 0)
        )
        in_range = col("day_no").between(
            min(day_numbers, default=0), max(day_numbers, default=0)
        )
        return cls(
            district,
            scope,
            dates,
            broadcast_if_small(calendar, sum(day.rows for day in day_rows)),
            scope.restrict(district.attendance.filter(in_range)),
        )

    def headings(self) -> Column:
        """Return the report day labels for the row's ``run_date``, oldest first."""
        labels = {
            run: array(*[day_label(lit(day)) for day in days])
            for run, days in self.dates.items()
        }
        return _lookup_by_run_date(labels).cast("array<string>")

    def student_days(self) -> DataFrame:
        """Return one row per student record, enrollment span and report day on or after the span's entry date."""
        first_entries = self.scope.restrict(
            get_enrollment_spans(self.district.enrollments)
        ).select(*STUDENT_SCHOOL_KEY, "first_entry")
        return (
            self.scope.restrict(self.district.students)
            .select("student_id", *STUDENT_SCHOOL_KEY)
            .join(first_entries, STUDENT_SCHOOL_JOIN_KEY)
            .join(self.calendar, "school_id")
            .filter(col("first_entry") <= col("cal_date"))
        )

    def saved_rows(self) -> DataFrame:
        """Left join ``student_days`` to the cells of every attendance row for the same student and day number."""
        attendance = self.attendance.join(
            self.calendar, ["school_id", "day_no"], "left_semi"
        )
        return self.student_days().join(
            attendance.select(*STUDENT_DAY_KEY, *ALL_CELLS),
            [*STUDENT_SCHOOL_JOIN_KEY, "day_no"],
            "left",
        )

    def shown_rows(self) -> DataFrame:
        """Return the single attendance row to display per run, student and ``report_day``.

        When several rows match, the one whose codes sort highest is selected, so marks take
        precedence over blanks and the result is deterministic. Students and enrollments are
        deduplicated by key before the joins.
        """
        first_entries = (
            self.scope.restrict(filter_current_year(self.district.enrollments))
            .groupBy(*STUDENT_SCHOOL_JOIN_KEY)
            .agg(F.min("enter_date").alias("first_entry"))
        )
        students_with_id = self.scope.restrict(self.district.students).filter(
            all_not_null("student_id")
        )
        deduplicated_attendance = aggregate_by(
            self.attendance.join(self.calendar, ["school_id", "day_no"]),
            [*STUDENT_SCHOOL_KEY, "run_date", "report_day", "cal_date"],
            F.max(struct(*ALL_CELLS)).alias("cells"),
        )
        candidates = (
            deduplicated_attendance.join(first_entries, STUDENT_SCHOOL_JOIN_KEY)
            .filter(col("first_entry") <= col("cal_date"))
            .join(
                students_with_id.select("student_id", *STUDENT_SCHOOL_KEY).distinct(),
                STUDENT_SCHOOL_JOIN_KEY,
            )
        )
        return (
            candidates.groupBy(*RUN_STUDENT_KEY, "report_day")
            .agg(F.max("cells").alias("cells"))
            .select(*RUN_STUDENT_KEY, "report_day", "cells.*")
        )

    def marks(self) -> DataFrame:
        """Return every marked cell in each student's grid, with its label and colour."""
        return with_labels(
            unpivot_marked_cells(self.shown_rows()),
            self.district.code_map,
            self.district.rules,
        )


def _lookup_by_run_date(values: dict[date, Column]) -> Column:
    cases = [
        when(col("run_date") == run_date, value) for run_date, value in values.items()
    ]
    return coalesce(*cases)


def unpivot_marked_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per marked cell: ``slot`` 0 is the all-day cell, 1 to 6 are the periods."""
    cells = posexplode(array(*COUNTED_CELLS)).alias("slot", "code")
    return df.select(*RUN_STUDENT_KEY, "report_day", cells).filter(
        is_marked(col("code"))
    )


def with_labels(
    marks: DataFrame, code_map: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Join each ``code`` to its ``code_map`` definition by exact match, and add ``label`` and ``colour``."""
    code = col("code")
    return marks.join(deduplicate_code_map(code_map, code), "code", "left").withColumns(
        {
            "label": code_label(code, col("title")),
            "colour": cell_colour(code, col("attended"), col("code_type"), rules),
        }
    )


def build_grids(marks: DataFrame) -> DataFrame:
    """Collect the marked ``cells``, sorted by grid position, for each run and student with a mark.

    Each cell holds its grid position ``number``, ``text``, ``colour`` and ``label``. An all-day cell
    is wide enough to show the label; a period cell shows only the code. A student has at most one
    mark per cell, which bounds the array size.
    """
    text = when(col("slot") == ALL_DAY_SLOT, col("label")).otherwise(col("code"))
    cell_index = (col("report_day") - 1) * len(COUNTED_CELLS) + col("slot")
    cell = struct(cell_index.alias("number"), text.alias("text"), "colour", "label")
    return marks.groupBy(*RUN_STUDENT_KEY).agg(
        sort_array(collect_list(cell)).alias("cells")
    )
