"""Build weekly report rows: the cohort comparison and the grid of recent attendance marks.

Intermediate rows use a compact format that stores only the marked cells. They are expanded to
wide format as the last step, after all shuffles.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    flatten,
    get,
    lit,
    transform,
)

from rollbook.config import BusinessRules
from rollbook.functions.display import format_legend
from rollbook.operators.counts import (
    ALL_DAY,
    CLASS,
    compute_cohort_counts,
    with_comparison,
)
from rollbook.operators.scope import Scope
from rollbook.operators.week import RUN_STUDENT_KEY, ReportWeek, build_grids
from rollbook.sources.district import District
from rollbook.sources.schemas import COUNTED_CELLS, PERIOD_CELLS

# Maps the leading report columns, as named in templates, to their source columns.
COMPARISON_FIELDS = {
    "sc": "school_id",
    "id": "student_id",
    "ln": "last_name",
    "fn": "first_name",
    "cl": "cl",
    "num_all_day_abs": "num_all_day_abs",
    "num_days_avg_miss": "num_days_avg_miss",
    "stumiss_width": "stumiss_width",
    "avgmiss_width": "avgmiss_width",
    "abs_graph_bg": "abs_graph_bg",
}

# Columns required to derive the full report row from a compact row.
COMPACT_COLUMNS = ["run_date", *COMPARISON_FIELDS.values(), "headings", "cells"]

# Report files are sorted by class absences, ascending. The other columns are deterministic tiebreakers.
FILE_SORT_COLUMNS = [
    CLASS,
    "school_id",
    "student_no",
    "student_id",
    "last_name",
    "first_name",
    "cl",
]


def build_report_from_counts(
    counts: DataFrame, district: District, scope: Scope, by: Sequence[str] = ()
) -> DataFrame:
    """Build compact report rows from roster counts, comparing each row with its ``by`` group."""
    week = ReportWeek.of(district, scope)
    report_df = with_comparison(counts, district.rules, by).join(
        build_grids(week.marks()), RUN_STUDENT_KEY, "left"
    )
    return report_df.withColumn("headings", week.headings())


def build_report_rows(
    district: District,
    scope: Scope,
    measures: Sequence[str] = (ALL_DAY,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a compact report row for every roster row that covers a school day."""
    return build_report_from_counts(
        compute_cohort_counts(district, scope, measures), district, scope, by
    )


def comparison_columns() -> list[Column]:
    """Return the student, absence count and comparison bar columns, aliased to their report names."""
    return [col(source).alias(name) for name, source in COMPARISON_FIELDS.items()]


def legend_labels() -> Column:
    """Return the distinct labels of a compact row, in order of first appearance in the grid."""
    return array_distinct("cells.label")


def day_heading(day: int) -> Column:
    """Return the label of a report day, or ``''`` if the school year has had fewer days so far."""
    return expr(f"coalesce(get(headings, {day - 1}), '')")


def day_cell_names(day: int) -> list[str]:
    """Return one day's text and background column names: the all-day cell first, then each period."""
    return [
        f"d{day}_{cell}{suffix}"
        for cell in ("al", *PERIOD_CELLS)
        for suffix in ("", "_bg")
    ]


def cell_names(rules: BusinessRules) -> list[str]:
    """Return the column names of all cells, in the same order as ``build_cell_values``."""
    return [name for day in rules.day_numbers for name in day_cell_names(day)]


def build_cell_values(
    rules: BusinessRules, format_text: Callable[[Column], Column] = lambda text: text
) -> Column:
    """Build one array with the text and background of every cell in a compact row. Blank means present.

    Marks are sparse, so the array is built by padding the gaps between them with blanks.
    ``format_text`` is applied to the text of each mark.
    """
    grid_size = rules.report_days * len(COUNTED_CELLS)

    def build_padding(num_cells: Column) -> Column:
        return array_repeat(lit(""), num_cells * 2)

    def left_pad_cell(cell: Column, index: Column) -> Column:
        previous = coalesce(get("cells", index - 1)["number"], lit(-1))
        return concat(
            build_padding(cell["number"] - previous - 1),
            array(format_text(cell["text"]), cell["colour"]),
        )

    trailing = build_padding(grid_size - 1 - element_at("cells", -1)["number"])
    return coalesce(
        concat(flatten(transform("cells", left_pad_cell)), trailing),
        build_padding(lit(grid_size)),
    )


def build_wide_report(
    df: DataFrame, rules: BusinessRules, *leading_columns: str
) -> DataFrame:
    """Expand compact rows into the wide report columns, placed after ``leading_columns``."""
    index_by_name = {name: index for index, name in enumerate(cell_names(rules))}
    columns = [
        *comparison_columns(),
        format_legend(legend_labels()).alias("codes_used"),
    ]
    for day in rules.day_numbers:
        columns.append(day_heading(day).alias(f"d{day}_date"))
        columns += [
            expr(f"get(grid, {index_by_name[name]}) AS {name}")
            for name in day_cell_names(day)
        ]
    return df.withColumn("grid", build_cell_values(rules)).select(
        *leading_columns, *columns
    )


def merge_spelling(column: str) -> str:
    """Convert a column name to its template and mail-merge spelling, e.g. ``d1_al`` to ``d1_aL``."""
    return re.sub(r"^(d\d+)_al", r"\1_aL", column)
