"""Display expressions for the weekly message: language, bars, bands, labels and colours."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    bround,
    col,
    concat_ws,
    greatest,
    lit,
    when,
)

from rollbook.config import BusinessRules
from rollbook.functions.records import is_scheduled
from rollbook.functions.text import parse_integer, is_not_blank, null_to_empty

# CSS classes defined by the message templates, ordered from best to worst.
BANDS = GREEN_BAR, YELLOW_BAR, RED_BAR = "greenbar", "yellowbar", "redbar"
GREEN_CELL = "greenbg"
YELLOW_CELL = "yellowbg"
RED_CELL = "redbg"

# Code types from the district's attendance code table.
UNEXCUSED_TYPE = 1
ALWAYS_GREEN_TYPE = 2
GREEN_UNLESS_ABSENT_TYPES = (4, 5)


def letter_language() -> Column:
    """Return the family's correspondence language, falling back to the home language."""
    return when(is_not_blank("corr_lang"), col("corr_lang")).otherwise(col("home_lang"))


def template_language_id() -> Column:
    """Return the letter language as a numeric template language id. Null selects the default template."""
    return parse_integer(letter_language())


def counselor_display_name(grade: Column, name: Column, rules: BusinessRules) -> Column:
    """Return the counselor's name for grades that have counselors, otherwise ``''``."""
    return when(grade >= rules.counselor_min_grade, name).otherwise("")


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even (banker's rounding)."""
    return bround(value).cast("bigint")


def bar_width(value: Column, other_value: Column) -> Column:
    """Return a bar's width as a percentage of the longer of two bars.

    The division must come before the multiplication: 23 against 40 is defined to give 57, not 58.
    """
    return when(value >= other_value, 100).otherwise(
        round_half_even(value / other_value * 100)
    )


def green_band_threshold(median: Column, rules: BusinessRules) -> Column:
    """Return the maximum absence count in the green band. The floor avoids false alarms in the first weeks."""
    return greatest(lit(rules.band_floor), median)


def absence_band(absences: Column, median: Column, rules: BusinessRules) -> Column:
    """Return the colour class for the student's absence bar."""
    threshold = green_band_threshold(median, rules)
    return (
        when(absences <= threshold, GREEN_BAR)
        .when(absences <= threshold * rules.band_factor, YELLOW_BAR)
        .otherwise(RED_BAR)
    )


def schedule_flag(bell_schedule: Column | str, period: int) -> Column:
    """Return ``'X'`` if the period was scheduled, otherwise ``''``."""
    return when(is_scheduled(bell_schedule, str(period)), "X").otherwise("")


def is_marked(cell: Column) -> Column:
    """Check whether the cell has a mark to display. Unlike the counts, the grid does not normalize the text."""
    return cell.isNotNull() & ~cell.isin("", " ")


def code_label(code: Column, title: Column) -> Column:
    """Return a label such as ``A - Not yet explained``, or just the code if the title is null."""
    return concat_ws(" - ", code, title)


def cell_colour(
    code: Column, attended: Column, code_type: Column, rules: BusinessRules
) -> Column:
    """Return the background class for a marked cell, or ``''`` if none applies."""
    return (
        when(code == rules.tardy_code, YELLOW_CELL)
        .when(code_type == ALWAYS_GREEN_TYPE, GREEN_CELL)
        .when(attended == 0, RED_CELL)
        .when(code_type.isin(*GREEN_UNLESS_ABSENT_TYPES), GREEN_CELL)
        .otherwise("")
    )


def format_legend(labels: Column | str) -> Column:
    """Join the labels with commas, returning ``''`` if there are none."""
    return null_to_empty(array_join(labels, ", "))
