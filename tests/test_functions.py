"""Test edge cases of the column expressions."""

from datetime import date, timedelta
from itertools import product

from pyspark.sql.functions import col, lit, timestamp_micros, unix_date

from rollbook.config import BusinessRules
from rollbook.functions import dates, daymask, display, text
from rollbook.functions.records import is_valid_email
from tests.builders import ATTENDANCE_CODES


def evaluate_expression(spark, schema: str, rows: list[tuple], expression) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_bar_width_divides_first_and_rounds_half_to_even(spark):
    pairs = list(product(range(60), repeat=2))
    widths = evaluate_expression(
        spark, "a long, m long", pairs, display.bar_width(col("a"), col("m"))
    )
    widths_by_pair = dict(zip(pairs, widths, strict=True))
    assert widths_by_pair == {
        (a, m): 100 if a >= m else round(a / m * 100) for a, m in pairs
    }
    assert [widths_by_pair[pair] for pair in [(1, 8), (23, 40), (0, 0), (0, 5)]] == [
        12,
        57,
        100,
        0,
    ]


def test_absence_band_applies_minimum_baseline(spark):
    cases = [(3, 0), (4, 0), (6, 0), (7, 0), (5, 5), (10, 5), (11, 5)]
    bands = evaluate_expression(
        spark,
        "a long, m long",
        cases,
        display.absence_band(col("a"), col("m"), BusinessRules()),
    )
    assert [band[0] for band in bands] == list("gyyrgyr")


def test_cell_colour_uses_first_matching_rule(spark):
    rows = [
        (code, attended, code_type) for code, _, attended, code_type in ATTENDANCE_CODES
    ] + [("?", None, None)]
    colour_expr = display.cell_colour(
        col("code"), col("attended"), col("kind"), BusinessRules()
    )
    colours = evaluate_expression(
        spark, "code string, attended int, kind int", rows, colour_expr
    )
    assert "".join(colour[:1] or "-" for colour in colours) == "rrgrrygg--"


def test_language_id_falls_back_to_home_language_and_must_be_integer(spark):
    cases = {
        ("03", "01"): 3,
        (" ", " 01"): 1,
        (None, "1"): 1,
        ("ES", "01"): None,
        ("1.5", ""): None,
    }
    language_ids = evaluate_expression(
        spark,
        "corr_lang string, home_lang string",
        list(cases),
        display.template_language_id(),
    )
    assert language_ids == list(cases.values())


def test_only_well_formed_emails_are_valid(spark):
    # Synthetic email addresses.
    valid_emails = [" A@Example.org ", "a@b"]
    invalid_emails = ["", "a", "@b", "a@", "a@b@c", "a b@c", "none@x.INVALID"]
    rows = [(email,) for email in valid_emails + invalid_emails]
    actual = evaluate_expression(
        spark, "email string", rows, is_valid_email(text.normalize_text("email"))
    )
    assert actual == [True] * len(valid_emails) + [False] * len(invalid_emails)


def test_mask_date_range_keeps_only_bits_in_range(spark):
    origin = date(2024, 1, 1)
    offsets = [-70, -1, 0, 1, 30, 62, 63, 64, 200]
    ranges = list(product(offsets, repeat=2))
    rows = [
        (origin + timedelta(days=start), origin + timedelta(days=end))
        for start, end in ranges
    ]
    mask_expr = daymask.mask_date_range(
        lit(-1).cast("long"), lit(origin), col("first"), col("last")
    )
    masks = evaluate_expression(
        spark,
        "first date, last date",
        [*rows, (None, origin), (origin, None)],
        mask_expr,
    )
    expected = [
        sum(1 << bit for bit in range(64) if start <= bit <= end)
        for start, end in ranges
    ]
    assert [mask % 2**64 for mask in masks] == [*expected, 0, 0]


def test_lowest_set_bit_handles_sign_bit(spark):
    masks = [(1,), (12,), (-(2**63),), (-2,)]
    assert evaluate_expression(
        spark, "mask long", masks, daymask.lowest_set_bit(col("mask"))
    ) == [0, 2, 63, 1]


def test_utc_date_changes_exactly_at_midnight(spark):
    epoch_days = [-700_000, -1, 0, 19_871, 2_900_000]
    rows = [
        (day * dates.MICROS_PER_DAY + offset,)
        for day in epoch_days
        for offset in (-1, 0)
    ]
    actual = evaluate_expression(
        spark,
        "micros long",
        rows,
        unix_date(dates.utc_date(timestamp_micros("micros"))),
    )
    assert actual == [day + offset for day in epoch_days for offset in (-1, 0)]
