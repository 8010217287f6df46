"""Bitmasks that store up to 64 days in one integer: bit ``n`` represents the ``n``-th day after an origin date.

Masks are unioned with ``bit_or``, which Spark partially aggregates before the shuffle. This deduplicates
overlaps and repeated rows, and the aggregation state is eight bytes per group regardless of row count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    datediff,
    dayofmonth,
    greatest,
    least,
    length,
    lit,
    rtrim,
    when,
)

MASK_BITS = 64
MONTH_BITS = 31


def _shift_bits(function_name: str, value: int, num_bits: Column) -> Column:
    return call_function(function_name, lit(value).cast("bigint"), num_bits)


def single_bit_mask(position: Column) -> Column:
    """Return a mask with only the bit at ``position`` set."""
    return _shift_bits("shiftleft", 1, position)


def day_of_month_mask(date_col: Column | str) -> Column:
    """Return a single-bit mask for a date, using the first of its month as the origin."""
    return single_bit_mask(dayofmonth(date_col) - 1)


def prefix_mask(position: Column) -> Column:
    """Return a mask with bits 0 through ``position`` set, inclusive."""
    return _shift_bits("shiftrightunsigned", -1, MASK_BITS - 1 - position)


def count_bits_through(mask: Column, position: Column) -> Column:
    """Count the set bits at or below ``position``."""
    return bit_count(mask.bitwiseAND(prefix_mask(position)))


def mask_date_range(
    mask: Column, origin: Column, start_date: Column, end_date: Column
) -> Column:
    """Restrict the mask to ``start_date`` through ``end_date``, inclusive. Return 0 if either bound is null."""
    start_bit = datediff(start_date, origin)
    end_bit = datediff(end_date, origin)
    start_mask = _shift_bits("shiftleft", -1, greatest(start_bit, lit(0)))
    end_mask = prefix_mask(least(end_bit, lit(MASK_BITS - 1)))
    overlaps = (start_bit < MASK_BITS) & (end_bit >= 0)
    return when(overlaps, mask.bitwiseAND(start_mask).bitwiseAND(end_mask)).otherwise(0)


def lowest_set_bit(mask: Column) -> Column:
    """Return the position of the lowest set bit (the earliest day). The mask must be non-zero."""
    bits = F.bin(mask)
    return length(bits) - length(rtrim(bits, lit("0")))
