"""String expressions. As in the student information system, code comparisons ignore case and trailing spaces."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    replace,
    rtrim,
    substr,
    substring_index,
    trim,
    upper,
    when,
)

# HTML special characters and their entities. The ampersand must come first.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}
# NUL delimits packed fields, so it is escaped inside them. The escape character must come first.
_PACKING_ESCAPES = {"\x01": "\x01\x02", "\x00": "\x01\x01"}


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only spaces. Null input returns null."""
    return rtrim(text) == ""


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-space character."""
    return rtrim(text) != ""


def null_to_empty(text: Column | str) -> Column:
    """Replace null with ``''``."""
    return coalesce(text, lit(""))


def as_code(text: Column | str) -> Column:
    """Normalize a code or flag for comparison by trimming trailing spaces and uppercasing."""
    return upper(rtrim(text))


def code_or_empty(text: Column | str) -> Column:
    """Return the normalized code, or ``''`` if it is null or blank."""
    return null_to_empty(as_code(text))


def code_or_null(text: Column | str) -> Column:
    """Return the normalized code, or null if it is null or blank."""
    return nullif(as_code(text), lit(""))


def normalize_text(text: Column | str) -> Column:
    """Normalize a name or email address for comparison by trimming and lowercasing."""
    return lower(trim(text))


def parse_integer(text: Column | str) -> Column:
    """Parse the text as an integer, e.g. ``' 01'`` as 1. Invalid input returns null."""
    trimmed = trim(text)
    return when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


def html_escaped(text: Column) -> Column:
    """Escape text for use in HTML content or a quoted attribute."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def packed(columns: Sequence[Column | str]) -> Column:
    """Pack string columns into one that compares and sorts exactly like their struct but is far smaller to shuffle."""

    def encode_field(text: Column | str) -> Column:
        for character, escape in _PACKING_ESCAPES.items():
            text = replace(text, lit(character), lit(escape))
        return null_to_empty(concat(lit("="), text))

    return concat_ws("\x00", *map(encode_field, columns))


def unpack_field(packed_col: Column, index: int) -> Column:
    """Extract the field at a zero-based index from a string built by ``packed``."""
    encoded_field = substring_index(
        substring_index(packed_col, "\x00", index + 1), "\x00", -1
    )
    text = substr(nullif(encoded_field, lit("")), lit(2))
    for character, escape in reversed(_PACKING_ESCAPES.items()):
        text = replace(text, lit(escape), lit(character))
    return text
