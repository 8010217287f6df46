"""A reversible chat template implemented as column expressions.

    <s>[INST] a user's text [/INST][ROLE]assistant[/ROLE]any other role's text</s>

Control tokens in a text or role are escaped with a backslash after the first character, as in ``<\\/s>``.
Already escaped tokens get one more. Nothing else changes, and message content cannot inject another turn.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    decode,
    encode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
)

BOS_TOKEN = "<s>"
USER = "user"
ASSISTANT = "assistant"

_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+/?(?:s>|INST\]|ROLE\]))"
_TURN_PATTERN = r"(?s)\[INST\] (.*?) \[/INST\]|\[ROLE\](.*?)\[/ROLE\](.*?)</s>"


def escape_control_tokens(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return regexp_replace(text, r"[<\[]" + _CONTROL_TOKEN_LOOKAHEAD, r"$0\\")


def unescape_control_tokens(text: Column) -> Column:
    """Reverse ``escape_control_tokens`` to restore the original text."""
    return regexp_replace(text, r"([<\[])\\" + _CONTROL_TOKEN_LOOKAHEAD, "$1")


def turn_prefix(role: Column) -> Column:
    """Return the opening delimiter of a turn for the given role."""
    return when(role == USER, "[INST] ").otherwise(
        concat(lit("[ROLE]"), escape_control_tokens(role), lit("[/ROLE]"))
    )


def turn_suffix(role: Column) -> Column:
    """Return the closing delimiter of a turn for the given role."""
    return when(role == USER, " [/INST]").otherwise("</s>")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original ``(role, text)`` turns."""

    def parse_turn(turn: Column) -> Column:
        is_user = turn.startswith("[INST]")
        role = when(is_user, USER).otherwise(
            regexp_extract(turn, r"(?s)\A\[ROLE\](.*?)\[/ROLE\]", 1)
        )
        text = when(is_user, regexp_extract(turn, _TURN_PATTERN, 1)).otherwise(
            regexp_extract(turn, _TURN_PATTERN, 3)
        )
        return struct(
            unescape_control_tokens(role).alias("role"),
            unescape_control_tokens(text).alias("text"),
        )

    return transform(regexp_extract_all(formatted, lit(_TURN_PATTERN), 0), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss mask span, in order.

    Spans are sliced from a UTF-32 copy, which has a fixed four bytes per code point. Slicing the string
    directly would rescan it from the start for every turn.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        # The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
        with_bom = concat(
            lit(codecs.BOM_UTF32_BE),
            substring(utf32, 4 * span.start + 1, 4 * span.length),
        )
        return unescape_control_tokens(decode(with_bom, "UTF-32"))

    utf32_array = array(encode(formatted, "UTF-32"))
    return transform(
        utf32_array,
        lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
    )[0]
