"""Column helpers for document tables. Operators require only the ``doc_id`` and ``text`` columns.

Both are nullable and duplicate rows are allowed. Operators that compare documents identify them by
``DOCUMENT_KEY``: rows with the same id and text are one document. Documents are ordered by id,
nulls last, with the text hash as a tiebreaker.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, xxhash64

DOCUMENT_KEY = ["doc_order", "text_hash"]

_MAX_DOC_ID = 2**63 - 1


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key_columns() -> list[Column]:
    """Return the expressions for the ``DOCUMENT_KEY`` columns."""
    key_exprs = [
        coalesce(doc_id(), lit(_MAX_DOC_ID)),
        xxhash64(coalesce("text", lit(""))),
    ]
    return [
        expr.alias(name) for expr, name in zip(key_exprs, DOCUMENT_KEY, strict=True)
    ]


def is_in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))
