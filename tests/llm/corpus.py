"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\ufeffone",
    "  Two  WORDS\n",
    "ÉCOLE İstanbul ΟΔΟΣ straße é ́x",
    "no break wide\x1cfile\x85next \x00 nul",
    "汉字没有空格 🌱🌱 \U0010ffff ▁mark▁ <s></s> <0x41> <|endoftext|>",
    "12 345 !!! ... it's they'RE",
]
# Extra columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row, score, ids, word, fingerprint, member, leader, start, spans, text_hash, doc_order, part, key, size, toxic"
).split(", ")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "th an er on re in ed nd ha at en es of or",
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Build rows covering edge-case texts, a very long text, a very long word, duplicate rows and ids, and null ids."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, long_text_words),
        generate_text(rng, 600).replace(" ", ""),
        generate_text(rng, 60),
    ]
    rows = list(enumerate(texts, -2))
    return [
        *rows,
        rows[-1],
        (3, generate_text(rng, 30)),
        (None, generate_text(rng, 40)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and the ``extra_ddl`` columns, followed by the conflicting ones."""
    df = spark.createDataFrame(rows, f"doc_id long, text string{extra_ddl}").coalesce(3)
    return df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `a.b`"
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame or list of rows to tuples, sorted by ``repr`` for null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
