"""Find candidate duplicates by shuffling only the keys, avoiding a full shuffle of the unique rows."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rollbook.functions.daymask import single_bit_mask
from rollbook.sources.storage import checkpointed

# Maximum number of 64-bit words in the bitmap (one per row), regardless of table size.
_BITMAP_WORDS = 2**20


def _bitmap_position(key: Column, num_words: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    return pmod(shiftright(key_hash, 6), lit(num_words)), key_hash.bitwiseAND(63).cast(
        "int"
    )


@dataclass(frozen=True)
class DuplicateKeyFilter:
    """A single-hash Bloom filter of the keys that occur more than once. Null is treated as a regular key.

    There are no false negatives, but false positives are possible, so matching rows must still be compared.
    The false positive rate grows with the number of duplicate keys, which affects performance but not correctness.
    """

    key: Column
    words: int
    bitmap: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: Column, num_words: int = _BITMAP_WORDS) -> Self:
        duplicate_keys = df.groupBy(key.alias("key")).count().filter("count > 1")
        word_index, bit_index = _bitmap_position(col("key"), num_words)
        bitmap = duplicate_keys.groupBy(word_index.alias("_word")).agg(
            bit_or(single_bit_mask(bit_index)).alias("_bits")
        )
        return cls(key, num_words, checkpointed(bitmap))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with guaranteed unique keys and candidate duplicates."""
        word_index, bit_index = _bitmap_position(self.key, self.words)
        joined = df.join(broadcast(self.bitmap), word_index == col("_word"), "left")
        is_candidate = getbit(coalesce("_bits", lit(0)), bit_index) == 1
        return joined.filter(~is_candidate).drop("_word", "_bits"), joined.filter(
            is_candidate
        ).drop("_word", "_bits")
