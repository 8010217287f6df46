"""An exact edit-distance self-join that avoids an all-pairs comparison within each block.

Signatures are generated so that any two names within two edits share at least one. Only names
that share a signature are compared. The signatures also distribute heavily skewed blocks, such as
a common surname with a default birth date, across all tasks.

* Short names use their deletion neighbourhood: every string formed by deleting up to two characters.
* That grows quadratically with length, so long names use the pigeonhole scheme of Li, Deng,
  Wang and Feng, "Pass-Join" (VLDB 2011). Two edits leave at least six of a name's eight segments
  intact. A signature covers all six, so a common first word is not enough to produce a match.

Signatures that are still skewed are salted into tiles, each compared in its own task.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    right,
    sequence,
    substr,
    xxhash64,
)

from rollbook.operators.joins import materialize_lookup

MAX_EDITS = 2
NUM_SEGMENTS = 8
TILE_NAMES = 1000
# A pair is matched by deletion signatures if its shorter name has at most this length.
SHORT_NAME_LENGTH = 15


def _table(rows: Sequence[Sequence[int]], *columns: str) -> Column:
    """Return a generator column that explodes each input row into one row per integer tuple."""
    return expr(
        f"inline(array({', '.join(f'struct{tuple(row)}' for row in rows)}))"
    ).alias(*columns)


def _deletion_signatures(names: DataFrame) -> DataFrame:
    max_length = SHORT_NAME_LENGTH + MAX_EDITS
    # Character positions are 1-based; 0 means no deletion.
    deletion_positions = [(0, 0), *combinations(range(max_length + 1), 2)]
    name = col("name")
    first = col("first")
    second = col("second")
    variant = concat(
        left(name, first - 1),
        substr(name, first + 1, second - first - 1),
        substr(name, second + 1),
    )
    return (
        names.filter(F.length(name) <= max_length)
        .select("*", _table(deletion_positions, "first", "second"))
        .filter(second <= F.length(name))
        .select(*names.columns, xxhash64(variant).alias("signature"))
    )


def _segment_signatures(names: DataFrame, is_probe: bool) -> DataFrame:
    """Hash the prefix, middle and suffix that remain after removing each pair of segments from a name.

    A probe is segmented as if it were up to two characters shorter. The prefix and suffix stay
    anchored to its ends, and an edit before the middle shifts the middle by at most one position.
    """
    variants = product(range(MAX_EDITS + 1), (-1, 0, 1)) if is_probe else [(0, 0)]
    signature_specs = [
        (length_diff, shift, first, second)
        for (length_diff, shift), (first, second) in product(
            variants, combinations(range(NUM_SEGMENTS), 2)
        )
        if shift == 0 or second > first + 1
    ]
    name = col("name")
    first = col("first")
    second = col("second")
    length = F.length(name) - col("fewer")
    prefix_end, start, end, suffix_start = (
        floor(length * i / NUM_SEGMENTS) for i in (first, first + 1, second, second + 1)
    )
    substrings = [
        left(name, prefix_end),
        substr(name, start + col("shift") + 1, end - start),
        right(name, length - suffix_start),
    ]
    return (
        names.filter(F.length(name) > SHORT_NAME_LENGTH)
        .select("*", _table(signature_specs, "fewer", "shift", "first", "second"))
        .filter(length > SHORT_NAME_LENGTH)
        .select(
            *names.columns,
            xxhash64(length, first, second, *substrings).alias("signature"),
        )
    )


def generate_candidate_pairs(
    names: DataFrame, blocking_key: Sequence[str]
) -> DataFrame:
    """Return the blocking key, ``name`` and ``other``, one row per signature shared by two different names."""
    join_key = [*blocking_key, "signature"]
    deletions = _deletion_signatures(names)
    indexed = deletions.union(_segment_signatures(names, is_probe=False))
    probes = deletions.union(
        _segment_signatures(names, is_probe=True)
    ).withColumnRenamed("name", "other")
    tile_counts = indexed.groupBy(*join_key).agg(
        ceil(count("*") / TILE_NAMES).alias("tiles")
    )
    skewed_keys = materialize_lookup(tile_counts.filter(col("tiles") > 1))
    num_tiles = coalesce("tiles", lit(1))
    indexed = indexed.join(skewed_keys, join_key, "left").withColumn(
        "tile", pmod(xxhash64("name"), num_tiles)
    )
    probes = probes.join(skewed_keys, join_key, "left").withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    # Force a sort-merge join: Spark estimates one signature per name and might otherwise broadcast them.
    matches = indexed.join(probes.hint("merge"), [*join_key, "tile"])
    return matches.filter(col("name") != col("other")).select(
        *blocking_key, "name", "other"
    )


def similar_names(names: DataFrame, blocking_key: Sequence[str]) -> DataFrame:
    """Find pairs of different ``name`` values within each block that are at most two edits apart.

    ``names`` must contain distinct rows of the blocking key and ``name``. Returns one row per pair
    with the blocking key, ``name``, ``other`` and their ``distance``, where ``name < other``.
    """
    return (
        generate_candidate_pairs(names, blocking_key)
        .select(
            *blocking_key,
            least("name", "other").alias("name"),
            greatest("name", "other").alias("other"),
            levenshtein("name", "other", MAX_EDITS).alias("distance"),
        )
        .filter(col("distance") > 0)
        .distinct()
    )
