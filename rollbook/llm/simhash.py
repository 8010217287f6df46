"""Near-duplicate detection with SimHash fingerprints, joined on Golay-code LSH keys.

Documents are first grouped by fingerprint. Distinct fingerprints are then bucketed by LSH key, and
candidate pairs are verified by Hamming distance. Each task emits a spanning forest rather than all
matching pairs, and skewed buckets are tiled across multiple tasks. Connectivity is fully preserved.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rollbook.llm import golay
from rollbook.llm.arrays import (
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
    split_words,
    add_prefix_and_suffix,
    utf8_bytes,
    rebatch_by_group,
)
from rollbook.llm.documents import (
    DOCUMENT_KEY,
    doc_id,
    document_key_columns,
    sanitize_text,
)
from rollbook.llm.execution import (
    MEGABYTE,
    Columns,
    derive_columns,
    map_batches,
    map_partitions,
    materialize,
    salted_join,
)
from rollbook.operators.components import connected_components
from rollbook.operators.joins import materialize_lookup

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
# Approximate number of rows sampled per full tile when estimating bucket sizes.
_SAMPLES_PER_TILE = 16


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(pc.ascii_lower(texts))
    data, word_starts = utf8_bytes(add_prefix_and_suffix(words, "", " "))
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    spans = map(slice, word_starts[starts].tolist(), (word_starts[ends] - 1).tolist())
    digests = map(
        xxhash.xxh64_intdigest, map(data.tobytes().__getitem__, spans), repeat(_SEED)
    )
    hash_bytes = np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)

    # Deriving bit counts from byte histograms is eight times less work than counting bits directly.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    histograms = (
        np.bincount(bin_offsets + column, minlength=256 * len(texts)).reshape(-1, 256)
        for column in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _explode_lsh_keys(fingerprints: DataFrame) -> DataFrame:
    return map_batches(
        fingerprints.select("fingerprint"),
        lambda batch: golay.compute_lsh_keys(batch["fingerprint"].to_numpy()),
        "key long, fingerprint long",
    )


def _assign_tiles(fingerprints: DataFrame, tile_rows: int) -> DataFrame:
    """Return ``key, tile, fingerprint`` such that any two fingerprints sharing a key also share a tile.

    A skewed bucket is split into parts of about ``tile_rows`` rows, with one tile per pair of parts.
    Skew is detected by sampling, which affects only how work is distributed, not the result.
    """
    sample_modulus = max(tile_rows // _SAMPLES_PER_TILE, 1)
    sample = fingerprints.filter(
        pmod(xxhash64(lit("sample"), "fingerprint"), sample_modulus) == 0
    )
    part_counts = (
        _explode_lsh_keys(sample)
        .groupBy("key")
        .agg(ceil(count("*") * sample_modulus / tile_rows).alias("parts"))
    )
    skewed_buckets = materialize_lookup(part_counts.filter(col("parts") > 2))

    num_parts = coalesce("parts", lit(2))
    part = pmod(xxhash64("fingerprint"), num_parts)
    other_part = (part + col("step")) % num_parts
    return (
        _explode_lsh_keys(fingerprints)
        .join(skewed_buckets, "key", "left")
        .withColumn("step", explode(sequence(lit(1), num_parts - 1)))
        .select(
            "key",
            (least(part, other_part) * num_parts + greatest(part, other_part)).alias(
                "tile"
            ),
            "fingerprint",
        )
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge union-find sets in place, compressing paths so each node points to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> Columns:
    """Verify the candidate pairs in each tile and link each fingerprint to the smallest one in its component."""
    fingerprints = batch["fingerprint"].to_numpy()
    tile_offsets = np.append(
        find_run_starts(batch["key"].to_numpy(), batch["tile"].to_numpy()),
        len(fingerprints),
    )
    tile_ends = tile_offsets[1:][offsets_to_parent_indices(tile_offsets)]
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    rows, offset = np.arange(len(fingerprints)), 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        _union_sets(roots, nodes[matches], nodes[matches + offset])
        offset += 1
    has_parent = roots != np.arange(len(roots))
    return distinct[has_parent], distinct[roots[has_parent]]


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_rows: int = 1024
) -> DataFrame:
    """Return ``fingerprint, component`` for each distinct fingerprint that has a near duplicate.

    Components are the connected components of the graph that links fingerprints within a Hamming
    distance of ``max_distance``.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys find all links only for distances from 0 to {golay.MAX_DISTANCE}"
        )

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _find_spanning_edges(batch, max_distance)
            for batch in rebatch_by_group(batches, ["key", "tile"])
        )

    tiles = (
        _assign_tiles(fingerprints, tile_rows)
        .repartition("key", "tile")
        .sortWithinPartitions("key", "tile")
    )
    edges = map_partitions(tiles, verify_candidates, "node long, neighbour long")
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``fingerprint``, ``member`` (document key and id) and ``leader`` (its group's smallest member)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    members = documents.select(
        struct(*document_key_columns(), doc_id()).alias("member"), "text"
    )
    hashed = derive_columns(
        members,
        ["member"],
        [sanitize_text()],
        lambda texts: [_compute_simhashes(texts, shingle_words)],
        "fingerprint long",
        MEGABYTE,
    )
    hashed = materialize(hashed)
    fingerprints = hashed.groupBy("fingerprint").agg(
        F.min("member").alias("first"), count("*").alias("copies")
    )
    fingerprints = materialize(fingerprints)

    clustered = fingerprints.join(
        cluster_fingerprints(fingerprints, max_distance), "fingerprint", "left"
    )
    clustered = clustered.filter(col("component").isNotNull() | (col("copies") > 1))
    clustered = materialize(
        clustered.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = clustered.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("variants")
    )
    representative_lookup = salted_join(
        clustered.select("component", "fingerprint"),
        representatives,
        representatives.select("component", "variants"),
    )
    grouped = salted_join(
        hashed, representative_lookup, clustered.select("fingerprint", "copies"), "left"
    )
    return grouped.select(
        "fingerprint", "member", coalesce("leader", "member").alias("leader")
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every input row.

    Fingerprints are formatted as 16 hexadecimal digits. A bit is set if it is set in more than half of
    the XXH64 hashes of the text's ASCII-lowercased shingles. Documents are linked if their fingerprints
    differ in at most ``max_distance`` bits. ``component_id`` is the smallest id in the connected component.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Null, empty
    and blank texts have a zero fingerprint and so form one group. Duplicate rows get the same result.
    A row with a null id gets its group's smallest id, if any, as ``component_id``. Other columns are
    ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(documents, shingle_words, max_distance).select(
        "member.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``find_near_duplicate_groups``, with all columns.

    Null ids sort last. Ties between rows with the same id and text are broken by the string form of
    their other columns, so the result is deterministic across task retries.
    """
    representatives = (
        _assign_duplicate_groups(documents, shingle_words, max_distance)
        .filter("member = leader")
        .select("leader.*")
    )
    rows = documents.select(*document_key_columns(), struct("*").alias("row"))
    first_row = min_by(
        "row", col("row").withField("text", isnull("row.text")).cast("string")
    ).alias("row")
    return (
        rows.groupBy(*DOCUMENT_KEY)
        .agg(first_row)
        .join(representatives, DOCUMENT_KEY, "left_semi")
        .select("row.*")
    )
