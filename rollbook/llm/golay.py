"""Locality-sensitive hashing (LSH) with the binary Golay code, so that similar 64-bit fingerprints share a key.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its
4096 codewords. A word has either one or six *nearby* codewords, defined as those within distance 4.
Two words within distance 2 share a nearby codeword: the one that a word halfway between them decodes to.

A fingerprint is split into two 23-bit segments and an 18-bit prefix (the top bits). If two fingerprints
differ in at most four bits, the pigeonhole principle leaves three cases, each with its own key type:

1. One segment is identical. The key is that segment.
2. The prefix is identical, so one segment differs in at most two bits. The key is the prefix and a
   codeword near that segment.
3. All three parts differ, so each differs in at most two bits. The key is a codeword near each
   segment and one of the prefix's three 6-bit blocks, since at least one block is identical.

A fingerprint has 98 keys on average, and about 1 in 400,000 unrelated pairs collides on a key.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

SEGMENT_BITS = 23
_CHECK_BITS = 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word after division by the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, SEGMENT_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << (bit - _CHECK_BITS))
    return words


@cache
def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of weight at most 4, padded to six with -1."""
    bit_positions = (
        bits
        for weight in range(5)
        for bits in combinations(range(SEGMENT_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    table = np.full((2**_CHECK_BITS, 6), -1)
    for pattern, syndrome in zip(patterns, _compute_syndromes(patterns), strict=True):
        table[syndrome, table[syndrome].argmin()] = pattern
    return table


def find_nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords near each segment, nearest first, padded to six with -1."""
    errors = _build_error_patterns()[_compute_syndromes(segments)]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> _CHECK_BITS)


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all LSH keys of the signed 64-bit fingerprints, and the source fingerprint of each key."""
    low, high = (
        fingerprints >> shift & 2**SEGMENT_BITS - 1 for shift in (0, SEGMENT_BITS)
    )
    prefix = (fingerprints >> 2 * SEGMENT_BITS & 2**18 - 1)[:, None]
    low_codewords = find_nearby_codewords(low)
    high_codewords = find_nearby_codewords(high)
    # A missing codeword is -1, so any key built from it is negative and is filtered out below.
    codeword_pairs = (
        low_codewords[:, :, None] << 12 | high_codewords[:, None, :]
    ).reshape(-1, 36)
    keys_by_type = [
        *(segment[:, None] for segment in (low, high)),
        *(codewords << 18 | prefix for codewords in (low_codewords, high_codewords)),
        *(codeword_pairs << 6 | (prefix >> shift & 63) for shift in (0, 6, 12)),
    ]
    keys = np.hstack(
        [values << 3 | key_type for key_type, values in enumerate(keys_by_type)]
    )
    return keys[keys >= 0], np.repeat(fingerprints, (keys >= 0).sum(axis=1))
