"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12, 7) Golay code (Berkovich and El-Qawasmeh).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word and its 23 neighbours
yields one or six codeword indices. Two words within distance 2 have a common neighbour, so they share an index.

A fingerprint consists of two 23-bit segments and an 18-bit tail. If two fingerprints differ in at most four bits, then

* the tails are equal, and one of the segments has at most two bit errors; or
* one of the segments is equal; or
* all three parts have a bit error, so each has at most two, and one third of the tail is equal.

Keys are generated for each case, so such a pair always shares at least one key.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
SEGMENT_BITS = 23
INDEX_BITS = 12
NO_INDEX = -1

_CHECK_BITS = SEGMENT_BITS - INDEX_BITS
_TAIL_BITS = 64 - 2 * SEGMENT_BITS

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


@cache
def _build_index_corrections() -> np.ndarray:
    """Build a syndrome lookup table of XOR masks that map a word's top 12 bits to each nearby codeword index."""
    bit_masks = [1 << position for position in range(SEGMENT_BITS)]
    errors = np.array(
        [sum(masks) for weight in range(4) for masks in combinations(bit_masks, weight)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *bit_masks])
    corrections = (
        flips ^ errors[_compute_syndromes(errors[:, None] ^ flips)]
    ) >> _CHECK_BITS
    return np.array(
        [(sorted(set(row)) + [NO_INDEX] * 5)[:6] for row in corrections.tolist()]
    )


def find_nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return the nearby codeword indices for each segment, padded to six columns with ``NO_INDEX``."""
    corrections = _build_index_corrections()[_compute_syndromes(segments)]
    return np.where(
        corrections == NO_INDEX,
        NO_INDEX,
        (segments >> _CHECK_BITS)[:, None] ^ corrections,
    )


def generate_fuzzy_keys(
    fingerprints: np.ndarray, split_tail: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return bucket keys and their source fingerprints: about 41 keys per fingerprint, or 98 with ``split_tail``.

    ``split_tail`` adds a third of the tail to the keys for the case where all three parts differ, which makes those
    buckets 64 times smaller.
    """
    first, second = (
        fingerprints >> shift & ((1 << SEGMENT_BITS) - 1) for shift in (0, SEGMENT_BITS)
    )
    tail = (fingerprints >> 2 * SEGMENT_BITS & ((1 << _TAIL_BITS) - 1))[:, None]
    first_indices = find_nearby_codewords(first)
    second_indices = find_nearby_codewords(second)
    # NO_INDEX has every bit set, so any key built from it is negative.
    index_pairs = (
        first_indices[:, :, None] << INDEX_BITS | second_indices[:, None, :]
    ).reshape(len(fingerprints), 36)
    tail_chunks = (
        [tail >> shift & 0b111111 for shift in (0, 6, 12)] if split_tail else [0]
    )
    tables = [
        tail << INDEX_BITS | first_indices,
        tail << INDEX_BITS | second_indices,
        first[:, None],
        second[:, None],
        *(chunk << 2 * INDEX_BITS | index_pairs for chunk in tail_chunks),
    ]
    keys = np.hstack([table | table_id << 32 for table_id, table in enumerate(tables)])
    is_valid = keys >= 0
    return keys[is_valid], np.repeat(fingerprints, is_valid.sum(axis=1))
