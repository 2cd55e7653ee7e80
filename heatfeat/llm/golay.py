"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12, 7) Golay code.

Each fingerprint is split into three segments. If two fingerprints are within Hamming distance 4,
either one segment is identical or two segments differ by one bit each. The first case is covered by
using the segments as keys. For the second, each segment is decoded to the 12-bit indices of nearby
codewords, and the indices of two segments are combined into one key.

If two segments differ by one bit, one has even parity and the other odd. The even segment maps only
to its nearest codeword. The odd segment maps to the nearest codewords of all its one-bit
neighbours, at most six distinct codewords. A fingerprint has 33 keys on average.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0xC75
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11

# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks of nearby codewords, nearest first and padded with -1."""
    bits = 1 << np.arange(_WORD_BITS)
    errors = np.array(
        [sum(flips) for weight in range(4) for flips in combinations(bits, weight)]
    )
    nearest = errors[np.argsort(_syndromes(errors))]
    via_neighbours = bits ^ nearest[np.arange(len(nearest))[:, None] ^ _syndromes(bits)]
    table = np.full((len(nearest), 6), -1, np.int32)
    for row, nearest_mask, neighbour_masks in zip(table, nearest, via_neighbours):
        unique_masks = list(dict.fromkeys([nearest_mask, *neighbour_masks]))
        row[: len(unique_masks)] = unique_masks
    return table


_CORRECTIONS = _build_correction_table()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, padded with -1. Words one bit apart share an index."""
    corrections = _CORRECTIONS[_syndromes(words)]
    corrections[np.bitwise_count(words) % 2 == 0, 1:] = -1
    return np.where(corrections < 0, -1, (words[:, None] ^ corrections) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all blocking keys as three parallel arrays: fingerprint, key and leader flag.

    Two fingerprints within ``MAX_DISTANCE`` bits share a key for which at least one is flagged as
    a leader, so pairs of non-leaders can be skipped.
    """
    segments = [
        (fingerprints >> offset & (1 << width) - 1).astype(np.int32)
        for offset, width in _SEGMENTS
    ]
    parities = [
        (np.bitwise_count(segment) % 2).astype(np.int32) for segment in segments
    ]
    indices = [codeword_indices(segment) for segment in segments]
    tables = [
        (fingerprints, segment, np.ones(len(segment), bool)) for segment in segments
    ]
    for i, j in combinations(range(len(segments)), 2):
        pairs = indices[i][:, :, None] << _INDEX_BITS | indices[j][:, None, :]
        key_owners = np.nonzero(pairs >= 0)[0]
        # Matching fingerprints differ in the parity of both segments, so the XOR is the same.
        keys = pairs[pairs >= 0] << 1 | (parities[i] ^ parities[j])[key_owners]
        tables.append((fingerprints[key_owners], keys, parities[i][key_owners] == 0))
    key_owners, keys, is_leader = zip(*tables)
    tagged_keys = [
        table_keys << 3 | table_id for table_id, table_keys in enumerate(keys)
    ]
    return (
        np.concatenate(key_owners),
        np.concatenate(tagged_keys),
        np.concatenate(is_leader),
    )
