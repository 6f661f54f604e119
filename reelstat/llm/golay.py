"""Blocking keys for 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its *nearest* codeword.
Decoding the word and its one-bit neighbours yields one or six codewords, each identified by a
12-bit index. It follows that:

- words at distance 2 share an index, that of the nearest codeword of a word between them;
- words at distance 1 each yield the other's nearest codeword, so they share a *low* index, one
  that does not exceed the index of either nearest codeword.

A fingerprint is split into three segments. With four differing bits, either one segment matches
exactly, with at most two differences in the next or at most one in the previous; or all three
differ, and only one differs in two bits. Each case has its own key family. Keys have 33 to 36 bits,
so unrelated fingerprints rarely collide even among billions. A fingerprint has about 115 keys.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
SEGMENT_BITS = (22, 21, 21)

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_FAMILY_SHIFT = 3 * INDEX_BITS


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word. The nearest comes first and also pads unused slots."""
    return (words >> CHECK_BITS)[:, None] ^ _build_syndrome_table()[_syndrome(words)]


def compute_blocking_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and their fingerprints. Fingerprints within ``MAX_DISTANCE`` bits share a key."""
    shifts = np.cumsum((0, *SEGMENT_BITS))
    segments = [
        (fingerprints >> shift) & ((1 << bits) - 1)
        for shift, bits in zip(shifts, SEGMENT_BITS)
    ]
    indices = [find_nearby_codewords(segment) for segment in segments]
    is_valid = [(index != index[:, :1]) | (np.arange(6) == 0) for index in indices]
    is_high = [index > index[:, :1] for index in indices]

    families = []
    for i, segment in enumerate(segments):
        next_idx, prev_idx = (i + 1) % 3, (i - 1) % 3
        exact_prefix = segment[:, None] << INDEX_BITS
        families.append((exact_prefix | indices[next_idx], is_valid[next_idx]))
        families.append(
            (exact_prefix | indices[prev_idx], is_valid[prev_idx] & ~is_high[prev_idx])
        )
    triples = sum(
        _reshape_for_broadcast(
            [index << (i * INDEX_BITS) for i, index in enumerate(indices)]
        )
    )
    families.append(
        (
            triples,
            (sum(_reshape_for_broadcast(is_valid)) == 3)
            & (sum(_reshape_for_broadcast(is_high)) <= 1),
        )
    )

    keys = [
        key[mask] | (family_id << _FAMILY_SHIFT)
        for family_id, (key, mask) in enumerate(families)
    ]
    key_fingerprints = [fingerprints[np.nonzero(mask)[0]] for _, mask in families]
    return np.concatenate(keys), np.concatenate(key_fingerprints)


def _reshape_for_broadcast(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """Reshape three 2-D arrays so that their sum broadcasts to a per-row Cartesian product."""
    first, second, third = arrays
    return [first[:, :, None, None], second[:, None, :, None], third[:, None, None, :]]


def _syndrome(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to the XOR masks from a word's index bits to its nearby codewords'."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    error_by_syndrome = errors[np.argsort(_syndrome(errors))]
    neighbour_errors = (
        error_by_syndrome[_syndrome(error_by_syndrome[:, None] ^ bit_masks)] ^ bit_masks
    )
    rows = [
        [nearest, *(sorted(set(others) - {nearest}) or [nearest] * 5)]
        for nearest, others in zip(
            error_by_syndrome.tolist(), neighbour_errors.tolist()
        )
    ]
    return np.array(rows) >> CHECK_BITS
