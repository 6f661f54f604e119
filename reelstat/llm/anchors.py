"""Split text into passages by minimizer, so that identical windows always get the same anchor.

A window's anchor, or minimizer, is the minimum hash of its short substrings (Roberts et al.,
2004). Adjacent windows usually share an anchor, and a run of such windows forms a passage.
"""

import numpy as np

ANCHOR_BYTES = 32
# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_anchored_passages(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset in ``data``, window count, anchor and digest of every passage.

    Each ``width``-byte window of a text belongs to exactly one passage. All windows in a passage
    have their last anchor substring at the same text position, so they are few in number and all
    distinct. Identical passages have identical digests.
    """
    if len(data) < width:
        return (np.empty(0, np.int64),) * 4
    hashes, gram_size = data.astype(np.uint64), 1
    while 2 * gram_size <= min(ANCHOR_BYTES, width // 2):
        hashes = (hashes[:-gram_size] + 1) * _HASH_MULTIPLIER + hashes[gram_size:]
        hashes ^= hashes >> 29
        gram_size *= 2
    hashes = (hashes * _HASH_MULTIPLIER).view(np.int64)

    minimizers = hashes
    span = 1
    grams_per_window = width - gram_size + 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    is_start = np.ones(len(minimizers), bool)
    is_start[1:] = (minimizers[1:] != minimizers[:-1]) | (
        minimizers[1:] == hashes[grams_per_window:]
    )
    is_start[offsets[offsets < len(is_start)]] = True
    starts = np.flatnonzero(is_start)
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    window_counts = (
        np.minimum(np.append(starts[1:], len(is_start)), text_ends - width + 1) - starts
    )
    starts = starts[window_counts > 0]
    window_counts = window_counts[window_counts > 0]
    prefix_sums = np.concatenate(([0], np.cumsum(hashes)))
    digests = (
        prefix_sums[starts + window_counts + grams_per_window - 1] - prefix_sums[starts]
    ) >> 32
    return starts, window_counts, minimizers[starts], digests
