"""Column-wise Burrows-Wheeler transform (BWT) and LCP array construction for many short strings.

This is the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Each row represents a suffix, and
rows are in suffix order. Each pass consumes one more symbol from the end of every string, locates
the new suffixes' rows by last-to-first (LF) mapping, and merges them into two files that are only
read and written sequentially: the BWT, and the longest common prefix (LCP) length of each row with
the previous row.
"""

from typing import BinaryIO

import numpy as np

# BWT placeholder for a suffix that is not yet extended. It sorts last and never occurs in UTF-8.
UNEXTENDED_MARKER = 0xFF


def assign_window_ids(
    data: np.ndarray,
    offsets: np.ndarray,
    width: int,
    bwt_file: BinaryIO,
    lcp_file: BinaryIO,
) -> np.ndarray:
    """Assign an id to each ``width``-byte window of each string. Only identical windows share one.

    The strings are concatenated in ``data`` and must each have at least ``width`` bytes. Suffixes
    that start with the same window occupy adjacent rows with an LCP of at least ``width``.
    """
    rows, next_row, lcp = build_bwt(data, offsets, bwt_file, lcp_file)
    id_by_row = np.cumsum(lcp < width)
    window_counts = np.diff(offsets) - width + 1
    window_ids = np.empty(window_counts.sum(), np.int64)
    positions = np.cumsum(window_counts) - window_counts
    while len(rows):
        window_ids[positions] = id_by_row[rows]
        has_next = window_counts > 1
        rows = next_row[rows[has_next]]
        positions = positions[has_next] + 1
        window_counts = window_counts[has_next] - 1
    return window_ids


def build_bwt(
    data: np.ndarray, offsets: np.ndarray, bwt_file: BinaryIO, lcp_file: BinaryIO
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Write the BWT and LCP files, and return the suffix array in linked form and the LCP array.

    The linked form consists of the row of each full string and, for each row, the row of the suffix
    one symbol shorter. The first rows are the strings' empty suffixes. Shorter strings are added in
    later passes, so all strings finish together and the files stay small for as long as possible.
    """
    lengths = np.diff(offsets)
    num_strings = len(lengths)
    lcp_dtype = np.min_scalar_type(lengths.max())
    _write_array(bwt_file, np.full(num_strings, UNEXTENDED_MARKER, np.uint8))
    # Add a sentinel entry so that the last row also has a successor.
    _write_array(lcp_file, np.zeros(num_strings + 1, lcp_dtype))

    starts = head_rows = np.empty(0, np.intp)
    for column in reversed(range(lengths.max())):
        new_strings = np.flatnonzero(lengths == column + 1)
        starts = np.concatenate((offsets[new_strings], starts))
        head_rows = np.concatenate((new_strings, head_rows))
        symbols = data[starts + column]
        bwt = _read_array(bwt_file, np.uint8)
        lcp = _read_array(lcp_file, lcp_dtype)
        bwt, lcp, head_rows = _extend_bwt(bwt, lcp, head_rows, symbols)
        starts = starts[np.argsort(symbols, kind="stable")]
        _write_array(bwt_file, bwt)
        _write_array(lcp_file, lcp)

    bwt = _read_array(bwt_file, np.uint8)
    next_row = np.concatenate(
        (np.arange(num_strings), np.argsort(bwt, kind="stable")[:-num_strings])
    )
    return (
        head_rows[np.argsort(starts)],
        next_row,
        _read_array(lcp_file, lcp_dtype)[:-1],
    )


def _extend_bwt(
    bwt: np.ndarray, lcp: np.ndarray, head_rows: np.ndarray, symbols: np.ndarray
):
    """Prepend a symbol to the suffix in each of ``head_rows``, which must be in ascending order.

    Returns the extended BWT, its LCP array and the new suffixes' rows in ascending order.
    """
    bwt[head_rows] = symbols
    is_head = np.zeros(len(bwt), bool)
    is_head[head_rows] = True
    rows_by_symbol = np.argsort(bwt, kind="stable")
    ranks = np.flatnonzero(is_head.take(rows_by_symbol))
    new_rows = ranks + len(head_rows) + np.count_nonzero(bwt == UNEXTENDED_MARKER)

    # A new row's neighbours are extensions of the nearest old rows with the same symbol. Its LCP
    # with each is one for that symbol, plus the minimum LCP over the range between the old rows.
    neighbours = rows_by_symbol.take(ranks[:, None] + (-1, 0, 1), mode="clip")
    above, current, below = neighbours.T
    min_lcp = np.minimum.reduceat(lcp, neighbours[::-1].ravel() + 1).reshape(-1, 3)[
        ::-1
    ]
    lcp_above = np.where(
        (above != current) & (bwt[above] == bwt[current]), min_lcp[:, 0] + 1, 0
    )
    lcp_below = np.where(
        (below != current) & (bwt[below] == bwt[current]), min_lcp[:, 1] + 1, 0
    )

    is_old = np.ones(len(lcp) + len(head_rows), bool)
    is_old[new_rows] = False
    new_bwt = np.full(len(is_old) - 1, UNEXTENDED_MARKER, np.uint8)
    new_lcp = np.empty(len(is_old), lcp.dtype)
    new_bwt[is_old[:-1]], new_lcp[is_old] = bwt, lcp
    new_lcp[new_rows + 1], new_lcp[new_rows] = lcp_below, lcp_above
    return new_bwt, new_lcp, new_rows


def _write_array(file: BinaryIO, values: np.ndarray) -> None:
    file.seek(0)
    file.write(values)


def _read_array(file: BinaryIO, dtype) -> np.ndarray:
    """Read the file up to its current position, which is the end of the last write."""
    values = np.empty(file.tell(), np.uint8)
    file.seek(0)
    file.readinto(values)
    return values.view(dtype)
