r"""Vectorized pre-tokenization, equivalent to the standard byte-level BPE split pattern.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Its matches (pre-tokens) are runs of one character class, with two exceptions: the last whitespace
character before a word is split from its run, and an English contraction keeps its apostrophe.
"""

import sys
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_kinds() -> np.ndarray:
    """Return the character class of every code point, per the ``tokenizers`` Unicode tables."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    scalars = (
        np.r_[:0xD800, 0xE000 : len(kinds)].astype("<u4").tobytes().decode("utf-32-le")
    )
    for kind, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        kinds[
            to_code_points(
                normalizers.Replace(Regex(negated_pattern), "").normalize_str(scalars)
            )
        ] = kind
    return kinds


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mark_pretoken_starts(
    code_points: np.ndarray, kinds: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of pre-token starts, with a trailing true entry for the end of input.

    ``boundaries`` is a mask of the same shape that marks where one text ends and the next begins.
    """
    starts = boundaries.copy()
    starts[1:-1] |= kinds[1:] != kinds[:-1]

    is_space = kinds == SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~boundaries[1:-1]
    starts[:-2] |= is_last_space
    starts[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + len(suffix) + 1] = True
    return starts


def find_stable_starts(code_points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Return the positions of pre-token starts that depend only on the two adjacent characters.

    Chunks split at these positions can be encoded or edited independently.
    """
    is_context_free = (kinds[:-1] != SPACE) & (code_points[:-1] != ord("'"))
    return np.flatnonzero(is_context_free & (kinds[1:] != kinds[:-1])) + 1
