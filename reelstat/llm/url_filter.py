"""Allow and block URLs with glob rules, all matched at once by a single Shift-And automaton.

Each glob uses one bit for its start state and one for each character it must match. The bits of
all globs are packed into 64-bit words, so each URL character advances every glob with a shift
and a mask. A wildcard is a self-loop that keeps the preceding state active.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text_batches import map_texts, lengths_to_offsets
from reelstat.llm.urls import canonical_parts

ALLOW, BLOCK = "allow", "block"
# Maximum number of 64-bit words of automaton state that a task holds at a time.
STATE_WORDS = 1 << 20

_GLOB_PART = re.compile(r"\\.|\*+|.", re.DOTALL)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs whose concatenated host and path match one of ``globs``.

    ``?`` matches any character except a slash, ``*`` any sequence of those, and ``**`` any
    sequence including slashes. A backslash escapes the next character. Hosts must be lowercase.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )


def site_rule(verdict: str, host: str, path: str = "") -> UrlRule:
    """Build a rule matching a host and all its subdomains, with ``path`` as the path prefix."""
    if "/" in host or path[:1] not in ("", "/"):
        raise ValueError("A host has no slash, and a path starts with one.")
    name = re.sub("[A-Z]+", lambda match: match[0].lower(), host) + path
    escaped = re.sub(r"[\\*?]", r"\\\g<0>", name)
    suffixes = ("**",) if path else ("", "/**")
    return UrlRule(
        name,
        verdict,
        tuple(
            prefix + escaped + suffix for prefix in ("", "*.") for suffix in suffixes
        ),
    )


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    parts: Callable[[str], tuple[Column, Column]] = canonical_parts,
) -> DataFrame:
    """Add or overwrite ``host``, ``path``, ``rule`` and ``verdict`` based on each row's ``url``.

    Host and path are canonicalized unless ``parts`` is another parser, such as
    ``urls.written_parts``. Both are empty if the URL is null or has no ``://``. When several rules
    match, the longest name takes precedence, then block over allow, then name order. If none
    matches, ``rule`` is null and the verdict is ``default``. Rows are classified independently,
    without a shuffle.
    """
    spark = pages.sparkSession
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    outcomes = pa.array(
        [
            *((rule.name, rule.verdict) for rule in sorted_rules for _ in rule.globs),
            (None, default),
        ],
        pa.struct([("rule", pa.string()), ("verdict", pa.string())]),
    )
    automaton = GlobAutomaton([glob for rule in sorted_rules for glob in rule.globs])
    broadcast_rules = spark.sparkContext.broadcast((automaton, outcomes))

    def classify_batch(urls: pa.Array) -> pa.Array:
        automaton, outcomes = broadcast_rules.value
        return outcomes.take(automaton.first_match(urls.to_pylist()))

    host, path = parts("url")
    outcome = map_texts(
        spark, classify_batch, "rule string, verdict string", F.concat("host", "path")
    )
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("rule", outcome)
        .withColumns({"rule": F.col("rule.rule"), "verdict": F.col("rule.verdict")})
    )


class GlobAutomaton:
    """Match many globs at once using multiword Shift-And bitmasks."""

    def __init__(self, globs: Sequence[str]):
        starts = []
        ends = []
        any_but_slash = []
        loops = []
        slash_loops = []
        literals = {"/": []}
        bit = -1
        for glob in globs:
            starts.append(bit := bit + 1)
            for token in _GLOB_PART.findall(glob):
                if token[0] == "*":
                    loops.append(bit)
                    slash_loops += [bit] * (len(token) > 1)
                elif token == "?":
                    any_but_slash.append(bit := bit + 1)
                else:
                    literals.setdefault(token[-1], []).append(bit := bit + 1)
            ends.append(bit)
        self._words = (bit + 1) // 64 + 1
        self._ends = np.array(ends, np.int64)
        self._start, self._accept = self._mask(starts), self._mask(ends)
        self._undecided = ~(self._accept & self._mask(slash_loops))

        # One transition mask per literal character, plus a final one for all other characters.
        alphabet = sorted(literals)
        self._letters = np.array([ord(char) for char in alphabet])
        self._slash = alphabet.index("/")
        transition_bits = [
            literals[c] + (any_but_slash if c != "/" else []) for c in alphabet
        ]
        self._enter = np.array(
            [self._mask(bits) for bits in (*transition_bits, any_but_slash)]
        )
        self._stay, self._stay_on_slash = self._mask(loops), self._mask(slash_loops)

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first glob to fully match each text, or the glob count if none."""
        batch_size = max(STATE_WORDS // self._words, 1)
        match_indices = np.empty(len(texts), np.int64)
        for start in range(0, len(texts), batch_size):
            accepted = self._run(texts[start : start + batch_size]) & self._accept
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
            first_glob = np.searchsorted(self._ends, bits.argmax(axis=1))
            match_indices[start : start + batch_size] = np.where(
                accepted.any(axis=1), first_glob, len(self._ends)
            )
        return match_indices

    def _run(self, texts: Sequence[str]) -> np.ndarray:
        """Scan all texts in lockstep, stopping each once it ends or its result cannot change."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbols = np.searchsorted(self._letters, code_points)
        symbols[self._letters.take(symbols, mode="clip") != code_points] = len(
            self._letters
        )
        offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
        states = np.tile(self._start, (len(texts), 1))
        active_rows, pos = np.arange(len(texts)), 0
        while len(
            active_rows := active_rows[
                offsets[active_rows] + pos < offsets[active_rows + 1]
            ]
        ):
            state = states[active_rows]
            symbol = symbols[offsets[active_rows] + pos]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            loop_mask = np.where(
                (symbol == self._slash)[:, None], self._stay_on_slash, self._stay
            )
            states[active_rows] = state = (shifted & self._enter[symbol]) | (
                state & loop_mask
            )
            active_rows = active_rows[(state & self._undecided).any(axis=1)]
            pos = pos + 1
        return states

    def _mask(self, bits: list[int]) -> np.ndarray:
        flags = np.zeros(self._words * 64, bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")
