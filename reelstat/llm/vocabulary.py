"""Load a byte-level BPE vocabulary into arrays from a tokenizer file or a tiktoken rank file."""

import base64
import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from reelstat.llm.pretokens import character_kinds

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for encoding and decoding, a few megabytes in total."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    # Id pairs in rank order, packed as ``left << 32 | right``, and the id each pair merges into.
    merge_pairs: pd.Index
    merged_ids: np.ndarray
    # Indexed by ``first << 8 | second``; true if the two bytes are not adjacent in any token.
    never_joined: np.ndarray
    special_ids: dict[bytes, int]
    character_kinds: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a Hugging Face ``tokenizers`` JSON file.

    ``path`` defaults to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``. Raises ``ValueError`` if
    the tokenizer is not plain byte-level BPE.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE), "rb"
    ) as file:
        tokenizer = json.load(file)
    if not _is_plain_byte_bpe(tokenizer):
        raise ValueError(
            "Only byte-level BPE without normalizing or affixes is supported."
        )

    ids = tokenizer["model"]["vocab"]
    alphabet = _byte_alphabet()
    char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
    latin1_tokens = {
        token_id: token.translate(char_to_byte) for token, token_id in ids.items()
    }
    special_tokens = {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    tokens = {
        i: token.encode("latin-1")
        for i, token in latin1_tokens.items()
        if i not in special_tokens
    }
    pairs = [
        m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]
    ]
    return _build_vocabulary(
        tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special_tokens
    )


def load_tiktoken_ranks(
    path: str, special_ids: Mapping[str, int] | None = None
) -> Vocabulary:
    """Load a tiktoken rank file, where each line holds a Base64 token and its rank (also its id).

    The format omits special tokens, so pass them in ``special_ids``. It also omits the split
    pattern, which must match the one in ``pretokens``. Raises ``ValueError`` if a token cannot be
    built by merging lower-ranked tokens.
    """
    with open(path, "rb") as file:
        lines = [line.split() for line in file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    tokens = dict(sorted((rank, token) for token, rank in ranks.items()))
    special_tokens = {
        token_id: content.encode() for content, token_id in (special_ids or {}).items()
    }
    if special_tokens.keys() & tokens.keys():
        raise ValueError("A special token needs an id of its own.")
    merges = [
        (*_find_last_merge(token, ranks), i)
        for i, token in tokens.items()
        if len(token) > 1
    ]
    return _build_vocabulary(tokens, merges, special_tokens)


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the ids of the two parts that BPE merges last when encoding ``token``."""
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        _, idx = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        if ranks.get(parts[idx], token_rank) >= token_rank:
            break
    if len(parts) > 2 or not all(part in ranks for part in parts):
        raise ValueError(f"No merges of lower rank give the token {token!r}.")
    return [ranks[part] for part in parts]


def _build_vocabulary(
    tokens: dict[int, bytes],
    merges: Sequence[tuple[int, int, int]],
    special_tokens: dict[int, bytes],
) -> Vocabulary:
    """Build the lookup tables. ``merges`` holds ``(left, right, merged)`` ids in rank order."""
    byte_ids = {
        token[0]: token_id for token_id, token in tokens.items() if len(token) == 1
    }
    if len(byte_ids) < 0x100:
        raise ValueError("Every byte needs a token.")
    never_joined = np.ones(1 << 16, bool)
    never_joined[
        [a << 8 | b for token in tokens.values() for a, b in pairwise(token)]
    ] = False

    left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
    tokens = tokens | special_tokens
    merge_ranks = np.full(max(tokens) + 1, -1)
    merge_ranks[merged] = np.arange(len(merged))
    if (
        np.maximum(merge_ranks[left], merge_ranks[right]) >= np.arange(len(merged))
    ).any():
        raise ValueError("A merge must rank after the merges that make its parts.")

    return Vocabulary(
        token_bytes=pa.array(
            [tokens.get(i, b"") for i in range(len(merge_ranks))], pa.large_binary()
        ),
        byte_ids=np.array([byte_ids[byte] for byte in range(0x100)], np.int64),
        merge_pairs=pd.Index(left << 32 | right),
        merged_ids=merged.copy(),
        never_joined=never_joined,
        special_ids={content: token_id for token_id, content in special_tokens.items()},
        character_kinds=character_kinds(),
    )


def _is_plain_byte_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (tokenizer.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(flag)
            for token in tokenizer["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(0x100))
    ]
