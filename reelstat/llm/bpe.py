"""Byte-level BPE encoding and decoding, using forced-boundary splitting to encode.

No merge can join two bytes that are never adjacent in any token, so a text can be split between
them, just as it is between pre-tokens. The fragments are encoded independently and their ids
concatenated. This breaks up long runs without spaces, and lets a batch deduplicate its fragments
and encode them all in vectorized passes.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.pretokens import to_code_points, mark_pretoken_starts
from reelstat.llm.text_batches import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)
from reelstat.llm.vocabulary import Vocabulary
from reelstat.workers import slice_rows_by_size, distribute_library

_NO_MERGE = np.iinfo(np.uint32).max


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each row's full ``text``.

    The ids match those of the tokenizers library. Special tokens in the text are recognized, but
    none are added. Null and empty texts produce no ids.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        return encode_batch(texts, broadcast_vocab.value)

    return docs.withColumn(
        "ids", map_texts(docs.sparkSession, encode, "array<int>", F.col("text"))
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from each row's ``ids``.

    Special tokens are kept, null and unknown ids are skipped, a null list decodes to an empty
    string, and invalid UTF-8 bytes become U+FFFD.
    """
    distribute_library(encoded_df.sparkSession)
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes
    )

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        slices = slice_rows_by_size(offsets, SLICE_BYTES // 4)
        return pa.concat_arrays(
            [_decode_batch(ids[rows], broadcast_tokens.value) for rows in slices]
        )

    return encoded_df.withColumn(
        "decoded", F.make_valid_utf8(decode("ids").cast("string"))
    )


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text in a batch."""
    data, offsets = flatten_bytes(texts)
    boundaries = find_fragment_offsets(data, offsets, vocabulary)
    fragments = to_binary_array(data, boundaries).dictionary_encode()
    ids = _apply_merges(fragments.dictionary, vocabulary).take(fragments.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
    )


def find_fragment_offsets(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return all forced token boundaries in concatenated texts. A special token is one fragment."""
    raw = data.tobytes()
    special_spans = _find_special_token_spans(raw, offsets, vocabulary)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[[offset for span in special_spans for offset in span]] = True

    code_points = to_code_points(raw.decode())
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    char_classes = vocabulary.character_kinds.take(code_points)
    is_boundary[is_char_start] = mark_pretoken_starts(
        code_points, char_classes, is_boundary[is_char_start]
    )
    is_boundary[1:-1] |= vocabulary.never_joined.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _find_special_token_spans(
    raw: bytes, offsets: np.ndarray, vocabulary: Vocabulary
) -> list[tuple]:
    found_tokens = sorted(
        (token for token in vocabulary.special_ids if token in raw), key=len
    )
    if not found_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, reversed(found_tokens))))
    return [
        m.span()
        for bounds in zip(offsets, offsets[1:])
        for m in pattern.finditer(raw, *bounds)
    ]


def _apply_merges(fragments: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode fragments in vectorized passes, each applying every active fragment's best merge."""
    data, offsets = flatten_bytes(fragments)
    # Id of the token that starts at each byte, or -1 inside a token.
    tokens = vocabulary.byte_ids[data]
    for special_token, token_id in vocabulary.special_ids.items():
        if (index := fragments.index(special_token).as_py()) >= 0:
            tokens[offsets[index] : offsets[index + 1]] = [token_id] + [-1] * (
                len(special_token) - 1
            )
    is_fragment_start = np.zeros(len(data), bool)
    is_fragment_start[offsets[:-1]] = True

    positions = np.flatnonzero(tokens >= 0)
    while len(positions):
        current_ids = tokens[positions]
        fragment_starts = np.flatnonzero(is_fragment_start[positions])
        pairs = current_ids << 32 | np.roll(current_ids, -1)
        ranks = vocabulary.merge_pairs.get_indexer(pairs).astype(np.uint32)
        ranks[fragment_starts - 1] = _NO_MERGE
        best_ranks = np.repeat(
            np.minimum.reduceat(ranks, fragment_starts),
            np.diff(fragment_starts, append=len(positions)),
        )
        is_active = best_ranks != _NO_MERGE
        merge_indices = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == best_ranks))
        )
        tokens[positions[merge_indices]] = vocabulary.merged_ids[ranks[merge_indices]]
        tokens[positions[merge_indices + 1]] = -1
        is_active[merge_indices + 1] = False
        positions = positions[is_active]

    token_starts = np.flatnonzero(tokens >= 0)
    list_offsets = np.searchsorted(token_starts, offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, tokens[token_starts].astype(np.int32))


def _drop_overlapping_pairs(pair_indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaa``), from the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pair_indices, prepend=-2) > 1, pair_indices, 0)
    )
    return pair_indices[(pair_indices - run_start) % 2 == 0]


def _decode_batch(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes)))
    data, token_offsets = flatten_bytes(token_bytes.take(valid_ids))
    row_offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    return to_binary_array(data, token_offsets[row_offsets]).cast(pa.binary())
