"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document stores a segment tree whose leaves are runs of pre-tokens. Leaves are split only at
stable pre-token boundaries, which do not depend on text more than one character away. An edit
therefore affects only the leaves containing it and the character on either side. Those leaves are
re-encoded and their ancestors' sums updated. Counts match those from encoding the full text, with
special tokens treated as plain text.
"""

from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.bpe import encode_batch
from reelstat.llm.documents import null_to_empty
from reelstat.llm.pretokens import to_code_points, find_stable_starts
from reelstat.llm.segment_tree import EMPTY_LEAF, Leaf, SegmentTree
from reelstat.llm.text_batches import (
    to_binary_array,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    positions_within_runs,
)
from reelstat.llm.vocabulary import Vocabulary
from reelstat.operators.joins import join_lookup
from reelstat.scratch import staged

LEAF_CHARS = 128
# Edits may grow a leaf to this multiple of its target size before the tree is rebuilt to split it.
LEAF_GROWTH = 4

_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_SUMS_TYPE = pa.list_(pa.int32())


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add or overwrite ``n_tokens`` and the ``token_tree`` to be stored alongside it.

    Each row is counted independently. Null and empty texts have zero tokens.
    """
    build_trees = partial(
        _build_trees, _broadcast_vocabulary(docs, vocabulary), leaf_chars
    )
    tree = map_texts(docs.sparkSession, build_trees, _TREE_TYPE, F.col("text"))
    return docs.withColumn("token_tree", tree).withColumn("n_tokens", _total_tokens())


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Collect (``doc_id``, ``start``, ``length``, ``insert``) rows into an ``edits`` array column.

    Edits with unknown or null ids are ignored. Rows that share an id all receive that id's edits.
    """
    edit = F.struct("start", "length", "insert")
    edits_by_doc = (
        edits.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set(edit).alias("edits"))
    )
    keyed_rows = docs.select("doc_id", F.struct("*").alias("row"))
    joined = join_lookup(keyed_rows, staged(edits_by_doc), ["doc_id"], "left")
    return joined.select(
        F.col("row").withField("edits", F.col("edits")).alias("r")
    ).select("r.*")


def apply_edits(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply and drop each row's ``edits``, updating ``text``, ``token_tree`` and ``n_tokens``.

    An edit replaces ``length`` characters at the zero-based ``start`` with ``insert``. Positions
    refer to the original text and are clamped to its bounds. Edits are deduplicated and applied in
    order of start, length and insert, and overlapping ranges are deleted only once. A null start
    means the end of the text, a null length is 0, and a null insert is empty.

    Adds ``reencoded_chars``, the number of characters re-encoded. A tree that is null or does not
    match the length of its text is rebuilt from scratch.
    """
    edits = F.transform(
        F.coalesce("edits", F.array()),
        lambda edit: F.struct(
            F.coalesce(edit["start"], F.length(null_to_empty("text")))
            .cast("long")
            .alias("start"),
            F.greatest(edit["length"], F.lit(0)).cast("long").alias("length"),
            F.make_valid_utf8(null_to_empty(edit["insert"])).alias("insert"),
        ),
    )
    result = map_texts(
        docs.sparkSession,
        partial(_edit_batch, _broadcast_vocabulary(docs, vocabulary), leaf_chars),
        f"text string, token_tree {_TREE_TYPE}, reencoded_chars long",
        F.col("text"),
        F.col("token_tree"),
        F.sort_array(F.array_distinct(edits)),
    )
    result_cols = {
        name: F.col("edits")[name] for name in ("text", "token_tree", "reencoded_chars")
    }
    edited = docs.withColumn("edits", result).withColumns(result_cols).drop("edits")
    return edited.withColumn("n_tokens", _total_tokens())


@dataclass
class _EditRegion:
    """Consecutive leaves affected by edits, with their range in the old text and their new text."""

    first: int
    last: int
    start: int
    end: int
    pieces: list[str] = field(default_factory=list)


def _total_tokens() -> Column:
    return F.col("token_tree.tokens")[0].cast("long")


def _broadcast_vocabulary(docs: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(replace(vocabulary, special_ids={}))


def _build_trees(vocabulary: Broadcast, leaf_chars: int, texts: pa.Array) -> pa.Array:
    leaves = _compute_leaves(texts, vocabulary.value, leaf_chars)
    return _to_tree_array([SegmentTree.over(doc_leaves) for doc_leaves in leaves])


def _edit_batch(
    vocabulary: Broadcast,
    leaf_chars: int,
    texts: pa.Array,
    stored_trees: pa.Array,
    edits: pa.Array,
) -> pa.Array:
    texts, trees, regions = texts.to_pylist(), [], []
    for text, chars, tokens, doc_edits in zip(
        texts, *map(_to_python_lists, stored_trees.flatten()), edits.to_pylist()
    ):
        if chars[:1] != [len(text)] or len(chars) != len(tokens):
            chars = [len(text)]
            tokens = [0]
            doc_edits = doc_edits or [{"start": 0, "length": 0, "insert": ""}]
        trees.append(SegmentTree(chars, tokens))
        regions.append(_find_edited_regions(text, trees[-1], doc_edits))

    region_texts = [
        "".join(region.pieces) for doc_regions in regions for region in doc_regions
    ]
    new_leaves = iter(
        _compute_leaves(
            pa.array(region_texts, pa.string()), vocabulary.value, leaf_chars
        )
    )
    trees = [
        _update_tree(
            tree,
            [(region, next(new_leaves)) for region in doc_regions],
            LEAF_GROWTH * leaf_chars,
        )
        for tree, doc_regions in zip(trees, regions)
    ]
    reencoded_chars = [
        sum(len(piece) for region in doc_regions for piece in region.pieces)
        for doc_regions in regions
    ]
    new_texts = pa.array(map(_patch_text, texts, regions), pa.string())
    return pa.StructArray.from_arrays(
        [new_texts, _to_tree_array(trees), pa.array(reencoded_chars, pa.int64())],
        ["text", "token_tree", "reencoded_chars"],
    )


def _find_edited_regions(
    text: str, tree: SegmentTree, edits: list[dict]
) -> list[_EditRegion]:
    regions, cursor = [], 0
    for edit in edits:
        start = min(max(edit["start"], cursor), len(text))
        end = min(max(edit["start"] + edit["length"], start), len(text))
        (first, leaf_start, _), (last, _, leaf_end) = tree.locate(
            start - 1
        ), tree.locate(end)
        if regions and first <= regions[-1].last:
            region = regions[-1]
            region.last, region.end, region.pieces[-1] = (
                last,
                leaf_end,
                text[cursor:start],
            )
        else:
            regions.append(
                _EditRegion(first, last, leaf_start, leaf_end, [text[leaf_start:start]])
            )
        regions[-1].pieces += [edit["insert"], text[end:leaf_end]]
        cursor = end
    return regions


def _patch_text(text: str, regions: list[_EditRegion]) -> str:
    pieces, cursor = [], 0
    for region in regions:
        pieces += [text[cursor : region.start], *region.pieces]
        cursor = region.end
    return "".join([*pieces, text[cursor:]])


def _update_tree(
    tree: SegmentTree,
    changes: list[tuple[_EditRegion, list[Leaf]]],
    max_leaf_chars: int,
) -> SegmentTree:
    """Replace each region's old leaves with its new ones, merging any overflow into the last leaf.

    If a merged leaf would exceed ``max_leaf_chars``, the tree is rebuilt with more leaves instead.
    """
    overflow = {}
    for region, leaves in changes:
        head = leaves[: region.last - region.first]
        tail = leaves[region.last - region.first :]
        for index, leaf in zip_longest(range(region.first, region.last), head):
            tree.update(index, leaf or EMPTY_LEAF)
        chars, tokens = map(sum, zip(EMPTY_LEAF, *tail))
        tree.update(region.last, (chars, tokens))
        if chars > max_leaf_chars and len(tail) > 1:
            overflow[region.last] = tail
    if not overflow:
        return tree
    expanded = (overflow.get(index, [leaf]) for index, leaf in enumerate(tree.leaves()))
    return SegmentTree.over(
        [leaf for leaves in expanded for leaf in leaves if leaf != EMPTY_LEAF]
    )


def _compute_leaves(
    texts: pa.Array, vocabulary: Vocabulary, leaf_chars: int
) -> list[list[Leaf]]:
    """Split each text into chunks and return the (chars, tokens) counts of each chunk.

    Texts are split at the first stable pre-token start at or after each multiple of ``leaf_chars``.
    """
    data, _ = flatten_bytes(texts)
    code_points = to_code_points(data.tobytes().decode())
    lengths = pc.utf8_length(texts).to_numpy()
    text_offsets = lengths_to_offsets(lengths)
    split_counts = lengths // leaf_chars
    stable_starts = np.append(
        find_stable_starts(code_points, vocabulary.character_kinds.take(code_points)),
        len(code_points),
    )
    targets = (
        np.repeat(text_offsets[:-1], split_counts)
        + (positions_within_runs(split_counts) + 1) * leaf_chars
    )
    splits = np.minimum(
        stable_starts[np.searchsorted(stable_starts, targets)],
        np.repeat(text_offsets[1:], split_counts),
    )
    leaf_offsets = np.union1d(text_offsets, splits)

    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))[leaf_offsets]
    token_counts = np.diff(
        encode_batch(to_binary_array(data, byte_offsets), vocabulary).offsets
    )
    leaves = list(zip(np.diff(leaf_offsets).tolist(), token_counts.tolist()))
    return [
        leaves[start:end]
        for start, end in pairwise(np.searchsorted(leaf_offsets, text_offsets).tolist())
    ]


def _to_python_lists(sums: pa.ListArray) -> list[list[int]]:
    values = sums.flatten().to_numpy().tolist()
    offsets = lengths_to_offsets(sums.value_lengths().fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def _to_tree_array(trees: list[SegmentTree]) -> pa.Array:
    chars = [tree.chars for tree in trees]
    tokens = [tree.tokens for tree in trees]
    sums = [pa.array(chars, _SUMS_TYPE), pa.array(tokens, _SUMS_TYPE)]
    return pa.StructArray.from_arrays(sums, ["chars", "tokens"])
