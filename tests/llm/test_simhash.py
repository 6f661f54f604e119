import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelstat.frames import create_local_df
from reelstat.llm import queries
from reelstat.llm.components import connected_components
from reelstat.llm.golay import compute_blocking_keys, find_nearby_codewords
from reelstat.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    compute_simhash_fingerprints,
)
from tests.compare import assert_same_rows, records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(fingerprints, max_distance):
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node], node_fingerprint = root, fingerprints[node]
                stack += [
                    n
                    for n, f in fingerprints.items()
                    if (f ^ node_fingerprint).bit_count() <= max_distance
                ]
    return component_ids


def test_each_word_has_one_or_six_nearby_codewords():
    counts = [len(set(row)) for row in find_nearby_codewords(np.arange(2048)).tolist()]
    assert (counts.count(1), counts.count(6)) == (1 + 23 + 253, 1771)


def test_fingerprints_within_hamming_distance_four_share_blocking_key():
    rng = random.Random(0)
    bit_flips = [
        *combinations(range(64), 2),
        *(rng.sample(range(64), 4) for _ in range(10_000)),
    ]
    bit_flips += [rng.sample(range(64), count) for count in (1, 3) for _ in range(1000)]
    pairs = [
        (x := rng.getrandbits(64), x ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    ]
    keys = {}
    fingerprints = np.array(pairs, np.uint64).view(np.int64).ravel()
    for key, simhash in zip(
        *(column.tolist() for column in compute_blocking_keys(fingerprints))
    ):
        keys.setdefault(simhash, set()).add(key)
    assert all(keys[to_signed_int64(x)] & keys[to_signed_int64(y)] for x, y in pairs)
    assert not any(
        keys[to_signed_int64(x)] & keys[to_signed_int64(y)]
        for (x, _), (y, _) in zip(pairs, pairs[1:])
    )


def test_fingerprints_match_reference_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d a b c d",
        generate_prose(1, 70_000),
    ]
    result_df = compute_simhash_fingerprints(
        with_conflicting_columns(documents(spark, texts), "hash", "words")
    )
    expected = [(n, to_signed_int64(fingerprint(text))) for n, text in enumerate(texts)]
    assert_same_rows(result_df.drop("text_hash"), expected)


@pytest.mark.parametrize("distance, block_size", [(4, 2048), (3, 16)])
def test_fingerprint_groups_match_brute_force(spark, distance, block_size):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    chain = [rng.getrandbits(64)]
    for _ in range(120):
        chain.append(flip_random_bits(chain[-1], rng.choice([3, 3, 3, 4, 4, 5])))
    dense_cluster = [flip_random_bits(1 << 63, rng.randint(0, 5)) for _ in range(250)]
    fingerprints = chain + dense_cluster + [0] * 200
    rng.shuffle(fingerprints)
    rows = [(n, 0, to_signed_int64(simhash)) for n, simhash in enumerate(fingerprints)]
    fingerprints_df = create_local_df(
        spark, rows, "doc_id long, text_hash long, fingerprint long"
    )
    result_df = group_fingerprints(fingerprints_df, distance, block_size)
    expected = find_connected_components(dict(enumerate(fingerprints)), distance)
    assert_same_rows(
        result_df.select("doc_id", "component_id", "is_first"),
        [(n, root, n == root) for n, root in expected.items()],
    )


def test_long_path_forms_single_connected_component(spark):
    nodes = random.Random(0).sample(range(-30, 30), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(101, 100)]
    result_df = connected_components(
        create_local_df(spark, edges, "node long, parent long")
    )
    assert_same_rows(result_df, [(node, -30) for node in range(-29, 30)] + [(101, 100)])


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_prose(1, 3000)
    short_text_a = generate_prose(2, 50)
    short_text_b = generate_prose(3, 50)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (7, short_text_a),
        (7, short_text_a),
        (7, short_text_b),
    ]
    rows += [(9, None), (8, " "), (None, "alone"), (None, "alone")]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), "key", "fingerprint"
    )
    expected = [
        (3, long_text + " more"),
        (7, short_text_a),
        (7, short_text_b),
        (8, " "),
        (None, "alone"),
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, "mine", "mine") for row in expected]
    )


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        drop_near_duplicates(documents(spark, []), max_distance=5)


def test_corpus_groups_match_brute_force(spark, small_data):
    docs = records(small_data, "SELECT doc_id, text FROM documents")
    fingerprints = {doc["doc_id"]: fingerprint(doc["text"]) for doc in docs}
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in find_connected_components(fingerprints, 4).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, small_data), expected)
