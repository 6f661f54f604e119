import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstat.frames import create_local_df
from reelstat.llm import queries
from reelstat.llm.bpe import (
    decode_ids,
    encode_batch,
    encode_texts,
    find_fragment_offsets,
)
from reelstat.llm.text_batches import flatten_bytes
from reelstat.llm.vocabulary import load_tiktoken_ranks, load_vocabulary
from tests.compare import assert_same_rows, get_final_plan, records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"'strevmld1. \n\té\u00a0語",
    "  ",
    "'ll",
    "aaa",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
text_strategy = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map(
    "".join
) | st.text(max_size=20)


def get_expected_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(text_strategy, max_size=12))
def test_encode_batch_matches_reference_tokenizer(vocabulary, tokenizer, batch):
    actual = encode_batch(pa.array(batch, pa.string()), vocabulary).to_pylist()
    assert actual == [get_expected_token_ids(tokenizer, text) for text in batch]


def test_encode_batch_matches_reference_on_random_and_unicode_texts(
    vocabulary, tokenizer
):
    rng = random.Random(0)
    batch = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9))) for _ in range(10_000)
    ]
    batch += [
        f"a{chr(codepoint)}'s 1{chr(codepoint)} "
        for codepoint in range(0xE000, 0x32000, 53)
    ]
    actual = encode_batch(pa.array(batch), vocabulary).to_pylist()
    assert actual == [get_expected_token_ids(tokenizer, text) for text in batch]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    special_tokens = {"<|endoftext|>": 50256}
    lines = map(bytes.split, path.read_bytes().splitlines())
    encoding = tiktoken.Encoding(
        name,
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines},
        special_tokens=special_tokens,
    )
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore") for token in encoding.token_byte_values()]
    batch = [
        "".join(rng.choices(pool, k=6))
        for pool in (TEXT_FRAGMENTS, tokens)
        for _ in range(5000)
    ]
    batch += [text or "" for text in EDGE_CASE_TEXTS]
    actual = encode_batch(
        pa.array(batch), load_tiktoken_ranks(str(path), special_tokens)
    ).to_pylist()
    assert actual == [encoding.encode(text, allowed_special="all") for text in batch]


def test_rejects_invalid_merge_order_and_conflicting_special_token_ids(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc", b"ab"]
    path = tmp_path / "ranks"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    with pytest.raises(ValueError, match="abc"):
        load_tiktoken_ranks(str(path))
    with pytest.raises(ValueError, match="id of its own"):
        load_tiktoken_ranks(str(path), {"<s>": 0})


def test_splits_words_at_unmergeable_byte_pairs(vocabulary, tokenizer):
    assert not any("qz" in token for token in tokenizer.get_vocab())
    assert find_fragment_offsets(
        *flatten_bytes(pa.array(["iraqzone"])), vocabulary
    ).tolist() == [0, 4, 8]


def test_round_trip_preserves_edge_case_long_and_duplicate_texts(
    spark, vocabulary, tokenizer
):
    long_texts = [
        "=" * 100_001,
        generate_prose(1, 5000).replace(" ", ""),
        generate_prose(2, 50_000),
    ]
    batch = [*EDGE_CASE_TEXTS, "One", *long_texts]
    docs_df = with_conflicting_columns(documents(spark, batch), "ids", "decoded")
    result_df = decode_ids(encode_texts(docs_df, vocabulary), vocabulary)
    expected = [
        (n, t, get_expected_token_ids(tokenizer, t), t or "")
        for n, t in enumerate(batch)
    ]
    assert_same_rows(result_df, expected)
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = random.Random(0)
    id_lists = [[rng.randrange(300) for _ in range(8)] for _ in range(300)] + [
        [50256, 64, 70_000]
    ]
    expected = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    expected += [(None, ""), ([], ""), ([None, -1, 64], "a")]
    ids_df = create_local_df(
        spark, [(ids,) for ids, _ in expected], "ids array<int>"
    ).coalesce(2)
    assert_same_rows(decode_ids(ids_df, vocabulary), expected)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_corpus_is_encoded_once_and_matches_reference_tokenizer(
    spark, small_data, tokenizer
):
    def build_expected_row(doc_id, text):
        ids = get_expected_token_ids(tokenizer, text)
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    report_df = queries.bpe_round_trip(spark, small_data)
    docs = records(small_data, "SELECT doc_id, text FROM documents")
    assert_same_rows(report_df, [build_expected_row(**doc) for doc in docs])
    assert get_final_plan(report_df).count("in_slices") == 1
