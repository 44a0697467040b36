import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import bpe
from candlemill.llm.arrays import RaggedArray, lengths_to_bounds
from candlemill.llm.merge_trees import Merges
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    generate_text,
)

PAIRS = [(0, 0), (2, 1), (1, 0), (2, 2), (1, 1), (4, 3), (3, 6)]
FRAGMENTS = [*"' \n\xa0sdlSé7²!😀", "'", " ", "re", "ve", "'t", "'m"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )


def make_edge_case_texts():
    rng = random.Random(0)
    chars = [
        chr(codepoint)
        for codepoint in range(0x32000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    return assign_ids(
        [
            *EDGE_CASE_TEXTS,
            "It's we'LL 'tis   three\n\n\tlines  ",
            "a<|endoftext|> <|endoftext|><|endoftext| b  <|endoftext|>",
            "\x1c\x1d \x85\xa0  ​᠎ x²½٣",
            *[
                "=" * 5001,
                " " * 3000 + "x",
                generate_text(1, 20_000).replace(" ", ""),
                generate_text(2, 100_000),
            ],
            *(
                "".join(f"{char}'s 1{char}" for char in rng.sample(chars, 500))
                for _ in range(10)
            ),
        ]
    )


def merged_by_search(tokens):
    """Apply BPE by brute force, rescanning for the leftmost lowest-rank pair after each merge."""
    tokens = list(tokens)
    while candidates := [
        (PAIRS.index(p), pos) for pos, p in enumerate(pairwise(tokens)) if p in PAIRS
    ]:
        rank, pos = min(candidates)
        tokens[pos : pos + 2] = [rank + 2]
    return tokens


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=40), max_size=5),
    st.sampled_from([1, 20]),
)
def test_sequential_and_vectorized_merges_match_brute_force(pieces, num_copies):
    merges = Merges(
        np.array([left << 32 | right for left, right in PAIRS]), np.arange(2, 9)
    )
    pieces = pieces * num_copies
    flat = np.array([token for piece in pieces for token in piece], np.int64)
    tokens, bounds = merges.apply(
        RaggedArray(flat, lengths_to_bounds(list(map(len, pieces))))
    )
    merged = [tokens[a:b].tolist() for a, b in pairwise(bounds)]
    assert merged == list(map(merged_by_search, pieces))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=3)
)
def test_pre_tokenize_matches_tokenizers_library(vocabulary, tokenizer, strings):
    pieces, bounds = bpe.pre_tokenize(strings, vocabulary)
    for string, (start, end) in zip(strings, pairwise(bounds)):
        expected = tokenizer.pre_tokenizer.pre_tokenize_str(string)
        assert pieces[start:end].to_pylist() == [
            string[a:b].encode() for _, (a, b) in expected
        ]


def test_token_ids_match_tokenizers_library_and_round_trip(
    spark, vocabulary, tokenizer
):
    texts = make_edge_case_texts()
    docs_df = documents(spark, texts)
    expected_texts = {key: text or "" for key, text in texts.items()}
    expected_ids = {
        key: tokenizer.encode(text, add_special_tokens=False).ids
        for key, text in expected_texts.items()
    }
    encoded_df = bpe.encode_documents(docs_df, vocabulary)
    assert collect_by_id(encoded_df, "token_ids") == expected_ids
    assert (
        collect_by_id(bpe.decode_documents(encoded_df, vocabulary), "text")
        == expected_texts
    )
    assert collect_by_id(
        bpe.round_trip(docs_df, vocabulary), "n_tokens", "packed_ids", "text"
    ) == {
        key: (len(ids), np.array(ids, "<u4").tobytes(), expected_texts[key])
        for key, ids in expected_ids.items()
    }


def test_decode_handles_nulls_invalid_ids_and_partial_characters(
    spark, vocabulary, tokenizer
):
    partial_char_ids = tokenizer.encode("😀").ids[:1]
    rows = [(1, None), (2, [64, None, -3, 99_999, 65]), (None, partial_char_ids)]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    expected = {1: "", 2: "ab", None: tokenizer.decode(partial_char_ids)}
    assert (
        collect_by_id(bpe.decode_documents(encoded_df, vocabulary), "text") == expected
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
