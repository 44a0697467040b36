import os
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from candlemill.llm.corpus import BucketedCorpus
from candlemill.llm.suffix_array import permuted_lcp, build_suffix_array
from candlemill.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_ids,
    generate_text,
)


@settings(deadline=None, database=None)
@given(st.one_of(st.binary(max_size=60), st.text("ab\0", max_size=200).map(str.encode)))
@example(b"a" * 1500)
@example(b"abc" * 500 + b"\xff" * 300)
@example((generate_text(1, 300) * 3 + generate_text(2, 600)).encode())
def test_suffix_array_and_lcp_match_naive_sort(data):
    values = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(values)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [data[start:] for start in suffix_array]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert permuted_lcp(values, suffix_array)[suffix_array].tolist() == expected


def corpus_with_repeats():
    common = generate_text(1, 120)
    tail = generate_text(2, 30)
    long_text = generate_text(3, 15_000)
    ascii_text = generate_text(4, 400, ["ka", "lo", "mi", "su"])
    at_threshold = ascii_text[:400]
    below_threshold = ascii_text[500:899]
    text_to_split = ascii_text[1000:1500]
    texts = [
        *(
            f"{generate_text(seed, seed)}{common}{generate_text(-seed - 99, 20)}"
            for seed in range(10, 70)
        ),
        *(f"{generate_text(seed, 9)} {common} {tail}" for seed in range(70, 73)),
        *(
            f"{seed}{passage}{seed}"
            for seed in range(3)
            for passage in (at_threshold, below_threshold)
        ),
        *[
            long_text,
            replace_random_words(long_text, 0, 100),
            text_to_split,
            text_to_split[:250],
            text_to_split[250:],
        ],
        *[
            "x" * 400,
            "y" * 401,
            "z" * 30_000,
            "é漢" * 300,
            f"{generate_text(6, 90)} | {generate_text(6, 90)}",
        ],
    ]
    return assign_ids([*EDGE_CASE_TEXTS, *texts])


def corpus_with_binary_alphabet():
    rng = random.Random(0)
    return assign_ids(
        ["".join(rng.choices("ab", k=rng.randrange(900))) for _ in range(40)]
    )


@pytest.mark.parametrize(
    "texts, window, shard_bytes",
    [
        (corpus_with_repeats(), 400, 2 << 20),
        (corpus_with_repeats(), 400, 2000),
        (corpus_with_binary_alphabet(), 19, 500),
    ],
    ids=["whole homes", "split homes", "two letters"],
)
def test_removed_bytes_match_brute_force(spark, texts, window, shard_bytes):
    rows = remove_repeated_bytes(documents(spark, texts), window, shard_bytes).collect()
    expected = brute_force.remove_repeated_byte_spans(texts, window)
    assert {row.doc_id: (row.kept, len(row.removed)) for row in rows} == expected
    for row in rows:
        assert row.n_bytes == len((texts[row.doc_id] or "").encode())
        assert row.n_removed == row.n_bytes - len(row.kept)


def test_duplicate_and_null_id_rows_do_not_count_as_repeats(spark):
    text = generate_text(1, 200)
    result = remove_repeated_bytes(
        documents(spark, [(1, text), (1, text), (None, text)])
    )
    assert [
        (row.doc_id, row.n_removed) for row in result.orderBy("doc_id").collect()
    ] == [
        (None, 0),
        (1, 0),
    ]


def test_bucketed_corpus_join_does_not_shuffle_text(spark, capsys):
    corpus = BucketedCorpus.write(documents(spark, {1: "a", 2: "b"}))
    corpus.all_with_lists(
        spark.range(5).selectExpr("id AS doc_id", "id AS n"), "list"
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert not any(
        table.name.startswith("corpus_") for table in spark.catalog.listTables()
    )
