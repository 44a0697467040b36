import random

import pytest

from candlemill.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_ids,
    generate_text,
)


def corpus_with_passages():
    common = generate_text(1, 70)
    tail = generate_text(2, 30)
    long_text = generate_text(3, 20_000)
    at_threshold = generate_text(4, 50)
    below_threshold = generate_text(5, 49)
    texts = [
        *(
            f"{generate_text(seed, seed % 40)}\n{common}\t{generate_text(-seed, 20)}"
            for seed in range(10, 50)
        ),
        *(f"{generate_text(seed, 9)} {common} {tail}" for seed in range(50, 55)),
        *(
            f"a{seed} {passage} z{seed}"
            for seed in range(3)
            for passage in (at_threshold, below_threshold)
        ),
        *[
            long_text,
            replace_random_words(long_text, 0, 300),
            long_text[50_000:53_000],
            common.upper(),
        ],
        *[
            "la " * 3000,
            "la " * 60,
            "di da " * 400,
            "da di " * 26,
            f"{generate_text(6, 60)} " * 2,
        ],
    ]
    return assign_ids([*EDGE_CASE_TEXTS, *texts])


def corpus_with_small_vocabulary():
    rng = random.Random(0)
    return assign_ids(
        [" ".join(rng.choices("abc", k=rng.randrange(600))) for _ in range(40)]
    )


@pytest.mark.parametrize(
    "texts, window, anchor",
    [(corpus_with_passages(), 50, 16), (corpus_with_small_vocabulary(), 10, 3)],
    ids=["passages", "few words"],
)
def test_removed_words_match_brute_force(spark, texts, window, anchor):
    rows = remove_repeated_passages(documents(spark, texts), window, anchor).collect()
    expected = brute_force.words_outside_earlier_passages(texts, window)
    assert {row.doc_id: brute_force.split(row.text) for row in rows} == expected
    words = {doc_id: brute_force.split(text) for doc_id, text in texts.items()}
    for row in rows:
        assert (
            row.n_words
            == len(words[row.doc_id])
            == row.n_removed + len(expected[row.doc_id])
        )
        for start, end, source_id, source_start in row.repeats:
            assert source_id < row.doc_id and end - start >= window
            assert (
                words[row.doc_id][start:end]
                == words[source_id][source_start:][: end - start]
            )


def test_copied_passage_is_one_maximal_repeat_despite_duplicate_and_null_ids(spark):
    passage = generate_text(1, 700)
    first = (1, f"one two {passage}")
    second = (2, f"Title\n\n{passage}\nEnd")
    df = documents(spark, [first, first, second, second, (None, passage)])
    null_id_row, source_row, copy_row = (
        remove_repeated_passages(df).orderBy("doc_id").collect()
    )
    assert (null_id_row.text, source_row.text, copy_row.text) == (
        passage,
        first[1],
        "Title\n\n\nEnd",
    )
    assert list(map(tuple, copy_row.repeats)) == [(1, 701, 1, 2)]
