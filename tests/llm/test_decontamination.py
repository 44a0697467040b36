import pytest

from candlemill.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    assign_ids,
    generate_text,
)

SIZES = (5, 6, 9, 14, 24, 37, 59, 150, 400)
BENCHMARK_ITEMS = {
    **{size: generate_text(size, size) for size in SIZES},
    1: None,
    2: "?!",
    3: "Two words",
    4: "ka",
}


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def corpus_with_leaks():
    texts = [*EDGE_CASE_TEXTS, "two WORDS.", "two words more", generate_text(0, 3000)]
    for size in SIZES:
        item, words = BENCHMARK_ITEMS[size], BENCHMARK_ITEMS[size].split()
        fragments = [
            " ".join(words[pos : pos + 6]) + f" gap{pos}" for pos in range(0, size, 2)
        ]
        texts += [
            f"{generate_text(size + 1000, size)} {item} {generate_text(size + 2000, 500)}",
            item.title().replace(" ", ",\n"),
            " ".join(fragments[::-1]),
            *(
                " ".join(words[: round((size - 4) * ratio) + 4])
                for ratio in (0.5, 0.78, 0.8, 0.9)
            ),
            replace_random_words(item, size, 1),
        ]
    return assign_ids(
        [
            *texts,
            f"{BENCHMARK_ITEMS[59]} {generate_text(1, 150_000)} {BENCHMARK_ITEMS[14]}",
        ]
    )


@pytest.mark.parametrize(
    "rule", [ContainmentConfig(), ContainmentConfig(min_percent=50, shard_bytes=5000)]
)
def test_find_benchmark_items_matches_brute_force_containment(spark, rule):
    texts = corpus_with_leaks()
    benchmark_df = benchmark(spark, [*BENCHMARK_ITEMS.items()] * 2)
    actual = collect_by_id(
        find_benchmark_items(documents(spark, texts), benchmark_df, rule), "matches"
    )
    expected = brute_force.find_contained_items(
        texts, BENCHMARK_ITEMS, rule.min_percent
    )
    assert sum(map(len, expected.values())) > 40
    assert {key: list(map(tuple, matches)) for key, matches in actual.items()} == {
        key: sorted(zip(scores.values(), scores), reverse=True)
        for key, scores in expected.items()
    }


def test_drop_contaminated_filters_by_text_with_duplicate_and_null_ids(spark):
    rows = [
        (1, BENCHMARK_ITEMS[37]),
        (1, "clean"),
        (None, BENCHMARK_ITEMS[14]),
        (None, None),
        (2, BENCHMARK_ITEMS[24]),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, {7: BENCHMARK_ITEMS[37], None: BENCHMARK_ITEMS[14]})
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_by_id(clean_df, "text") == {
        1: "clean",
        None: None,
        2: BENCHMARK_ITEMS[24],
    }


@pytest.mark.parametrize("items", [{}, {1: None, 2: "..."}])
def test_keeps_all_documents_when_benchmark_has_no_words(spark, items):
    docs_df = documents(spark, assign_ids(EDGE_CASE_TEXTS))
    assert drop_contaminated(docs_df, benchmark(spark, items)).count() == len(
        EDGE_CASE_TEXTS
    )
