import random
import string

from pyspark.sql import DataFrameWriter

from candlemill.llm.line_dedup import LineSimilarityConfig, remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    assign_ids,
    generate_text,
)


def corpus_with_similar_lines():
    rng = random.Random(0)
    base = generate_text(1, 60)
    long_line = generate_text(2, 8000)
    chain = [generate_text(3, 40)]
    for step in range(10):
        chain.append(replace_random_words(chain[-1], step, 1))
    cluster = [replace_random_words(base, seed, seed % 6) for seed in range(80)]
    outliers = [
        replace_random_words(cluster[seed], 1000 + seed, 1) for seed in range(5, 80, 6)
    ]
    cjk_line = "".join(chr(0x4E00 + offset) for offset in range(200))
    lines = [
        *[
            *cluster,
            *outliers,
            *chain,
            long_line,
            replace_random_words(long_line, 0, 20),
        ],
        *[
            cjk_line,
            cjk_line[:100] + "😀" + cjk_line[100:],
            "short",
            "short",
            "shorts",
            "Short",
        ],
        # Lines of very different lengths can have the same small shingle set.
        *[
            "la di da " * 3,
            "la di da " * 500,
            "=" * 20,
            "=" * 900,
            "\tindented",
            "\tindented",
        ],
        *["Accept all cookies"] * 70,
        *["", "  ", "\r"] * 5,
        *(generate_text(seed, 12) for seed in range(10, 60)),
    ]
    rng.shuffle(lines)
    return assign_ids(
        [*EDGE_CASE_TEXTS, *("\n".join(lines[offset::40]) for offset in range(40))]
    )


def test_matches_brute_force_without_python_udfs_or_cross_joins(
    spark, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    texts = corpus_with_similar_lines()
    config = LineSimilarityConfig()
    result = remove_repeated_lines(documents(spark, texts), config)
    result.explain()
    expected = brute_force.without_repeated_lines(
        texts, config.shingle_chars, config.min_percent
    )
    assert collect_by_id(result, "n_removed", "text") == expected
    plans = capsys.readouterr().out
    assert not any(
        node in plans for node in ("Python", "Arrow", "Pandas", "Cartesian", "Nested")
    )


def test_duplicate_rows_count_once_and_null_id_rows_are_unchanged(spark):
    rows = [(None, "a\na"), (1, "a\nb\na\n"), (1, "a\nb\na\n"), (2, "b"), (3, None)]
    result = remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert list(map(tuple, result)) == [
        (None, 2, 0, "a\na"),
        *[(1, 4, 1, "a\nb\n")] * 2,
        (2, 1, 1, ""),
        (3, 0, 0, ""),
    ]


def test_recall_is_high_at_similarity_threshold(spark):
    rng, texts = random.Random(1), {}
    for doc_id in range(3000):
        num_shingles = rng.choice([5, 10, 25, 50, 100, 400])
        line = "".join(rng.choices(string.ascii_letters, k=num_shingles + 7))
        texts[doc_id] = f"{line}\n{line[: -num_shingles // 5]}"
    removed_counts = collect_by_id(
        remove_repeated_lines(documents(spark, texts)), "n_removed"
    )
    assert sum(removed_counts.values()) >= 0.99 * len(texts)
