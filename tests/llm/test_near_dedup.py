import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from candlemill import frames
from candlemill.llm import neighbourhoods
from candlemill.llm.near_dedup import (
    CirculantMinHasher,
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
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


def corpus_with_chains():
    base = generate_text(1, 200)
    long_text = generate_text(2, 60_000)
    chain = [generate_text(3, 120)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 1))
    cluster = [replace_random_words(base, seed, seed % 7) for seed in range(90)]
    # Each outlier is a near-duplicate of its source text only, not of the rest of the cluster.
    outliers = [
        replace_random_words(cluster[seed], 1000 + seed, 1) for seed in range(6, 90, 7)
    ]
    distinct_words = [f"w{i}" for i in range(24)]
    at_threshold = [
        " ".join(distinct_words),
        " ".join(distinct_words[:21]),
        " ".join(distinct_words[4:]),
    ]
    short_texts = ["One two", "one  TWO", "one two three", "É", "é"]
    long_pair = [long_text, replace_random_words(long_text, 0, 100)]
    return assign_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *cluster,
            *outliers,
            *chain,
            *at_threshold,
            *short_texts,
            *long_pair,
        ]
    )


@pytest.mark.parametrize("block_bytes, broadcast_rows", [(3 << 20, 10**6), (12_000, 0)])
def test_near_duplicate_classes_match_brute_force(
    spark, monkeypatch, block_bytes, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    texts = corpus_with_chains()
    config = SimilarityConfig(min_percent=85, block_bytes=block_bytes)
    result = near_duplicate_classes(documents(spark, texts), config)
    assert collect_by_id(
        result, "n_shingles", "component_id"
    ) == brute_force.find_near_duplicates(texts, 85)
    assert result.where("kept != (doc_id = component_id)").isEmpty()


def test_minhash_signatures_estimate_jaccard_similarity():
    hasher = CirculantMinHasher(SimilarityConfig())
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**63, (50, 9000), np.uint64)
    matches = [
        hasher.signature(row[:6000]) == hasher.signature(row[3000:]) for row in hashes
    ]
    assert np.mean(matches) == pytest.approx(1 / 3, abs=0.02)


def test_tiles_have_bounded_size_and_cover_all_cross_class_pairs(spark):
    node_col = col("id").alias("node")
    class_col = when(col("id") % 4 == 1, col("id")).otherwise(0).alias("class")
    nodes_df = spark.range(8000).select(node_col, class_col, lit(0).alias("leader"))
    assignments = neighbourhoods.assign_cross_class_tiles(
        nodes_df.withColumn("load", lit(1))
    ).toPandas()
    assert assignments.groupby("tile").size().max() < 2.2 * neighbourhoods.BLOCK_LOAD
    tiles_by_node = assignments.groupby("node")["tile"].agg(frozenset)
    assert len(tiles_by_node) == 8000
    assert all(
        left & right
        for left in set(tiles_by_node[1::4])
        for right in set(tiles_by_node)
    )


def test_drop_near_duplicates_keeps_one_row_per_class_and_null_id_rows(spark):
    text = generate_text(1, 300)
    rows = [
        (2, text),
        (2, text),
        (1, replace_random_words(text, 0, 1)),
        (None, text),
        (3, None),
        (4, None),
    ]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_by_id(deduplicated_df, "kept") == dict.fromkeys(
        [1, None, 3, 4], "kept"
    )
