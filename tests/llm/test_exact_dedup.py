import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from candlemill.llm import exact_dedup
from candlemill.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from candlemill.llm.patricia import PatriciaTrie
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    generate_text,
)

LONG_TEXT = generate_text(1, 200_000)
TEXTS = assign_ids(
    [
        *EDGE_CASE_TEXTS * 2,
        *["hot"] * 60,
        "Hot",
        "hot ",
        "ho",
        "é",
        "é",
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT + ".",
    ]
)
KEYS = st.text("ab", max_size=6).map(str.encode)


def expected_groups(choose_id):
    def summarize_group(text):
        ids = [doc_id for doc_id, other in TEXTS.items() if (other or "") == text]
        return choose_id(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()

    groups = {doc_id: summarize_group(text or "") for doc_id, text in TEXTS.items()}
    return {doc_id: (*group, doc_id == group[0]) for doc_id, group in groups.items()}


def collect_groups(result):
    return collect_by_id(result, "keep_id", "group_size", "text_sha256", "kept")


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(KEYS, st.integers())), KEYS)
def test_trie_spills_only_keys_outside_prefix(entries, prefix):
    trie = PatriciaTrie()
    for key, number in entries:
        trie.insert(key, (number,))
    min_by_key = {key: (number,) for key, number in sorted(entries, reverse=True)}
    spilled = {key: node.smallest for key, node in trie.spill(prefix)}
    remaining = {key: node.smallest for key, node in trie.spill(None)}
    assert spilled == {
        key: value for key, value in min_by_key.items() if not key.startswith(prefix)
    }
    assert remaining == {
        key: value for key, value in min_by_key.items() if key.startswith(prefix)
    }


@pytest.mark.parametrize(
    "keep, choose, trie_bytes", [("largest", max, 7), ("smallest", min, 10**7)]
)
def test_duplicate_groups_match_reference(spark, keep, choose, trie_bytes):
    result = exact_duplicate_groups(documents(spark, TEXTS), keep, trie_bytes)
    assert collect_groups(result) == expected_groups(choose)


def test_length_and_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_prefix", lambda text: lit(b"same"))
    result = exact_duplicate_groups(documents(spark, TEXTS), "largest", trie_bytes=7)
    assert collect_groups(result) == expected_groups(max)


def test_drop_exact_duplicates_preserves_schema_and_values(spark):
    df = documents(spark, TEXTS).withColumn("odd name.", expr("map('a', doc_id)"))
    expected_ids = [
        doc_id for doc_id, group in expected_groups(max).items() if group[-1]
    ]
    result = drop_exact_duplicates(df, "largest", trie_bytes=7)
    assert result.dtypes == df.dtypes
    assert sorted(result.collect()) == sorted(
        df.filter(col("doc_id").isin(expected_ids)).collect()
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    df = documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")])
    groups = exact_duplicate_groups(df).collect()
    assert sorted(row.group_size for row in groups) == [2, 2, 3, 3, 3]
    assert sorted((row.group_size, row.doc_id) for row in groups if row.kept) == [
        (2, None),
        (3, 1),
    ]
    assert collect_by_id(drop_exact_duplicates(df), "text") == {1: "a", None: "b"}
