"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from candlemill.frames import materialize
from candlemill.llm import expected_sql, queries
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents, generate_text

TABLES = ("documents", "labels", "benchmark")
QUERIES = [
    queries.exact_duplicates,
    queries.repeated_lines,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.repeated_bytes,
    queries.languages,
    queries.personal_data,
    queries.bpe_round_trip,
    queries.near_duplicates,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for filename in (f"{table}.parquet" for table in TABLES):
        pq.write_table(
            pq.read_table(Path(sample_dir, filename))[:0], output_dir / filename
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, expected_sql.IDENTICAL_TEXT_GROUPS),
        (queries.repeated_passages, expected_sql.WORDS_IN_EARLIER_PASSAGES),
        (queries.near_duplicates, expected_sql.NEAR_DUPLICATE_CLASSES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(query(spark, sample_dir), connection.sql(sql).to_arrow_table())


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_produce_empty_result(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert result.columns[0] == "doc_id" and result.collect() == []


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "documents", "lang")
    predicted = collect_by_id(
        queries.languages(spark, sample_dir).filter("held_out"), "lang_pred"
    )
    assert (
        sum(labels[doc_id] == lang for doc_id, lang in predicted.items())
        >= 0.98 * len(predicted)
        > 0
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    predicted = collect_by_id(
        queries.toxicity_scores(spark, sample_dir).filter("held_out"), "predicted"
    )
    outcomes = [
        (labels[doc_id], predicted[doc_id])
        for doc_id in labels.keys() & predicted.keys()
    ]
    assert outcomes.count((0, 1)) == 0
    assert outcomes.count((1, 1)) >= 4 * outcomes.count((1, 0)) and (1, 1) in outcomes


def test_pipeline_retains_same_documents_as_reference_stages(spark, sample_dir):
    is_toxic = collect_by_id(queries.toxicity_scores(spark, sample_dir), "predicted")
    texts = {
        doc_id: text
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
        if not is_toxic[doc_id]
    }
    texts = {
        doc_id: text
        for text, doc_id in {texts[doc_id]: doc_id for doc_id in sorted(texts)}.items()
    }
    texts = {
        root: texts[root]
        for _, root in brute_force.find_near_duplicates(texts, 80).values()
    }
    leaks = brute_force.find_contained_items(
        texts, read_column_by_id(sample_dir, "benchmark", "text"), 80
    )
    token_counts = collect_by_id(corpus_pipeline.run(spark, sample_dir), "n_tokens")
    assert token_counts.keys() == {
        doc_id for doc_id, items in leaks.items() if not items
    }
    assert all(token_counts.values())


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, sample_dir, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "ka lo"),
        (3, "ka lo"),
        (None, "mi"),
        (4, generate_text(1, 100_000)),
    ]
    df = documents(spark, rows)
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(stage(spark, df, sample_dir), str(tmp_path / name))
        assert filtered_df.dtypes == df.dtypes
        df = filtered_df
    assert collect_by_id(tokenize(spark, df, sample_dir), "n_tokens").keys() == {
        2,
        3,
        None,
        4,
    }
