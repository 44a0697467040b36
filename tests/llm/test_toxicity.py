import itertools
import random

import numpy as np
import pytest

from candlemill.llm.chain_crf import ChainCrf, Sequences, compute_marginals
from candlemill.llm.toxicity import (
    drop_toxic,
    fit_span_tagger,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    generate_text,
)

# Synthetic insults used as toxic terms.
INSULTS = ["blargh", "snorkwit", "grümble", "fizzbrain", "fizzbrains", "fizzbrained"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(0), {
        seed: generate_text(seed, 60) for seed in range(500)
    }
    for seed in range(80):
        first, second = rng.sample(INSULTS, 2)
        texts[seed] = (
            f"{generate_text(seed, 20)} {first} {generate_text(seed + 600, 20)} {second}."
        )
    # Duplicates of a toxic document must not cause its benign words to be learned as toxic.
    texts |= {
        seed: f"{generate_text(1, 30)} bystander {generate_text(2, 9)} blargh"
        for seed in range(80, 100)
    }
    labels = [(seed, int(seed < 100)) for seed in texts]
    labels += [(0, 1), (None, 1), (501, None), (502, 1)]
    return fit_toxicity_model(
        documents(spark, texts | {502: None}), make_labels_df(spark, labels)
    )


def test_marginals_match_brute_force_enumeration():
    crf = ChainCrf(np.array([0.5, 3.0, -2.0, 1.2]), -1.0, 1.7)
    bounds = np.array([0, 6, 6, 7, 10])
    features = np.random.default_rng(0).integers(0, 4, 10)
    unary, pairwise = compute_marginals(crf, Sequences(np.arange(10), features, bounds))
    for start, end in [(0, 6), (6, 7), (7, 10)]:
        tags = np.array(list(itertools.product((0, 1), repeat=end - start)))
        adjacent = tags[:, 1:] * tags[:, :-1]
        emission_scores = tags @ (crf.bias + crf.weights[features[start:end]])
        weights = np.exp(emission_scores + crf.cohesion * adjacent.sum(axis=1))
        assert unary[start:end] == pytest.approx(weights @ tags / weights.sum())
        assert pairwise[start:end] == pytest.approx(
            [*(weights @ adjacent / weights.sum()), 0]
        )


def test_detects_toxic_spans_regardless_of_document_length(spark, model):
    long_text = generate_text(7, 150_000)
    texts = {
        1: f"{long_text} GRÜMBLE!",
        2: "😀 ka snorkwit lo",
        3: long_text,
        4: "a bystander ka",
    }
    result = collect_by_id(
        score_toxicity(documents(spark, texts), model), "score", "spans"
    )
    detected = {
        doc_id: [texts[doc_id][start:end] for start, end in spans]
        for doc_id, (_, spans) in result.items()
    }
    assert detected == {1: ["GRÜMBLE"], 2: ["snorkwit"], 3: [], 4: []}
    for score, spans in result.values():
        assert 0 <= score <= 1 and (score >= 0.5) == bool(spans)


def test_drop_toxic_filters_by_text_regardless_of_id(spark, model):
    clean_rows = [
        *assign_ids(EDGE_CASE_TEXTS).items(),
        (None, "ka lo"),
        (77, "mi"),
        (77, "mi"),
    ]
    df = documents(spark, [*clean_rows, (None, "blargh"), (77, "ka blargh")])
    filtered_df = drop_toxic(df, model)
    assert filtered_df.columns == df.columns
    assert sorted(map(repr, (row[:2] for row in filtered_df.collect()))) == sorted(
        map(repr, clean_rows)
    )


def test_crf_learns_context_from_labelled_spans(spark):
    rows = [
        (f"{generate_text(seed, seed % 5)} muddy goose ka".strip(), seed)
        for seed in range(60)
    ]
    toxic_rows = [(text, [(text.index("muddy"), len(text) - 3)]) for text, _ in rows]
    clean_rows = [
        (f"muddy {generate_text(seed, 3)} goose {generate_text(seed, 9)}", None)
        for _, seed in rows
    ]
    schema = "text string, spans array<struct<start int, end int>>"
    train_df = spark.createDataFrame(toxic_rows + clean_rows, schema)
    test_df = documents(spark, {1: "you muddy goose", 2: "a muddy road and a goose"})
    spans_by_id = collect_by_id(
        score_toxicity(test_df, fit_span_tagger(train_df)), "spans"
    )
    assert {
        doc_id: list(map(tuple, spans)) for doc_id, spans in spans_by_id.items()
    } == {1: [(4, 15)], 2: []}


def test_learns_obvious_insult_from_small_training_set(spark):
    texts = {
        seed: generate_text(seed, 8) + " blargh" * (seed < 6) for seed in range(30)
    }
    labels_df = make_labels_df(spark, [(seed, int(seed < 6)) for seed in texts])
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    filtered_df = drop_toxic(
        documents(spark, {1: "lo blargh ka", 2: generate_text(99, 50)}), model
    )
    assert collect_by_id(filtered_df, "text").keys() == {2}


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_drops_no_rows_without_informative_labels(spark, labels):
    df = documents(spark, {1: "blargh", 2: "ka"})
    assert (
        drop_toxic(df, fit_toxicity_model(df, make_labels_df(spark, labels))).count()
        == 2
    )
