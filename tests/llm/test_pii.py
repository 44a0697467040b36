"""All addresses, card numbers and phone numbers in these tests are synthetic."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from candlemill.llm import bilstm_crf
from candlemill.llm.bilstm_crf import Network
from candlemill.llm.pii import (
    _find_all_spans,
    find_pii,
    fit_pii_tagger,
    label_by_patterns,
    redact_pii,
)
from candlemill.llm.pii_patterns import KINDS, pattern_spans
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    *"a_@.-+ ()é1",
    "0",
    "25",
    "256",
    "b.c",
    "1.2",
    "+44",
    "5550100",
    CARD_NUMBER,
]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)

    def generate_snippet(seed):
        return (
            f"{generate_text(seed, 1, ['an', 'bel', 'cor', 'dy'])}.{seed}@mail{seed % 9}.example.org",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10_000):04}",
            CARD_NUMBER,
            "version 4.0",
        )[seed % 5]

    texts = {
        n: f"{generate_text(n, n % 30)} {generate_snippet(n)} {generate_text(n + 999, n % 23)}"
        for n in range(400)
    }
    return fit_pii_tagger(label_by_patterns(documents(spark, texts)))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@example("a@b.c_d@e.f @b.c@d.e a@b.c@d.e 1.2.3.4.5.6.7.8 999.1.1.1.1 0001.2.3.255")
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == brute_force.find_standard_pii(text)


def test_patterns_run_in_linear_time_on_long_words_and_numbers():
    text = "a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1 +1" + "(" * 10**6 + " x@y.z"
    assert pattern_spans(text) == [("email", len(text) - 5, len(text))]


def test_gradient_matches_finite_differences():
    network = Network(
        *(param.astype(float) for param in Network.random(5, 1, width=2, hidden=3))
    )
    symbols = np.array([[0, 1, 2, 3], [4, 4, 1, 0]]).T
    tags = np.array([[0, 1, 2, 0], [2, 2, 0, 1]]).T
    loss, gradients = bilstm_crf.loss_and_gradient(network, symbols, tags)
    for param, gradient in zip(network, gradients):
        for index in np.ndindex(param.shape):
            param[index] += 1e-6
            perturbed_loss, _ = bilstm_crf.loss_and_gradient(network, symbols, tags)
            param[index] -= 1e-6
            assert (perturbed_loss - loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_viterbi_finds_highest_scoring_tag_sequence():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    path_scores = (
        emissions[np.arange(5), paths].sum(axis=1) + transition_scores[:, None]
    )
    assert (
        bilstm_crf.viterbi(emissions, transitions).T
        == paths[path_scores.argmax(axis=0)]
    ).all()


def test_skipping_unambiguous_windows_matches_full_viterbi_decoding(tagger):
    text = "".join(
        f"{generate_text(seed, 40)} {'.'.join('1234'[: seed % 5])} "
        for seed in range(200)
    )
    symbols = (
        np.frombuffer(text.encode("ascii", "replace")[:32_000], np.uint8)
        .reshape(-1, 64)
        .T
    )
    expected = bilstm_crf.viterbi(
        bilstm_crf.compute_emissions(tagger, symbols), tagger.transitions
    )
    assert expected.any() and (bilstm_crf.best_tags(tagger, symbols) == expected).all()


def test_tagger_detects_alternative_formats_across_window_boundaries(spark, tagger):
    variants = {
        "email": "belcor.12 [at] example [dot] org",
        "ip": "10[.]20[.]30[.]40",
        "card": "3782 822463 10005",
        "phone": "(202) 555-0143",
    }
    cases = list(itertools.product(variants, range(270, 360, 3)))
    texts = {
        n: f"{generate_text(n, 99)[:offset]} {variants[kind]} {generate_text(n, 9)}"
        for n, (kind, offset) in enumerate(cases)
    }
    spans_by_id = collect_by_id(find_pii(documents(spark, texts), tagger), "spans")
    exact_matches = [
        list(map(tuple, spans_by_id[n]))
        == [(kind, offset + 1, offset + 1 + len(variants[kind]), False)]
        for n, (kind, offset) in enumerate(cases)
    ]
    assert np.mean(exact_matches) >= 0.9


@pytest.mark.parametrize(
    "number, kind",
    [
        ("378282246310005", "card"),
        ("378282246310006", "phone"),
        ("0012025550141", "phone"),
    ],
    ids=["check digit", "wrong check digit", "dialling prefix"],
)
def test_number_span_is_not_split_when_windows_predict_different_kinds(
    monkeypatch, number, kind
):
    def tag_phone_then_card(_, symbols):
        is_digit = (symbols >= ord("0")) & (symbols <= ord("9"))
        inside_tags = 2 * np.array([KINDS.index("phone"), KINDS.index("card")]) + 2
        return is_digit * (inside_tags - ~np.roll(is_digit, 1, axis=0))

    monkeypatch.setattr(bilstm_crf, "best_tags", tag_phone_then_card)
    network = Network.random(5, 1, width=2, hidden=3)
    for offset in range(300, 320):
        text = (" " * offset + number).ljust(400)
        assert _find_all_spans([text], network) == [
            [(kind, offset, offset + len(number), False)]
        ]


def test_find_pii_keeps_pattern_matches_without_false_positives(spark, tagger):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        "on 2024-03-15 at 12:30 we paid 1,234.56 for 3",
    ]
    clean_texts.append("key a2025550143f")
    pii_text = (
        f"😀 {generate_text(2, 50_000)} a@b.co +1 202 555 0143, {CARD_NUMBER}@1.2.3.4"
    )
    df = documents(
        spark, [*((None, text) for text in clean_texts), (1, pii_text), (1, pii_text)]
    )
    expected = [(*span, True) for span in brute_force.find_standard_pii(pii_text)]
    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in find_pii(df, tagger).collect()
    ]
    assert sorted(actual, key=repr) == [(1, expected)] * 2 + [(None, [])] * len(
        clean_texts
    )


def test_redaction_falls_back_to_patterns_without_training_examples(spark):
    assert (
        fit_pii_tagger(label_by_patterns(documents(spark, {1: "nothing here"}))) is None
    )
    df = documents(spark, {1: "é x@1.2.3.4, +1 202 555 0143!", 2: None})
    assert collect_by_id(redact_pii(df, None), "text") == {
        1: "é <email>, <phone>!",
        2: "",
    }
