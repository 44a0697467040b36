import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from candlemill.llm.corpus import stratified_sample
from candlemill.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpora import collect_by_id, documents, generate_text

# Syllables for three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ne su",
    "bb": "ka lo thr ing sch",
    "cc": "ка ло ми 漢 字",
}


def generate_language_text(language, seed, num_words):
    return generate_text(seed, num_words, SYLLABLES_BY_LANGUAGE[language].split())


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 300 + ["bb"] * 40 + ["cc"] * 5
    rows = [
        (seed, generate_language_text(lang, seed, 30), lang)
        for seed, lang in enumerate(languages)
    ]
    edge_case_rows = [
        rows[0],
        (900, None, "aa"),
        (901, "", "bb"),
        (902, "zzz", None),
        (None, "zzz", "zz"),
    ]
    return fit_language_model(
        make_labelled_df(spark, rows + edge_case_rows), sample_size=150, landmarks=24
    )


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    cases = [
        (lang, num_words)
        for lang in SYLLABLES_BY_LANGUAGE
        for num_words in (5, 40, 40, 100_000)
    ]
    texts = {
        seed: generate_language_text(lang, 1000 + seed, num_words)
        for seed, (lang, num_words) in enumerate(cases)
    }
    result = collect_by_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert model.languages == sorted(SYLLABLES_BY_LANGUAGE)
    assert [result[seed][0] for seed in texts] == [lang for lang, _ in cases]
    assert all(0.5 < score <= 1 for _, score in result.values())


def test_texts_without_letters_are_undetermined_regardless_of_id(spark, model):
    df = documents(spark, [(1, None), (1, ""), (None, "12 + 3 = ½"), (2, "😀\n")])
    assert [row[1:] for row in identify_languages(df, model).collect()] == [
        ("und", 0.0)
    ] * 4


def test_model_trained_without_labels_predicts_undetermined(spark):
    df = make_labelled_df(spark, [(1, "some text", None)])
    assert collect_by_id(
        identify_languages(df, fit_language_model(df)), "lang_pred"
    ) == {1: "und"}


def test_stratified_sample_respects_size_limit_and_includes_rare_label(spark):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'text' AS text", "id < 7 AS label"
    )
    counts = (
        stratified_sample(df, df, 200).groupBy("label").agg(count("*"), F.max("draw"))
    )
    assert sorted(map(tuple, counts.collect())) == [(False, 100, 99), (True, 7, 6)]
