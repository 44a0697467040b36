"""Queries that run the corpus operators on a data directory with production parameters.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic)
and ``benchmark`` (item_id, text). Most queries return digests instead of texts, so that two runs
over a large corpus are cheap to compare. A fixed 20% of the documents is excluded from classifier
training and marked ``held_out`` in the results, so that it can be used to measure accuracy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from candlemill.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    pii,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from candlemill.llm.pii_patterns import KINDS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a column that flags whether ``doc_id`` is in the 20% holdout set."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, with the largest id as the one to keep."""
    documents = read_table(spark, data_dir, "documents")
    return exact_dedup.exact_duplicate_groups(documents, keep="largest")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text digest."""
    cleaned = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best containment."""
    matches = decontamination.find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(get("matches", 0)["containment"], lit(0.0)).alias("containment"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return counts and a digest of the remaining bytes."""
    cleaned = suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(documents.filter(~held_out()))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, and all PII spans as text."""
    documents = read_table(spark, data_dir, "documents")
    detections = pii.find_pii(
        documents, pii.fit_pii_tagger(pii.label_by_patterns(documents))
    )
    pattern_matches = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        kind_matches = F.filter(pattern_matches, lambda span: span["kind"] == kind)
        return size(kind_matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *map(count_matches, KINDS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.Vocabulary.load()
    )
    return with_token_digests(round_trip_df).drop("packed_ids")


def with_token_digests(round_trip_df: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the token ids and decoded text, and drop the ``text`` column."""
    digests = {
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("text", 256),
    }
    return round_trip_df.withColumns(digests).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity over five-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_dedup.near_duplicate_classes(
        documents, near_dedup.SimilarityConfig(min_percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic ``start:end`` spans."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, data_dir))
    offsets = transform(
        "spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join(offsets, ",").alias("spans"),
    )
