"""Filter, deduplicate and tokenize raw documents for model training.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last only filter rows. Rows are dropped for their content or as duplicates, never for
containing a null, and every stage accepts empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from candlemill.frames import materialize
from candlemill.llm import bpe, decontamination, exact_dedup, near_dedup, toxicity
from candlemill.llm.queries import read_table, toxicity_model, with_token_digests
from candlemill.session import build_session
from candlemill.storage import unique_shared_path, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the largest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids, with digests of the ids and the decoded text."""
    return with_token_digests(bpe.round_trip(docs, bpe.Vocabulary.load()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared Parquet files."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as temp_dir:
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
        return materialize(
            last_stage(spark, docs, sf_dir), unique_shared_path(spark, last_name)
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output_dir
    )
