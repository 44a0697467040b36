"""Helpers for building small test corpora. All prose is synthetic, made from random syllables."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne su ta ve ri do pa zu fe gi ho ju bé ña ßo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\n \x0b\x0c",
    "x",
    "\x00",
    "😀 漢字 é",
    "1 2 3",
    "!?",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "prefix claim had_text other_2 kept keep_id node root class line lines cuts bucket tile key "
    "label draw count score spans matches repeats start version n_words component_id"
).split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs or a dict, adding ``CLASHING_COLUMNS``."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        num_partitions
    )
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assign_ids(texts: list, seed: int = 0) -> dict:
    """Assign shuffled ids to texts, including the minimum and maximum int64 values."""
    ids = [-(2**63), 2**63 - 1, *range(-5, 3 * len(texts), 3)][: len(texts)]
    random.Random(seed).shuffle(ids)
    return dict(zip(ids, texts))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a mapping of ``doc_id`` to a value or tuple of values, asserting ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    values = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(values) == len(rows)
    return values
