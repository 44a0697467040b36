"""Language identification with a string kernel, based on Ionescu, Popescu and Cahill (2014).

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share. It is normalised so that self-similarity is 1. A one-vs-rest kernel ridge regression
is fitted for each language. The Nyström approximation expresses the solutions in terms of a few
landmark texts, so training only needs to sum one small matrix per task.

N-grams are hashed into a fixed number of features. The kernel then becomes an inner product of
presence vectors, the landmarks reduce to a single weight matrix, and scoring a batch takes one
matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from candlemill.frames import materialize
from candlemill.llm import arrays, words
from candlemill.llm.corpus import (
    BINARY,
    Columns,
    stratified_sample,
    map_batches,
    map_texts,
    build_record_batch,
)
from candlemill.schemas import DOUBLE, LONG, TEXT, schema_of
from candlemill.storage import scratch_folder

UNDETERMINED = "und"

_SLOT_BITS = 15
_ROWS_PER_CHUNK = 64
_ROWS_PER_TASK = 2048
_LETTER = regex.compile(r"\p{L}")

_PROFILES_SCHEMA = schema_of(label=TEXT, draw=LONG, presence=BINARY)
_SUMS_SCHEMA = schema_of(sums=ArrayType(DOUBLE))
_PREDICTIONS_SCHEMA = schema_of(doc_id=LONG, lang_pred=TEXT, score=DOUBLE)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has a row per n-gram feature and a column per language."""

    languages: list[str]
    weights: np.ndarray
    longest_gram: int


def fit_language_model(
    documents: DataFrame,
    sample_size: int = 16_000,
    landmarks: int = 512,
    max_ngram: int = 4,
    reg_param: float = 1e-3,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of at most ``sample_size`` documents.

    The sample and the ``landmarks`` are stratified equally by language, with at least one landmark
    each. Rows with a null language or id are excluded from training.
    """

    def extract_features(batch: pa.RecordBatch) -> Columns:
        chunks = _iter_ngram_presence(batch["text"], max_ngram)
        packed = [
            row.tobytes() for chunk in chunks for row in np.packbits(chunk, axis=1)
        ]
        return {"label": batch["label"], "draw": batch["draw"], "presence": packed}

    labels_df = documents.select("doc_id", col("lang").cast("string").alias("label"))
    sample_df = stratified_sample(documents, labels_df, sample_size)
    with scratch_folder(documents.sparkSession) as temp_dir:
        profiles_df = materialize(
            map_batches(sample_df, extract_features, _PROFILES_SCHEMA),
            f"{temp_dir}/profiles",
        )
        label_counts = dict(profiles_df.groupBy("label").count().collect())
        if not label_counts:
            return LanguageModel(
                [], np.zeros((1 << _SLOT_BITS, 0), np.float32), max_ngram
            )
        languages = sorted(label_counts)
        landmarks_df = profiles_df.filter(
            col("draw") < max(landmarks // len(languages), 1)
        )
        packed = landmarks_df.toArrow()["presence"].combine_chunks().sort()
        num_partitions = sum(label_counts.values()) // _ROWS_PER_TASK + 1
        gram, targets = _normal_equations(
            profiles_df.repartition(num_partitions), packed, languages
        )
    basis = _unit_vectors(packed)
    dual_coefs = np.linalg.lstsq(
        gram + reg_param * (basis @ basis.T), targets, rcond=1e-10
    )[0]
    return LanguageModel(languages, basis.T @ dual_coefs.astype(np.float32), max_ngram)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the top language's share of all positive regression outputs. Ties
    are broken alphabetically. If the text has no letters or the model is empty, the prediction is
    ``und`` with score 0.
    """
    weights_bc = documents.sparkSession.sparkContext.broadcast(model.weights)
    labels = np.array([*model.languages, UNDETERMINED])
    max_ngram = model.longest_gram

    def predict(texts: pa.BinaryArray) -> Columns:
        chunks = _iter_ngram_presence(texts, max_ngram)
        outputs = np.vstack(
            [chunk.astype(np.float32) @ weights_bc.value for chunk in chunks]
        )
        has_letter = np.array(
            [bool(_LETTER.search(text)) for text in arrays.decode_utf8(texts)]
        )
        undetermined = np.where(has_letter, -np.inf, np.inf)
        clipped = np.maximum(outputs, 0, dtype=np.float64)
        scores = clipped.max(axis=1, initial=0) / np.maximum(clipped.sum(axis=1), 1e-30)
        label_indices = np.column_stack([outputs, undetermined]).argmax(axis=1)
        return {
            "lang_pred": labels[label_indices].tolist(),
            "score": scores * has_letter,
        }

    return map_texts(documents, predict, _PREDICTIONS_SCHEMA)


def _iter_ngram_presence(texts: pa.BinaryArray, max_ngram: int) -> Iterator[np.ndarray]:
    """Yield a boolean matrix of hashed n-gram features for each chunk of texts."""
    padding = max_ngram - 1
    for start in range(0, len(texts), _ROWS_PER_CHUNK):
        chars, bounds = words.normalize_chars(texts[start : start + _ROWS_PER_CHUNK])
        # Pad each text so that no n-gram spans two texts.
        padded = np.insert(chars, np.repeat(bounds, padding), 0) + 1
        row_offsets = np.repeat(
            np.arange(len(bounds) - 1) << _SLOT_BITS, np.diff(bounds) + padding
        )
        presence = np.zeros((len(bounds) - 1) << _SLOT_BITS, bool)
        hashes = np.zeros(len(row_offsets), np.uint32)
        for lag in range(max_ngram):
            hashes ^= hashes >> 15
            hashes += padded[padding - lag : len(padded) - lag]
            hashes *= np.uint32(0x9E3779B1)
            presence[row_offsets + (hashes >> (32 - _SLOT_BITS))] = True
        yield presence.reshape(-1, 1 << _SLOT_BITS)


def _unit_vectors(packed: pa.BinaryArray) -> np.ndarray:
    """Unpack and L2-normalise presence vectors so that their inner products equal the kernel."""
    bits = np.unpackbits(arrays.from_binary_array(packed).units).reshape(
        len(packed), -1
    )
    return bits / np.sqrt(bits.sum(axis=1, keepdims=True, dtype=np.float32))


def _normal_equations(
    profiles_df: DataFrame, landmarks: pa.BinaryArray, languages: list[str]
) -> list[np.ndarray]:
    """Compute K'K and K'Y, where K is the sample-landmark kernel and Y the one-hot labels."""
    landmarks_bc = profiles_df.sparkSession.sparkContext.broadcast(landmarks)
    shape = len(landmarks), len(landmarks) + len(languages)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = _unit_vectors(landmarks_bc.value)
        sums = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), 4 * _ROWS_PER_CHUNK):
                chunk = batch[start : start + 4 * _ROWS_PER_CHUNK]
                kernel = (_unit_vectors(chunk["presence"]) @ basis.T).astype(np.float64)
                one_hot = np.array(chunk["label"].to_pylist())[:, None] == np.array(
                    languages
                )
                sums += kernel.T @ np.hstack([kernel, one_hot])
        yield build_record_batch({"sums": [sums.ravel()]}, _SUMS_SCHEMA)

    partial_sums = (
        profiles_df.mapInArrow(sum_partition, _SUMS_SCHEMA)
        .toArrow()["sums"]
        .combine_chunks()
    )
    sums = partial_sums.flatten().to_numpy().reshape(-1, *shape).sum(axis=0)
    return np.hsplit(sums, [len(landmarks)])
