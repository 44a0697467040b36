"""Common factors (principal components) of the symbols' daily returns.

The factors are the leading right singular vectors of the symbols-by-days matrix, computed by
subspace iteration. In each pass, tasks multiply a narrow block of trial vectors by their
partition's rows and then by the transpose, Spark sums the partial products, and the residuals of
the top Ritz vectors give the next block. The days-by-days Gram matrix is never materialised.
"""

import datetime as dt
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from candlemill.frames import cached, create_local_dataframe
from candlemill.operators.return_series import (
    MIN_RETURNS,
    build_return_series,
    iter_unit_vectors,
)
from candlemill.schemas import DATE, DOUBLE, schema_of

FACTORS_SCHEMA = schema_of(
    factor_no=IntegerType(),
    trade_date=DATE,
    factor_value=DOUBLE,
    explained_share=DOUBLE,
)

# Number of oversampling vectors per pass, and the maximum number of blocks retained in the basis.
_SPARE_VECTORS, _BLOCKS_KEPT = 61, 6
_DAYS_PER_ROW = 64
_TOLERANCE = 1e-12
_MIN_EXPLAINED_SHARE = 1e-6


def compute_common_factors(
    stored: DataFrame, num_factors: int = 3, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return one row per factor and trading day, in descending order of explained variance.

    Symbols are equally weighted. Each factor has unit norm and its largest-magnitude entry is
    positive. ``explained_share`` is the explained variance ratio. Negligible factors are dropped.
    """
    series = build_return_series(stored, min_returns)
    with cached(series.rows) as rows:
        num_symbols = rows.count()
        if not num_symbols:
            return create_local_dataframe(stored.sparkSession, [], FACTORS_SCHEMA)
        multiply = partial(_multiply_by_gram, rows, series.days)
        eigenvalues, eigenvectors = _leading_eigenvectors(
            multiply, len(series.days), num_factors
        )
    dates = series.days.astype("datetime64[D]").astype(dt.date)
    records = []
    for factor_no, (variance_ratio, vector) in enumerate(
        zip(eigenvalues / num_symbols, eigenvectors.T), start=1
    ):
        if variance_ratio >= _MIN_EXPLAINED_SHARE:
            values = vector * np.sign(vector[np.abs(vector).argmax()])
            records += (
                dict(
                    zip(FACTORS_SCHEMA.names, (factor_no, date, value, variance_ratio))
                )
                for date, value in zip(dates, values)
            )
    return create_local_dataframe(stored.sparkSession, records, FACTORS_SCHEMA)


def _leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top ``k`` eigenpairs of a symmetric matrix using only matrix products."""
    block_size = k + _SPARE_VECTORS
    basis = products = np.empty((size, 0))
    trial_vectors = np.random.default_rng(0).normal(size=(size, block_size))
    while True:
        block = np.linalg.qr(np.hstack([basis, trial_vectors])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        products = np.hstack([products, multiply(block)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        top = np.argsort(-eigvals)[: _BLOCKS_KEPT * block_size]
        eigvals = eigvals[top]
        basis = basis @ eigvecs[:, top]
        products = products @ eigvecs[:, top]
        trial_vectors = (products - basis * eigvals)[:, :block_size]
        if (
            np.abs(trial_vectors[:, :k]).max() <= _TOLERANCE * eigvals[0]
            or len(eigvecs) == size
        ):
            return eigvals[:k], basis[:, :k]


def _multiply_by_gram(
    rows: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ block``, where each row of X is a symbol's standardised series."""
    broadcast_block = rows.sparkSession.sparkContext.broadcast(block)
    chunk_starts = range(0, len(days), _DAYS_PER_ROW)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_block.value)
        for _, vectors in iter_unit_vectors(batches, days):
            product += vectors.T @ (vectors @ broadcast_block.value)
        chunks = [
            product[start : start + _DAYS_PER_ROW].ravel() for start in chunk_starts
        ]
        yield pa.record_batch({"first": np.array(chunk_starts), "piece": chunks})

    partial_products = rows.mapInArrow(
        multiply_partition, "first long, piece array<double>"
    )
    summed = vector_to_array(Summarizer.sum(array_to_vector(col("piece"))))
    chunks = (
        partial_products.groupBy("first")
        .agg(summed.alias("piece"))
        .toArrow()
        .sort_by("first")
    )
    return chunks["piece"].combine_chunks().flatten().to_numpy().reshape(block.shape)
