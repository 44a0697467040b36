"""Compute per-symbol recurrences that window functions cannot express.

Spark partitions and sorts the bars. Within a task, each step of the recurrence is vectorized with
NumPy across hundreds of symbols, which avoids Python loops over individual rows or symbols.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import StructType

_CHUNK_ROWS = 200_000


class Histories:
    """Complete symbol histories stored contiguously in an Arrow table, each sorted by date."""

    def __init__(self, table: pa.Table):
        self.table = table
        self.starts = _find_symbol_offsets(table)
        self.lengths = np.diff(self.starts, append=len(table))

    def values(self, col_name: str) -> np.ndarray:
        """Return a column as a NumPy array. The column must not contain nulls."""
        return self.table[col_name].to_numpy()

    def positions(self) -> np.ndarray:
        """Return each row's zero-based position within its symbol's history."""
        return np.arange(len(self.table)) - np.repeat(self.starts, self.lengths)

    def last_rows(self) -> np.ndarray:
        """Return the row index of each symbol's last bar."""
        return self.starts + self.lengths - 1

    def steps(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each position, starting at 1, with the row indices of all bars at that position."""
        for position in range(1, self.lengths.max()):
            yield position, self.starts[self.lengths > position] + position


def map_histories(
    bars: DataFrame,
    func: Callable[[Histories], pa.Table],
    schema: StructType,
    chunk_rows: int = _CHUNK_ROWS,
) -> DataFrame:
    """Apply ``func`` to chunks of complete symbol histories. Keys must be unique and non-null.

    Each task holds one chunk in memory at a time: ``chunk_rows`` rows plus the remainder of one
    symbol's history, which is bounded by the length of the calendar.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_history_chunks(batches, chunk_rows):
            yield from func(Histories(chunk)).to_batches()

    sorted_bars = bars.repartition("symbol").sortWithinPartitions(
        "symbol", asc_nulls_last("trade_date")
    )
    return sorted_bars.mapInArrow(process_partition, schema)


def _iter_history_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    """Rechunk sorted batches, buffering the last symbol until its history is known to be complete."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= chunk_rows:
            table = pa.Table.from_batches(pending)
            last_symbol_offset = _find_symbol_offsets(table)[-1]
            if last_symbol_offset:
                yield table.slice(0, last_symbol_offset)
                pending = table.slice(last_symbol_offset).to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)


def _find_symbol_offsets(table: pa.Table) -> np.ndarray:
    symbols = table["symbol"]
    is_boundary = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy()
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1])
