"""Null-safe key joins, and date filters that prune a history to the range a batch overlaps."""

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_if, lit

from candlemill.functions.dates import date_of_text
from candlemill.schemas import KEY


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys.

    Also use this when the left side is skewed. Adaptive query execution (AQE) splits a skewed
    partition only if both sides come directly from a shuffle. If one side was just aggregated by
    the join key, a plain join reuses that partitioning, which prevents the split. A null-safe join
    partitions by different expressions, so the skew optimization still applies.
    """
    aliases = {name: f"right_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the batch rows whose key does not exist in ``stored``.

    The anti join is null-safe; otherwise every run would reinsert rows with null keys.
    """
    return join_null_safe(batch, stored.select(*KEY), KEY, "left_anti")


def mark_existing(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Add an ``is_stored`` flag indicating whether each batch row's key exists in ``stored``."""
    stored_keys = stored.select(*KEY).distinct().withColumn("is_stored", lit(True))
    return join_null_safe(batch, stored_keys, KEY, "left").fillna({"is_stored": False})


@dataclass(frozen=True)
class DateSpan:
    """A trade date range from ``first`` through ``last``, plus null dates if ``undated`` is set.

    Both bounds are ``None`` if there are no non-null dates. If given, ``years`` limits the span to
    those years within the range, so one old outlier date doesn't force a full history scan.
    """

    first: dt.date | None
    last: dt.date | None
    undated: bool = False
    years: Sequence[int] | None = None

    @classmethod
    def of(cls, bars: DataFrame) -> "DateSpan":
        """Compute the date span of ``bars``. Runs one aggregation."""
        trade_date = F.col("trade_date")
        has_nulls = count_if(trade_date.isNull()) > 0
        years = collect_set(F.year(trade_date))
        return cls(
            *bars.agg(F.min(trade_date), F.max(trade_date), has_nulls, years).first()
        )

    @classmethod
    def of_feed(cls, df: DataFrame) -> "DateSpan":
        """Compute the date span of feed or raw rows, parsing each distinct date string once."""
        date_strings = df.select("bar_date").distinct()
        return cls.of(date_strings.select(date_of_text("bar_date").alias("trade_date")))

    def holds_date(self, col_name: str = "trade_date") -> Column:
        """Build a date predicate from literals, so it pushes down to Parquet and JDBC scans."""
        # Cast date literals from strings, since PySpark cannot convert dates before the year 1000.
        return self._holds(
            F.col(col_name), lambda date: lit(date.isoformat()).cast("date")
        )

    def holds_year(self, col_name: str) -> Column:
        """Build the span's predicate on a year column, for partition pruning."""
        year = F.col(col_name)
        in_range = self._holds(year, lambda date: lit(date.year))
        if self.years is None:
            return in_range
        return in_range & (year.isin(*self.years) | year.isNull())

    def _holds(self, col: Column, to_lit: Callable[[dt.date], Column]) -> Column:
        in_range = (
            col.between(to_lit(self.first), to_lit(self.last))
            if self.first
            else lit(False)
        )
        return in_range | col.isNull() if self.undated else in_range
