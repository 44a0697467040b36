"""Audit counts for the rows dropped during cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, count, count_if

from candlemill.functions.day_sets import day_block, day_set
from candlemill.functions.numbers import is_missing, sum_or_zero
from candlemill.operators.clean import is_complete, is_valid


def audit_cleaning(bars: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the uncleaned bars that cleaning would drop, by reason, grouped by ``group_cols``.

    Reasons apply in cleaning order: missing close or volume, non-positive close, duplicate key. Their
    counts and ``rows_after`` sum to ``rows_before``. ``dropped_missing`` includes ``missing_closes``.
    """
    block_counts = bars.groupBy(*group_cols, "symbol", day_block()).agg(
        count("*").alias("rows"),
        count_if(is_missing("close_price")).alias("missing_closes"),
        count_if(is_complete()).alias("complete"),
        count_if(is_valid()).alias("valid"),
        bit_count(day_set(is_valid())).alias("kept"),
    )
    return block_counts.groupBy(*group_cols).agg(
        sum_or_zero("rows").alias("rows_before"),
        sum_or_zero("missing_closes").alias("missing_closes"),
        (sum_or_zero("rows") - sum_or_zero("complete")).alias("dropped_missing"),
        (sum_or_zero("complete") - sum_or_zero("valid")).alias("dropped_price"),
        (sum_or_zero("valid") - sum_or_zero("kept")).alias("dropped_duplicate"),
        sum_or_zero("kept").alias("rows_after"),
        (sum_or_zero("kept") < sum_or_zero("rows")).alias("warn"),
    )
