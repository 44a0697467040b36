"""Moving-average signal analytics: daily screening, crossover events and forward returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from candlemill.frames import checkpointed
from candlemill.functions.series import NEUTRAL, symbol_date_window, cumulative_frame
from candlemill.operators.clean import filter_priced_bars
from candlemill.operators.indicators import add_indicators
from candlemill.operators.medians import aggregate_with_median
from candlemill.schemas import KEY


def compute_signal_history(stored: DataFrame) -> DataFrame:
    """Return each bar's close, moving averages and signal, using the symbol's full history."""
    return add_indicators(filter_priced_bars(stored)).select(
        *KEY, "close_price", "ma5", "ma20", "signal"
    )


def current_signals(stored: DataFrame) -> DataFrame:
    """Return each symbol's latest bar, with its signal's start date and duration in bars."""
    window = symbol_date_window()
    bar_no = row_number().over(window)
    signal_changed = ~col("signal").eqNullSafe(lag("signal").over(window))
    flagged = compute_signal_history(stored).withColumns(
        {
            "bar_no": bar_no,
            "turns": signal_changed,
            "is_last": lead("trade_date").over(window).isNull(),
        }
    )

    def value_at_last_change(name: str) -> Column:
        return F.max(when(col("turns"), col(name))).over(cumulative_frame(window))

    return (
        flagged.filter(col("turns") | col("is_last"))
        .withColumns(
            {
                "since_date": value_at_last_change("trade_date"),
                "bars_held": (col("bar_no") - value_at_last_change("bar_no") + 1).cast(
                    "long"
                ),
            }
        )
        .filter("is_last")
        .drop("bar_no", "turns", "is_last")
    )


def find_crossovers(stored: DataFrame) -> DataFrame:
    """Return bars where the signal changes from BUY to SELL or back, ignoring NEUTRAL in between.

    ``growth`` is the next crossover's close divided by this one's, or null if there is no next one.
    """
    window = symbol_date_window()
    crossovers = (
        compute_signal_history(stored)
        .filter(col("signal") != NEUTRAL)
        .withColumn("previous", lag("signal").over(window))
        .filter(col("signal") != col("previous"))
    )
    return crossovers.select(
        *KEY,
        "signal",
        "close_price",
        lead("trade_date").over(window).alias("next_date"),
        (lead("close_price").over(window) / col("close_price")).alias("growth"),
    )


def compute_forward_returns(
    stored: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Aggregate gross forward returns by signal and horizon across all symbols.

    Bars without a long moving average are excluded, as their NEUTRAL signal is only a default.
    """
    column_names = {horizon: f"growth{horizon}" for horizon in horizons}
    growth_cols = {
        name: lead("close_price", horizon).over(symbol_date_window())
        / col("close_price")
        for horizon, name in column_names.items()
    }
    bars = add_indicators(filter_priced_bars(stored).withColumns(growth_cols)).filter(
        col("ma20").isNotNull()
    )
    horizon_structs = (
        struct(lit(horizon).alias("horizon"), col(name).alias("growth"))
        for horizon, name in column_names.items()
    )
    forward_returns = (
        checkpointed(bars.select("signal", *growth_cols))
        .select("signal", inline(array(*horizon_structs)))
        .filter(col("growth").isNotNull())
    )
    return aggregate_with_median(
        forward_returns,
        ["signal", "horizon"],
        "growth",
        "median_growth",
        count("*").alias("bars"),
        avg("growth").alias("mean_growth"),
        (count_if(col("growth") > 1) / count("*")).alias("share_up"),
    ).select("signal", "horizon", "bars", "mean_growth", "median_growth", "share_up")
