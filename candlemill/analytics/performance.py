"""Per-symbol performance metrics: trailing growth, maximum drawdown and market beta."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    max_by,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from candlemill.functions.series import (
    full_partition_frame,
    symbol_date_window,
    growth,
    cumulative_frame,
)
from candlemill.operators.calendar import join_days
from candlemill.operators.clean import filter_priced_bars
from candlemill.schemas import KEY


def compute_trailing_growth(
    stored: DataFrame, periods: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Compute each symbol's growth over ``periods`` (in months) up to the history's latest date.

    Growth is measured from the symbol's last bar on or before the period start, if any, to its
    latest bar. No sort is needed, so rows are partially aggregated before the shuffle.
    """
    bars = filter_priced_bars(stored)
    trade_date = col("trade_date")
    start_dates = struct(
        *(
            add_months(F.max(trade_date), -months).alias(f"{months}")
            for months in periods
        )
    )

    def build_period_metrics(months: int) -> Column:
        base_date = when(trade_date <= col("starts")[f"{months}"], trade_date)
        return struct(
            lit(months).alias("period_months"),
            F.max(base_date).alias("base_date"),
            F.max(trade_date).alias("end_date"),
            (
                max_by("close_price", trade_date) / max_by("close_price", base_date)
            ).alias("growth"),
        )

    return (
        bars.withColumn("starts", bars.agg(start_dates).scalar())
        .groupBy("symbol")
        .agg(array(*map(build_period_metrics, periods)).alias("periods"))
        .select("symbol", inline("periods"))
    )


def worst_drawdowns(stored: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery dates.

    Ties resolve to the earliest trough. The dates are null for a symbol with no drawdown.
    """
    window = symbol_date_window()
    trade_date = col("trade_date")
    close = col("close_price")
    drawdown = col("drawdown")
    worst = col("worst")
    sort_key = struct((-drawdown).alias("depth"), trade_date)
    drawdowns = (
        filter_priced_bars(stored)
        .select(
            *KEY,
            (1 - close / F.max(close).over(cumulative_frame(window))).alias("drawdown"),
        )
        .withColumn("worst", F.min(sort_key).over(full_partition_frame(window)))
    )
    trough_date = when(worst["depth"] < 0, worst["trade_date"])
    at_peak = drawdown == 0
    return drawdowns.groupBy("symbol").agg(
        F.max(drawdown).alias("max_drawdown"),
        F.max(when(at_peak & (trade_date < trough_date), trade_date)).alias(
            "peak_date"
        ),
        F.max(trough_date).alias("trough_date"),
        F.min(when(at_peak & (trade_date > trough_date), trade_date)).alias(
            "recovery_date"
        ),
    )


def compute_betas(stored: DataFrame, min_returns: int = 20) -> DataFrame:
    """Regress each symbol's daily returns on the mean return of all symbols on the same days.

    Beta and correlation are null if market returns have zero variance on the symbol's dates.
    Otherwise, a symbol with zero variance has a beta of 0 and a null correlation.
    """
    returns = (
        filter_priced_bars(stored)
        .select(*KEY, (growth("close_price", symbol_date_window()) - 1).alias("own"))
        .filter(col("own").isNotNull())
    )
    market_returns = returns.groupBy("trade_date").agg(avg("own").alias("market"))
    symbol_varies, market_varies = (
        F.min(name) < F.max(name) for name in ("own", "market")
    )
    covariance = when(market_varies, covar_pop("own", "market"))
    beta = try_divide(covariance, var_pop("market"))
    correlation = try_divide(covariance, stddev_pop("own") * stddev_pop("market"))
    return (
        join_days(returns, market_returns)
        .groupBy("symbol")
        .agg(
            count("*").alias("observations"),
            when(symbol_varies, beta).when(market_varies, 0.0).alias("beta"),
            when(symbol_varies, correlation).alias("correlation"),
        )
        .filter(col("observations") >= min_returns)
    )
