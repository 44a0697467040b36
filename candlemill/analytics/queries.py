"""Entry points that run the analytics on the stored history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import (
    backtest,
    correlation,
    market,
    performance,
    renames,
    reshape,
    rolling,
    signals,
    smoothing,
)
from candlemill.operators.clean import feed_to_bars
from candlemill.sources.tables import Tables


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving averages, signal and signal age as of each symbol's latest bar."""
    return signals.current_signals(Tables(spark, data_dir).stock_daily)


def signal_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-bar and 20-bar moving average crossovers and the growth after each.

    The stored signal is a state that repeats every day; crossovers are the actionable events.
    """
    return signals.find_crossovers(Tables(spark, data_dir).stock_daily)


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forward growth over 1, 5 and 20 bars for each signal type.

    The signal has predictive value only if the results for BUY and SELL differ.
    """
    return signals.compute_forward_returns(Tables(spark, data_dir).stock_daily)


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the signal against buy-and-hold for each symbol."""
    return backtest.backtest_signal(Tables(spark, data_dir).stock_daily)


def ma_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the crossover strategy on all symbols over a grid of moving average lengths."""
    return backtest.sweep_ma_lengths(Tables(spark, data_dir).stock_daily)


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades from entering on a new BUY signal and exiting on a 10% trailing stop."""
    return backtest.backtest_trailing_stop(Tables(spark, data_dir).stock_daily)


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar EMAs, the MACD and its 9-bar signal line for each bar."""
    return smoothing.macd(Tables(spark, data_dir).stock_daily)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI), a momentum indicator, for each bar."""
    return smoothing.rsi(Tables(spark, data_dir).stock_daily)


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of close (50 and 200 bars), high (10 bars) and volume (20 bars)."""
    return rolling.compute_moving_averages(
        Tables(spark, data_dir).stock_daily, rolling.LONG_TERM_AVERAGES
    )


def volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands and annualised volatility for each bar."""
    return rolling.bands(Tables(spark, data_dir).stock_daily)


def yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week closing high and low for each bar, and flag new highs and lows."""
    return rolling.compute_rolling_extremes(Tables(spark, data_dir).stock_daily)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose volume exceeds 3x the previous 5-bar average, with the price direction."""
    return rolling.find_volume_spikes(Tables(spark, data_dir).stock_daily)


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's growth over 1, 3, 6 and 12 months up to the history's latest date."""
    return performance.compute_trailing_growth(Tables(spark, data_dir).stock_daily)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery dates."""
    return performance.worst_drawdowns(Tables(spark, data_dir).stock_daily)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation against the mean market return."""
    return performance.compute_betas(Tables(spark, data_dir).stock_daily)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: counts of advancers, decliners and symbols per signal."""
    return market.breadth(Tables(spark, data_dir).stock_daily)


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight index of the listed symbols, based at 100 and rebalanced daily."""
    tables = Tables(spark, data_dir)
    return market.compute_index_levels(tables.stock_daily, tables.universe)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.find_top_movers(Tables(spark, data_dir).stock_daily)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles (p1 to p99) of daily returns, to help identify outliers."""
    return market.compute_monthly_quantiles(Tables(spark, data_dir).stock_daily)


def fill_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closes over missing trading days, so that symbols can be compared by date."""
    return reshape.fill_missing_days(Tables(spark, data_dir).stock_daily)


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's history to weekly and monthly bars for long-range charts."""
    return reshape.resample(Tables(spark, data_dir).stock_daily)


def adjust_for_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust the stored closes for subsequent dividends and splits reported by the feed.

    The history keeps prices as first ingested, so a two-for-one split appears as a 50% drop.
    """
    tables = Tables(spark, data_dir)
    actions = reshape.extract_corporate_actions(feed_to_bars(tables.feed_bars))
    return reshape.adjust_closes(tables.stock_daily, actions)


def renamed_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that share 20 or more identical bars under the most recent symbol.

    Each group is a single listing that would otherwise be double-counted in market metrics.
    """
    return renames.find_rename_groups(Tables(spark, data_dir).stock_daily)


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs that offer little diversification (daily return correlation >= 0.8)."""
    return correlation.find_correlated_pairs(Tables(spark, data_dir).stock_daily)
