"""DuckDB reference queries that compute the analytics tests' expected results on the same tables."""

from candlemill.operators.expected_sql import (
    FEED_BARS,
    HAS_KEY,
    PRICED_BARS,
    SYMBOL,
    moving_average_sql,
    round_half_even_sql,
    trailing_window_sql,
    add_indicators_sql,
)

_SYMBOL_WINDOW = "(PARTITION BY symbol ORDER BY trade_date)"

NUMBERED_BARS = f"""
    SELECT *, row_number() OVER {_SYMBOL_WINDOW} bar_no,
        lag(close_price) OVER {_SYMBOL_WINDOW} previous_close, close_price / previous_close day_growth
    FROM ({PRICED_BARS})
"""

_SIGNALS = f"""
    SELECT *, lag(signal, 1, 'NEUTRAL') OVER {_SYMBOL_WINDOW} previous_signal
    FROM ({add_indicators_sql(NUMBERED_BARS)})
"""

CURRENT_SIGNALS = f"""
    WITH bars AS ({_SIGNALS}),
    latest AS (FROM bars QUALIFY bar_no = max(bar_no) OVER (PARTITION BY symbol)),
    turns AS (
        SELECT symbol, max(bar_no) turn_no, max(trade_date) since_date
        FROM bars WHERE bar_no = 1 OR signal <> previous_signal GROUP BY symbol)
    SELECT symbol, trade_date, close_price, ma5, ma20, signal, since_date,
        bar_no - turn_no + 1 bars_held
    FROM latest JOIN turns USING (symbol)
"""

CROSSOVERS = f"""
    SELECT symbol, trade_date, signal, close_price, lead(trade_date) OVER {_SYMBOL_WINDOW} next_date,
        lead(close_price) OVER {_SYMBOL_WINDOW} / close_price growth
    FROM (
        FROM ({_SIGNALS}) WHERE signal <> 'NEUTRAL' QUALIFY signal <> lag(signal) OVER {_SYMBOL_WINDOW})
"""

FORWARD_RETURNS = f"""
    WITH bars AS ({_SIGNALS}),
    outcomes AS (
        SELECT a.signal, horizon, b.close_price / a.close_price growth
        FROM (SELECT *, unnest([1, 5, 20]) horizon FROM bars WHERE ma20 IS NOT NULL) a
        JOIN bars b ON b.symbol = a.symbol AND b.bar_no = a.bar_no + horizon)
    SELECT signal, horizon, count(*) bars, avg(growth) mean_growth, median(growth) median_growth,
        count(*) FILTER (growth > 1) / count(*) share_up
    FROM outcomes GROUP BY ALL
"""

SIGNAL_BACKTEST = f"""
    SELECT symbol, count(*) bars, count(*) FILTER (held) bars_held,
        count(*) FILTER (held AND NOT held_before) entries,
        coalesce(product(day_growth ORDER BY bar_no) FILTER (held), 1) strategy_growth,
        max_by(close_price, bar_no) / min_by(close_price, bar_no) hold_growth
    FROM (
        SELECT *, previous_signal = 'BUY' held,
            lag(previous_signal = 'BUY', 1, false) OVER {_SYMBOL_WINDOW} held_before
        FROM ({_SIGNALS}))
    GROUP BY symbol
"""

_AVERAGES_BY_LENGTH = " UNION ALL ".join(
    f"""SELECT symbol, bar_no, {length} len, {round_half_even_sql("mean")} average
    FROM (SELECT *, {moving_average_sql("close_price", length)} mean FROM bars)"""
    for length in (5, 10, 20, 50, 100)
)

LENGTH_SWEEP = f"""
    WITH bars AS ({NUMBERED_BARS}),
    averages AS ({_AVERAGES_BY_LENGTH}),
    results AS (
        SELECT s.len short_len, l.len long_len, count(*) FILTER (s.average > l.average) held,
            coalesce(product(day_growth ORDER BY b.bar_no) FILTER (s.average > l.average), 1) growth
        FROM averages s JOIN averages l USING (symbol, bar_no)
        JOIN bars b ON b.symbol = s.symbol AND b.bar_no = s.bar_no + 1
        WHERE b.bar_no > 100 AND s.len <= 20 AND l.len >= 20 AND s.len < l.len
        GROUP BY s.len, l.len, b.symbol)
    SELECT short_len, long_len, count(*) symbols, sum(held)::BIGINT bars_held,
        avg(growth) mean_growth, median(growth) median_growth
    FROM results GROUP BY ALL
"""

TRAILING_STOP_TRADES = f"""
    WITH RECURSIVE bars AS MATERIALIZED ({_SIGNALS}),
    paths AS (
        SELECT e.symbol, e.trade_date entry_date, e.close_price entry_price, b.trade_date,
            b.close_price, max(b.close_price) OVER (
                PARTITION BY e.symbol, e.trade_date ORDER BY b.trade_date) peak
        FROM bars e JOIN bars b ON b.symbol = e.symbol AND b.bar_no >= e.bar_no
        WHERE e.signal = 'BUY' AND e.previous_signal <> 'BUY'),
    possible AS MATERIALIZED (
        SELECT symbol, entry_date, entry_price,
            min(trade_date) FILTER (10 * close_price <= 9 * peak) exit_date,
            min_by(close_price, trade_date) FILTER (10 * close_price <= 9 * peak) exit_price,
            coalesce(min(peak) FILTER (10 * close_price <= 9 * peak), max(peak)) peak_price
        FROM paths GROUP BY symbol, entry_date, entry_price),
    trades AS (
        (FROM possible QUALIFY entry_date = min(entry_date) OVER (PARTITION BY symbol))
        UNION ALL
        (SELECT p.* FROM trades t JOIN possible p USING (symbol) WHERE p.entry_date > t.exit_date
         QUALIFY p.entry_date = min(p.entry_date) OVER (PARTITION BY p.symbol)))
    SELECT * FROM trades
"""

MACD = f"""
    WITH RECURSIVE bars AS MATERIALIZED ({NUMBERED_BARS}),
    smoothed AS (
        SELECT symbol, trade_date, bar_no, close_price ema12, close_price ema26,
            0::DOUBLE macd_trigger
        FROM bars WHERE bar_no = 1
        UNION ALL
        SELECT b.symbol, b.trade_date, b.bar_no, ema12 + 2 / 13 * (close_price - ema12) fast,
            ema26 + 2 / 27 * (close_price - ema26) slow,
            macd_trigger + 2 / 10 * (fast - slow - macd_trigger)
        FROM smoothed s JOIN bars b ON b.symbol = s.symbol AND b.bar_no = s.bar_no + 1)
    SELECT symbol, trade_date, ema12, ema26, ema12 - ema26 macd, macd_trigger FROM smoothed
"""

RELATIVE_STRENGTH = f"""
    WITH RECURSIVE moves AS MATERIALIZED (
        SELECT *, greatest(close_price - previous_close, 0) gain,
            greatest(previous_close - close_price, 0) loss
        FROM ({NUMBERED_BARS}) WHERE bar_no > 1),
    smoothed AS (
        SELECT symbol, max(trade_date) trade_date, max(bar_no) bar_no,
            sum(gain ORDER BY bar_no) / 14 avg_gain, sum(loss ORDER BY bar_no) / 14 avg_loss
        FROM moves WHERE bar_no <= 15 GROUP BY symbol HAVING count(*) = 14
        UNION ALL
        SELECT m.symbol, m.trade_date, m.bar_no, (13 * avg_gain + gain) / 14,
            (13 * avg_loss + loss) / 14
        FROM smoothed s JOIN moves m ON m.symbol = s.symbol AND m.bar_no = s.bar_no + 1)
    SELECT symbol, trade_date, avg_gain, avg_loss,
        if(avg_gain + avg_loss = 0, 50, 100 * avg_gain / (avg_gain + avg_loss)) rsi
    FROM smoothed
"""

LONG_TERM_AVERAGES = f"""
    SELECT symbol, trade_date, {round_half_even_sql("ma50")} ma50, {round_half_even_sql("ma200")} ma200,
        {round_half_even_sql("high_ma10")} high_ma10, {round_half_even_sql("vol_ma20", 1)} vol_ma20
    FROM (
        SELECT *, {moving_average_sql("close_price", 50)} ma50, {moving_average_sql("close_price", 200)} ma200,
            {moving_average_sql("if(isfinite(high_price), high_price, NULL)", 10)} high_ma10,
            {moving_average_sql("volume", 20)} vol_ma20
        FROM ({PRICED_BARS}))
"""

VOLATILITY_BANDS = f"""
    SELECT symbol, trade_date, list_avg(closes) mid_band,
        mid_band + 2 * list_stddev_pop(closes) upper_band,
        mid_band - 2 * list_stddev_pop(closes) lower_band,
        if(bar_no > 20, list_stddev_samp(changes) * sqrt(252), NULL) volatility
    FROM (
        SELECT *, list(close_price) OVER {trailing_window_sql(20)} closes,
            list(day_growth - 1) OVER {trailing_window_sql(20)} changes
        FROM ({NUMBERED_BARS}))
    WHERE bar_no >= 20
"""

YEARLY_EXTREMES = f"""
    SELECT symbol, trade_date, greatest(close_price, max(close_price) OVER past) high_52w,
        least(close_price, min(close_price) OVER past) low_52w,
        coalesce(close_price > max(close_price) OVER past, false) new_high,
        coalesce(close_price < min(close_price) OVER past, false) new_low
    FROM ({PRICED_BARS})
    WINDOW past AS (
        PARTITION BY symbol ORDER BY trade_date
        RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

VOLUME_SPIKES = f"""
    SELECT symbol, trade_date, volume, {round_half_even_sql("mean", 1)} base_volume,
        volume / base_volume ratio,
        CASE sign(close_price - previous_close) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END
            AS direction
    FROM (
        SELECT *, avg(volume) OVER (
            PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) mean
        FROM ({NUMBERED_BARS}))
    WHERE bar_no > 5 AND base_volume > 0 AND volume > 3 * base_volume
"""

TRAILING_GROWTH = f"""
    WITH bars AS ({PRICED_BARS}),
    ends AS (
        SELECT symbol, max(trade_date) end_date, max_by(close_price, trade_date) end_close,
            unnest([1, 3, 6, 12]) period_months
        FROM bars GROUP BY symbol),
    periods AS (
        SELECT *, ((SELECT max(trade_date) FROM bars) - to_months(period_months))::DATE since
        FROM ends)
    SELECT p.symbol, period_months, trade_date base_date, end_date, end_close / close_price growth
    FROM periods p ASOF LEFT JOIN bars b ON b.symbol = p.symbol AND b.trade_date <= p.since
"""

WORST_DRAWDOWNS = f"""
    WITH bars AS (
        SELECT *, max(close_price) OVER {_SYMBOL_WINDOW} peak, 1 - close_price / peak drawdown
        FROM ({PRICED_BARS})),
    troughs AS (
        SELECT symbol, peak, drawdown max_drawdown, if(drawdown > 0, trade_date, NULL) trough_date
        FROM bars
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trade_date) = 1)
    SELECT symbol, max_drawdown,
        max(trade_date) FILTER (trade_date < trough_date AND close_price = t.peak) peak_date,
        trough_date,
        min(trade_date) FILTER (trade_date > trough_date AND close_price >= t.peak) recovery_date
    FROM troughs t JOIN bars USING (symbol) GROUP BY symbol, max_drawdown, trough_date
"""

BETAS = f"""
    SELECT symbol, count(*) observations,
        CASE WHEN min(market) = max(market) THEN NULL WHEN min(own) = max(own) THEN 0
            ELSE regr_slope(own, market) END beta,
        if(min(market) < max(market) AND min(own) < max(own), corr(own, market), NULL) correlation
    FROM (
        SELECT symbol, day_growth - 1 own, avg(day_growth - 1) OVER (PARTITION BY trade_date) market
        FROM ({NUMBERED_BARS}) WHERE bar_no > 1)
    GROUP BY symbol HAVING count(*) >= 20
"""

MARKET_BREADTH = f"""
    SELECT *, (sum(advancers - decliners) OVER (ORDER BY trade_date))::BIGINT ad_line
    FROM (
        SELECT trade_date, count(*) symbols,
            count(*) FILTER (close_price > previous_close) advancers,
            count(*) FILTER (close_price < previous_close) decliners,
            count(*) FILTER (close_price = previous_close) unchanged,
            count(*) FILTER (signal = 'BUY') buy_count,
            count(*) FILTER (signal = 'SELL') sell_count,
            count(*) FILTER (signal = 'NEUTRAL') neutral_count
        FROM ({_SIGNALS}) GROUP BY trade_date)
"""

EQUAL_WEIGHT_INDEX = f"""
    SELECT *, 100 * product(day_growth) OVER (ORDER BY trade_date) index_level
    FROM (
        SELECT trade_date, count(day_growth) members, coalesce(avg(day_growth), 1) day_growth
        FROM ({NUMBERED_BARS}) WHERE symbol IN (SELECT {SYMBOL} FROM universe) GROUP BY trade_date)
"""

TOP_MOVERS = f"""
    SELECT trade_date, if(pct_change > 0, 'gainer', 'loser') side,
        (row_number() OVER (
            PARTITION BY trade_date, pct_change > 0 ORDER BY abs(pct_change) DESC, symbol))::INT
            AS mover_rank,
        symbol, pct_change, close_price
    FROM ({_SIGNALS}) WHERE pct_change <> 0 QUALIFY mover_rank <= 10
"""

FILLED_CALENDAR = f"""
    WITH bars AS ({PRICED_BARS}),
    due AS (
        SELECT symbol, trade_date
        FROM (SELECT symbol, min(trade_date) since, max(trade_date) until FROM bars GROUP BY symbol)
        JOIN (SELECT DISTINCT trade_date FROM bars) ON trade_date BETWEEN since AND until)
    SELECT d.symbol, d.trade_date, close_price, if(b.trade_date < d.trade_date, 0, volume) volume,
        b.trade_date source_date, b.trade_date < d.trade_date is_filled
    FROM due d ASOF JOIN bars b ON b.symbol = d.symbol AND b.trade_date <= d.trade_date
"""

WEEKLY_AND_MONTHLY_BARS = f"""
    SELECT symbol, period_kind, date_trunc(period_kind, trade_date)::DATE period_start,
        min_by(open_price, trade_date) FILTER (NOT isnan(open_price)) open_price,
        max(high_price) FILTER (NOT isnan(high_price)) high_price,
        min(low_price) FILTER (NOT isnan(low_price)) low_price,
        max_by(close_price, trade_date) close_price, sum(volume)::BIGINT volume, count(*) bars,
        max(trade_date) last_date
    FROM (SELECT *, unnest(['week', 'month']) period_kind FROM ({PRICED_BARS})) GROUP BY 1, 2, 3
"""

ADJUSTED_CLOSES = f"""
    WITH bars AS ({PRICED_BARS}),
    actions AS (
        SELECT symbol, trade_date, dividends,
            if(isfinite(stock_splits) AND stock_splits > 0, stock_splits, NULL) split
        FROM ({FEED_BARS})
        WHERE {HAS_KEY} AND (isfinite(dividends) AND dividends > 0 OR split IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingest_seq DESC) = 1),
    factors AS (
        SELECT a.symbol, a.trade_date,
            (1 - if(dividends > 0 AND dividends < close_price, dividends, 0) / close_price)
                / coalesce(split, 1) factor
        FROM actions a ASOF JOIN bars b ON b.symbol = a.symbol AND b.trade_date < a.trade_date)
    SELECT b.symbol, b.trade_date, close_price,
        coalesce(product(factor ORDER BY f.trade_date DESC), 1) price_factor,
        close_price * price_factor adj_close
    FROM bars b LEFT JOIN factors f ON f.symbol = b.symbol AND f.trade_date > b.trade_date
    GROUP BY 1, 2, 3
"""

RENAME_GROUPS = f"""
    WITH RECURSIVE bars AS ({PRICED_BARS}),
    linked AS MATERIALIZED (
        SELECT a.symbol, b.symbol other
        FROM bars a JOIN bars b USING (trade_date, close_price, volume)
        WHERE volume > 0 AND a.symbol <> b.symbol GROUP BY ALL HAVING count(*) >= 20),
    reached AS (
        SELECT symbol, other FROM linked
        UNION SELECT r.symbol, l.other FROM reached r JOIN linked l ON l.symbol = r.other),
    ends AS (SELECT symbol other, max(trade_date) last_date FROM bars GROUP BY symbol)
    SELECT symbol, first(other ORDER BY last_date DESC, other) current_symbol, count(*) group_size,
        (SELECT count(*) FROM linked l WHERE l.symbol = r.symbol) links
    FROM reached r JOIN ends USING (other) GROUP BY symbol
"""
