"""DuckDB reference queries that give tests each operator's expected output on the same tables.

The fragments at the top are shared with the SQL in other packages. ``loaded_at`` depends on the
time of the run, so it is omitted from every query.
"""


def round_half_even_sql(expr: str, scale: int = 100) -> str:
    """Build SQL that multiplies a double by ``scale``, rounds half to even, and scales it back."""
    scaled = f"(({expr}) * {scale})"
    is_tie = f"{scaled} - floor({scaled}) = 0.5"
    return f"(if({is_tie}, 2 * round({scaled} / 2), round({scaled})) / {scale} + 0.0)"


def trailing_window_sql(length: int, partition_by: str = "symbol") -> str:
    """Build the SQL window spec for the current bar and the ``length - 1`` preceding bars."""
    return f"(PARTITION BY {partition_by} ORDER BY trade_date NULLS LAST ROWS {length - 1} PRECEDING)"


def moving_average_sql(expr: str, length: int, partition_by: str = "symbol") -> str:
    """Build SQL for an unrounded moving average, summed in date order; null for partial windows."""
    frame = trailing_window_sql(length, partition_by)
    total = f"list_reduce(list(({expr})::DOUBLE) OVER {frame}, lambda a, b: a + b)"
    return f"if(count({expr}) OVER {frame} = {length}, {total} / {length}, NULL)"


def add_indicators_sql(bars_query: str, partition_by: str = "symbol") -> str:
    """Build SQL that adds the percent change, moving averages and signal to ``bars_query``."""
    return f"""
    SELECT *, CASE WHEN ma5 > ma20 THEN 'BUY' WHEN ma5 < ma20 THEN 'SELL' ELSE 'NEUTRAL' END signal
    FROM (
        SELECT * REPLACE (
            if(symbol IS NULL, NULL, {round_half_even_sql("pct_change")}) AS pct_change,
            if(symbol IS NULL, NULL, {round_half_even_sql("ma5")}) AS ma5,
            if(symbol IS NULL, NULL, {round_half_even_sql("ma20")}) AS ma20,
            if(symbol IS NULL, NULL, {round_half_even_sql("vol_ma5", 1)}) AS vol_ma5)
        FROM (
            SELECT *,
                (close_price / lag(close_price) OVER {trailing_window_sql(2, partition_by)} - 1) * 100 pct_change,
                {moving_average_sql("close_price", 5, partition_by)} ma5,
                {moving_average_sql("close_price", 20, partition_by)} ma20,
                {moving_average_sql("volume", 5, partition_by)} vol_ma5
            FROM ({bars_query})))
    """


def clean_bars_sql(bars_query: str, key: str = "symbol, trade_date") -> str:
    """Build SQL that keeps the first valid row per key from ``bars_query``."""
    return f"""
    SELECT * {REPLACE_NAN_PRICES} FROM ({bars_query}) WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ingest_seq) = 1
    """


TRADE_DATE = r"""if(
    regexp_matches(bar_date, '^\d{4}-\d\d-\d\d') AND bar_date NOT LIKE '0000%',
    try_cast(left(bar_date, 10) AS DATE), NULL)
"""
SYMBOL = "replace(ticker, '.VN', '')"
HAS_CLOSE = "(close_price IS NOT NULL AND NOT isnan(close_price))"
IS_VALID = f"({HAS_CLOSE} AND close_price > 0 AND volume IS NOT NULL)"
HAS_KEY = "(symbol IS NOT NULL AND trade_date IS NOT NULL)"
IS_PRICED = f"({HAS_KEY} AND isfinite(close_price) AND close_price > 0)"
IS_STORED = """EXISTS (
    FROM stock_daily s
    WHERE s.symbol IS NOT DISTINCT FROM b.symbol AND s.trade_date IS NOT DISTINCT FROM b.trade_date)
"""
IN_PERIOD = f"{TRADE_DATE} BETWEEN as_of - INTERVAL 3 MONTH AND as_of"
REPLACE_NAN_PRICES = """REPLACE (
    if(isnan(open_price), NULL, open_price) AS open_price,
    if(isnan(high_price), NULL, high_price) AS high_price,
    if(isnan(low_price), NULL, low_price) AS low_price,
    if(isnan(close_price), NULL, close_price) AS close_price)
"""
RENAMED_VALUES = """
    bar_open open_price, bar_high high_price, bar_low low_price, bar_close close_price,
    bar_volume volume
"""
RAW_COLUMNS = "ingest_seq, bar_date, bar_open, bar_high, bar_low, bar_close, bar_volume"
BAR_COLUMNS = (
    "symbol, trade_date, open_price, high_price, low_price, close_price, volume"
)
HISTORY_COLUMNS = f"{BAR_COLUMNS}, pct_change, ma5, ma20, vol_ma5, signal"

BATCH_BARS = f"SELECT ingest_seq, {TRADE_DATE} trade_date, {RENAMED_VALUES}, symbol FROM raw_bars"
FEED_BARS = f"""
    SELECT ingest_seq, snapshot_id, ticker, {SYMBOL} symbol, {TRADE_DATE} trade_date,
        {RENAMED_VALUES}, dividends, stock_splits
    FROM feed_bars
"""
PRICED_BARS = f"SELECT * FROM stock_daily WHERE {IS_PRICED}"

LISTED_FEED_ROWS = "SELECT * FROM feed_bars WHERE ticker IN (FROM universe)"

LATEST_PERIOD_ROWS = f"""
    SELECT feed_bars.* FROM feed_bars JOIN feed_snapshots USING (snapshot_id)
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_snapshots) AND {IN_PERIOD}
"""

FEED_AS_RAW_ROWS = f"SELECT {RAW_COLUMNS}, {SYMBOL} symbol FROM feed_bars"

TICKER_SYMBOLS = f"SELECT DISTINCT ticker, {SYMBOL} symbol FROM feed_bars"

RENAMED_ROWS = (
    f"SELECT ingest_seq, bar_date trade_date, {RENAMED_VALUES}, symbol FROM raw_bars"
)

TRADE_DATES = f"SELECT ingest_seq, bar_date, {TRADE_DATE} trade_date FROM raw_bars"

ROUNDED_PRICES = f"""
    SELECT ingest_seq, {round_half_even_sql("bar_open")} bar_open, {round_half_even_sql("bar_high")} bar_high,
        {round_half_even_sql("bar_low")} bar_low, {round_half_even_sql("bar_close")} bar_close
    FROM raw_bars
"""

COMPLETE_ROWS = f"SELECT * FROM ({BATCH_BARS}) WHERE {HAS_CLOSE} AND volume IS NOT NULL"

POSITIVE_CLOSE_ROWS = (
    f"SELECT * FROM ({BATCH_BARS}) WHERE {HAS_CLOSE} AND close_price > 0"
)

DEDUPLICATED_ROWS = f"""
    SELECT * FROM ({BATCH_BARS})
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingest_seq) = 1
"""

CLEANED_BATCH = clean_bars_sql(BATCH_BARS)

SORTED_BATCH = f"{CLEANED_BATCH} ORDER BY symbol NULLS LAST, trade_date NULLS LAST"

PROCESSED_BATCH = f"SELECT {HISTORY_COLUMNS} FROM ({add_indicators_sql(CLEANED_BATCH)})"

PCT_CHANGES = (
    f"SELECT symbol, trade_date, close_price, pct_change FROM ({PROCESSED_BATCH})"
)

SHORT_AVERAGES = f"SELECT symbol, trade_date, close_price, ma5 FROM ({PROCESSED_BATCH})"

LONG_AVERAGES = f"SELECT symbol, trade_date, close_price, ma20 FROM ({PROCESSED_BATCH})"

VOLUME_AVERAGES = f"SELECT symbol, trade_date, volume, vol_ma5 FROM ({PROCESSED_BATCH})"

SIGNALS = f"SELECT symbol, trade_date, ma5, ma20, signal FROM ({PROCESSED_BATCH})"

BATCH_SYMBOLS = (
    f"SELECT DISTINCT symbol FROM ({CLEANED_BATCH}) WHERE symbol IS NOT NULL ORDER BY 1"
)

BATCH_DATE_RANGE = f"""
    SELECT min(trade_date) first_date, max(trade_date) last_date, count(*) row_count
    FROM ({CLEANED_BATCH})
"""

STORED_KEYS = "SELECT symbol, trade_date FROM stock_daily"

MARKED_BATCH = f"SELECT *, {IS_STORED} is_stored FROM ({CLEANED_BATCH}) b"

NEW_BATCH_ROWS = f"SELECT * FROM ({PROCESSED_BATCH}) b WHERE NOT {IS_STORED}"
