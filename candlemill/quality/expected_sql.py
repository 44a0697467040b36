"""DuckDB SQL that computes the expected quality reports from the same tables, for the tests."""

from candlemill.operators.expected_sql import (
    BATCH_BARS,
    CLEANED_BATCH,
    FEED_BARS,
    HAS_CLOSE,
    HAS_KEY,
    IS_PRICED,
    IS_STORED,
    IS_VALID,
    PRICED_BARS,
    SYMBOL,
    REPLACE_NAN_PRICES,
    clean_bars_sql,
    add_indicators_sql,
)
from candlemill.plans.expected_sql import ALL_EXTRACTS

_SNAPSHOT_KEY = "snapshot_id, symbol, trade_date"

VALIDATION_REPORTS_BY_STAGE = f"""
    WITH feed AS ({FEED_BARS}),
    staged AS (
        SELECT 'raw' stage, * FROM feed
        UNION ALL SELECT 'filtered', * FROM feed WHERE {IS_VALID}
        UNION ALL SELECT 'cleaned', * FROM ({clean_bars_sql("FROM feed", _SNAPSHOT_KEY)})),
    stages AS (SELECT DISTINCT snapshot_id, unnest(['raw', 'filtered', 'cleaned']) stage FROM feed),
    counted AS (
        SELECT snapshot_id, stage,
            count(*) FILTER (close_price <= 0) bad_prices, count(*) FILTER (volume < 0) bad_volumes,
            count(ingest_seq) - count(DISTINCT (symbol, trade_date)) FILTER (ingest_seq IS NOT NULL)
                AS duplicates,
            count(ingest_seq) row_count, count(DISTINCT symbol) symbols,
            min(trade_date) first_date, max(trade_date) last_date
        FROM stages LEFT JOIN staged USING (snapshot_id, stage) GROUP BY ALL)
    SELECT *, CASE WHEN bad_prices > 0 THEN 'price' WHEN bad_volumes > 0 THEN 'volume'
        WHEN duplicates > 0 THEN 'duplicates' ELSE 'ok' END verdict
    FROM counted
"""

DROPPED_ROWS_BY_CAUSE = f"""
    SELECT snapshot_id, count(*) rows_before,
        count(*) FILTER (NOT {HAS_CLOSE} OR volume IS NULL) dropped_missing,
        count(*) FILTER (close_price <= 0 AND volume IS NOT NULL) dropped_price,
        count(DISTINCT (symbol, trade_date)) FILTER ({IS_VALID}) rows_after,
        rows_before - dropped_missing - dropped_price - rows_after dropped_duplicate,
        rows_after < rows_before warn
    FROM ({FEED_BARS}) GROUP BY snapshot_id
"""

MISSING_CLOSE_RATES = f"""
    SELECT snapshot_id, ticker, count(*) row_count,
        count(*) FILTER (NOT {HAS_CLOSE}) missing_closes,
        missing_closes / row_count * 100 missing_pct, missing_closes * 20 > row_count warn
    FROM ({FEED_BARS}) GROUP BY GROUPING SETS ((snapshot_id, ticker), (snapshot_id))
"""

DUPLICATE_KEYS = f"""
    SELECT {_SNAPSHOT_KEY}, count(*) - 1 surplus,
        count(DISTINCT (open_price, high_price, low_price, close_price, volume)) variants,
        min(ingest_seq) first_seq, max(ingest_seq) last_seq
    FROM (SELECT * {REPLACE_NAN_PRICES} FROM ({FEED_BARS})) GROUP BY ALL HAVING count(*) > 1
"""

REJECTED_ROWS = f"""
    SELECT b.ingest_seq, b.symbol, b.trade_date, b.close_price bar_close, b.volume bar_volume,
        CASE WHEN b.close_price IS NULL OR isnan(b.close_price) THEN 'missing_close'
            WHEN b.volume IS NULL THEN 'missing_volume'
            WHEN b.close_price <= 0 THEN 'price' ELSE 'duplicate' END reason,
        k.ingest_seq kept_seq
    FROM ({BATCH_BARS}) b LEFT JOIN ({CLEANED_BATCH}) k
        ON k.symbol IS NOT DISTINCT FROM b.symbol AND k.trade_date IS NOT DISTINCT FROM b.trade_date
    WHERE b.ingest_seq IS DISTINCT FROM k.ingest_seq
"""

SKIPPED_TICKERS = """
    WITH seen AS (SELECT DISTINCT snapshot_id, ticker FROM feed_bars),
    due AS (
        SELECT DISTINCT ticker, unnest((SELECT list(snapshot_id) FROM feed_snapshots)) snapshot_id
        FROM universe WHERE ticker IS NOT NULL)
    SELECT snapshot_id, ticker,
        (SELECT max(s.snapshot_id) FROM seen s
         WHERE s.ticker = due.ticker AND s.snapshot_id < due.snapshot_id) last_seen_snapshot
    FROM due ANTI JOIN seen USING (snapshot_id, ticker)
"""

EXTRACT_SUMMARIES = f"""
    SELECT snapshot_id, count(ingest_seq) rows_extracted, count(DISTINCT symbol) symbols,
        (SELECT count(DISTINCT ticker) FROM universe) - count(DISTINCT ticker) tickers_skipped,
        min(trade_date) first_date, max(trade_date) last_date
    FROM feed_snapshots LEFT JOIN ({ALL_EXTRACTS}) USING (snapshot_id) GROUP BY snapshot_id
"""

SYMBOL_DIRECTORY = f"""
    SELECT symbol, row_number() OVER (ORDER BY symbol) sort_pos, count(*) row_count,
        count(DISTINCT snapshot_id) snapshots, count(DISTINCT trade_date) trade_days,
        min(trade_date) first_date, max(trade_date) last_date
    FROM ({FEED_BARS}) GROUP BY symbol
"""

VERSION_HISTORY = f"""
    WITH marked AS (
        SELECT *, close_price IS DISTINCT FROM lag(close_price) OVER deliveries
            OR volume IS DISTINCT FROM lag(volume) OVER deliveries AS differs
        FROM ({clean_bars_sql(FEED_BARS, _SNAPSHOT_KEY)}) WHERE {HAS_KEY}
        WINDOW deliveries AS (PARTITION BY symbol, trade_date ORDER BY snapshot_id)),
    numbered AS (
        SELECT *, sum(differs::INT) OVER (PARTITION BY symbol, trade_date ORDER BY snapshot_id)::INT
            AS version_no
        FROM marked)
    SELECT symbol, trade_date, version_no, close_price, volume, min(snapshot_id) from_snapshot,
        lead(min(snapshot_id)) OVER (PARTITION BY symbol, trade_date ORDER BY version_no)
            AS to_snapshot,
        count(*) times_seen
    FROM numbered GROUP BY symbol, trade_date, version_no, close_price, volume
"""

_SNAPSHOT_SIGNALS = add_indicators_sql(
    clean_bars_sql(f"FROM ({FEED_BARS}) WHERE {IS_PRICED}", _SNAPSHOT_KEY),
    "snapshot_id, symbol",
)

REPAINTED_SIGNALS = f"""
    SELECT symbol, trade_date, told[1] first_signal, told[-1] last_signal, len(told) snapshots,
        len([i FOR i IN range(1, len(told)) IF told[i] <> told[i + 1]]) flips
    FROM (
        SELECT symbol, trade_date, list(signal ORDER BY snapshot_id) told
        FROM ({_SNAPSHOT_SIGNALS}) WHERE ma20 IS NOT NULL GROUP BY ALL)
    WHERE list_unique(told) > 1
"""

LATE_ARRIVALS = f"""
    WITH sent AS (
        SELECT * FROM ({FEED_BARS}) JOIN feed_snapshots USING (snapshot_id)
        WHERE {IS_VALID} AND {HAS_KEY}),
    firsts AS (
        SELECT symbol, trade_date, min(snapshot_id) first_snapshot,
            (min_by(as_of, snapshot_id) - trade_date)::INT delay_days
        FROM sent GROUP BY symbol, trade_date),
    reach AS (SELECT symbol, snapshot_id, max(trade_date) newest FROM sent GROUP BY ALL)
    SELECT symbol, trade_date, first_snapshot, min(snapshot_id) overtaken_in, delay_days
    FROM firsts JOIN reach USING (symbol)
    WHERE snapshot_id < first_snapshot AND newest > trade_date GROUP BY ALL
"""

RANGE_VIOLATIONS = f"""
    SELECT * FROM (
        SELECT symbol, trade_date, unnest([
            if(NOT {HAS_KEY}, 'null_key', NULL),
            if(least(open_price, high_price, low_price, close_price) <= 0, 'price', NULL),
            if(volume < 0, 'volume', NULL),
            if(list_count([open_price, high_price, low_price, close_price]) < 4,
                'missing_price', NULL),
            if(high_price < low_price, 'high_below_low', NULL),
            if(low_price <= high_price AND (least(open_price, close_price) < low_price
                OR greatest(open_price, close_price) > high_price), 'outside_range', NULL)
        ]) check_name
        FROM (SELECT * {REPLACE_NAN_PRICES} FROM stock_daily))
    WHERE check_name IS NOT NULL
"""

PRICE_OUTLIERS = f"""
    SELECT symbol, trade_date, close_price, median(close_price) OVER around median_close,
        close_price / median_close ratio
    FROM ({PRICED_BARS})
    WINDOW around AS (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
    QUALIFY count(*) OVER around >= 5
        AND (close_price > 1.25 * median_close OR close_price < 0.75 * median_close)
"""

CALENDAR_GAPS = f"""
    WITH steps AS (
        SELECT symbol, trade_date, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date)
            AS previous
        FROM stock_daily WHERE {HAS_KEY}),
    market AS (SELECT DISTINCT trade_date market_day FROM steps)
    SELECT symbol, min(market_day) gap_start, max(market_day) gap_end, count(*) missing_days
    FROM steps JOIN market ON market_day > previous AND market_day < trade_date
    GROUP BY symbol, trade_date
"""

FRESHNESS = f"""
    WITH bars AS ({PRICED_BARS}),
    ends AS (
        SELECT symbol, max(trade_date) last_date, list(close_price ORDER BY trade_date DESC) closes
        FROM bars GROUP BY symbol),
    measured AS (
        SELECT symbol, last_date,
            (SELECT count(DISTINCT trade_date) FROM bars WHERE trade_date > last_date) days_behind,
            coalesce(list_position([c <> closes[1] FOR c IN closes], true) - 1, len(closes))
                AS flat_bars
        FROM ends)
    SELECT *, CASE WHEN last_date IS NULL THEN 'absent' WHEN days_behind > 0 THEN 'lagging'
        WHEN flat_bars >= 5 THEN 'frozen' ELSE 'current' END status
    FROM (SELECT DISTINCT {SYMBOL} symbol FROM universe WHERE ticker IS NOT NULL)
    LEFT JOIN measured USING (symbol)
"""

COMPARED_BARS = f"""
    WITH batch AS (
        SELECT symbol, trade_date, close_price batch_close, volume batch_volume
        FROM ({CLEANED_BATCH}) WHERE {HAS_KEY}),
    known AS (
        SELECT symbol, trade_date, close_price stored_close, volume stored_volume
        FROM stock_daily
        JOIN (SELECT symbol, min(trade_date) since, max(trade_date) until FROM batch GROUP BY ALL)
            USING (symbol)
        WHERE trade_date BETWEEN since AND until)
    SELECT *, CASE WHEN stored_close IS NULL THEN 'batch_only'
        WHEN batch_close IS NULL THEN 'store_only'
        WHEN batch_close = stored_close AND batch_volume = stored_volume THEN 'same'
        ELSE 'changed' END outcome
    FROM batch FULL JOIN known USING (symbol, trade_date)
"""

LOAD_PREVIEW = f"""
    SELECT symbol, count(*) batch_rows, count(*) FILTER (is_stored) already_stored,
        count(*) FILTER (NOT is_stored) new_rows,
        count(*) FILTER (NOT is_stored AND trade_date < stored_until) late_rows, stored_until
    FROM (
        SELECT *, {IS_STORED} is_stored,
            (SELECT max(trade_date) FROM stock_daily s WHERE s.symbol IS NOT DISTINCT FROM b.symbol)
                AS stored_until
        FROM ({CLEANED_BATCH}) b)
    GROUP BY symbol, stored_until
"""

EXACT_CARDINALITY = f"""
    WITH feed AS ({FEED_BARS})
    SELECT snapshot_id, count(*) row_count, count(DISTINCT symbol) symbols,
        count(DISTINCT (symbol, trade_date)) bar_keys,
        (SELECT count(DISTINCT (e.symbol, e.trade_date)) FROM feed e
         WHERE e.snapshot_id <= f.snapshot_id) bar_keys_so_far
    FROM feed f GROUP BY snapshot_id
"""
