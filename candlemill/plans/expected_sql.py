"""DuckDB SQL that computes each job's expected output from the same tables, for use in tests."""

from candlemill.operators.expected_sql import (
    BAR_COLUMNS,
    BATCH_BARS,
    FEED_BARS,
    HAS_KEY,
    HISTORY_COLUMNS,
    IS_PRICED,
    IS_STORED,
    IS_VALID,
    LATEST_PERIOD_ROWS,
    NEW_BATCH_ROWS,
    PRICED_BARS,
    PROCESSED_BATCH,
    RAW_COLUMNS,
    RENAMED_VALUES,
    SYMBOL,
    TRADE_DATE,
    REPLACE_NAN_PRICES,
    clean_bars_sql,
    add_indicators_sql,
)
from candlemill.sources.expected_sql import (
    STAGED_RAW_ROWS,
    FIRST_SUCCESS_BARS,
    listed_requests_sql,
    recorded_bars_sql,
    recorded_outcomes_sql,
)


def union_with_stored_sql(inserts_sql: str) -> str:
    """Build SQL that unions the stored rows, with null indicators, and the rows of a query."""
    return f"SELECT * FROM stock_daily UNION ALL BY NAME SELECT * FROM ({inserts_sql})"


def _validate_batch_sql(batch_sql: str) -> str:
    return (
        f"SELECT {HISTORY_COLUMNS} FROM ({batch_sql}) QUALIFY min(volume) OVER () >= 0"
    )


def _process_raw_sql(raw_sql: str) -> str:
    bars_sql = f"SELECT ingest_seq, symbol, {TRADE_DATE} trade_date, {RENAMED_VALUES} FROM ({raw_sql})"
    return _validate_batch_sql(add_indicators_sql(clean_bars_sql(bars_sql)))


LATEST_EXTRACT = f"""
    SELECT {RAW_COLUMNS}, {SYMBOL} symbol
    FROM ({LATEST_PERIOD_ROWS}) WHERE ticker IN (FROM universe)
"""

ALL_EXTRACTS = f"""
    SELECT f.* FROM ({FEED_BARS}) f JOIN feed_snapshots USING (snapshot_id)
    WHERE ticker IN (FROM universe) AND trade_date BETWEEN as_of - INTERVAL 3 MONTH AND as_of
"""

TRANSFORMED_BATCH = PROCESSED_BATCH

PROCESSED_STAGED_CSV = _process_raw_sql(STAGED_RAW_ROWS)

HISTORY_AFTER_BATCH = union_with_stored_sql(NEW_BATCH_ROWS)

DAILY_INSERTS = (
    f"SELECT * FROM ({_process_raw_sql(LATEST_EXTRACT)}) b WHERE NOT {IS_STORED}"
)

HISTORY_AFTER_DAILY_RUN = union_with_stored_sql(DAILY_INSERTS)

DAILY_RUN_COUNTS = f"""
    SELECT (SELECT count(*) FROM ({LATEST_EXTRACT})) rows_extracted,
        (SELECT count(*) FROM ({DAILY_INSERTS})) rows_inserted
"""

SCHEDULE_REPORT = f"""
    WITH extracted AS ({ALL_EXTRACTS}),
    batches AS ({clean_bars_sql("FROM extracted", "snapshot_id, symbol, trade_date")}),
    runs AS (
        SELECT snapshot_id, as_of,
            (SELECT count(*) FROM extracted e WHERE e.snapshot_id = r.snapshot_id) rows_extracted,
            (SELECT count(*) FROM batches b WHERE b.snapshot_id = r.snapshot_id) rows_cleaned,
            CASE WHEN snapshot_id NOT IN (SELECT snapshot_id FROM extracted) THEN 'no_data'
                WHEN snapshot_id IN (SELECT snapshot_id FROM batches WHERE volume < 0) THEN 'volume'
            END failure
        FROM feed_snapshots r),
    inserts AS (
        SELECT min(snapshot_id) snapshot_id FROM batches b JOIN runs USING (snapshot_id)
        WHERE failure IS NULL AND NOT {IS_STORED} GROUP BY symbol, trade_date)
    SELECT snapshot_id, as_of, if(failure IS NULL, 'success', 'failed') status, failure,
        rows_extracted, rows_cleaned,
        (SELECT count(*) FROM inserts i WHERE i.snapshot_id = r.snapshot_id) rows_inserted,
        (SELECT count(*) FROM inserts i WHERE i.snapshot_id <= r.snapshot_id)
            + (SELECT count(*) FROM stock_daily) target_rows
    FROM runs r
"""

_ARCHIVE_TO_MERGE = f"""
    SELECT * FROM ({FEED_BARS})
    WHERE ticker IN (FROM universe) AND trade_date IS NOT NULL AND {IS_VALID}
    QUALIFY min(volume) OVER (PARTITION BY snapshot_id) >= 0
"""

BACKFILLED_HISTORY = f"""
    SELECT {HISTORY_COLUMNS} FROM ({add_indicators_sql(clean_bars_sql(_ARCHIVE_TO_MERGE))})
"""

REBUILT_HISTORY = f"""
    SELECT * FROM ({add_indicators_sql(PRICED_BARS)})
    UNION ALL BY NAME SELECT *, 'NEUTRAL' signal FROM stock_daily WHERE NOT {IS_PRICED}
"""

_CONTINUED_SERIES = f"""
    SELECT *, false is_new FROM ({PRICED_BARS})
    UNION ALL
    SELECT {BAR_COLUMNS}, true FROM ({clean_bars_sql(f"FROM ({BATCH_BARS}) WHERE {IS_PRICED}")}) b
    WHERE NOT {IS_STORED}
"""

CONTINUED_ROWS = f"""
    SELECT {HISTORY_COLUMNS} FROM ({add_indicators_sql(_CONTINUED_SERIES)}) WHERE is_new
"""

MERGED_HISTORY = f"""
    WITH latest AS (
        SELECT * {REPLACE_NAN_PRICES} FROM ({FEED_BARS}) WHERE {IS_PRICED} AND volume >= 0
        QUALIFY row_number() OVER (
            PARTITION BY symbol, trade_date ORDER BY snapshot_id DESC, ingest_seq) = 1),
    changes AS (SELECT {BAR_COLUMNS} FROM latest EXCEPT SELECT {BAR_COLUMNS} FROM stock_daily)
    SELECT *, if({IS_STORED}, 'updated', 'inserted') outcome FROM changes b
    UNION ALL
    SELECT *, 'unchanged' FROM stock_daily ANTI JOIN changes USING (symbol, trade_date)
"""

YEARLY_TOTALS = """
    SELECT year(trade_date)::INT trade_year, count(*) row_count, count(DISTINCT symbol) symbols,
        sum(volume)::BIGINT total_volume, min(trade_date) first_date, max(trade_date) last_date
    FROM stock_daily GROUP BY 1
"""

_FETCHES = " UNION ALL ".join(
    f"SELECT {fetch_no} fetch_no, * FROM ({recorded_outcomes_sql(listed_requests_sql(6), fetch_no)})"
    for fetch_no in (1, 2, 3, 4)
)

_LIVE_EXTRACT = f"""
    WITH fetches AS ({_FETCHES}),
    successes AS (
        SELECT fetch_no FROM fetches GROUP BY fetch_no
        HAVING bool_or(outcome = 'ok') AND NOT bool_or(outcome = 'failed'))
    SELECT *, {SYMBOL} symbol, row_number() OVER (ORDER BY ticker, quote_id) ingest_seq
    FROM (SELECT * EXCLUDE (trade_date), trade_date::VARCHAR bar_date
          FROM ({recorded_bars_sql(listed_requests_sql(6))}))
    WHERE ticker IN (
        SELECT ticker FROM fetches
        WHERE outcome = 'ok' AND fetch_no = (SELECT min(fetch_no) FROM successes))
"""

LIVE_INSERTS = (
    f"SELECT * FROM ({_process_raw_sql(_LIVE_EXTRACT)}) b WHERE NOT {IS_STORED}"
)

LANDED_SNAPSHOT = f"""
    WITH run AS (SELECT timezone('Asia/Ho_Chi_Minh', min(requested_at)) run_ts FROM feed_responses)
    SELECT row_number() OVER (ORDER BY request_id, bar_pos)
            + (SELECT coalesce(max(ingest_seq), 0) FROM feed_bars) ingest_seq,
        1 + greatest((SELECT coalesce(max(snapshot_id), 0) FROM feed_bars),
            (SELECT coalesce(max(snapshot_id), 0) FROM feed_snapshots)) snapshot_id,
        ticker, strftime(timezone('Asia/Ho_Chi_Minh', bar_ts), '%Y-%m-%d %H:%M:%S+07:00') bar_date,
        bar_open, bar_high, bar_low, bar_close, bar_volume,
        NULL::DOUBLE dividends, NULL::DOUBLE stock_splits, run_ts::DATE as_of, run_ts
    FROM ({FIRST_SUCCESS_BARS}), run
    WHERE run_ts NOT IN (SELECT run_ts FROM feed_snapshots)
"""

_MISSING_DAYS = f"""
    WITH dated AS (FROM stock_daily WHERE {HAS_KEY})
    SELECT symbol, trade_date
    FROM (SELECT symbol, min(trade_date) first_day, max(trade_date) last_day FROM dated GROUP BY 1)
    JOIN (SELECT DISTINCT trade_date FROM dated) ON trade_date BETWEEN first_day AND last_day
    EXCEPT SELECT symbol, trade_date FROM dated
"""

_GAP_REQUESTS = f"""
    SELECT ticker, min(trade_date) first_day, max(trade_date) last_day
    FROM (SELECT DISTINCT ticker, {SYMBOL} symbol FROM universe) JOIN ({_MISSING_DAYS}) USING (symbol)
    GROUP BY ticker
"""

GAP_REPAIR_OUTCOMES = f"""
    WITH fetched AS (SELECT *, {SYMBOL} symbol FROM ({recorded_outcomes_sql(_GAP_REQUESTS)})),
    fills AS (
        SELECT * {REPLACE_NAN_PRICES}
        FROM (SELECT ticker, quote_id, symbol, trade_date, {RENAMED_VALUES}
              FROM ({recorded_bars_sql(_GAP_REQUESTS)}) JOIN fetched USING (ticker)
              WHERE outcome = 'ok')
        WHERE {IS_PRICED} AND volume >= 0
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ticker, quote_id) = 1)
    SELECT symbol, trade_date,
        CASE WHEN close_price IS NOT NULL THEN 'filled'
            WHEN symbol NOT IN (SELECT symbol FROM fetched) THEN 'not_configured'
            WHEN symbol IN (SELECT symbol FROM fetched WHERE outcome = 'failed') THEN 'fetch_failed'
            ELSE 'unavailable' END outcome,
        open_price, high_price, low_price, close_price, volume
    FROM ({_MISSING_DAYS}) LEFT JOIN fills USING (symbol, trade_date)
"""
