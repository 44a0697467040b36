"""DuckDB reference queries for testing the final output of the streaming jobs on the same tables."""

from candlemill.operators.expected_sql import (
    BAR_COLUMNS,
    BATCH_BARS,
    FEED_BARS,
    HISTORY_COLUMNS,
    IS_PRICED,
    IS_STORED,
    PRICED_BARS,
    clean_bars_sql,
    add_indicators_sql,
)
from candlemill.plans.expected_sql import ALL_EXTRACTS, union_with_stored_sql

_BATCHES = add_indicators_sql(
    clean_bars_sql(ALL_EXTRACTS, "snapshot_id, symbol, trade_date"),
    "snapshot_id, symbol",
)

HISTORY_AFTER_ALL_SNAPSHOTS = union_with_stored_sql(f"""
    SELECT {HISTORY_COLUMNS}
    FROM (FROM ({_BATCHES}) QUALIFY min(volume) OVER (PARTITION BY snapshot_id) >= 0) b
    WHERE NOT {IS_STORED}
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY snapshot_id) = 1
""")

FIRST_VALID_BARS = (
    f"SELECT {BAR_COLUMNS}, ingest_seq, snapshot_id FROM ({clean_bars_sql(FEED_BARS)})"
)

LIVE_SIGNALS = f"""
    SELECT symbol, trade_date, close_price, ma5, ma20, signal
    FROM ({add_indicators_sql(clean_bars_sql(f"FROM ({BATCH_BARS}) WHERE {IS_PRICED}"))})
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
"""

CORRECTION_ALERTS = f"""
    SELECT ingest_seq, snapshot_id, symbol, trade_date, f.close_price feed_close,
        s.close_price stored_close
    FROM (FROM ({FEED_BARS}) WHERE {IS_PRICED}) f JOIN ({PRICED_BARS}) s USING (symbol, trade_date)
    WHERE 100 * abs(feed_close - stored_close) > stored_close
"""

FETCH_HEALTH = """
    SELECT make_timestamp(epoch_us(requested_at) // 300000000 * 300000000) window_start,
        count(*) attempts, count(error_text) failed,
        count(*) FILTER (error_text IS NULL AND coalesce(len(bars), 0) = 0) empty_answers,
        coalesce(sum(len(bars)) FILTER (error_text IS NULL), 0)::BIGINT bars_received,
        failed / attempts error_rate
    FROM feed_responses GROUP BY 1
"""
