"""Reference DuckDB SQL that computes the source queries' expected results from the same tables."""

from candlemill.operators.expected_sql import RAW_COLUMNS, SYMBOL
from candlemill.sources.tables import RECORDED_ON


def listed_requests_sql(months: int) -> str:
    """Build SQL for one request per listed ticker, covering ``months`` up to the recording date."""
    return f"""
    SELECT DISTINCT ticker, DATE '{RECORDED_ON}' last_day,
        last_day - INTERVAL {months} MONTH first_day
    FROM universe WHERE ticker IS NOT NULL
    """


def recorded_bars_sql(requests_sql: str) -> str:
    """Build SQL for the recorded bars between each request's ``first_day`` and ``last_day``."""
    return f"""
    SELECT q.*, timezone('Asia/Ho_Chi_Minh', bar_ts)::DATE trade_date
    FROM quote_bars q JOIN ({requests_sql}) USING (ticker)
    WHERE trade_date BETWEEN first_day AND last_day
    """


def recorded_outcomes_sql(requests_sql: str, fetch_no: int = 1) -> str:
    """Build SQL for the outcome of each ticker's request to the recorded source."""
    return f"""
    WITH held AS (SELECT ticker, count(*) bars FROM ({recorded_bars_sql(requests_sql)}) GROUP BY ticker),
    faults AS (
        FROM quote_faults WHERE fetch_no = {fetch_no}
        QUALIFY row_number() OVER (PARTITION BY ticker, attempt_no ORDER BY fault_id) = 1),
    calls AS (
        SELECT ticker, attempt_no, error_text, if(fault_id IS NULL, coalesce(bars, 0), 0) bar_count
        FROM (SELECT ticker, unnest([1, 2, 3]) attempt_no FROM ({requests_sql}))
        LEFT JOIN held USING (ticker) LEFT JOIN faults USING (ticker, attempt_no))
    SELECT dense_rank() OVER (ORDER BY ticker) request_id, ticker,
        CASE WHEN bar_count > 0 THEN 'ok' WHEN error_text IS NULL THEN 'empty' ELSE 'failed' END
            AS outcome,
        attempt_no attempts, bar_count,
        last_value(error_text IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY attempt_no)
            AS last_error
    FROM calls
    QUALIFY attempt_no = min(if(bar_count > 0, attempt_no, 3)) OVER (PARTITION BY ticker)
    """


LISTED_TICKER_OUTCOMES = recorded_outcomes_sql(listed_requests_sql(3))

_ATTEMPTS = """
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY response_id) attempt,
        error_text IS NULL AND coalesce(len(bars), 0) > 0 delivers
    FROM feed_responses QUALIFY attempt <= 3
"""

REQUEST_OUTCOMES = f"""
    WITH tried AS ({_ATTEMPTS}),
    deciding AS (
        FROM tried
        QUALIFY row_number() OVER (
            PARTITION BY request_id ORDER BY delivers DESC, if(delivers, attempt, -attempt)) = 1)
    SELECT request_id, ticker,
        CASE WHEN delivers THEN 'ok' WHEN error_text IS NULL THEN 'empty' ELSE 'failed' END outcome,
        attempt::INT attempts, if(delivers, len(bars), 0) bar_count,
        (SELECT max_by(t.error_text, t.attempt) FROM tried t
         WHERE t.request_id = d.request_id AND t.attempt <= d.attempt AND t.error_text IS NOT NULL
        ) last_error
    FROM deciding d
"""

FIRST_SUCCESS_BARS = f"""
    WITH winners AS (
        FROM ({_ATTEMPTS}) WHERE delivers
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1)
    SELECT request_id, (place - 1)::INT bar_pos, ticker, {SYMBOL} symbol,
        timezone('Asia/Ho_Chi_Minh', bar.bar_ts)::DATE trade_date,
        bar.bar_open, bar.bar_high, bar.bar_low, bar.bar_close, bar.bar_volume, bar.bar_ts
    FROM (SELECT *, unnest(bars) bar, generate_subscripts(bars, 1) place FROM winners)
"""

DELIVERED_BARS = f"SELECT * EXCLUDE (ticker, bar_ts) FROM ({FIRST_SUCCESS_BARS})"

DELIVERED_FEED_ROWS = f"""
    SELECT row_number() OVER (ORDER BY request_id, bar_pos) ingest_seq, ticker,
        trade_date::VARCHAR bar_date, bar_open, bar_high, bar_low, bar_close, bar_volume
    FROM ({FIRST_SUCCESS_BARS})
"""

PARSED_LINES = r"""
    WITH split AS (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) parts
        FROM raw_csv_lines WHERE line_text NOT IN ('', 'Date,Open,High,Low,Close,Volume,symbol')),
    unquoted AS (
        SELECT *, [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN parts] f
        FROM split),
    judged AS (
        SELECT *, try_cast(split_part(f[6], '.', 1) AS BIGINT) volume,
            len(f) = 7 AND array_to_string(parts, ',') = line_text
            AND list_bool_and([
                p IS NULL OR regexp_full_match(p, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                FOR p IN f[2:5]])
            AND (f[6] IS NULL OR regexp_full_match(f[6], '[+-]?\d+(\.0*)?') AND volume IS NOT NULL)
            AS well_formed
        FROM unquoted)
    SELECT line_id, file_name, well_formed, if(well_formed, f[1], NULL) bar_date,
        if(well_formed, f[2], NULL)::DOUBLE bar_open, if(well_formed, f[3], NULL)::DOUBLE bar_high,
        if(well_formed, f[4], NULL)::DOUBLE bar_low, if(well_formed, f[5], NULL)::DOUBLE bar_close,
        if(well_formed, volume, NULL) bar_volume, if(well_formed, f[7], NULL) symbol
    FROM judged
"""

STAGED_RAW_ROWS = f"""
    SELECT {RAW_COLUMNS}, symbol
    FROM (SELECT *, line_id ingest_seq FROM ({PARSED_LINES}) WHERE well_formed)
"""

COMBINED_RAW_BATCHES = (
    f"SELECT * FROM raw_bars UNION ALL BY NAME SELECT * FROM ({STAGED_RAW_ROWS})"
)
