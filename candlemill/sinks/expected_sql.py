"""DuckDB SQL that computes the expected sink query results from the same tables, for the tests."""

from candlemill.operators.expected_sql import PROCESSED_BATCH

RESTORED_BATCH = PROCESSED_BATCH

NUMBERED_BACKUP = f"""
    SELECT *, row_number() OVER (ORDER BY symbol NULLS LAST, trade_date NULLS LAST) row_pos
    FROM ({PROCESSED_BATCH})
"""
