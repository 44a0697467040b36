"""Quote response processing: select each request's final attempt and extract its bars."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    last,
    posexplode,
    row_number,
    when,
)

from candlemill.functions.dates import to_local_date
from candlemill.functions.series import full_partition_frame, cumulative_frame
from candlemill.functions.symbols import symbol_of
from candlemill.operators.ordering import with_sort_position
from candlemill.schemas import RAW_VALUES
from candlemill.settings import DEFAULTS, Settings

# Maximum number of attempts per request, including the first.
MAX_ATTEMPTS = 3


def delivered_bar_count() -> Column:
    """Return the number of bars in an attempt's response, or 0 if it raised an error."""
    has_response = col("error_text").isNull() & col("bars").isNotNull()
    return when(has_response, array_size("bars")).otherwise(0).cast("long")


def get_request_outcomes(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Classify each request as ``ok`` (returned bars), ``empty`` or ``failed``.

    ``last_error`` is the latest error up to the final attempt, even if a retry then succeeded.
    """
    counts_df = responses.withColumn("bar_count", delivered_bar_count()).drop("bars")
    outcome = (
        when(col("bar_count") > 0, "ok")
        .when(col("error_text").isNotNull(), "failed")
        .otherwise("empty")
    )
    return _select_final_attempts(counts_df, max_attempts).select(
        "request_id",
        "ticker",
        outcome.alias("outcome"),
        col("attempt").alias("attempts"),
        "bar_count",
        "last_error",
    )


def extract_delivered_bars(
    responses: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Explode the bars of each request's first successful attempt, adding symbol and local date."""
    responses_with_counts = responses.withColumn("bar_count", delivered_bar_count())
    return (
        _select_final_attempts(responses_with_counts, max_attempts)
        .filter(col("bar_count") > 0)
        .select("request_id", "ticker", posexplode("bars").alias("bar_pos", "bar"))
        .select(
            "request_id",
            "bar_pos",
            "ticker",
            symbol_of("ticker", settings.ticker_suffix).alias("symbol"),
            to_local_date("bar.bar_ts", settings.exchange_zone).alias("trade_date"),
            *(f"bar.{name}" for name in (*RAW_VALUES, "bar_ts")),
        )
    )


def add_ingest_seq(bars: DataFrame) -> DataFrame:
    """Add a 1-based ``ingest_seq`` to :func:`extract_delivered_bars` rows, by request and position."""
    return with_sort_position(bars, "ingest_seq", "request_id", "bar_pos")


def to_feed_rows(bars: DataFrame) -> DataFrame:
    """Convert :func:`extract_delivered_bars` output to feed rows, sequenced by request and position."""
    bar_date = col("trade_date").cast("string").alias("bar_date")
    df = add_ingest_seq(
        bars.select("request_id", "bar_pos", "ticker", bar_date, *RAW_VALUES)
    )
    return df.select("ingest_seq", "ticker", "bar_date", *RAW_VALUES)


def _attempt_window() -> WindowSpec:
    return Window.partitionBy("request_id").orderBy("response_id")


def _select_final_attempts(responses: DataFrame, max_attempts: int) -> DataFrame:
    """Keep each request's first successful attempt, or else its last, within ``max_attempts``.

    Spark also applies the row number limit before the shuffle, so a request with a very large
    number of retries does not cause data skew.
    """
    window = _attempt_window()
    attempts_df = responses.withColumn("attempt", row_number().over(window)).filter(
        col("attempt") <= max_attempts
    )
    first_success = F.min(when(col("bar_count") > 0, col("attempt"))).over(
        full_partition_frame(window)
    )
    return attempts_df.withColumns(
        {
            "deciding": coalesce(
                first_success, F.max("attempt").over(full_partition_frame(window))
            ),
            "last_error": last("error_text", ignorenulls=True).over(
                cumulative_frame(window)
            ),
        }
    ).filter(col("attempt") == col("deciding"))
