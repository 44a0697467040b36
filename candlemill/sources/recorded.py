"""A quote source that replays recorded tables, for testing live jobs offline."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, min_by, sort_array, struct

from candlemill.functions.dates import to_local_date
from candlemill.schemas import RAW_VALUES
from candlemill.settings import EXCHANGE_ZONE
from candlemill.sources.live import (
    EMPTY_BARS,
    Call,
    Fetcher,
    FetchPolicy,
    QuoteError,
    QuoteSource,
)
from candlemill.sources.tables import Tables
from candlemill.storage import unique_shared_path


@dataclass(frozen=True)
class RecordedQuotes(QuoteSource):
    """Replays the recorded ``bars`` for a date range, injecting the failures listed in ``faults``.

    Faults are keyed by ticker, the day's ``fetch_no`` and attempt. A fault with error text raises
    :class:`QuoteError`; one without returns an empty response. If several match a call, the one
    with the lowest ID is used. Spark joins each request to its own bars and faults, so no task
    holds more than one response's data.
    """

    bars: DataFrame
    faults: DataFrame
    fetch_no: int = 1
    zone: str = EXCHANGE_ZONE

    def prepare(self, requests: DataFrame) -> tuple[DataFrame, Call]:
        quote = struct("quote_id", struct("bar_ts", *RAW_VALUES).alias("bar"))
        responses = (
            self.bars.join(requests, "ticker")
            .filter(
                to_local_date("bar_ts", self.zone).between(col("start"), col("end"))
            )
            .groupBy("ticker", "request_id")
            .agg(sort_array(collect_list(quote))["bar"].alias("bars"))
        )
        faults = (
            self.faults.filter(col("fetch_no") == self.fetch_no)
            .groupBy("ticker", "attempt_no")
            .agg(min_by("error_text", "fault_id").alias("error_text"))
            .groupBy("ticker")
            .agg(collect_list(struct("attempt_no", "error_text")).alias("faults"))
        )
        requests_with_faults = requests.join(faults, "ticker", "left")
        return (
            requests_with_faults.join(
                responses.drop("ticker").hint("merge"), "request_id", "left"
            ),
            _replay_response,
        )


def recorded_fetcher(spark: SparkSession, data_dir: str, fetch_no: int = 1) -> Fetcher:
    """Create a fetcher for a data folder's recorded quotes, using all cores and no delays."""
    tables = Tables(spark, data_dir)
    source = RecordedQuotes(tables.quote_bars, tables.quote_faults, fetch_no)
    policy = FetchPolicy(
        spark.sparkContext.defaultParallelism, backoff_sec=0, pause_sec=0
    )
    return Fetcher(source, unique_shared_path(spark, "responses"), policy)


def _replay_response(request: pa.StructScalar, attempt: int) -> pa.StructArray:
    for fault in request["faults"].as_py() or ():
        if fault["attempt_no"] == attempt:
            if fault["error_text"] is None:
                return EMPTY_BARS
            raise QuoteError(fault["error_text"])
    return request["bars"].values if request["bars"].is_valid else EMPTY_BARS
