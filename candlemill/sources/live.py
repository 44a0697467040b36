"""Fetching tickers from a quote source, spread over the cluster, with retries and pacing."""

import datetime as dt
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.functions.dates import months_before
from candlemill.operators.extract import get_listed_tickers
from candlemill.operators.ordering import with_sort_position
from candlemill.schemas import FEED_RESPONSES
from candlemill.settings import LOOKBACK_MONTHS
from candlemill.sinks.files import read_stage, write_stage
from candlemill.sources.responses import MAX_ATTEMPTS

# A quote function takes a ticker and the first and last day of a period. It returns the bars of
# that period, indexed by zoned timestamps, with these columns.
QuoteFunction = Callable[[str, dt.date, dt.date], pd.DataFrame]
QUOTE_COLUMNS = ("Open", "High", "Low", "Close", "Volume")

_RESPONSE_SCHEMA = to_arrow_schema(FEED_RESPONSES)
_BAR_TYPE = _RESPONSE_SCHEMA.field("bars").type.value_type
_RESPONSES_PER_BATCH = 500

EMPTY_BARS = pa.array([], _BAR_TYPE)


class QuoteError(Exception):
    """A source's own account of why a call failed, which is recorded word for word."""


class QuoteSource(ABC):
    """Something that answers requests for bars, from inside the tasks of a fetch."""

    @abstractmethod
    def prepare(self, requests: DataFrame) -> tuple[DataFrame, "Call"]:
        """Add to the requests whatever their calls need, and give the function that makes one."""


# A call takes a row of the prepared requests and the attempt's number from 1, and gives its bars.
Call = Callable[[pa.StructScalar, int], pa.StructArray]


@dataclass(frozen=True)
class LiveQuotes(QuoteSource):
    """A source that is reached by calling a function, which executors must be able to import."""

    function: QuoteFunction

    def prepare(self, requests: DataFrame) -> tuple[DataFrame, Call]:
        return requests, self._call

    def _call(self, request: pa.StructScalar, _attempt: int) -> pa.StructArray:
        quotes = self.function(
            *(request[name].as_py() for name in ("ticker", "start", "end"))
        )
        if quotes.empty:
            return EMPTY_BARS
        if quotes.index.tz is None:
            raise ValueError("the timestamps of an answer need a time zone")
        columns = [quotes.index, *(quotes[name] for name in QUOTE_COLUMNS)]
        typed = [
            pa.array(column).cast(field.type)
            for column, field in zip(columns, _BAR_TYPE)
        ]
        return pa.StructArray.from_arrays(typed, fields=list(_BAR_TYPE))


@dataclass(frozen=True)
class FetchPolicy:
    """How hard a quote source may be pressed.

    At most ``connections`` requests are open at a time, and each connection rests ``pause_sec``
    after every ticker. An error or an empty answer is tried again after ``backoff_sec``, and the
    wait doubles with every further attempt.
    """

    connections: int = 8
    attempts: int = MAX_ATTEMPTS
    backoff_sec: float = 2.0
    pause_sec: float = 0.5


@dataclass(frozen=True)
class Fetcher:
    """Asks a source for bars under a policy, and lands the answers in a folder."""

    source: QuoteSource
    landing_dir: str
    policy: FetchPolicy = FetchPolicy()

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Make each request of ``ticker``, ``start`` and ``end``, and return all attempts as saved.

        Requests are numbered in the order of their tickers. A live source does not answer the same
        way twice, so the answers are written before anything uses them: a lost executor then costs
        a read, not a second fetch. Errors become rows instead of failing the task, which would
        fetch all of that task's tickers again.
        """
        numbered = with_sort_position(requests, "request_id", "ticker", "start", "end")
        prepared, call = self.source.prepare(numbered)
        lanes = prepared.repartition(self.policy.connections, "request_id")
        work = partial(_fetch_partition, call=call, policy=self.policy)
        answers = lanes.sortWithinPartitions("request_id").mapInArrow(
            work, FEED_RESPONSES
        )
        write_stage(answers, self.landing_dir)
        return read_stage(requests.sparkSession, self.landing_dir, FEED_RESPONSES)

    def fetch_listed(
        self, universe: DataFrame, as_of: dt.date, months: int = LOOKBACK_MONTHS
    ) -> DataFrame:
        """Fetch each listed ticker once, for the ``months`` calendar months up to ``as_of``."""
        period = {"start": lit(months_before(as_of, months)), "end": lit(as_of)}
        return self.fetch(get_listed_tickers(universe).withColumns(period))


def yfinance_quotes(ticker: str, start: dt.date, end: dt.date) -> pd.DataFrame:
    """A quote function backed by the optional ``yfinance`` package, which executors must have."""
    try:
        import yfinance
    except ImportError as error:
        raise ImportError(
            "install yfinance on the executors or pass another source"
        ) from error
    return yfinance.Ticker(ticker).history(start=start, end=end + dt.timedelta(days=1))


def _fetch_partition(
    batches: Iterator[pa.RecordBatch], call: Call, policy: FetchPolicy
) -> Iterator[pa.RecordBatch]:
    """Work through the requests of one connection."""
    answers = []
    for request in (row for batch in batches for row in batch.to_struct_array()):
        asked = {name: request[name].as_py() for name in ("request_id", "ticker")}
        for earlier, answer in enumerate(_fetch_with_retries(request, call, policy)):
            response_id = asked["request_id"] * policy.attempts + earlier
            answers.append({"response_id": response_id, **asked, **answer})
        if len(answers) >= _RESPONSES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(answers, _RESPONSE_SCHEMA)
            answers = []
        time.sleep(policy.pause_sec)
    yield pa.RecordBatch.from_pylist(answers, _RESPONSE_SCHEMA)


def _fetch_with_retries(
    request: pa.StructScalar, call: Call, policy: FetchPolicy
) -> Iterator[dict]:
    """Call the source until it delivers. An answer of the wrong shape counts as an error."""
    for attempt in range(1, policy.attempts + 1):
        if attempt > 1:
            time.sleep(policy.backoff_sec * 2 ** (attempt - 2))
        answer = {"requested_at": dt.datetime.now(dt.timezone.utc)}
        try:
            bars = call(request, attempt).cast(_BAR_TYPE)
            answer["bars"] = pa.ListArray.from_arrays([0, len(bars)], bars)[0]
        except QuoteError as error:
            answer["error_text"] = str(error)
        except Exception as error:
            answer["error_text"] = f"{type(error).__name__}: {error}"
        yield answer
        if len(answer.get("bars", ())) > 0:
            return
