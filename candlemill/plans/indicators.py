"""Jobs that repair or prevent null indicators caused by the warm-up period.

The daily load computes indicators from its own batch only and never updates rows, so bars near
the start of a batch keep null moving averages permanently. ``rebuild`` repairs those rows, and
``append_incremental`` avoids the problem at load time.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from candlemill.frames import cached, checkpointed
from candlemill.operators.clean import clean, is_priced, filter_priced_bars, to_bars
from candlemill.operators.indicators import LONG_LENGTH, add_indicators
from candlemill.operators.keys import DateSpan, new_rows
from candlemill.operators.warmup import get_warmup_bars
from candlemill.schemas import BARS, HISTORY, KEY
from candlemill.settings import DEFAULTS, Settings
from candlemill.sinks.parquet import ParquetHistory

log = logging.getLogger(__name__)


def rebuild(stored: DataFrame, target: ParquetHistory) -> None:
    """Recompute all indicators over each symbol's full history and write them to ``target``.

    ``stored`` may be ``target.read()``. Rows without a key or a valid close are kept with null
    indicators and are excluded from other rows' moving averages.
    """
    flagged_bars = stored.select(*BARS.names).withColumn("priced", is_priced())
    target.replace_years(
        add_indicators(flagged_bars, within=["priced"], applies=col("priced"))
    )


def compute_incremental_indicators(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Clean ``bars`` and return the new ones, with indicators warmed up from the stored bars.

    Late-arriving bars are ordered by trade date, and stored values take precedence for existing
    keys. The key lookup is limited to the batch's date range, and only the warm-up bars for the
    new keys are sorted.
    """
    with cached(clean(filter_priced_bars(bars)).select(*BARS.names)) as incoming:
        new_bars = checkpointed(
            new_rows(incoming, stored.filter(DateSpan.of(incoming).holds_date()))
        )
    warmup_bars = get_warmup_bars(stored, new_bars, LONG_LENGTH - 1).select(
        *KEY, "close_price", "volume"
    )
    series = new_bars.withColumn("is_new", lit(True)).unionByName(
        warmup_bars, allowMissingColumns=True
    )
    return add_indicators(series).filter("is_new").select(*HISTORY.names)


def append_incremental(
    raw: DataFrame, history: ParquetHistory, settings: Settings = DEFAULTS
) -> int:
    """Append the bars from :func:`compute_incremental_indicators` and return the row count."""
    with cached(
        compute_incremental_indicators(
            to_bars(raw, settings.exchange_zone), history.read()
        )
    ) as new_bars:
        rows_inserted = new_bars.count()
        if rows_inserted:
            history.append(new_bars)
    log.info("inserted %d rows", rows_inserted)
    return rows_inserted
