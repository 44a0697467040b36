import dataclasses
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from candlemill import LoadError, ParquetHistory, StorageError
from candlemill.operators.indicators import process
from candlemill.operators.keys import DateSpan
from candlemill.sinks.database import trial_database
from tests.builders import day, raw, stored, values

FULL_DATE_SPAN = DateSpan(day(-400), day(400), undated=True)


@pytest.fixture
def database(spark):
    with trial_database(spark) as table:
        table.create()
        yield table


@pytest.fixture(params=["history", "database"])
def target(request):
    return request.getfixturevalue(request.param)


def make_rising_bars(spark, days, close_overrides=None):
    closes = {n: 100.0 + n for n in days} | (close_overrides or {})
    return process(raw(spark, [("UP", n, close, 10) for n, close in closes.items()]))


@dataclasses.dataclass
class PartialWriteHistory:
    """History wrapper whose first `failures` appends write one row and raise StorageError."""

    real: ParquetHistory
    failures: int

    def read(self, span):
        return self.real.read(span)

    def append(self, df):
        self.failures -= 1
        self.real.append(df.limit(1) if self.failures >= 0 else df)
        if self.failures >= 0:
            raise StorageError("connection lost")


def test_create_allows_keys_differing_by_trailing_space_but_rejects_duplicates(
    spark, database
):
    df = stored(spark, {"A": [1], "A ": [1]})
    padded_table, duplicate_table = (
        dataclasses.replace(database, table=name) for name in ("one", "two")
    )
    padded_table.create(df)
    assert values(padded_table.read(FULL_DATE_SPAN), "symbol") == ["A", "A "]
    with pytest.raises(LoadError, match="could not create"):
        duplicate_table.create(df.union(df))


def test_append_from_many_partitions_writes_one_file_per_year(spark, history):
    history.append(stored(spark, {"A": range(1, 800)}).repartition(20))
    assert len(history.read().inputFiles()) == 3


def test_database_rejects_duplicate_key(spark, database):
    batch_df = make_rising_bars(spark, [0])
    database.append(batch_df)
    with pytest.raises(Exception, match="duplicate key"):
        database.append(batch_df.withColumn("close_price", lit(2.0)))


def test_repr_omits_credentials(database):
    # Dummy password.
    table = dataclasses.replace(
        database, url="jdbc:x;pw=hunter", properties={"password": "hunter"}
    )
    assert "hunter" not in repr(table)
