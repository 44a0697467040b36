"""Bar history stored in a relational database and accessed over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.errors import LoadError
from candlemill.operators.keys import DateSpan
from candlemill.schemas import HISTORY, KEY

# The target table and the number of rows per JDBC insert batch.
TABLE_NAME = "stock_daily"
INSERT_BATCH_ROWS = 500

# The Spark config key for the JDBC URL used by trial loads.
TRIAL_URL_CONFIG_KEY = "spark.candlemill.trial.jdbc.url"

_SQL_TYPES = {
    "string": "VARCHAR(800)",
    "date": "DATE",
    "double": "DOUBLE PRECISION",
    "long": "BIGINT",
}

# Generated symbol length columns for dialects that ignore trailing spaces in string comparisons.
_LENGTH_COLUMNS = {
    "derby": 'INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH("symbol"))',
    "sqlserver": 'AS DATALENGTH("symbol") PERSISTED',
}
_SQLSTATE_DATABASE_DROPPED = "08006"


@dataclass(frozen=True)
class DatabaseHistory:
    """A table with the twelve history columns and a unique constraint on symbol and date.

    ``properties`` holds connection properties, such as ``user`` and ``password``. Reads and writes
    use at most ``connections`` connections. Spark commits each separately, so a failed append may
    leave a partial write; the unique constraint prevents a retried task from inserting duplicates.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str = TABLE_NAME
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = INSERT_BATCH_ROWS

    def create(self, initial_rows: DataFrame | None = None) -> None:
        """Create the table, adding the unique key after any initial rows for a much faster load.

        Loads never create a table themselves, since Spark would leave out the unique key. Where the
        database ignores trailing spaces, the key includes a generated ``symbol_length``, so that
        "A" and "A " remain distinct. Raises :class:`LoadError` on failure.
        """
        dialect = self.url.removeprefix("jdbc:").partition(":")[0]
        types = dict(_SQL_TYPES)
        if dialect == "sqlserver":
            types["string"] = "NVARCHAR(800) COLLATE Latin1_General_BIN2"
        column_defs = [
            f'"{column.name}" {types[column.dataType.typeName()]}'
            + (" NOT NULL" if column.name in KEY else "")
            for column in HISTORY
        ]
        key_cols = ['"trade_date"', '"symbol"']
        if dialect in _LENGTH_COLUMNS:
            column_defs.append(f'"symbol_length" {_LENGTH_COLUMNS[dialect]}')
            key_cols.append('"symbol_length"')
        try:
            self._execute(f"CREATE TABLE {self.table} ({', '.join(column_defs)})")
            if initial_rows is not None:
                self.append(initial_rows)
            self._execute(
                f"ALTER TABLE {self.table} ADD UNIQUE ({', '.join(key_cols)})"
            )
        except (PySparkException, Py4JError) as error:
            raise LoadError(
                f"could not create the table {self.table}: {error}"
            ) from error

    def read(self, span: DateSpan) -> DataFrame:
        """Read the rows in a date range, with filter pushdown and JDBC partitioning by date."""
        reader = self.spark.read.format("jdbc").options(
            **self._options(), fetchsize=10_000
        )
        if span.first is not None:
            reader = reader.options(
                partitionColumn="trade_date",
                lowerBound=span.first.isoformat(),
                upperBound=span.last.isoformat(),
            )
        typed_cols = (
            col(column.name).cast(column.dataType).alias(column.name)
            for column in HISTORY
        )
        return reader.load().select(*typed_cols).filter(span.holds_date())

    def append(self, df: DataFrame) -> None:
        """Insert rows. The database fills any missing columns with null."""
        output = df.select(*(name for name in HISTORY.names if name in df.columns))
        writer = output.write.format("jdbc").options(
            **self._options(), batchsize=self.batch_rows
        )
        writer.mode("append").save()

    def _options(self) -> dict:
        overrides = {
            "url": self.url,
            "dbtable": self.table,
            "numPartitions": self.connections,
        }
        return {**self.properties, **overrides}

    def _execute(self, sql: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().execute(sql)


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[DatabaseHistory]:
    """Yield a :class:`DatabaseHistory` for a trial load, without creating its table.

    If ``spark.candlemill.trial.jdbc.url`` is set, that database is used and the table is left for
    inspection. Otherwise an embedded database is used and dropped on exit.
    """
    url = spark.conf.get(TRIAL_URL_CONFIG_KEY, None)
    if url:
        yield DatabaseHistory(spark, url, f"{TABLE_NAME}_{uuid.uuid4().hex}")
    else:
        with embedded_database(spark) as embedded_url:
            yield DatabaseHistory(spark, embedded_url)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of a new in-memory Derby database, which is dropped on exit.

    It opens no port and is visible only to this JVM, so it requires Spark local mode; a cluster
    needs the URL of a database server instead.
    """
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:candlemill-{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield url
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop by raising an exception.
            if error.java_exception.getSQLState() != _SQLSTATE_DATABASE_DROPPED:
                raise
