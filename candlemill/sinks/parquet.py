"""Parquet tables that support rewrites with concurrent readers. See :class:`VersionedFolder`."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when
from pyspark.sql.types import IntegerType, StructType

from candlemill.frames import conform_to_schema, create_local_dataframe
from candlemill.operators.keys import DateSpan, join_null_safe
from candlemill.operators.ordering import key_order
from candlemill.schemas import HISTORY, schema_of
from candlemill.storage import (
    VersionedFolder,
    has_marker,
    mark,
    unique_shared_path,
    size_in_bytes,
    list_visible_names,
)

_PARTITION_SCHEMA = schema_of(version=IntegerType(), trade_year=IntegerType())
_DELTA_MARKER = "_DELTA"


@dataclass(frozen=True)
class StateTable(VersionedFolder):
    """A table that is fully overwritten on each write, such as the current state of a stream.

    A run keeps its last ``retained`` superseded versions for readers that are still using them.
    """

    schema: StructType
    retained: int = field(default=3, kw_only=True)

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        folder = self.current_folder()
        if folder is None:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from :meth:`read`."""
        with self.new_version() as folder:
            conform_to_schema(df, self.schema).write.parquet(folder, mode="append")
        self.remove_own_superseded(self.retained)


@dataclass(frozen=True)
class KeyedStateTable(VersionedFolder):
    """A merge-on-read table with one row per ``key``, whose updates are written as deltas.

    Reads merge the deltas with the latest full snapshot. After ``max_deltas`` deltas, the table is
    compacted into a new snapshot, and the run deletes its own versions older than the previous one.
    """

    schema: StructType
    key: str
    max_deltas: int = 20

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally filtered to ``keys``."""
        folders = self._folders_in_use()
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        schema = StructType([*self.schema, _PARTITION_SCHEMA["version"]])
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        if keys is not None:
            df = join_null_safe(df, keys, [self.key], "left_semi")
        row_num = row_number().over(
            Window.partitionBy(self.key).orderBy(desc("version"))
        )
        return (
            df.withColumn("age", row_num).filter("age = 1").select(*self.schema.names)
        )

    def update(self, df: DataFrame) -> None:
        """Upsert ``df`` by key. It may be derived from :meth:`read`."""
        with self.new_version() as folder:
            conform_to_schema(df, self.schema).write.parquet(folder, mode="append")
            mark(self.spark, folder, _DELTA_MARKER)
        if len(self._folders_in_use()) > self.max_deltas:
            self.remove_own_superseded()
            with self.new_version() as folder:
                self.read().write.parquet(folder, mode="append")

    def superseded_folders(self) -> list[str]:
        """List the version folders older than the latest full snapshot."""
        return self._folders_before(next(reversed(self._folders_in_use()), None))

    def _folders_in_use(self) -> list[str]:
        folders = []
        for folder in self._complete_folders():
            folders.append(folder)
            if not has_marker(self.spark, folder, _DELTA_MARKER):
                break
        return folders


@dataclass(frozen=True)
class ParquetHistory(VersionedFolder):
    """A table of bars partitioned by calendar year: ``version=N/trade_year=Y``.

    Each year is read from the latest committed version that contains it, so a correction rewrites
    only the affected partitions. A table that doesn't exist yet is treated as empty.
    """

    schema: StructType = field(default_factory=lambda: HISTORY)

    def read(self, span: DateSpan | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``span`` with partition pruning by year."""
        df = self.read_with_layout()
        if span is not None:
            df = df.filter(span.holds_year("trade_year") & span.holds_date())
        return df.select(*self.schema.names)

    def read_with_layout(self) -> DataFrame:
        """Read the table with each row's ``version``, ``trade_year`` and ``file_path``."""
        schema = StructType(self.schema.fields + _PARTITION_SCHEMA.fields)
        folders = self._current_folders()
        if not folders:
            return create_local_dataframe(self.spark, [], schema).withColumn(
                "file_path", lit("")
            )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.withColumn("file_path", col("_metadata.file_path"))

    def read_years(self, years: Collection[int | None]) -> DataFrame:
        """Read the given calendar years; ``None`` selects rows with a null trade date."""
        year = col("trade_year")
        predicate = (
            year.isin(*years) | year.isNull() if None in years else year.isin(*years)
        )
        return self.read_with_layout().filter(predicate).select(*self.schema.names)

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows to the current partition for their year, filling missing columns with null.

        Rows are first rebalanced by year so that each task doesn't write a small file to every
        partition. Pass ``rebalance=False`` to skip the shuffle if they are already well partitioned.
        """
        version = lit(0)
        for partition_name, current_version in self._current_versions().items():
            year = partition_name.removeprefix("trade_year=")
            same_year = col("trade_year").eqNullSafe(
                int(year) if year.isdigit() else None
            )
            version = when(same_year, current_version).otherwise(version)
        versioned_df = self._with_year(df).withColumn("version", version)
        if rebalance:
            versioned_df = versioned_df.hint("rebalance", "trade_year")
        versioned_df.write.mode("append").partitionBy(*_PARTITION_SCHEMA.names).parquet(
            self.path
        )

    def replace_years(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Atomically overwrite the year partitions present in ``df``, sorting within each file.

        ``validate`` receives the written rows and can abort the commit by raising an exception.
        """
        sorted_df = self._with_year(df).sortWithinPartitions("trade_year", *key_order())
        with self.new_version() as folder:
            sorted_df.write.partitionBy("trade_year").parquet(folder, mode="append")
            if validate is not None:
                written_df = self.spark.read.schema(self.schema).parquet(folder)
                validate(written_df.select(*self.schema.names))

    def size_in_bytes(self) -> int:
        """Return the total size of the files in the current partitions."""
        return sum(
            size_in_bytes(self.spark, folder) for folder in self._current_folders()
        )

    def superseded_folders(self) -> list[str]:
        """List the year partition folders that new readers no longer use."""
        current_versions = self._current_versions()
        return [
            f"{self._folder(version)}/{name}"
            for name, version in self._year_folders()
            if current_versions[name] != version
        ]

    def _with_year(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema).withColumn(
            "trade_year", F.year("trade_date")
        )

    def _year_folders(self) -> list[tuple[str, int]]:
        """List committed partitions, oldest first. Version 0 is append-only and needs no marker."""
        return [
            (name, version)
            for version in self._all_versions()
            if version == 0 or has_marker(self.spark, self._folder(version))
            for name in list_visible_names(self.spark, self._folder(version))
        ]

    def _current_versions(self) -> dict[str, int]:
        return dict(self._year_folders())

    def _current_folders(self) -> list[str]:
        current_versions = self._current_versions()
        return [
            f"{self._folder(version)}/{name}"
            for name, version in current_versions.items()
        ]


def create_working_copy(
    stored_df: DataFrame, schema: StructType = HISTORY
) -> ParquetHistory:
    """Copy stored bars to a new history table in shared storage that a job can safely modify."""
    spark = stored_df.sparkSession
    working_copy = ParquetHistory(spark, unique_shared_path(spark, "history"), schema)
    working_copy.append(stored_df, rebalance=False)
    return working_copy
