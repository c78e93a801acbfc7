"""An append-only fact store that deduplicates records, however late they arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.folders import Folder
from tidemill.operators.joins import find_new_rows
from tidemill.sinks.tables import BATCH, AppendTable
from tidemill.sources.tables import read_partitions


@dataclass(frozen=True)
class FactColumns:
    """Names of the non-null id and event time columns, and of the derived date partition column."""

    id: str
    time: str
    date: str


class FactStore:
    """A Parquet fact table partitioned as ``<date>=.../batch=...``. Rows with the same id must be identical.

    Intended for scheduled loads, which have no streaming state and deduplicate against the stored ids
    instead. A duplicate has the same date as its original, so a load lists and reads only the affected
    date partitions, regardless of the size of the history.

    Each batch is first staged in full under ``_batches``, which fixes its contents, and then moved into
    place one date at a time. Call :meth:`recover` or replay the batch to complete an interrupted move.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, columns: FactColumns
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._columns = columns
        staging_schema = StructType(list(schema)).add(columns.date, "date")
        self._schema = StructType(list(staging_schema)).add(BATCH, "long")
        self._written = AppendTable(
            spark, f"{path}/_batches", staging_schema, [columns.date]
        )

    def batches(self) -> list[int]:
        return self._written.batches()

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append the facts in a batch that are not already stored."""
        if not self._written.folder(batch_id).exists():
            self._written.append(self._unseen(df), batch_id)
        self._move_to_dates(batch_id)

    def recover(self) -> None:
        """Finish publishing the last batch, in case the run that wrote it was interrupted."""
        for batch_id in self.batches()[-1:]:
            self._move_to_dates(batch_id)

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the facts first inserted by a batch. Replaying the batch does not change the result."""
        return self._read(
            self._folder.matching(f"{self._columns.date}=*/{BATCH}={batch_id}")
        ).drop(BATCH)

    def read_numbered(self) -> DataFrame:
        """Read all facts, including the date and ``batch`` partition columns."""
        return self._read(self._folder.matching(f"{self._columns.date}=*"))

    def read(self) -> DataFrame:
        return self.read_numbered().drop(BATCH)

    def _read(self, partition_paths: list[str]) -> DataFrame:
        return read_partitions(
            self._spark, self._folder.path, partition_paths, self._schema
        )

    def _unseen(self, df: DataFrame) -> DataFrame:
        id_col = self._columns.id
        date_col = self._columns.date
        batch_df = df.withColumn(date_col, F.col(self._columns.time).cast("date"))
        existing_dates = set(self._folder.values(date_col))
        if not existing_dates:
            return batch_df.distinct()
        dates = {
            day
            for (day,) in batch_df.select(date_col)
            .distinct()
            .select(F.col(date_col).cast("string"))
            .collect()
        }
        existing_df = self._read(
            [
                f"{self._folder.path}/{date_col}={day}"
                for day in sorted(existing_dates & dates)
            ]
        )
        return find_new_rows(existing_df, batch_df, id_col)

    def _move_to_dates(self, batch_id: int) -> None:
        date_col = self._columns.date
        staging_folder = self._written.folder(batch_id)
        for day in staging_folder.values(date_col):
            target = Folder(
                self._spark, f"{self._folder.path}/{date_col}={day}/{BATCH}={batch_id}"
            )
            Folder(self._spark, f"{staging_folder.path}/{date_col}={day}").move_to(
                target
            )
