"""Exactly-once, row-by-row writes to an external store."""

import json
import os
import uuid
from abc import ABC, abstractmethod

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tidemill.folders import Folder

WRITE_BUFFER_BYTES = 1 << 20
_JSON = json.JSONEncoder(default=str)


class TransactionalWriter(ABC):
    """A ``foreach`` writer that uses one transaction per partition and epoch.

    Spark calls ``open``, then ``process`` for each row if ``open`` returned ``True``, and always
    ``close``. Subclasses implement begin, commit and rollback (``abandon``) for their store.
    """

    _active = False

    @abstractmethod
    def is_committed(self, partition_id: int, epoch_id: int) -> bool: ...

    @abstractmethod
    def begin(self, partition_id: int, epoch_id: int) -> None: ...

    @abstractmethod
    def process(self, row: Row) -> None: ...

    @abstractmethod
    def commit(self) -> None: ...

    @abstractmethod
    def abandon(self) -> None: ...

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._active = False
        if not self.is_committed(partition_id, epoch_id):
            self.begin(partition_id, epoch_id)
            self._active = True
        return self._active

    def close(self, error: BaseException | None) -> None:
        was_active, self._active = self._active, False
        if error is not None:
            if was_active:
                self.abandon()
            raise error
        if was_active:
            self.commit()


class JsonFolderWriter(TransactionalWriter):
    """Writes one JSON Lines file per transaction to a folder and commits it with a rename.

    A path without a scheme resolves against Spark's default filesystem, not each executor's local disk.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.uri = Folder(SparkSession.active(), folder).uri()

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        return filesystem, f"{root}/{name}"

    def _committed_file(
        self, partition_id: int, epoch_id: int
    ) -> tuple[fs.FileSystem, str]:
        return self._locate(f"trigger-{epoch_id:08d}-partition-{partition_id:05d}.json")

    def is_committed(self, partition_id: int, epoch_id: int) -> bool:
        filesystem, path = self._committed_file(partition_id, epoch_id)
        return filesystem.get_file_info(path).is_file

    def begin(self, partition_id: int, epoch_id: int) -> None:
        self._files, self._target = self._committed_file(partition_id, epoch_id)
        # The leading underscore hides the uncommitted file from readers.
        _, self._attempt = self._locate(f"_attempt-{uuid.uuid4().hex}")
        self._files.create_dir(os.path.dirname(self._attempt))
        self._output = self._files.open_output_stream(
            self._attempt, buffer_size=WRITE_BUFFER_BYTES
        )

    def process(self, row: Row) -> None:
        self._output.write(f"{_JSON.encode(row.asDict())}\n".encode())

    def commit(self) -> None:
        self._output.close()
        self._files.move(self._attempt, self._target)

    def abandon(self) -> None:
        self._output.close()
        self._files.delete_file(self._attempt)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all committed rows."""
        if not Folder(spark, self.folder).exists():
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).json(self.folder)
