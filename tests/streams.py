"""Test helpers for replaying input batches and forcing a streaming query to reprocess a micro-batch."""

from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidemill.sources.replay import Replay
from tidemill.sources.tables import create_small_dataframe


def create_replay(spark: SparkSession, schema: str, *batches: list[tuple]) -> Replay:
    """Create a replay source that releases each list of rows as a separate batch."""
    rows = [(*row, batch_id) for batch_id, batch in enumerate(batches) for row in batch]
    return Replay(
        create_small_dataframe(spark, rows, f"{schema}, drop_no int"), F.col("drop_no")
    )


def delete_last_commit(output: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last micro-batch wrote its output."""
    commits_dir = Path(output) / "_checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)
