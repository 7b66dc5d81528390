"""Loop helpers for driver-controlled iterative jobs.

Each round of an iterative graph job builds on the previous round's DataFrame.
Without cutting the lineage the plan (and its analysis time) grows with every
round, and a lost executor would recompute from the first round. ``Rounds``
keeps each round's state in the executors' cache (memory, spilling to disk) and
every few rounds writes a reliable checkpoint to the session's shared
checkpoint folder, which cuts the lineage: a lost executor costs at most that
many rounds of recomputation. ``SavedStates`` writes each state to files there.
``materialize`` checkpoints a one-off result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tidepool.session import checkpoint_dir, scratch_path

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and return it read back from a reliable checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Rounds:
    """Saves the successive states of one loop.

    Keep ``checkpoint_every`` at 1 when a round reads the previous state more
    than once: the logical plan of cached states still holds their whole
    lineage, and it would grow exponentially between checkpoints.
    """

    def __init__(self, checkpoint_every: int = 1):
        self.every = checkpoint_every
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Compute this round's state now: cached, or checkpointed every few rounds."""
        self.count += 1
        if self.every <= 1 or self.count % self.every == 0:
            return materialize(df)
        out = df.persist(StorageLevel.MEMORY_AND_DISK)
        out.count()
        return out


def discard(df: DataFrame) -> None:
    """Drop a loop state that no later round reads."""
    df.unpersist(blocking=False)


class SavedStates:
    """Saves the states of a loop as Parquet files, and deletes those that are no longer read.

    For loops that join states with each other: a checkpoint keeps the size that
    Spark estimated for its plan. For a join that is the product of both sides, so
    estimates gain digits exponentially until planning takes all the time. The size of files is known.

    The last ``keep`` states stay readable; with None, all do. :meth:`finish` ends the loop.
    """

    def __init__(self, spark: SparkSession, keep: int | None = 1):
        self.spark = spark
        self.keep = keep
        self.folder = scratch_path(spark, "states")
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Compute this round's state now and return it read back from its files.

        The shuffle files of the round go as soon as its state is written; otherwise
        those of all rounds would pile up on the executors' disks.
        """
        before = self.spark.conf.get(_DROP_SHUFFLES, "false")
        self.spark.conf.set(_DROP_SHUFFLES, "true")
        try:
            df.write.parquet(self._path(self.count))
        finally:
            self.spark.conf.set(_DROP_SHUFFLES, before)
        saved = self.spark.read.schema(df.schema).parquet(self._path(self.count))
        if self.keep is not None and self.count >= self.keep:
            self._delete(self._path(self.count - self.keep))
        self.count += 1
        return saved

    def finish(self, result: DataFrame) -> DataFrame:
        """Checkpoint what the loop returns and delete all its states."""
        result = materialize(result)
        self._delete(self.folder)
        return result

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:06d}"

    def _delete(self, path: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
