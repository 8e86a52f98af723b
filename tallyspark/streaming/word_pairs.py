"""Keep word-pair counts current while new corpus lines arrive.

Each micro-batch counts the adjacent pairs of its own lines and writes those
partial counts to a folder named by the batch id. A batch replayed after a
failure overwrites its own folder, and the stream's checkpoint records which
input files each batch consumed, so a restart neither loses nor double-counts
a line. No streaming state is held, so memory does not grow with the vocabulary.

Compaction folds the saved batches into one table of totals, named by the last
batch that it holds. Totals count only once their write is complete, and batches
up to that id are no longer read, so a compaction stopped half-way is simply run again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import text as tx
from tallyspark.session import start_stream
from tallyspark.sources.files import completed_writes, remove_folder


def read_corpus_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Corpus rows (doc_id, text) landing as Parquet files in ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


class PairCounts:
    """Pair counts of one corpus stream, saved under ``root`` with the stream's checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # Folders that this object wrote; only these are ever removed.
        self._written: set[str] = set()

    def add(self, stream: DataFrame) -> None:
        """Drain the stream, saving the pair counts of each batch.

        A batch's lines are dealt to all task slots first, since a batch of few files would be
        read and counted by as few tasks.
        """
        slots = self.spark.sparkContext.defaultParallelism

        def write(batch: DataFrame, batch_id: int) -> None:
            folder = os.path.join(self.root, "partials", f"batch={batch_id}")
            tx.pair_counts(batch.repartition(slots)).write.mode("overwrite").parquet(folder)
            self._written.add(folder)

        writer = (
            stream.writeStream.option("checkpointLocation", os.path.join(self.root, "checkpoint"))
            .foreachBatch(write)
            .trigger(availableNow=True)
        )
        # Batches hold no state, so they take as many partitions as other jobs of the session.
        start_stream(writer, self.spark, int(self.spark.conf.get("spark.sql.shuffle.partitions"))).awaitTermination()

    def current(self) -> DataFrame:
        """Totals over every batch saved so far: (word_a, word_b, count_ab)."""
        totals, batches = self._saved()
        if totals and not batches:
            return self.spark.read.parquet(*totals)  # holds each pair once
        return self._sum([*totals, *batches.values()])

    def compact(self) -> None:
        """Fold the batches saved since the last compaction into new totals.

        Batches and totals that this object wrote are removed once they are folded.
        Those of earlier runs stay where they are, unread, for their owner to delete.
        """
        totals, batches = self._saved()
        if not batches:
            return
        folded = [*totals, *batches.values()]
        target = os.path.join(self.root, "totals", f"{max(batches):012d}-{uuid.uuid4().hex}")
        self._sum(folded).write.parquet(target)
        for folder in self._written.intersection(folded):
            remove_folder(self.spark, folder)
        self._written = self._written.difference(folded) | {target}

    def _saved(self) -> tuple[list[str], dict[int, str]]:
        """The folder of the newest totals, if any, and those of the batches after them by id."""
        names = sorted(completed_writes(self.spark, os.path.join(self.root, "totals")))
        last = int(names[-1].split("-")[0]) if names else -1
        totals = [os.path.join(self.root, "totals", name) for name in names[-1:]]
        partials = os.path.join(self.root, "partials")
        ids = [int(name.removeprefix("batch=")) for name in completed_writes(self.spark, partials)]
        return totals, {i: os.path.join(partials, f"batch={i}") for i in ids if i > last}

    def _sum(self, folders: list[str]) -> DataFrame:
        if folders:
            parts = self.spark.read.parquet(*folders)
        else:
            parts = self.spark.createDataFrame([], "word_a string, word_b string, count_ab bigint")
        return parts.groupBy("word_a", "word_b").agg(F.sum("count_ab").cast("bigint").alias("count_ab"))
