"""Live tables kept as one mergeable summary per batch.

A batch is summed up on its own (counts, earliest and latest times per key) and replaces its own
summary when it is replayed.  The table is what all summaries add up to, in whatever order they
came.  No state is held between batches, and a batch may be scored by any means, joins included.
Every so often the summaries so far are merged into one, so that reading stays cheap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modwarden.session import subfolders
from modwarden.sources.sinks import write_batch


@dataclass(frozen=True)
class Summaries:
    """``folder`` holds the summaries; ``merges`` names what makes one value of several: sum, min or max."""

    folder: str
    keys: tuple[str, ...]
    merges: dict[str, str]
    merge_every: int = 50

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[getattr(F, how)(c).alias(c) for c, how in self.merges.items()])

    def add(self, summary: DataFrame, batch_id: int) -> None:
        """Write the summary of one batch in place of an earlier one, and merge all when it is time."""
        write_batch(self._merged(summary), f"{self.folder}/batches", batch_id)
        if batch_id % self.merge_every == self.merge_every - 1:
            write_batch(self.read(summary.sparkSession, batch_id), f"{self.folder}/merged", batch_id)

    def read(self, spark: SparkSession, last_batch: int | None = None) -> DataFrame:
        """The table as of ``last_batch``, or of the newest batch."""
        wanted = lambda ids: [i for i in ids if last_batch is None or i <= last_batch]
        numbers = lambda part: sorted(int(name.removeprefix("batch_id=")) for name in subfolders(spark, f"{self.folder}/{part}"))
        # the merge of the very batch that is being written may be half done
        merged = [i for i in wanted(numbers("merged")) if i != last_batch][-1:]
        later = [i for i in wanted(numbers("batches")) if not merged or i > merged[0]]
        paths = [f"{self.folder}/merged/batch_id={i}" for i in merged] + [f"{self.folder}/batches/batch_id={i}" for i in later]
        return self._merged(spark.read.parquet(*paths))
