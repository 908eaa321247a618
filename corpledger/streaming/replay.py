"""Replay a stored table as a stream to backfill or test a streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corpledger.operators.temporal import split_by_arrival
from corpledger.sources.raw import read_stream
from corpledger.storage.tables import Table
from corpledger.streaming.job import StreamJob

DEFAULT_BATCHES = 3


class Replay:
    """A source that writes ``df`` to ``source_dir`` in batches ordered by ``arrival_col``."""

    def __init__(
        self,
        df: DataFrame,
        arrival_col: str,
        source_dir: str,
        num_batches: int = DEFAULT_BATCHES,
    ):
        self.batches = split_by_arrival(df, arrival_col, num_batches)
        self._inbox = Table(df.sparkSession, source_dir, df.schema)
        self._inbox.location.create()
        self.stream = read_stream(df.sparkSession, source_dir, df.schema)

    def deliver(self, batch_index: int) -> None:
        """Atomically write the batch at the given zero-based index, unless already written."""
        self._inbox.write(self.batches[batch_index], batch_index + 1)


def run_replay(job: StreamJob, *sources: Replay) -> DataFrame:
    """Run ``job`` after each batch of its sources, simulating a schedule, and return its result.

    The job stops after every batch and resumes from its checkpoint.
    """
    for batch_index in range(len(sources[0].batches)):
        for source in sources:
            source.deliver(batch_index)
        job.catch_up()
    return job.read()
