"""Micro-batch runner for event-time jobs with a bounded out-of-order delay.

A row is late when its event time is more than ``bound_s`` below the largest
event time of the rows that arrived before it; late rows are set aside.  A
topic keeps order only within a partition, so jobs that read one judge each
partition by its own clock.  The watermark is the slowest clock minus the
bound: no row accepted later can have an event time below it.

Each micro-batch, delivered by Structured Streaming to ``foreachBatch``:

1. flags late rows against the clocks of the previous micro-batch;
2. asks each output for the rows that became final between the previous and
   the new watermark, computed with the batch operators over the new rows
   and those that were still open;
3. writes a new snapshot of the open rows, those that later results need;
4. records the clocks and the watermark.

So a micro-batch reads its own rows, one snapshot and one record, however
long the stream has run, and state lasts only as long as it is needed.

Every write goes to a folder of its batch and of the running attempt.  A
micro-batch replayed after a failure is written again by the new attempt with
the same content, and readers take one recorded attempt per batch, so with
the streaming checkpoint the job is exactly-once end to end.  An attempt
removes its own old snapshots, and never files of another one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lateness import flag_late

# emit(rows, lo, hi) -> rows whose decision point lies between the previous
# watermark ``lo`` and the new one ``hi`` (None: unbounded).
Emitter = Callable[[DataFrame, "int | None", "int | None"], DataFrame]

#: Batch number under which the results of the end of the input are written.
END_OF_INPUT = 10**12
_RECORD = "clock string, max_ts bigint, watermark bigint"


class Record(NamedTuple):
    """What a micro-batch left behind: its attempt, the largest event time per clock and the watermark."""

    attempt: str | None
    clocks: dict[str, int]
    watermark: int | None


@dataclass
class EventTimeJob:
    """An event-time job: how to prepare a micro-batch, what to emit and what to keep."""

    job_dir: str
    outputs: dict[str, Emitter]
    bound_s: int | Column
    # still_open(rows, watermark) -> rows that later results need; None keeps none.
    still_open: Callable[[DataFrame, int], DataFrame] | None = None
    ts_col: str = "ts"
    order_col: str = "seq"
    # Rows with different values have clocks of their own, such as a topic's partitions.
    clock_col: str | None = None
    prepare: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]] = field(
        default=lambda df: (df, None))
    # on_batch(open rows before this batch, its own rows with their ``late`` flag) -> {output: rows}
    on_batch: Callable[[DataFrame | None, DataFrame], dict[str, DataFrame]] | None = None
    # Token of this attempt; a letter first keeps the partition value text.
    attempt: str = field(default_factory=lambda: "a" + uuid.uuid4().hex[:12])
    _snapshots: dict[int, str] = field(default_factory=dict)

    def path(self, *parts: str) -> str:
        return os.path.join(self.job_dir, *parts)

    def _write(self, df: DataFrame, table: str, batch_id: int) -> str:
        """Write ``df`` as one batch of ``table``, replacing only this attempt's folder."""
        folder = self.path(table, f"batch_id={batch_id}", f"attempt={self.attempt}")
        df.write.mode("overwrite").parquet(folder)
        return folder

    def _record(self, spark: SparkSession, batch_id: int) -> Record:
        """The record of a batch: one row per clock, from one attempt."""
        folder = self.path("progress", f"batch_id={batch_id}")
        if not path_exists(spark, folder):
            return Record(None, {}, None)
        rows = spark.read.schema(_RECORD + ", attempt string").parquet(folder).collect()
        chosen = min(r["attempt"] for r in rows)
        rows = [r for r in rows if r["attempt"] == chosen]
        return Record(chosen, {r["clock"]: r["max_ts"] for r in rows if r["max_ts"] is not None}, rows[0]["watermark"])

    def _open(self, spark: SparkSession, batch_id: int, record: Record) -> DataFrame | None:
        """The rows that were still open after a batch."""
        if self.still_open is None or record.attempt is None:
            return None
        return spark.read.parquet(self.path("open", f"batch_id={batch_id}", f"attempt={record.attempt}"))

    # -- one micro-batch ----------------------------------------------------
    def step(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows, rejects = self.prepare(batch)
        before = self._record(batch.sparkSession, batch_id - 1)
        flagged = self._flagged(rows, before).persist()
        try:
            if rejects is not None:
                self._write(rejects, "rejects", batch_id)
            self._step(flagged, before, batch_id)
        finally:
            flagged.unpersist()
            batch.unpersist()

    def _flagged(self, rows: DataFrame, before: Record) -> DataFrame:
        """``rows`` with their ``clock`` and whether they are late."""
        rows = rows.withColumn("clock", F.lit("") if self.clock_col is None else F.col(self.clock_col).cast("string"))
        carried = F.lit(None).cast("long")
        for clock, max_ts in before.clocks.items():
            carried = F.when(F.col("clock") == clock, F.lit(max_ts)).otherwise(carried)
        keys = [] if self.clock_col is None else ["clock"]
        flagged = flag_late(rows, self.ts_col, self.order_col, self.bound_s, carried, partition_cols=keys).drop("prev_max_ts")
        if before.watermark is None:
            return flagged
        # A partition that appears later may be behind results that are already out.
        return flagged.withColumn("late", F.col("late") | (F.col(self.ts_col) < before.watermark))

    def _step(self, flagged: DataFrame, before: Record, batch_id: int) -> None:
        spark = flagged.sparkSession
        # One row per clock: as many as the topic has partitions.
        newest = {r["clock"]: r["ts"] for r in flagged.groupBy("clock").agg(F.max(self.ts_col).alias("ts")).collect()}
        clocks = before.clocks | {c: max(ts, before.clocks.get(c, ts)) for c, ts in newest.items() if ts is not None}
        self._write(flagged.where("late").drop("late", "clock"), "late", batch_id)
        earlier = self._open(spark, batch_id - 1, before)
        if self.on_batch is not None:
            for name, out in self.on_batch(earlier, flagged.drop("clock")).items():
                self._write(out, name, batch_id)
        lo = hi = before.watermark
        if self.still_open is not None:
            rows = flagged.where(~F.col("late")).drop("late", "clock")
            rows = rows if earlier is None else earlier.unionByName(rows)
            hi = max(x for x in (lo, min(clocks.values()) - self.bound_s) if x is not None) if clocks else lo
            if hi is not None and hi != lo:
                for name, emit in self.outputs.items():
                    self._write(emit(rows, lo, hi), name, batch_id)
            self._snapshots[batch_id] = self._write(rows if hi is None else self.still_open(rows, hi), "open", batch_id)
        record = [(c, ts, hi) for c, ts in clocks.items()] or [(None, None, None)]
        self._write(spark.createDataFrame(record, _RECORD).coalesce(1), "progress", batch_id)
        # The batch before this one is committed, so none will ask for what came before that.
        if old := self._snapshots.pop(batch_id - 2, None):
            _file_system(spark, old).delete(_hadoop_path(spark, old), True)

    def finish(self, spark: SparkSession) -> None:
        """End of input: every remaining result becomes final."""
        if self.still_open is not None and path_exists(spark, self.path("progress")):
            last = spark.read.parquet(self.path("progress")).where(F.col("batch_id") < END_OF_INPUT).agg(F.max("batch_id")).first()[0]
            record = self._record(spark, last)
            for name, emit in self.outputs.items():
                self._write(emit(self._open(spark, last, record), record.watermark, None), name, END_OF_INPUT)
        self._write(spark.createDataFrame([(None, None, None)], _RECORD), "progress", END_OF_INPUT)

    # -- results ----------------------------------------------------------------
    def log(self, spark: SparkSession, name: str) -> DataFrame:
        """Everything written so far to ``name``, once per batch, with the batch as ``step``."""
        recorded = spark.read.parquet(self.path("progress")).groupBy(F.col("batch_id").cast("long").alias("step")).agg(F.min("attempt").alias("attempt"))
        rows = spark.read.parquet(self.path(name)).withColumn("batch_id", F.col("batch_id").cast("long")).withColumnRenamed("batch_id", "step")
        return rows.join(recorded, ["step", "attempt"], "left_semi").drop("attempt")

    def result(self, spark: SparkSession, name: str) -> DataFrame:
        """Everything written so far to output ``name``."""
        return self.log(spark, name).drop("step")

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self.result(spark, "rejects")

    def late_rows(self, spark: SparkSession) -> DataFrame:
        return self.result(spark, "late")

    # -- running the stream ---------------------------------------------------
    def run(self, stream: DataFrame, end_of_input: bool = False, available_now: bool = True):
        """Process ``stream`` with a checkpoint below the job folder.

        With ``available_now`` the query processes everything available and
        stops; ``end_of_input`` then closes all windows.  Otherwise the
        started query is returned and runs until stopped.
        """
        writer = (stream.writeStream.foreachBatch(self.step)
                  .option("checkpointLocation", self.path("_checkpoint")))
        if not available_now:
            return writer.start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if end_of_input:
            self.finish(stream.sparkSession)
        return query


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    return _file_system(spark, path).exists(_hadoop_path(spark, path))


def between(col: str, lo: int | None, hi: int | None, lo_open: bool = True, hi_closed: bool = True):
    """Predicate for decision points in ``(lo, hi]`` (bounds configurable; None is unbounded)."""
    c = F.lit(True)
    if lo is not None:
        c = c & ((F.col(col) > F.lit(lo)) if lo_open else (F.col(col) >= F.lit(lo)))
    if hi is not None:
        c = c & ((F.col(col) <= F.lit(hi)) if hi_closed else (F.col(col) < F.lit(hi)))
    return c
