"""Continuous brute-force detection on the event topic.

Every micro-batch is counted by the same operators as a table, so a hot address
spreads over tasks here as well. What later batches still need is small and goes
from batch to batch as a table: failures that are not yet out of the longest
window, and messages that have to wait for others. Output and state are kept by
batch (see `batches`), so a batch that fails and runs again counts once, and a
stopped job resumes where it left off.

Messages are taken in order of arrival. From a topic with several partitions, a
micro-batch may hold later messages of one than of another, so messages wait
until every partition has got past their broker time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from authwatch.functions.timecols import MICROS, floor_bucket, micros_to_seconds
from authwatch.operators.arrival import DEFAULT_SPLIT_SEQ, arrival_counts, still_live
from authwatch.operators.detect import detect
from authwatch.operators.filters import failed_ssh_events, ssh_logins
from authwatch.operators.ordering import with_positions
from authwatch.operators.rules import BruteForceRule, FailureCountRule
from authwatch.session import ARRIVAL_SPLIT_CONF, FROM_SESSION, split_setting
from authwatch.sources.messages import flag_messages
from authwatch.streaming.batches import FINISHED, BatchLog, batch_name, new_attempt, read_committed

STREAM_ALERT = T.StructType(
    [
        T.StructField("msg_seq", T.LongType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("source_ip", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("window_seconds", T.LongType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

BY_SEQUENCE = ("msg_seq",)
# A sender's clock that is further ahead of the broker's does not make others late.
CLOCK_LIMIT_US = 86_400 * MICROS

_PLACE = ["msg_seq", "kafka_partition", "kafka_offset", "kafka_ts"]
_ROW = [*_PLACE, "source_type", "source_ip", "outcome", "timestamp"]


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one continuous-detection deployment."""

    alerts: str
    rejects: str
    checkpoint: str

    @property
    def batches(self) -> str:
        return f"{self.checkpoint}/batches"


def late_rows(rows: DataFrame, *, time_us: str, seq: str, lateness_us: int, newest_us: int | None, clock: Column) -> DataFrame:
    """Add `_late`: the row's time is `lateness_us` or more behind the newest
    time that arrived before it.

    clock: the time by which a row moves the newest one on. newest_us: the
        newest before all rows. The running maximum is taken in chunks of the
        sequence; one row for each chunk carries it from chunk to chunk.
    """
    split = split_setting(rows.sparkSession, ARRIVAL_SPLIT_CONF, FROM_SESSION, DEFAULT_SPLIT_SEQ)
    chunk = F.lit(0).cast("long") if split is None else floor_bucket(F.col(seq), split)
    placed = rows.withColumns({"_c": chunk, "_clock": clock})
    before = Window.unboundedPreceding, -1
    earlier = F.max("_m").over(Window.orderBy("_c").rowsBetween(*before))
    chunks = placed.groupBy("_c").agg(F.max("_clock").alias("_m")).select("_c", earlier.alias("_earlier"))
    within = F.max("_clock").over(Window.partitionBy("_c").orderBy(seq).rowsBetween(*before))
    newest = F.greatest("_within", "_earlier", F.lit(newest_us).cast("long"))
    late = F.coalesce(F.col(time_us) <= newest - lateness_us, F.lit(False))
    return placed.withColumn("_within", within).join(chunks, "_c").withColumn("_late", late).drop("_c", "_within", "_earlier")


@dataclass
class LiveDetection:
    """A continuous job: rules, folders and how messages are ordered.

    order: columns that give the order of arrival. If they are not the topic's
        own sequence, messages wait for every partition to pass their time.
    lateness_seconds: count in event-time order and drop what arrives later than
        this behind the newest event; None counts on arrival, as it comes.
    """

    rules: Sequence[FailureCountRule]
    paths: StreamPaths
    strategy: str = "serial"
    order: Sequence[str] = BY_SEQUENCE
    lateness_seconds: float | None = None
    _longest_us: int = field(init=False, repr=False)

    def __post_init__(self) -> None:
        if self.lateness_seconds is None and not all(isinstance(r, BruteForceRule) for r in self.rules):
            raise ValueError("counting on arrival takes brute-force rules only")
        self.order = tuple(self.order)
        self._longest_us = max((r.window_seconds for r in self.rules), default=1) * MICROS

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start the job on a stream of messages.

        trigger: keyword arguments of `DataStreamWriter.trigger`; by default the
            query takes what is there and stops.
        """
        writer = messages.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.paths.checkpoint}/source")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def process(self, messages: DataFrame, batch_id: int) -> None:
        """Count one micro-batch; does nothing if it is already committed."""
        spark = messages.sparkSession
        known = BatchLog(spark, self.paths.batches).attempts()
        name = batch_name(batch_id)
        if any(a.startswith(f"{name}-") for a in known):
            return
        attempt = new_attempt(name)
        flagged = flag_messages(messages, keep=tuple(_PLACE)).select(*_ROW, "value", "_ok")
        decoded = f"{self._work(attempt)}/messages"
        slim = flagged.withColumn("value", F.when(~F.col("_ok"), F.col("value")))
        slim.write.parquet(decoded)
        rows = spark.read.schema(slim.schema).parquet(decoded)
        rows.where(~F.col("_ok")).select("msg_seq", "value").write.parquet(f"{self.paths.rejects}/batch={attempt}")
        self._advance(spark, attempt, rows.where("_ok").select(*_ROW), [a for a in known if a < name], last=False)

    def finish(self, spark: SparkSession) -> None:
        """Count messages that still wait for others, once a topic is drained."""
        known = BatchLog(spark, self.paths.batches).attempts()
        if known and self.order != BY_SEQUENCE and FINISHED not in known[-1]:
            attempt = new_attempt(known[-1].split("-")[0] + FINISHED)
            self._advance(spark, attempt, None, known, last=True)

    def _work(self, attempt: str) -> str:
        return f"{self.paths.checkpoint}/work/{attempt}"

    def _advance(self, spark: SparkSession, attempt: str, rows: DataFrame | None, known: list[str], last: bool) -> None:
        work, before = self._work(attempt), self._work(known[-1]) if known else None
        if self.order != BY_SEQUENCE:
            rows = self._in_turn(spark, rows, before, work, last)
        else:
            rows = rows.withColumn("_seq", F.col("msg_seq"))
        rows = rows.withColumn("_at", F.unix_micros("timestamp"))
        count = self._on_arrival if self.lateness_seconds is None else self._by_event_time
        alerts = count(spark, rows, before, f"{work}/state")
        logged_at = micros_to_seconds(F.unix_micros(F.current_timestamp())).alias("logged_at")
        alerts = alerts.select(logged_at, *[F.col(f.name).cast(f.dataType) for f in STREAM_ALERT.fields])
        alerts.write.option("ignoreNullFields", "false").json(f"{self.paths.alerts}/batch={attempt}")
        BatchLog(spark, self.paths.batches).commit(attempt)

    def _in_turn(self, spark: SparkSession, rows: DataFrame | None, before: str | None, work: str, last: bool) -> DataFrame:
        """The messages whose turn it is, with their position in `_seq`.

        The newest message of each partition always waits, so the waiting ones
        tell how far every partition has got.
        """
        waiting = spark.read.parquet(f"{before}/waiting") if before else None
        rows = waiting if rows is None else rows if waiting is None else rows.unionByName(waiting)
        if last:
            ready, held = rows, rows.limit(0)
        else:
            reached = rows.groupBy("kafka_partition").agg(F.max("kafka_ts").alias("newest")).agg(F.min("newest")).first()[0]
            passed = F.coalesce(F.col("kafka_ts") < F.lit(reached), F.lit(False))
            ready, held = rows.where(passed), rows.where(~passed)
        held.write.parquet(f"{work}/waiting")
        placed = with_positions(ready, self.order, "_seq")
        if before is None:
            return placed
        start = spark.read.parquet(f"{before}/state").agg(F.max("_seq")).first()[0] or 0
        return placed.withColumn("_seq", F.col("_seq") + F.lit(start))

    def _on_arrival(self, spark: SparkSession, rows: DataFrame, before: str | None, state: str) -> DataFrame:
        columns = ["_seq", "msg_seq", "source_ip", "_at"]
        failures = failed_ssh_events(rows).select(*columns, F.lit(True).alias("_new"))
        if before:
            carried = spark.read.parquet(f"{before}/state").select(*columns, F.lit(False).alias("_new"))
            failures = failures.unionByName(carried)
        live = still_live(failures, key="source_ip", time_us="_at", window_us=self._longest_us, seq="_seq")
        live.select(columns).write.parquet(state)
        windows = sorted({r.window_seconds for r in self.rules})
        fields = ("name", "threshold", "window_seconds")
        rules = F.array(*[F.struct(*[F.lit(getattr(r, x)).alias(x) for x in fields]) for r in self.rules])
        counted = arrival_counts(
            failures.withColumn("_window", F.explode(F.array(*[F.lit(w * MICROS).cast("long") for w in windows]))),
            key="source_ip", time_us="_at", window_us="_window", seq="_seq", groups=("_window",),
        )
        judged = counted.where("_new").withColumn("_r", F.explode(rules))
        found = judged.where((F.col("_r.window_seconds") * MICROS == F.col("_window")) & (F.col("count") >= F.col("_r.threshold")))
        time, label = micros_to_seconds(F.col("_at")).alias("timestamp"), F.lit(self.strategy).alias("strategy")
        return found.select("msg_seq", label, F.col("_r.name").alias("rule"), "source_ip", "count", "_r.window_seconds", time)

    def _by_event_time(self, spark: SparkSession, rows: DataFrame, before: str | None, state: str) -> DataFrame:
        """Alerts of failures that nothing in time can precede any more.

        State: the logins a later count may need, and one row without a sequence
        number that holds the newest time so far.
        """
        lateness = int(self.lateness_seconds * MICROS)
        columns = ["_seq", "msg_seq", "source_type", "source_ip", "outcome", "timestamp", "_at"]
        clock = F.when(F.col("_at") <= F.unix_micros("kafka_ts") + CLOCK_LIMIT_US, F.col("_at"))
        clock = F.when(F.col("kafka_ts").isNull(), F.col("_at")).otherwise(clock)
        carried = spark.read.parquet(f"{before}/state") if before else None
        known = carried.where("_seq IS NULL").agg(F.max("_at")).first()[0] if before else None
        newest = max((x for x in (known, rows.agg(F.max(clock)).first()[0]) if x is not None), default=None)
        accepted = late_rows(rows, time_us="_at", seq="_seq", lateness_us=lateness, newest_us=known, clock=clock).where(~F.col("_late"))
        logins = ssh_logins(accepted.select(columns))
        if before:
            logins = logins.unionByName(carried.where("_seq IS NOT NULL"))
        if newest is None:
            released, needed, since = F.lit(False), F.lit(True), None
        else:
            edge = newest - lateness
            since = None if known is None else known - lateness
            released = (F.col("_at") <= edge) & (F.lit(True) if since is None else F.col("_at") > since)
            needed = F.col("_at") > edge - self._longest_us
        mark = spark.range(1).select(*[F.lit(newest if c == "_at" else None).cast(logins.schema[c].dataType).alias(c) for c in columns])
        logins.where(needed).unionByName(mark).write.parquet(state)
        found = detect(logins, list(self.rules), seq_col="_seq", keep=("msg_seq", "_at"))
        return found.where(released).drop("_at").withColumn("strategy", F.lit(self.strategy))


def read_stream_alerts(spark: SparkSession, paths: StreamPaths, schema: T.StructType = STREAM_ALERT) -> DataFrame:
    """The alerts that a deployment has committed so far."""
    return read_committed(spark, paths.batches, paths.alerts, schema)


def run_until_drained(queries: Sequence[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait for available-now queries to finish; re-raise a query failure."""
    for q in queries:
        q.awaitTermination(timeout_seconds)
        if q.exception() is not None:
            raise q.exception()
