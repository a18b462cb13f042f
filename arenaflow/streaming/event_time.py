"""Event-time windows on streams, with the watermark carried from delivery to delivery.

A micro-batch may hold many deliveries. Each is judged by the watermark that it met, the
latest event time of all deliveries before it, as if it had come alone. What leaves one
micro-batch for the next is small: the watermark, and partial results of open windows.

Micro-batch ``i`` reads only what ``i - 1`` stored and writes only folders of its own, so
repeating it after a stop gives the same result. A job's checkpoint lies in its folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arenaflow.operators.lateness import Seen
from arenaflow.plans.watermarks import EventTimeJob, kept_rows

_MARK = "batch long, arrival timestamp, latest timestamp, closed timestamp"


def _marks(spark: SparkSession, out: str, batch_id: int) -> Seen | None:
    """What was seen up to a micro-batch; nothing before the first one with rows."""
    if batch_id < 0:
        return None
    row = spark.read.schema(_MARK).parquet(f"{out}/marks/number={batch_id}").first()
    return Seen(row.arrival, row.latest, row.closed) if row.arrival else None


def _advanced(partial: DataFrame, seen: Seen | None) -> Seen | None:
    """``seen`` with the deliveries of one more micro-batch."""
    last = partial.agg(F.max("arrived_at")).first()[0]
    if last is None:
        return seen
    last = max(last, seen.arrival) if seen else last
    newest = F.col("arrived_at") == F.lit(last)
    latest, before = partial.agg(F.max(F.when(newest, F.col("max_time"))), F.max(F.when(~newest, F.col("max_time")))).first()
    if seen:
        known = [seen.closed, before, None if seen.arrival == last else seen.latest]
        before = max((t for t in known if t), default=None)
        latest = max(t for t in (latest, seen.latest if seen.arrival == last else None) if t)
    return Seen(last, latest, before)


def advance(batch: DataFrame, batch_id: int, job: EventTimeJob, out: str) -> None:
    """Take one micro-batch into the job's windows and store those that it closes apart from open ones."""
    spark = batch.sparkSession
    seen = _marks(spark, out, batch_id - 1)
    partial = job.partial(batch)
    rows = kept_rows(partial, seen).select("window", *job.keys, *job.values)
    if batch_id:
        rows = rows.unionByName(_windows(spark, out, rows, batch_id - 1, "open"))
    now = _advanced(partial, seen)
    # The last delivery may go on in the next micro-batch, so its own times close nothing yet.
    closed = F.coalesce(F.col("window.end") <= F.lit(now.closed if now else None).cast("timestamp"), F.lit(False))
    merged = job.merged(rows).withColumn("state", F.when(closed, "closed").otherwise("open"))
    merged.write.mode("overwrite").partitionBy("state").parquet(f"{out}/windows/number={batch_id}")
    mark = (batch_id, now.arrival, now.latest, now.closed) if now else (batch_id, None, None, None)
    spark.createDataFrame([mark], _MARK).coalesce(1).write.mode("overwrite").parquet(f"{out}/marks/number={batch_id}")


def _windows(spark: SparkSession, out: str, like: DataFrame, number: int | str, state: str) -> DataFrame:
    path = f"{out}/windows" if number == "*" else f"{out}/windows/number={number}"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    stored = spark.read.schema(f"{schema}, state string").parquet(path)
    return stored.where(F.col("state") == state).select(*like.columns)


def start_event_time_job(
    rows: DataFrame,
    job: EventTimeJob,
    out: str,
    trigger: dict | None = None,
    emit: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Run a job over a stream of landed rows with ``arrived_at``; its windows are stored in ``out``.

    ``emit`` gets the results of the windows that a micro-batch closed, each window once. Should
    the job stop in between, it gets the same ones again.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        advance(batch, batch_id, job, out)
        if emit:
            like = job.merged(job.partial(batch))
            emit(job.finish(_windows(batch.sparkSession, out, like, batch_id, "closed")))

    writer = rows.writeStream.foreachBatch(update).option("checkpointLocation", f"{out}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def closed_windows(rows: DataFrame, job: EventTimeJob, out: str) -> DataFrame:
    """The results of all windows that the stream has closed. ``rows`` has the stream's columns."""
    return job.finish(_windows(rows.sparkSession, out, job.merged(job.partial(rows)), "*", "closed"))


def open_windows(rows: DataFrame, job: EventTimeJob, out: str) -> DataFrame:
    """The results of the windows still open, which are final once no more input comes."""
    spark = rows.sparkSession
    last = spark.read.schema(_MARK).parquet(f"{out}/marks").agg(F.max("batch")).first()[0]
    return job.finish(_windows(spark, out, job.merged(job.partial(rows)), last, "open"))
