"""Event-time lateness as a stream with zero allowed delay sees it, computed in batch.

Rows arrive in deliveries (all rows sharing one arrival instant). Before each
delivery the watermark is the largest event time of all earlier deliveries, and a
row is late, and dropped, when its window ends at or before that watermark. This
is the rule a Structured Streaming query applies when each delivery is one
micro-batch; here it is evaluated over a whole table at once, so a replay gives
the same answer as the live stream and late rows can be reported.

The per-delivery watermark is a prefix maximum over deliveries in arrival order.
It is computed without a global sort in one task:

1. deliveries are cut into contiguous arrival spans of about equal size, using
   approximate quantiles of the arrival time (a bounded list of cut points);
2. each span computes a running maximum over its own deliveries (one task per
   span, so spans are balanced by construction);
3. a table with one row per span (bounded by the span count) carries the maximum
   of all earlier spans and is broadcast back.

Jobs pre-aggregate their rows per delivery and window, so a delivery holding a
third of all rows is combined map-side first. Only deliveries whose earliest
window end is at or before their watermark can hold late rows; rows meet just
those deliveries, broadcast when their count is under a bound (otherwise a
shuffle join, with AQE splitting skew), so the bulk of the data is not shuffled
for the lateness check.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.config import checkpoint_root
from arenaflow.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast

# Arrival spans per watermark computation; each span is one task's running maximum.
DEFAULT_SPANS = 64
# Relative rank error allowed for the span cut points (they only balance work).
QUANTILE_ERROR = 0.001


@dataclass(frozen=True)
class Seen:
    """What a stream remembers of earlier deliveries.

    The last one may go on, so its arrival and latest event time are kept apart from ``closed``,
    the latest event time before it.
    """

    arrival: dt.datetime
    latest: dt.datetime
    closed: dt.datetime | None


def delivery_watermarks(
    deliveries: DataFrame,
    arrival: str = "arrived_at",
    max_time: str = "max_time",
    spans: int = DEFAULT_SPANS,
    combined: bool = False,
) -> DataFrame:
    """``arrival, watermark`` per delivery from ``arrival, max_time`` rows.

    ``deliveries`` may hold several rows per arrival instant (partial aggregates);
    they are combined and checkpointed first, unless ``combined`` says the caller
    passes a checkpointed table with one row per delivery. The first delivery's
    watermark is null (nothing earlier), and a null watermark makes nothing late.
    """
    checkpoint_root(deliveries.sparkSession)
    if combined:
        per = deliveries.select(arrival, F.col(max_time).alias("_dmax"))
    else:
        per = deliveries.groupBy(arrival).agg(F.max(max_time).alias("_dmax")).checkpoint()
    per = per.withColumn("_a", F.unix_micros(F.col(arrival)).cast("double"))

    probs = [i / spans for i in range(1, spans)]
    cuts = sorted(set(per.approxQuantile("_a", probs, QUANTILE_ERROR))) if spans > 1 else []
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        spanned = Bucketizer(splits=splits, inputCol="_a", outputCol="_span").transform(per)
    else:
        # No cut points (no or very few deliveries): a single span.
        spanned = per.withColumn("_span", F.lit(0.0))

    span_prev = (
        spanned.groupBy("_span")
        .agg(F.max("_dmax").alias("_smax"))
        .withColumn("_before", F.max("_smax").over(Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)))
        .select("_span", "_before")
    )
    local = Window.partitionBy("_span").orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    return (
        spanned.withColumn("_local", F.max("_dmax").over(local))
        .join(F.broadcast(span_prev), "_span")
        .select(arrival, F.greatest("_local", "_before").alias("watermark"))
        .checkpoint()
    )


def is_late(window_end: Column | str, watermark: Column | str = "watermark") -> Column:
    """A row is late when its window ends at or before the watermark (false when none)."""
    end = F.col(window_end) if isinstance(window_end, str) else window_end
    wm = F.col(watermark) if isinstance(watermark, str) else watermark
    return F.coalesce(end <= wm, F.lit(False))


def late_candidates(
    rows: DataFrame,
    arrival: str = "arrived_at",
    time: str = "max_time",
    window_end: Column | str = "window.end",
    spans: int = DEFAULT_SPANS,
    seen: Seen | None = None,
) -> DataFrame:
    """``arrival, watermark`` of the deliveries that hold at least one late row.

    ``seen`` tells of deliveries before those in ``rows``.

    Only a delivery whose earliest window end is at or before its watermark can hold
    late rows, and such deliveries are usually few. They are found at delivery level
    from one map-side combined aggregate (latest time, earliest window end).
    """
    checkpoint_root(rows.sparkSession)
    end = F.col(window_end) if isinstance(window_end, str) else window_end
    per_delivery = rows.groupBy(arrival).agg(F.max(time).alias("_max"), F.min(end).alias("_min_end")).checkpoint()
    maxima = per_delivery.select(arrival, "_max")
    if seen is None:
        wm = delivery_watermarks(maxima, arrival, "_max", spans, combined=True)
    else:
        last = rows.sparkSession.createDataFrame([(seen.arrival, seen.latest)], maxima.schema)
        wm = delivery_watermarks(maxima.unionByName(last), arrival, "_max", spans)
        wm = wm.withColumn("watermark", F.greatest("watermark", F.lit(seen.closed).cast("timestamp")))
    return (
        per_delivery.join(wm, arrival)
        .filter(F.col("_min_end") <= F.col("watermark"))
        .select(arrival, "watermark")
    )


def split_late(
    partial: DataFrame,
    arrival: str = "arrived_at",
    window_end: Column | str = "window.end",
    max_time: str = "max_time",
    spans: int = DEFAULT_SPANS,
    max_rows: int = MAX_BROADCAST_ROWS,
    seen: Seen | None = None,
) -> DataFrame:
    """Attach ``watermark`` and ``late`` to per-delivery partial rows.

    ``partial`` has one row per delivery and window (and any other key) with the
    largest event time of its rows in ``max_time``. Rows of deliveries that hold no
    late row get a null watermark and are kept; the candidate deliveries are
    broadcast when bounded, so the partial rows are not shuffled for the check.
    """
    candidates = late_candidates(partial, arrival, max_time, window_end, spans, seen)
    joined = partial.join(bounded_broadcast(candidates, max_rows), arrival, "left")
    return joined.withColumn("late", is_late(window_end))


def late_rows(
    rows: DataFrame,
    arrival: str = "arrived_at",
    time: str = "event_time",
    window_end: str = "window.end",
    spans: int = DEFAULT_SPANS,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The rows a zero-delay stream drops, each with ``watermark``.

    The row side joins only the candidate deliveries (``late_candidates``),
    broadcast when their count is under ``max_rows``; so the bulk of the rows is
    never shuffled for the report.
    """
    candidates = late_candidates(rows, arrival, time, window_end, spans)
    joined = rows.join(bounded_broadcast(candidates, max_rows), arrival)
    return joined.filter(is_late(window_end))
