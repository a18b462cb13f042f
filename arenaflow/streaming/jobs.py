"""Continuous ingest of landed fight lines.

The file sink's log and the query's checkpoint write each line once: a job stopped at any
point and started again from its checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arenaflow.sources.ingest import fail_on_bad_lines, ingest_status, parse_fight_lines


def start_ingest(
    lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, strict: bool = False
) -> StreamingQuery:
    """Continuously ingest landed fight lines into ``out`` (partitioned by ``status``).

    Good rows and rejected lines are written in one pass; in strict mode the query
    fails on the first rejected line instead (and restarts from its checkpoint).
    """
    parsed = parse_fight_lines(lines)
    if strict:
        parsed = fail_on_bad_lines(parsed)
    parsed = ingest_status(parsed)
    writer = (
        parsed.writeStream.format("parquet")
        .partitionBy("status")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start(out)
