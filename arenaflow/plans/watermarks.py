"""Event-time stream results with zero allowed delay, evaluated over whole tables.

Each job gives the final output of a stream that takes rows in deliveries (equal
arrival instants, in arrival order), sets its watermark before each delivery to
the largest event time seen in earlier deliveries, drops rows whose window had
closed, and emits every window at the end of input. ``arenaflow.streaming.event_time``
runs the same jobs on streams; the batch forms here are for replays and for the
late-row reports.

Aggregating jobs first combine rows per (delivery, window, key) so a hot delivery
or key shrinks map-side; lateness depends only on the delivery and the window, so
the filter on the combined rows is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.config import job_dir
from arenaflow.functions.fights import fight_score, millis_to_timestamp, zero_if_null
from arenaflow.operators.aggregates import expand_counts, opponent_text
from arenaflow.operators.lateness import Seen, late_rows, split_late
from arenaflow.operators.windows import flatten_window, with_window
from arenaflow.plans.common import WINDOWED_FIGHT_COLUMNS, fights
from arenaflow.schemas import FIGHT_FIELDS
from arenaflow.sinks.files import read_windowed_lines, write_windowed_lines
from arenaflow.sources.tables import read_table

SCORE_SECONDS = 10
PLAYER_SECONDS = 5
WORD_SECONDS = 30


def _timed_fights(df: DataFrame, seconds: int) -> DataFrame:
    timed = df.filter(F.col("endTimestamp").isNotNull()).withColumn("event_time", millis_to_timestamp())
    return with_window(timed, "event_time", seconds)


def _word_windows(words: DataFrame, seconds: int) -> DataFrame:
    return with_window(words, "event_time", seconds)


@dataclass(frozen=True)
class EventTimeJob:
    """A windowed aggregate over event time that can be fed piece by piece.

    ``windows`` gives rows their window. They are grouped by window and ``keys``; each of
    ``values`` is a first aggregate of rows and the function that merges its results.
    ``finish`` turns merged rows into the job's output.
    """

    name: str
    windows: Callable[[DataFrame], DataFrame]
    keys: dict[str, Column]
    values: dict[str, tuple[Column, Callable[[str], Column]]]
    finish: Callable[[DataFrame], DataFrame]

    def partial(self, rows: DataFrame) -> DataFrame:
        """One row per delivery, window and key, with the latest event time."""
        keys = [c.alias(name) for name, c in self.keys.items()]
        values = [first.alias(name) for name, (first, _) in self.values.items()]
        return self.windows(rows).groupBy("arrived_at", "window", *keys).agg(*values, F.max("event_time").alias("max_time"))

    def merged(self, partial: DataFrame) -> DataFrame:
        """One row per window and key."""
        return partial.groupBy("window", *self.keys).agg(*[merge(name).alias(name) for name, (_, merge) in self.values.items()])

    def result(self, rows: DataFrame) -> DataFrame:
        """The job's whole output for a table that holds all deliveries."""
        return self.finish(self.merged(kept_rows(self.partial(rows))))


def kept_rows(partial: DataFrame, seen: Seen | None = None) -> DataFrame:
    return split_late(partial, window_end="window.end", seen=seen).filter(~F.col("late"))


# ---------------------------------------------------------------- fights


def _player() -> Column:
    return zero_if_null("player1Id").cast("int")


def score_totals_job(seconds: int = SCORE_SECONDS) -> EventTimeJob:
    """Score totals per end-time window."""
    return EventTimeJob(
        "watermarked_score_totals", lambda df: _timed_fights(df, seconds), {}, {"total": (F.sum(fight_score()), F.sum)}, flatten_window
    )


def mean_skill_job(seconds: int = PLAYER_SECONDS) -> EventTimeJob:
    """Mean player-1 skill per end-time window and player 1."""

    def finish(sums: DataFrame) -> DataFrame:
        return flatten_window(sums.select("window", "player1Id", (F.col("s") / F.col("n")).alias("mean_skill")))

    values = {"s": (F.sum(zero_if_null("player1SkillRate")), F.sum), "n": (F.count(F.lit(1)), F.sum)}
    return EventTimeJob("watermarked_player_mean_skill", lambda df: _timed_fights(df, seconds), {"player1Id": _player()}, values, finish)


def opponent_lists_job(seconds: int = PLAYER_SECONDS) -> EventTimeJob:
    """Sorted opponents per end-time window and player 1, counted per opponent until the end."""
    keys = {"player1Id": _player(), "opponent": zero_if_null("player2Id").cast("int")}
    return EventTimeJob(
        "watermarked_opponent_lists", lambda df: _timed_fights(df, seconds), keys, {"n": (F.count(F.lit(1)), F.sum)},
        lambda pairs: flatten_window(opponent_text(pairs, ["window"])),
    )


def dedupe_job(seconds: int = PLAYER_SECONDS) -> EventTimeJob:
    """First kept row per end-time window and fight id, in delivery order."""

    def finish(firsts: DataFrame) -> DataFrame:
        rows = firsts.select("window", *[F.col(f"first.row.{f}").alias(f) for f in FIGHT_FIELDS])
        return flatten_window(rows).select(*WINDOWED_FIGHT_COLUMNS)

    first = F.min(F.struct("arrived_at", F.struct(*FIGHT_FIELDS).alias("row")))
    return EventTimeJob(
        "stream_dedupe_fights_by_end_time", lambda df: _timed_fights(df, seconds), {"fightUUID": F.col("fightUUID")}, {"first": (first, F.min)}, finish
    )


def watermarked_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score totals per 10 s end-time window, dropping fights that came after their window closed."""
    return score_totals_job().result(fights(spark, data_dir))


def watermarked_player_mean_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean player-1 skill per 5 s end-time window and player 1, late fights dropped."""
    return mean_skill_job().result(fights(spark, data_dir))


def watermarked_opponent_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted opponents per 5 s end-time window and player 1, late fights dropped."""
    return opponent_lists_job().result(fights(spark, data_dir))


def stream_dedupe_fights_by_end_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """First kept row per 5 s end-time window and fight id, in delivery order."""
    return dedupe_job().result(fights(spark, data_dir))


def late_fight_rows(spark: SparkSession, data_dir: str, seconds: int = SCORE_SECONDS) -> DataFrame:
    """Fights a zero-delay 10 s end-time stream drops, with the watermark that dropped them."""
    late = late_rows(_timed_fights(fights(spark, data_dir), seconds))
    return late.select(
        "fightUUID", "source_file", "arrived_at", "endTimestamp",
        F.col("window.end").alias("window_end"), "watermark",
    )


# ---------------------------------------------------------------- words

def word_counts_job(seconds: int = WORD_SECONDS) -> EventTimeJob:
    """Count of each exact word per event-time window."""
    return EventTimeJob(
        "word_window_counts", lambda df: _word_windows(df, seconds), {"value": F.col("value")}, {"n": (F.count(F.lit(1)), F.sum)}, flatten_window
    )


def word_rows_job(seconds: int = WORD_SECONDS) -> EventTimeJob:
    """Every word with its window, repeats included; only counts are kept until the window closes."""

    def finish(counts: DataFrame) -> DataFrame:
        return flatten_window(expand_counts(counts), keep_end=True).select("window_start", "window_end", "value")

    return replace(word_counts_job(seconds), name="word_windows", finish=finish)


def word_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each exact word per 30 s event-time window, late words dropped."""
    return word_counts_job().result(read_table(spark, data_dir, "word_events"))


def word_windows(spark: SparkSession, data_dir: str, seconds: int = WORD_SECONDS) -> DataFrame:
    """Kept words per 30 s event-time window, each window written as one file."""
    out = job_dir(spark, "word_windows")
    rows = word_rows_job(seconds).result(read_table(spark, data_dir, "word_events"))
    write_windowed_lines(rows, out, "value", 1)
    back = read_windowed_lines(spark, out)
    return back.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
        "value",
    )


def late_word_rows(spark: SparkSession, data_dir: str, seconds: int = WORD_SECONDS) -> DataFrame:
    """Words the 30 s word stream drops, with the watermark that dropped them."""
    late = late_rows(_word_windows(read_table(spark, data_dir, "word_events"), seconds))
    return late.select("value", "event_time", "arrived_at", F.col("window.end").alias("window_end"), "watermark")


def late_fights_per_file(spark: SparkSession, data_dir: str, seconds: int = SCORE_SECONDS) -> DataFrame:
    """Per landed file: timed fights, how many a zero-delay 10 s end-time stream drops,
    and the largest gap (ms) between the watermark and a dropped fight's end time.

    Points at upstream writers whose files arrive after the windows they belong to
    have closed. Timed rows are counted per file by a plain aggregate; only the late
    rows (from the candidate deliveries) are joined to their watermark.
    """
    rows = _timed_fights(fights(spark, data_dir), seconds)
    per_file = rows.groupBy("source_file", "arrived_at").agg(F.count(F.lit(1)).alias("n_timed"))
    behind = F.unix_millis(F.col("watermark")) - F.col("endTimestamp")
    late = late_rows(rows).groupBy("source_file", "arrived_at").agg(
        F.count(F.lit(1)).alias("n_late"), F.max(behind).alias("max_behind_ms")
    )
    joined = per_file.join(late, ["source_file", "arrived_at"], "left")
    return joined.select(
        "source_file", "arrived_at", "n_timed",
        F.coalesce(F.col("n_late"), F.lit(0)).alias("n_late"), "max_behind_ms",
    )
