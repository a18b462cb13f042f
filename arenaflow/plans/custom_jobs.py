"""Jobs driven by caller-supplied reduce and accumulator logic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions.fights import fight_score, zero_if_null
from arenaflow.operators.custom import PythonAccumulator, accumulate, tree_reduce
from arenaflow.plans.common import arrival_windows, fights


def add_values(a: Column, b: Column) -> Column:
    """Addition, the associative and commutative reducer of the score totals."""
    return a + b


def custom_reduce_score_totals(spark: SparkSession, data_dir: str, merge=add_values, seconds: int = 10) -> DataFrame:
    """Fold fight scores per 10 s arrival window with a caller reducer (default: sum)."""
    w = arrival_windows(fights(spark, data_dir), seconds).withColumn("window_start", F.col("window.start"))
    return tree_reduce(w.drop("window"), ["window_start"], fight_score(), merge, out="total")


# A (sum, count) accumulator for a mean: empty value, add step, merge, finish.
def mean_zero() -> Column:
    return F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("count"))


def mean_add(acc: Column, df: DataFrame) -> Column:
    return F.struct(
        (acc["sum"] + zero_if_null(df["player1SkillRate"])).alias("sum"),
        (acc["count"] + F.lit(1)).cast("long").alias("count"),
    )


def mean_merge(a: Column, b: Column) -> Column:
    return F.struct((a["sum"] + b["sum"]).alias("sum"), (a["count"] + b["count"]).cast("long").alias("count"))


def mean_finish(acc: Column) -> Column:
    return acc["sum"] / acc["count"]


def custom_mean_accumulator(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Mean player-1 skill per 5 s arrival window and player 1, via a caller accumulator."""
    source = fights(spark, data_dir)
    w = arrival_windows(source, seconds).select(
        F.col("window.start").alias("window_start"),
        zero_if_null("player1Id").cast("int").alias("player1Id"),
        *[c for c in source.columns if c != "player1Id"],
    )
    return accumulate(
        w, ["window_start", "player1Id"], mean_zero(), mean_add, mean_merge, mean_finish, out="mean_skill"
    )


def mean_skill_logic() -> PythonAccumulator:
    """Player 1's mean skill as plain Python: a sum and a count, nulls as 0."""

    def add(acc: tuple[float, int], row: dict) -> tuple[float, int]:
        return acc[0] + (row["player1SkillRate"] or 0.0), acc[1] + 1

    return PythonAccumulator(
        create=lambda: (0.0, 0),
        add=add,
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        finish=lambda acc: {"n_fights": acc[1], "mean_skill": acc[0] / acc[1]},
    )
