"""Benchmark passages in documents: an exact containment join on each window's rarest word."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.repeats import keyed_texts
from arenaflow.llm.tables import written

# Everything but digits, letters and non-ASCII characters separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A larger benchmark side is joined in several blocks of at most about this size.
_BLOCK_BYTES = 32 << 20


def _parts(text: Column) -> Column:
    """The words of a text; separators at either end leave an empty part there, which no window has."""
    return F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), _SEPARATORS)


def plain_words(text: Column) -> Column:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    parts = _parts(text)
    first, last = (F.when(F.element_at(parts, i) == "", 1).otherwise(0) for i in (1, -1))
    return F.slice(parts, first + 1, F.greatest(F.size(parts) - first - last, F.lit(0)))


def _blocks(table: DataFrame, size: Column) -> list[DataFrame]:
    """Split a table so that each part may be broadcast, by the measured size of its rows."""
    total = table.agg(F.sum(size)).first()[0] or 0
    count = 1 + int(total) // _BLOCK_BYTES
    return [table.where(F.pmod(F.xxhash64(*table.columns), F.lit(count)) == i) for i in range(count)]


def _benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    items = benchmark.select(
        F.col(f"`{item_col}`").cast("string").alias("item"), plain_words(F.col(f"`{text_col}`")).alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))


def _rarest_words(words: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its word that is rarest in the documents, and that word's place.

    A document holds a window only if it holds all of its words, so the rarest one alone
    has to be joined. Windows with a word that no document has cannot occur and drop out.
    """
    used = windows.select(F.explode("window").alias("word")).distinct()
    counts = [
        words.select(F.explode("words").alias("word")).join(F.broadcast(block), "word").groupBy("word").count()
        for block in _blocks(used, F.length("word") + 32)
    ]
    placed = windows.select("window", F.posexplode("window").alias("at", "word"))
    ranked = placed.join(reduce(DataFrame.unionByName, counts), "word", "left")
    best = ranked.groupBy("window").agg(
        F.min(F.struct("count", "at", "word")).alias("rarest"), F.count("count").alias("present")
    )
    return best.where(F.col("present") == F.size("window")).select("window", "rarest.word", "rarest.at")


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 10,
) -> DataFrame:
    """Count each document's words inside a benchmark window, and list the items they come from.

    A window is ``size`` consecutive words of an item, or all of a shorter one. Returns one
    row per input row: the id, ``n_words``, ``n_hit`` and ``items`` (ids as strings, sorted).
    Null and wordless texts have no words and no windows. Items that share an id count as
    one; those without an id still mark words but are not listed. Other columns are left out.
    """
    texts = keyed_texts(docs, id_col, text_col)
    # One use of the split text per pass: Spark would split it again for each further use.
    words = texts.select("id", "tag", _parts(F.col("text")).alias("words"))
    items = written(_benchmark_windows(benchmark, item_col, item_text_col, size).distinct(), "decontaminate")
    windows = items.select("window").distinct()
    rarest = written(_rarest_words(words, windows), "decontaminate")

    start, length = F.col("pos") - F.col("at"), F.size("window")
    fits = (start >= 0) & (start + length <= F.size("words"))
    each = words.select("id", "tag", "words", F.posexplode("words").alias("pos", "word"))
    found = [
        each.join(F.broadcast(block), "word")
        .where(fits & (F.slice("words", start + 1, length) == F.col("window")))
        .select("id", "tag", start.alias("start"), (start + length).alias("end"), "window")
        for block in _blocks(rarest, F.length(F.array_join("window", " ")) + 40 * F.size("window"))
    ]
    found = written(reduce(DataFrame.unionByName, found), "decontaminate")

    before = Window.partitionBy("id", "tag").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    hit = (
        found.select("id", "tag", "start", "end")
        .distinct()
        .select("id", "tag", fresh.alias("fresh"))
        .groupBy("id", "tag")
        .agg(F.sum("fresh").alias("n_hit"))
    )
    named = found.select("id", "tag", "window").distinct().join(items, "window").groupBy("id", "tag")
    named = named.agg(F.array_sort(F.collect_set("item")).alias("items"))

    # The separators hold A-Z, which are lower case by the time texts are split.
    ends = [(F.lower(F.substring("text", at, 1)).rlike(f"^({_SEPARATORS})?\\z")).cast("int") for at in (1, -1)]
    count = F.when(F.col("text") == "", 0).otherwise(F.size(_parts(F.col("text"))) - ends[0] - ends[1])
    sizes = texts.select("id", "tag", count.cast("long").alias("n_words"))
    for side in (hit, named):
        side = side.withColumnsRenamed({"id": "side_id", "tag": "side_tag"})
        same = F.col("id").eqNullSafe(F.col("side_id")) & (F.col("tag") == F.col("side_tag"))
        sizes = sizes.join(side, same, "left").drop("side_id", "side_tag")
    return sizes.select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how many of its words they cover."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_words(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
