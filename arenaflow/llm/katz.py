"""A Katz backoff language model over words, with its counts in partitioned tables.

All words and all pairs of neighbours are counted and looked up through shuffles, however
many there are. They travel as compressed blocks, each with the pairs of one range of hashes.
The most frequent ones are also sent to every task, in a table of a fixed largest size: it
saves their lookups, and no key of the shuffles is common. A pair that was not seen falls back to the single word, weighted so that the probabilities after each word
add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.repeats import keyed_texts
from arenaflow.llm.tables import consecutive, written
from arenaflow.llm.tokens import mix, slices, word_tokens

# The token after each text's last word.
_END = np.uint64(0)
_RARE = 5
# Stands for the context where a word is looked up by itself.
_ALONE = -1
# What is summed per text: its tokens, those seen in training, and both scores.
_SUMS = ["tokens", "known", "plain", "sums"]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words and one end per text as hashes, and where each text begins."""
    tokens, lengths = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    # Hashing takes about fifty times the memory of the text, so it is done piece by piece.
    for part in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text"):
        data = pa.array([t.as_buffer().to_pybytes().lower() for t in part.column("text")], pa.binary())
        found = word_tokens(data)
        tokens.append(np.insert(found.values, found.bounds[1:], _END))
        lengths.append(np.diff(found.bounds) + 1)
    return np.concatenate(tokens), np.concatenate(lengths).cumsum()


def discounts(seen: dict[int, int], least: int = 1) -> np.ndarray:
    """Good-Turing factors for counts up to five; larger counts are trusted.

    ``seen`` says how many items have each count, and ``least`` is the smallest count kept.
    Where a small corpus gives no usable factor, half an occurrence is taken off.
    """
    out = np.ones(_RARE + 1)
    for r in range(least, _RARE + 1):
        n, following = seen.get(r, 0), seen.get(r + 1, 0)
        factor = (r + 1) * following / (r * n) if n else 0.0
        out[r] = factor if 0.1 < factor < 1 else 1 - 0.5 / r
    return out


def _count(texts: DataFrame, code, schema: str) -> DataFrame:
    """Sum what ``code`` finds in each slice of the texts: pairs of an array of keys and its name."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 4 << 20):
            keys, counts = np.unique(code(*_tokens(part.column("text"))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    return texts.select("text").mapInArrow(count, schema).groupBy("key").agg(F.sum("n").alias("n"))


def _discounted(n: Column, factors: np.ndarray) -> Column:
    """What is left of a count after its discount."""
    kept = F.when(n > _RARE, n.cast("double"))
    for r in range(1, _RARE + 1):
        kept = kept.when(n == r, float(r * factors[r]))
    return kept


def _pair_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(context.view(np.uint64)) + word.view(np.uint64))


def _pressed(columns: list[np.ndarray]) -> bytes:
    """64-bit columns as one compressed block."""
    # Equal bytes of neighbouring rows side by side compress best.
    return zstandard.compress(b"".join(c.view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns), 1)


def _by_hash(rare: np.ndarray | bool, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context and word, with the hash alone for pairs that have a rare word: it is shorter than both."""
    return np.where(rare, 0, context), np.where(rare, pair.view(np.int64), word)


def _hashes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The pairs' hashes, of which some are given as such."""
    return np.where(context == 0, word.view(np.uint64), _pair_hash(context, word))


def _blocks(bits: int, context: np.ndarray, word: np.ndarray, *more: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Compressed rows of 64-bit columns, one block for each of 2**bits ranges of the pairs' hashes."""
    bucket = (_hashes(context, word) >> np.uint64(64 - bits)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    columns, bucket = [c[order] for c in (context, word, *more)], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else bucket
    for a, b in zip(cuts, cuts[1:]):
        yield int(bucket[a]), _pressed([c[a:b] for c in columns])


def _rows(blocks: pa.ChunkedArray | pa.Array, width: int) -> list[np.ndarray]:
    """The columns of all blocks, as integers."""
    parts = [np.frombuffer(zstandard.decompress(b.as_buffer()), np.uint8).reshape(width, 8, -1) for b in blocks]
    return [np.concatenate([p[i].T.copy().view(np.int64).ravel() for p in parts]) for i in range(width)]


class Frequent:
    """The most frequent words and pairs, with what they add to a score.

    A frequent word's code is its rank, from 1; any other word's code is its hash.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, log_p: np.ndarray):
        order = np.argsort(words)
        self.words, self.rank = words[order], order + 1
        # By rank; the first place is for words that are looked up elsewhere.
        self.plain, self.log_p = np.append(0.0, np.log10(counts + 1.0)), np.append(0.0, log_p)
        self.log_alpha, self.shift = np.zeros((2, len(words) + 1))
        self.factors = np.ones(_RARE + 1)
        self.pairs, self.gain = np.zeros(0, np.uint64), np.zeros(0)

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's rank, or 0."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.rank[at], 0)

    def codes(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return np.where(ranks > 0, ranks, tokens.view(np.int64))

    def gain_of(self, context: np.ndarray, word: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What a pair of frequent words adds to their single scores if it was seen ``n`` times."""
        held = n * np.where(n > _RARE, 1.0, self.factors[np.minimum(n, _RARE)])
        return np.log10(held) + self.shift[context] - self.log_alpha[context] - self.log_p[word]

    def add_pairs(self, context: np.ndarray, word: np.ndarray, n: np.ndarray) -> None:
        pairs = _pair_hash(context, word)
        order = np.argsort(pairs)
        self.pairs, self.gain = pairs[order], self.gain_of(context, word, n)[order]

    def gains(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each pair adds, and whether it is known here."""
        if not len(self.pairs):
            return np.zeros(len(pairs)), np.zeros(len(pairs), bool)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        known = self.pairs[at] == pairs
        return np.where(known, self.gain[at], 0.0), known


def _followed(bounds: np.ndarray) -> np.ndarray:
    """The places of all tokens that another one of the same text follows."""
    inner = np.ones(bounds[-1], bool)
    inner[bounds[1:] - 1] = False
    return np.flatnonzero(inner)


def _count_pairs(texts: DataFrame, frequent, bits: int) -> DataFrame:
    """How often each word follows each other one: ``context, word, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = frequent.value
        for part in slices(batches, "text", 4 << 20):
            tokens, bounds = _tokens(part.column("text"))
            codes, at = own.codes(tokens, own.ranks(tokens)), _followed(bounds)
            _, first, n = np.unique(_pair_hash(codes[at], codes[at + 1]), return_index=True, return_counts=True)
            yield _block_batch(_blocks(bits, codes[at[first]], codes[at[first] + 1], n))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in consecutive(batches, "bucket"):
            context, word, n = _rows(bucket.column("data"), 3)
            _, first, place = np.unique(_pair_hash(context, word), return_index=True, return_inverse=True)
            n = np.bincount(place, n).astype(np.int64)
            order = np.lexsort((word[first], context[first]))
            columns = [pa.array(x) for x in (context[first][order], word[first][order], n[order])]
            yield pa.RecordBatch.from_arrays(columns, names=["context", "word", "n"])

    found = texts.select("text").mapInArrow(count, "bucket int, data binary")
    return _by_bucket(found, bits).sortWithinPartitions("bucket").mapInArrow(merge, "context long, word long, n long")


def _by_bucket(rows: DataFrame, bits: int) -> DataFrame:
    """Blocks of one range of hashes in one task, with few other ranges: a task gets its blocks in one batch."""
    return rows.repartition(1 << bits, "bucket")


def _block_batch(blocks: Iterator[tuple[int, bytes]]) -> pa.RecordBatch:
    found = list(blocks)
    columns = [pa.array([b for b, _ in found], pa.int32()), pa.array([d for _, d in found], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "data"])


def _packed(rows: DataFrame, bits: int, rare: bool) -> DataFrame:
    """Rows of ``context, word, n, gain`` as blocks; all of them have a rare word, or none has."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 1 << 20:
                full, held = columns(held), []
                yield _block_batch(_blocks(bits, *full))
                del full
        if held:
            yield _block_batch(_blocks(bits, *columns(held)))

    def columns(held: list[pa.RecordBatch]) -> list[np.ndarray]:
        table = pa.Table.from_batches(held)
        context, word, n, gain = (table[c].to_numpy().view(np.int64) for c in ("context", "word", "n", "gain"))
        if not rare:
            return [context, word, n, gain]
        pair = _pair_hash(context, word)
        # Hashes compress best in order.
        order = np.argsort(pair)
        return [c[order] for c in (*_by_hash(True, pair, context, word), n, gain)]

    return rows.select("context", "word", "n", "gain").mapInArrow(pack, "bucket int, data binary")


def _look_up(rows: DataFrame, on: str, table: DataFrame, most: int) -> DataFrame:
    """Join a table of codes; the part with frequent words is broadcast, so no key of the shuffle is common."""
    common = F.col(on).between(1, most)
    near = rows.where(common).join(F.broadcast(table.where(common)), on)
    return near.unionByName(rows.where(~common).join(table.where(~common), on))


def score_texts(
    docs: DataFrame,
    learned: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent: int = 1 << 18,
    frequent_pairs: int = 1 << 20,
) -> DataFrame:
    """Score all texts with a model of those for which ``learned`` is true.

    Words are runs without ASCII white space, with A-Z in lower case, and each text has one
    end; a null text is an end alone. All words not seen in training share one probability.
    At most ``frequent`` words and ``frequent_pairs`` pairs are looked up in the task, all
    others through joins; the scores don't depend on either. Returns per row the id,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (add-one single words) and
    ``score``, both log10. Other columns are left out. Texts are told apart by their place in
    ``docs``, which must not change when a task is repeated: pass a table, not a shuffled result.
    """
    spark = docs.sparkSession
    train = keyed_texts(docs.where(learned), id_col, text_col)
    words = written(_count(train, lambda tokens, bounds: tokens, "key long, n long"), "katz", lean=True)
    total, distinct = (int(x or 0) for x in words.agg(F.sum("n"), F.count("*")).first())
    seen = {int(r.n): r["count"] for r in words.where(F.col("n") <= _RARE + 1).groupBy("n").count().collect()}
    factors = discounts(seen)
    mass = total - sum((1 - factors[r]) * r * seen.get(r, 0) for r in range(1, _RARE + 1))
    log_unseen = float(np.log10((total - mass) / total)) if 0 < mass < total else float(-np.log10(total + 2))
    # With nothing held back for unseen words, all others give up a little.
    scale = 1.0 if 0 < mass < total else 1 - 10**log_unseen

    top = words.orderBy(F.desc("n"), "key").limit(frequent).toArrow()
    counts, most = top["n"].to_numpy(), len(top)
    kept = np.where(counts > _RARE, 1.0, factors[np.minimum(counts, _RARE)])
    model = Frequent(top["key"].to_numpy().view(np.uint64), counts, np.log10(counts * kept * scale / max(total, 1)))
    ranked = spark.createDataFrame(top.append_column("code", pa.array(np.arange(1, most + 1)))) if most else words.withColumn("code", F.col("key"))
    coded = words.join(F.broadcast(ranked.select("key", "code")), "key", "left")
    coded = written(coded.select("key", F.coalesce("code", "key").alias("code"), "n"), "katz", lean=True)

    # A range of hashes holds about a million pairs at most.
    bits = max(5, (total >> 20).bit_length())
    pairs = written(_count_pairs(train, spark.sparkContext.broadcast(model), bits), "katz", lean=True)
    often = {int(r.n): r["count"] for r in pairs.groupBy("n").count().collect()}
    pair_factors = discounts(often)
    model.factors = pair_factors
    counted = coded.select(F.col("code").alias("word"), F.col("n").alias("word_n"))
    p_word = _discounted(F.col("word_n"), factors) * scale / max(total, 1)

    def valued(rows: DataFrame) -> DataFrame:
        found = _look_up(rows, "word", counted, most)
        return found.select("context", "word", "n", _discounted(F.col("n"), pair_factors).alias("held"), p_word.alias("p"))

    # Each context gives what its seen pairs leave to all words that it was not seen with.
    sums = valued(pairs).groupBy("context").agg(F.sum("held").alias("held"), F.sum("p").alias("p"))
    sums = _look_up(sums, "context", coded.select(F.col("code").alias("context"), F.col("n").alias("context_n")), most)
    left = 1 - F.col("held") / F.col("context_n")
    # A context whose seen pairs take up everything keeps a little for the rest.
    full = left < 1e-6
    log_alpha = F.log10(F.when(full, 1e-6).otherwise(left) / F.greatest(1 - F.col("p"), F.lit(1e-9)))
    shift = F.when(full, (1 - 1e-6) / F.col("held")).otherwise(1 / F.col("context_n"))
    contexts = written(sums.select("context", log_alpha.alias("log_alpha"), F.log10(shift).alias("shift")), "katz", lean=True)
    alphas = contexts.where(F.col("context").between(1, most)).toArrow()
    for values, name in ((model.log_alpha, "log_alpha"), (model.shift, "shift")):
        values[alphas["context"].to_numpy()] = alphas[name].to_numpy()

    least, room = max(often, default=0) + 1, frequent_pairs
    for n in sorted(often, reverse=True):
        room -= often[n]
        if room < 0:
            break
        least = n
    near = F.col("context").between(1, most) & F.col("word").between(1, most)
    common = pairs.where(near & (F.col("n") >= least)).toArrow()
    model.add_pairs(*(common[c].to_numpy() for c in ("context", "word", "n")))

    # What the other pairs and words add. Pairs of frequent words need no join: tasks know both.
    gain = F.log10("held") + F.col("shift") - F.col("log_alpha") - F.log10("p")
    # Only the counts of single words are asked for.
    no_count = F.lit(0).cast("long").alias("n")
    far = _look_up(valued(pairs.where(~near)), "context", contexts, most).select("context", "word", no_count, gain.alias("gain"))
    far = written(far, "katz", lean=True)
    alone = coded.where(~F.col("code").between(1, most)).select(F.col("code").alias("word"), "n")
    alone = alone.join(contexts.select(F.col("context").alias("word"), "log_alpha"), "word", "left")
    log_p = F.log10(_discounted(F.col("n"), factors) * scale / max(total, 1))
    alone = alone.select(
        F.lit(_ALONE).cast("long").alias("context"),
        "word",
        "n",
        (log_p + F.coalesce("log_alpha", F.lit(0.0)) - log_unseen).alias("gain"),
    )
    others = pairs.where(near & (F.col("n") < least)).withColumn("gain", F.lit(0.0))
    table = _packed(others, bits, False).unionByName(_packed(far.unionByName(alone), bits, True))

    texts = keyed_texts(docs, id_col, text_col).select("id", F.monotonically_increasing_id().alias("key"), "text")
    kind = texts.schema["id"].dataType.simpleString()
    fields = f"id {kind}, key long, {', '.join(f'{c} double' for c in _SUMS)}"
    shared = spark.sparkContext.broadcast(model)
    rows = texts.mapInArrow(_ask(shared, bits, log_unseen), f"bucket int, data binary, slice long, {fields}")
    rows = table.withColumn("asked", F.lit(False)).unionByName(rows.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    rows = _by_bucket(rows, bits).sortWithinPartitions("bucket", "asked")
    found = rows.mapInArrow(_answer(shared), f"data binary, slice long, {fields}")
    summed = found.repartition("slice").sortWithinPartitions("slice").mapInArrow(_add_up, fields)
    base = float(np.log10(total + distinct + 1))
    return summed.select(
        F.col("id").alias(id_col),
        F.round("tokens").cast("long").alias("n_tokens"),
        F.round("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("plain") - F.col("tokens") * base).alias("base_score"),
        F.col("sums").alias("score"),
    )


def _ask(frequent, bits: int, log_unseen: float):
    """Sum per text what the task knows, and ask for all other words and pairs in blocks.

    Texts that ask together are a slice, named by the key of its first text.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = frequent.value
        for part in slices(batches, "text", 4 << 20):
            tokens, bounds = _tokens(part.column("text"))
            owner = np.repeat(np.arange(len(part)), np.diff(bounds))
            ranks, at = own.ranks(tokens), _followed(bounds)
            codes = own.codes(tokens, ranks)
            gained, known = own.gains(_pair_hash(codes[at], codes[at + 1]))
            # A word that is looked up counts as unseen until it is found.
            sums = np.where(ranks > 0, own.log_p[ranks] + own.log_alpha[ranks], log_unseen)
            sums[at] += gained
            sums = [np.bincount(owner, x, len(part)) for x in (np.ones(len(owner)), ranks > 0, own.plain[ranks], sums)]
            at, rare = at[~known], np.flatnonzero(ranks == 0)
            context = np.concatenate([codes[at], np.full(len(rare), _ALONE)])
            word, owner = np.concatenate([codes[at + 1], codes[rare]]), np.concatenate([owner[at], owner[rare]])
            # Each text asks once, with the number of times.
            pair = _pair_hash(context, word)
            same = mix(pair ^ mix(owner.astype(np.uint64) + np.uint64(1)))
            _, one, times = np.unique(same, return_index=True, return_counts=True)
            order = np.argsort(owner[one], kind="stable")
            one, times = one[order], times[order]
            key = part.column("key").to_numpy()
            pair, context, word, owner = (c[one] for c in (pair, context, word, owner))
            frequent_pair = np.minimum(context, word) > 0
            frequent_pair &= np.maximum(context, word) <= len(own.words)
            asked = _block_batch(_blocks(bits, *_by_hash(~frequent_pair, pair, context, word), times, key[owner]))
            wholes = {
                "bucket": pa.array((mix(key.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int32)),
                "data": pa.nulls(len(part), pa.binary()),
                "slice": pa.array(np.full(len(part), key[0])),
                "id": part.column("id"),
                "key": part.column("key"),
                **dict(zip(_SUMS, map(pa.array, sums))),
            }
            whole = pa.RecordBatch.from_pydict(wholes)
            yield whole
            empty = [pa.nulls(len(asked), f.type) for f in list(whole.schema)[3:]]
            own_slice = pa.array(np.full(len(asked), key[0]))
            yield pa.RecordBatch.from_arrays([*asked.columns, own_slice, *empty], names=whole.schema.names)

    return ask


def _answer(frequent):
    """Look up what each block asks for in the table blocks before it, and pass the texts' own sums on.

    A block is answered by one block, however many texts ask in it.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = frequent.value
        bucket, pairs, counts, gains = None, *np.zeros((3, 0))
        for batch in batches:
            names = ["data", "slice", "id", "key", *_SUMS]
            yield batch.filter(batch.column("key").is_valid()).select(names)
            blocks = batch.filter(batch.column("data").is_valid())
            number, asked = (blocks.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "asked"))
            cuts = np.flatnonzero(np.diff(number * 2 + asked, prepend=-1, append=-1)) if len(blocks) else number
            for a, b in zip(cuts, cuts[1:]):
                if number[a] != bucket:
                    bucket, pairs, counts, gains = number[a], np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0)
                data = blocks.column("data").slice(a, b - a)
                if not asked[a]:
                    context, word, n, gain = _rows(data, 4)
                    gain, near = gain.view(np.float64), np.ones(len(n), bool)
                    for code in (context, word):
                        near &= (code > 0) & (code <= len(own.words))
                    gain[near] = own.gain_of(context[near], word[near], n[near])
                    pairs = np.concatenate([pairs, _hashes(context, word)])
                    order = np.argsort(pairs)
                    # Pairs add nothing to the counts of single words.
                    counts = np.concatenate([counts, np.where((context == _ALONE) | (context == 0), n, 0)])[order]
                    pairs, gains = pairs[order], np.concatenate([gains, gain])[order]
                elif len(pairs):
                    answers = [_answered(block, pairs, counts, gains) for block in data]
                    out = blocks.slice(a, b - a).select(names).set_column(0, "data", pa.array(answers, pa.binary()))
                    yield out.filter(out.column("data").is_valid())

    return answer


def _answered(block: pa.Scalar, pairs: np.ndarray, counts: np.ndarray, gains: np.ndarray) -> bytes | None:
    """What the found pairs of a block add to each text: its key and all sums but the number of tokens."""
    context, word, times, key = _rows([block], 4)
    pair = _hashes(context, word)
    at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
    hit = np.flatnonzero(pairs[at] == pair)
    if not len(hit):
        return None
    at, times, key = at[hit], times[hit], key[hit]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    sums = [np.add.reduceat(x * times, first).astype(float) for x in (counts[at] > 0, np.log10(counts[at] + 1.0), gains[at])]
    return _pressed([key[first], *sums])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the answers that a slice got to its texts' own sums."""
    for part in consecutive(batches, "slice"):
        texts = part.filter(part["key"].is_valid()).select(["id", "key", *_SUMS]).sort_by("key").combine_chunks()
        answers = part["data"].drop_null()
        if len(answers):
            key, *more = _rows(answers, len(_SUMS))
            place = np.searchsorted(texts["key"].to_numpy(), key)
            for name, x in zip(_SUMS[1:], more):
                total = texts[name].to_numpy() + np.bincount(place, x.view(np.float64), len(texts))
                texts = texts.set_column(texts.schema.get_field_index(name), name, pa.array(total))
        yield from texts.to_batches()


def held_out() -> Column:
    """Documents that are never learned from: a seventh, by a check sum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of those that are not held out."""
    scored = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
