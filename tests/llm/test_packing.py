"""Token pieces against the tokenizer itself, and packings against their rules."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from arenaflow.llm import packing
from arenaflow.llm.subwords import WordEncoder

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Made-up text with contractions, digits, marks, special strings and characters to normalise.
ODD = "Don't YOU'RE 'S x2024y ÀÉß ÿ×÷ naïve é İstanbul ΑΣ ½ a b \x1c <|endoftext|>x a<|end \x00 漢字 🙂!? '''s"


def reference_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_pieces_and_packing_of_odd_documents(spark, prose, data_root):
    sample = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").limit(40).collect()
    texts = [None, "", "  ", ODD, ODD * 400, prose(1, 30_000), *(r.text for r in sample), "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    want = reference_ids(texts)
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in packing.packed_documents(docs, VOCABULARY).collect():
        ids = want[r.doc_id][r.start : r.start + r.length]
        assert (len(ids), len(want[r.doc_id])) == (r.length, r.doc_tokens)
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for parts, length in [*((p, len(want[i])) for i, p in pieces.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, size in sorted(parts):
            assert start == at
            at += size
        assert at == length if length else at <= 4096


def test_forgetting_words_changes_nothing(prose):
    import pyarrow as pa

    small, large = WordEncoder(VOCABULARY, most=50), WordEncoder(VOCABULARY)
    for seed in range(5):
        texts = pa.array([prose(seed, 40), ODD, ""])
        for got, want in zip(small.encode(texts, 2), large.encode(texts, 2)):
            assert got.tolist() == want.tolist()


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_takes_the_fullest_window(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 16, 100])
    lengths = sorted((rng.randint(1, capacity) for _ in range(200)), reverse=True)
    left: list[int] = []
    windows, offsets = packing.best_fit(np.array(lengths), capacity)
    for length, window, offset in zip(lengths, windows, offsets):
        room = [x for x in left if x >= length]
        if not room:
            assert window == len(left)
            left.append(capacity)
        else:
            assert left[window] == min(room)
        assert offset == capacity - left[window]
        left[window] -= length


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(none, VOCABULARY).count() == 0
