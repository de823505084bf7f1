"""Packing into few sequences: exact ids, no gaps, and close to the least number."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import bin_packing
from starmart.llm.bin_packing import WordEncoder, best_fit, improve_by_swaps, pack_whole


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in several scripts, with odd white space, special tokens and long words."""
    rng = random.Random(5)
    odd = [None, "", " \n", "a\0b \1c", "x\x1cy", "ΟΔΟΣ Σ", "I'LL İt's <|endoftext|> 12½", "é é ﬁ　漢字かな", "ab" * 1500, "don't"]
    alphabet = "aAbBcdeéÉßñ'’ .,!?09\n\t-_мирüx"
    return odd + ["".join(rng.choices(alphabet, k=rng.randint(1, 900))) for _ in range(200)] + ["".join(rng.choices(alphabet, k=20000))]


def test_ids_equal_the_tokenizers_own(tokenizer, texts, monkeypatch):
    monkeypatch.setattr(bin_packing, "CACHE_BYTES", 20_000)  # forgets words between the calls
    encoder, exact = WordEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    given = [t or "" for t in texts]
    got = [ids for i in range(0, len(given), 50) for ids in encoder.encode(given[i : i + 50])]
    for text, ids in zip(given, got, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids, text[:50]


def test_pieces_hold_every_id_once_without_gaps(spark, tokenizer, texts):
    length, exact = 256, Tokenizer.from_file(tokenizer)
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(3, texts[3], "x", 0), (None, "no id", None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, key string, piece int").repartition(3)
    pieces = pack_whole(documents, tokenizer, length).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32 and p.start == p.piece * length
        sequences[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id].append((p.piece, bytes(p.ids)))
    for places in sequences.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= length
    for i, text, *_ in rows:
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        cut = [(p, ids[a : a + 4 * length]) for p, a in enumerate(range(0, len(ids), 4 * length))]
        assert set(cut) == set(found[i])
        assert len(found[i]) == len(cut) * (2 if i == 3 else 1)
    assert len(sequences) <= 1.02 * sum(p.length for p in pieces) / length + 1
    assert pack_whole(documents.limit(0), tokenizer).count() == 0


def test_swaps_keep_all_sizes_and_empty_bins():
    rng = random.Random(1)
    sizes = [rng.randint(300, 900) for _ in range(3000)]
    first = best_fit(sizes, 2048)
    better = improve_by_swaps(first, 2048)
    assert sorted(s for b in better for s in b) == sorted(sizes)
    assert max(map(sum, better)) <= 2048
    assert len(better) < len(first)


@pytest.mark.parametrize("sizes,least", [([], 0), ([5], 1), ([6, 6, 6], 3), ([5, 5, 5, 5], 2), ([6, 5, 3, 3, 2, 1], 2), ([10, 10], 2)])
def test_small_cases_need_the_fewest_bins(sizes, least):
    assert len(improve_by_swaps(best_fit(sizes, 10), 10)) == least
