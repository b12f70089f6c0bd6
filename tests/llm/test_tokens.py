"""Token ids against the tokenizers library, and packings against their limits."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelake.llm import lexicon, packing
from ridelake.llm.bpe import encoder
from ridelake.llm.queries import vocabulary

ODD = ["", "a", "  a  b \n\n c", " \n ", "aaaaaaaaaaaa ßÄ é𝒳 日本語 ΑΣ Σ İI", "don't we'll 123 4567 !!!??", "<|endoftext|> x<|endoftext|>y <|startoftext|>", "A <|ENDOFTEXT|> B<|EndOfText|>", "x\t y", "e\u0301 caf\u00e9 \xa0 z", "\x1c a\x85b\0c \0 d", "ab" * 20_000, "The THE the."]
FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts(spark, medium_dir):
    return [r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()] + ODD


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_library(texts, name):
    path = vocabulary(name)
    library = Tokenizer.from_file(path)
    want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    codec = encoder(path)
    assert codec.encode_batch(texts) == want
    assert [i for batch in codec.encode_stream([texts[:300], texts[300:]], remembered=10) for i in batch] == want


def test_indented_texts_are_cut_into_words():
    codec, rng = encoder(vocabulary(FILES[1])), random.Random(5)
    marks = ["a", "Bc", "é", "1", "'s", " ", "  ", "   ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u3000", "<|endoftext|>", ".", "->", "中"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 14))) for _ in range(5_000)] + ["def f(x):\n    if x:\n        return  1\n"]
    assert None not in map(codec._pieces, texts)
    library = codec.library.encode_batch(texts, add_special_tokens=False)
    assert codec.encode_batch(texts) == [np.array(e.ids, "<u4").tobytes() for e in library]


def test_lexicon_holds_its_words_and_no_others():
    rng = random.Random(3)
    entries = {"".join(rng.choices("abc", k=rng.randint(1, 7))): np.arange(rng.randint(1, 4), dtype="<u4").tobytes() for _ in range(500)}
    compiled = lexicon.compile_lexicon(entries)
    found = lexicon.Lexicon(compiled)
    others = [w for w in ("", "abcabcabc", "d", "aaaaaaaa", "é") if w not in entries]
    assert found.lookup([*entries, *others]) == entries
    assert lexicon.Lexicon(lexicon.compile_lexicon({})).lookup(["a"]) == {}
    endings = {f"{a}{b}ation": b"\0\0\0\0" for a in "abcdefgh" for b in "abcdefgh"}
    assert lexicon.compile_lexicon(endings)[2] < 20  # states are shared


def test_documents_encode_and_decode(spark, texts):
    library = Tokenizer.from_file(vocabulary(FILES[1]))
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (0, texts[0])], "doc_id long, text string")
    rows = lexicon.encode_documents(docs, vocabulary(FILES[1]), lexicon_size=500).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        ids = library.encode(texts[r.doc_id] if r.doc_id >= 0 else "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert lexicon.encode_documents(docs.limit(0), vocabulary(FILES[1])).count() == 0


def test_packing_is_complete_gapless_and_tight(spark, texts):
    path, capacity = vocabulary(FILES[0]), 512
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (0, texts[0])], "doc_id long, text string")
    rows = [r.asDict() for r in packing.pack(docs, path, capacity, island_size=400).collect()]
    library, own = Tokenizer.from_file(path), {}
    for r in rows:
        own.setdefault(r["doc_id"], []).append(r)
    for i, text in [*enumerate(texts), (-1, "")]:
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        want = sorted((p, at, len(ids[at : at + capacity]), zlib.crc32(np.array(ids[at : at + capacity], "<u4").tobytes())) for p, at in enumerate(range(0, len(ids), capacity)))
        got = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in own[i])
        assert got == sorted(want * 2 if i == 0 else want)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= 1.01 * sum(r["length"] for r in rows) / capacity + 1
    assert packing.pack(docs.limit(0), path).count() == 0


def test_evolved_packing_never_overfills():
    rng = random.Random(5)
    lengths = [rng.randint(1, 100) for _ in range(300)]
    bins = packing.evolve(lengths, 100, seed=1)
    assert sorted(i for b in bins for i in b) == list(range(300))
    assert max(sum(lengths[i] for i in b) for b in bins) <= 100
    assert len(bins) <= len(packing.best_fit([], list(range(300)), lengths, 100))
