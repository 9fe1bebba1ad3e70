"""Documents rearranged for filling in, packed into sequences, and freed of periodic runs."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.fill_in_middle import CHUNK_BYTES, chunks, fill_in_middle, original_text
from ledgerline.llm.packing import encode_pieces, fitting_windows, pack_documents, training_sequences
from ledgerline.llm.periodic_runs import collapse_periodic_runs, periodic_runs
from ledgerline.llm.queries import WORD_VOCABULARY, repeated_word_runs, vocabulary_path
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def long_texts():
    """Invented for the tests: passages that documents share, marks in a text, and words without an end."""
    rng = random.Random(5)
    shared = [sentence(rng, 700) for _ in range(3)]
    return [f"{sentence(rng, k)} {rng.choice(shared)}é漢{rng.choice(shared)}" for k in range(30)] + [
        "a" * 50_000, "ab " * 20_000, " " * 30_000, "has <M> inside", "ends in <", "<", "1.5<P", "é" * 9_000, *shared, shared[0]]


def expected_gap(doc_id, text):
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_gaps_equal_those_cut_token_by_token(spark, texts, long_texts):
    every = [*texts, *long_texts]
    docs = spark.createDataFrame([(k, text, k) for k, text in enumerate(every)], "doc_id long, text string, n long").repartition(3)
    filled = fill_in_middle(docs).withColumn("original", original_text(F.col("form"), F.col("text")))
    rows = {r.doc_id: r for r in filled.collect()}
    assert len(rows) == len(every) and {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for k, text in enumerate(every):
        assert tuple(rows[k])[1:6] == expected_gap(k, text or ""), k
        assert rows[k].original == (text or "")


def test_chunks_depend_on_content_and_keep_every_byte(long_texts):
    text = long_texts[0].encode()
    found, later = list(chunks(text)), list(chunks("é some words before ".encode() + text))
    assert b"".join(found) == text and len(found) > len(text) / CHUNK_BYTES / 4
    assert set(found[1:]) <= set(later)
    for chunk in found:
        chunk.decode()


def test_gaps_of_odd_tables(spark, docs, no_docs):
    assert fill_in_middle(no_docs).count() == 0
    twice = fill_in_middle(docs.unionByName(docs))
    assert twice.count() == 2 * docs.count() and twice.distinct().count() == docs.count()
    assert fill_in_middle(spark.createDataFrame([(None, "some words")], "doc_id long, text string")).count() == 1


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(WORD_VOCABULARY)


def test_pieces_hold_the_ids_of_whole_texts(spark, texts, long_texts, vocabulary):
    # Control characters, white space beyond ASCII, combining marks after a space, and special tokens between words.
    odd = ["a\x1cb\x1d \x85c\xa0d e​f", "x ́y é ́", "It's 'S  i'LL we 'll", "ΟΔΥΣΣΕΥΣ ΣΑΣΣ İ", "\x0b\x0c\r\n\t.\x00 .",
           "one<|endoftext|>two <|startoftext|> three <|endof text|>", "１２３ ½ ﬁ Å ᾳ", "word\n'\ns it ' s",
           "Ends, ENDS. ends?! ÀÉÎ, straße; ÿ×÷ l'été: K Å ẞ ǅ", "<|ENDOFTEXT|> <|EndOfText|>x A<|B"]
    every = [*texts, *long_texts, *odd]
    docs = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string").repartition(3)
    found = {}
    for r in encode_pieces(docs, vocabulary, capacity=100).orderBy("doc_id", "start").collect():
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length == len(r.ids) // 4 <= 100
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert r.doc_tokens >= len(found[r.doc_id])
    tokenizer = Tokenizer.from_file(vocabulary)
    for k, text in enumerate(every):
        assert found[k] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], repr(text)[:80]


def test_sequences_hold_every_id_once(spark, docs, no_docs, vocabulary):
    packed = pack_documents(docs, vocabulary, capacity=128).cache()
    expected = {}
    for r in encode_pieces(docs, vocabulary, capacity=128).orderBy("start").collect():
        expected[r.doc_id] = expected.get(r.doc_id, b"") + bytes(r.ids)
    found, sequences, doc_ids = {}, {}, {}
    for r in packed.orderBy("doc_id", "start").collect():
        assert r.start == len(found.get(r.doc_id, b"")) // 4 and r.length == len(r.ids) // 4 > 0
        assert r.doc_tokens == len(expected[r.doc_id]) // 4
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
    assert found == expected
    for r in packed.orderBy("sequence_id", "offset").collect():
        assert r.offset == len(sequences.get(r.sequence_id, b"")) // 4
        sequences[r.sequence_id] = sequences.get(r.sequence_id, b"") + bytes(r.ids)
        doc_ids.setdefault(r.sequence_id, []).append(r.doc_id)
    lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(lengths) <= 128 and sum(lengths) > 0.97 * 128 * len(lengths)
    whole = training_sequences(packed).collect()
    assert {r.sequence_id: bytes(r.ids) for r in whole} == sequences and {r.sequence_id: r.doc_ids for r in whole} == doc_ids
    assert pack_documents(no_docs, vocabulary).count() == 0
    assert pack_documents(docs.unionByName(docs), vocabulary).agg(F.sum("length")).first()[0] == 2 * sum(len(ids) // 4 for ids in expected.values())


def _window_sums(sizes, capacity):
    piece, start, length, window = fitting_windows(np.array(sizes), capacity)
    parts = sorted(zip(piece.tolist(), start.tolist(), length.tolist()))
    for k, size in enumerate(sizes):
        own = [(a, n) for p, a, n in parts if p == k]
        assert own[0][0] == 0 and sum(n for _, n in own) == size and (len(own) == 1 or own[1][0] == own[0][1] and len(own) == 2)
    return np.bincount(window, length)


@pytest.mark.parametrize("sizes", [[5], [9, 9, 9], [10, 10], [6] * 7, [1] * 50, [7, 5, 5, 4, 4, 3, 2], [10, 1, 1, 1], [9] * 11])
def test_windows_never_exceed_the_capacity(sizes):
    sums = _window_sums(sizes, 10)
    assert sums.max() <= 10 and sums.min() > 0


def test_differencing_leaves_little_room():
    rng = np.random.default_rng(1)
    for sizes, least in ((np.minimum(rng.lognormal(6, 1, 1500), 4095).astype(int), 0.99), (rng.integers(1, 3000, 1000), 0.96)):
        sums = _window_sums(sizes.tolist(), 4096)
        assert sums.max() <= 4096 and sums.mean() > least * 4096


def runs_by_brute_force(words):
    """Every stretch that has a period, extends to neither side, and has no smaller period."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        for end in range(period, n + 1):
            if end == n or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(11)
    for _ in range(300):
        words = []
        while len(words) < rng.choice([5, 30, 120]):
            unit = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.choice([1, 1, 2, 3, 4, 5, 8, 9, 16, 17]))]
            words += (unit * rng.choice([1, 2, 4, 5, 9]))[: rng.randint(1, 100)]
        assert [tuple(r) for r in periodic_runs(np.array(words))] == runs_by_brute_force(words), words


def test_collapsed_texts_and_their_digests(spark, texts):
    rng = random.Random(7)
    repeated = [" ".join(sentence(rng, k).split() * t + [sentence(rng, 9)]) for k, t in ((1, 6), (2, 5), (3, 4), (7, 9), (40, 4))]
    every = [*texts, *repeated, "a b " * 3000, "x\t" * 7 + "  y y y y y y", repeated[0]]
    docs = spark.createDataFrame([(k, text, "r") for k, text in enumerate(every)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in collapse_periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in repeated_word_runs(docs).collect()}
    assert len(found) == len(digests) == len(every)
    for k, text in enumerate(every):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_brute_force(words) if len(words) < 3000 else [(0, 6000, 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        stays = " ".join(word for i, word in enumerate(words) if i not in gone)
        assert [tuple(r) for r in found[k].runs] == runs and found[k].text == stays
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert tuple(digests[k])[1:5] == (len(runs), *best)
        assert digests[k].exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert digests[k].runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert digests[k].collapsed_sha256 == hashlib.sha256(stays.encode()).hexdigest()
    assert collapse_periodic_runs(docs.where("false")).count() == 0
