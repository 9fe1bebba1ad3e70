import os
import random
import re

import numpy as np
import tokenizers

from ledgerline.llm.bpe import decode_documents, encode_documents
from ledgerline.llm.language_id import identify_languages, train
from ledgerline.llm.licenses import find_licenses
from ledgerline.llm.personal_data import find_personal_data

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_those_of_the_whole_text(docs, no_docs, texts):
    whole = tokenizers.Tokenizer.from_file(VOCABULARY)
    got = {r.doc_id: r for r in decode_documents(encode_documents(docs, VOCABULARY), VOCABULARY).collect()}
    for k, text in enumerate(texts):
        assert np.frombuffer(got[k].ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids
        assert got[k].text == (text or "")
    assert encode_documents(no_docs, VOCABULARY).count() == 0


def test_long_white_space_has_the_tokens_of_the_library(spark):
    rng = random.Random(4)
    mixed = "".join(rng.choices(" \n\t\r\u00a0\u2003", k=300_000))
    texts = ["a" + " " * 5_000_000 + "b", "\n" * 5_000_000, f"{mixed}word {mixed}<|endoftext|>{mixed}", f"x{mixed}\x1c{mixed}1", " " * 9_999 + "a" + " " * 10_000 + "b"]
    whole = tokenizers.Tokenizer.from_file(VOCABULARY)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encode_documents(docs, VOCABULARY).collect():
        ids = np.array(whole.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert np.array_equal(np.frombuffer(r.ids, "<u4"), ids), r.doc_id


def test_languages_of_whole_and_mixed_texts(spark, docs, no_docs):
    rng = random.Random(1)
    # Invented vocabularies that stand for three languages, one of them in another script.
    kinds = {"aa": "the thing ing with that and of".split(), "bb": "les eau que oux ment dans une".split(), "cc": "это что как она они".split()}
    text = lambda lang, n: " ".join(rng.choices(kinds[lang], k=n))
    labelled = [(k, text(lang, 40), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 10)] + [(90, None, "aa"), (91, "the", None)]
    model = train(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    asked = [(1, text("aa", 9)), (2, text("bb", 9)), (3, text("cc", 9)), (4, text("aa", 30) + " " + text("bb", 20)), (5, None), (6, "12 ² _"), (7, "")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[k].lang_pred for k in range(1, 8)] == ["aa", "bb", "cc", "aa", "und", "und", "und"]
    assert [(s.lang, s.first_word, s.words) for s in got[4].spans] == [("aa", 0, 30), ("bb", 30, 20)] and got[4].score == 0.6
    # Made up for the test: a text in a language that was not learned.
    asked.append((8, "zdrgwy kpolsk bjuzk wrzczy"))
    known = {r.doc_id: r for r in identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model, known_only=True).collect()}
    assert known.pop(8).lang_pred == "und" and known == got
    assert identify_languages(no_docs, model).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, train(no_docs)).collect()} == {"und"}


def test_personal_data_by_form_and_by_context(spark, no_docs):
    # Invented addresses and numbers.
    seeds = [(k, f"Please write to user{k}@mail.example.com now") for k in range(12)]
    rows = seeds + [(50, "Please write to admin@intranet now"), (51, "é 😀 call +1 (017) 555-7713, 97.51.17.173 or 300.1.1.1"), (52, None), (53, ""),
                    (54, "4111 1111 1111 1111 and 4111 1111 1111 1112"), (55, "a@b.cd%x@y.zz a@b." + "c." * 5000 + "d"), (56, "9" * 30_000),
                    (57, "Please write" + " \n" * 60 + "to admin@intranet now"), (58, "Please go to admin@intranet2 now")]
    got = {}
    for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, set()).add((r.kind, r.start, r.end, r.base))
    text = dict(rows)
    assert got[50] == {("email", 16, 30, False)}
    assert got[57] == {("email", 135, 149, False)} and 58 not in got
    assert got[51] == {("phone", 9, 26, True), ("ip", 28, 40, True)}
    assert got[54] == {("card", 0, 19, True)}
    mails = {("email", m.start(), m.end(), True) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text[55])}
    assert got[55] == mails and not got.keys() & {52, 53, 56}
    assert find_personal_data(no_docs).count() == 0


def test_licences_exact_and_with_errors(spark, no_docs):
    rows = [(1, "Used Under the MIT-License, under the mit license."), (2, "GNU Genral Publik License"), (3, None), (4, "under the mit"), (5, "é" * 9),
            (6, "al rights reserved all rights reserved")]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p.first_word, p.words, p.label) for p in got[1].places] == [(1, 4, "mit"), (5, 4, "mit")]
    assert [n.label for n in got[2].notices] == ["gpl"] and got[2].notices[0].score < 1
    assert [got[k].n_words for k in (3, 4, 5)] == [0, 3, 1] and not any(got[k].places or got[k].notices for k in (3, 4, 5))
    assert [(n.start, n.end, n.score == 1) for n in got[6].notices] == [(0, 18, False), (19, 38, True)]
    many = spark.createDataFrame([(1, "Under the MIT license, " * 40_000)], "doc_id long, text string")
    found = find_licenses(many).first()
    assert [p.first_word for p in found.places] == list(range(0, 160_000, 4)) and found.n_words == 160_000
    repeated = spark.createDataFrame([(1, "all rights reserved al rights reserved " * 5_000)], "doc_id long, text string")
    assert [n.start for n in find_licenses(repeated).first().notices] == [k * 39 + at for k in range(5_000) for at in (0, 20)]
    assert find_licenses(no_docs).count() == 0
