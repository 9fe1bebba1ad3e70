"""Find licence notices in texts, exact phrases and notices with a few wrong characters.

A notice with up to k errors holds at least one of its k + 1 pieces unchanged. One pass of an automaton
over the text finds these pieces; only around them a bounded-error search decides whether the notice
stands there and where."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Short notices that are searched with errors, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license version 2": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "all rights reserved": "proprietary",
}
LETTERS_PER_ERROR = 10

# In UTF-8 every byte from 0x80 on belongs to a character outside ASCII, so this table parts words in bytes.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def _pieces(notice: str, errors: int) -> list[tuple[int, str]]:
    cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


class NoticeFinder:
    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str]) -> None:
        self.phrases = phrases
        self.first_words = {f" {phrase} ".encode(): label for phrase, label in phrases.items()}
        self.seeds = ahocorasick.Automaton()
        at: dict[str, list[tuple[int, int]]] = {}
        self.notices = []
        for k, (notice, label) in enumerate(notices.items()):
            errors = len(notice) // LETTERS_PER_ERROR
            self.notices.append((regex.compile(f"(?e)(?:{regex.escape(notice)}){{e<={errors}}}"), len(notice), errors, label))
            for start, piece in _pieces(notice, errors):
                at.setdefault(piece, []).append((k, start))
        for piece, places in at.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()

    def exact(self, plain: bytes) -> list[tuple[int, int, str]]:
        """Places of the phrases: first word, number of words, label."""
        found = []
        for phrase, label in self.first_words.items():
            at, counted, blanks = plain.find(phrase), 0, 0
            while at >= 0:
                blanks += plain.count(b" ", counted, at + 1)
                counted = at + 1
                found.append((blanks - 1, phrase.count(b" ") - 1, label))
                at = plain.find(phrase, at + 1)
        return found

    def similar(self, text: str) -> list[tuple[int, int, str, float]]:
        """Notices with errors: first character, end, label and score."""
        windows: dict[int, list[list[int]]] = {}
        for end, (length, places) in self.seeds.iter(text):
            for k, start in places:
                _, size, errors, _ = self.notices[k]
                first = end + 1 - length - start - errors
                own = windows.setdefault(k, [])
                if own and first <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], first + size + 2 * errors)
                else:
                    own.append([first, first + size + 2 * errors])
        found = []
        for k, spans in windows.items():
            pattern, size, _, label = self.notices[k]
            for a, b in spans:
                found += [(m.start(), m.end(), label, 1 - sum(m.fuzzy_counts) / size) for m in pattern.finditer(text, max(0, a), b)]
        return sorted(found)


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, places and notices.

    Texts are lower-cased for A to Z and parted into words of digits, letters and characters outside
    ASCII. ``places`` lists each exact phrase (first word, words, label), ``notices`` each notice found with
    up to one error per ten characters (start and end in the words joined by single spaces, label, score).
    Null counts as an empty text, which has neither. Repeated rows give a row each."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(phrases, notices)
        for batch in batches:
            sizes, places, similar = [], [], []
            for text in batch["text"]:
                words = text.encode().translate(_WORD_BYTES).split()
                plain = b" ".join([b"", *words, b""])
                sizes.append(len(words))
                places.append([{"first_word": a, "words": n, "label": x} for a, n, x in sorted(finder.exact(plain))])
                similar.append([{"start": a, "end": b, "label": x, "score": s} for a, b, x, s in finder.similar(plain[1:-1].decode())])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": sizes, "places": places, "notices": similar})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(find, "doc_id long, n_words long, places array<struct<first_word:long,words:long,label:string>>, "
                                   "notices array<struct<start:long,end:long,label:string,score:double>>")
