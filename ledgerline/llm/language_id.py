"""Label the language of texts and of the spans of mixed-language texts.

Each word gets a score per language from its letter sequences, counted in labelled documents. The script of
a word first narrows the languages that can have written it. A Viterbi pass over the words of a text finds
the most probable labels under a penalty for each switch, so single words don't break a span."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import added_in_steps, small_batches
from ledgerline.llm.word_arrays import mix

# Documents of each language that training reads at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 4_000
SWITCH_PENALTY = 12.0
OTHER_SCRIPT_PENALTY = 20.0
UNKNOWN = "und"
# Sizes of the letter sequences, in bytes, and slots of the table that holds their scores.
SEQUENCES = (2, 3, 4, 5)
SLOTS = 1 << 18
# First code points of the blocks that tell scripts apart, and their scripts.
SCRIPTS = ((0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
           (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
           (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
           (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"))
_WORD = re.compile(r"[^\W\d_]+")
_STARTS = [start for start, _ in SCRIPTS]
_SCRIPT_NO = {name: k for k, name in enumerate(dict.fromkeys(name for _, name in SCRIPTS))}
# Words that a task labels, keeps the scores of, and scores at a time. They bound its memory.
_BATCH_WORDS = 300_000
_CACHED_WORDS = 200_000
_SCORED_WORDS = 10_000


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _scripts(words: list[str]) -> np.ndarray:
    return np.array([_SCRIPT_NO[SCRIPTS[bisect_right(_STARTS, ord(w[0])) - 1][1]] for w in words], np.int64)


def _slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The table slots of all letter sequences of the words, and the word that each belongs to."""
    data = np.frombuffer(" ".join(["", *words, ""]).encode(), np.uint8).astype(np.uint64)
    breaks = data == 0x20
    word = np.cumsum(breaks) - 1
    slots, owners = [], []
    for n in SEQUENCES:
        if len(data) >= n:
            code = np.full(len(data) - n + 1, n, np.uint64)
            inner = np.zeros(len(code), np.int64)
            for k in range(n):
                code = code * np.uint64(257) + data[k : len(data) - n + 1 + k]
                inner += breaks[k : len(data) - n + 1 + k] if 0 < k < n - 1 else 0
            whole = inner == 0  # a sequence may hold the space before or after a word, but no other
            whole &= ~(breaks[: len(code)] & breaks[n - 1 :]) if n == 2 else True
            slots.append((mix(code) & np.uint64(SLOTS - 1)).astype(np.int64)[whole])
            owners.append(word[: len(code)][whole])
    return np.concatenate(slots), np.concatenate(owners)


@dataclass
class LanguageModel:
    languages: list[str]
    sequences: np.ndarray  # slots x languages: log-probability
    scripts: np.ndarray  # scripts x languages: 0, or the penalty where a language does not use a script

    def foreign(self) -> np.ndarray:
        """Per language the mean log-probability of a letter sequence from the other languages. With a single
        language, half way from its own sequences to evenly spread ones."""
        counted = np.exp(self.sequences)
        counted -= counted.min(axis=0)  # what smoothing gives to sequences that did not occur
        means = (counted / counted.sum(axis=0)).T @ self.sequences
        if len(means) == 1:
            return (means[0] + self.sequences.mean(axis=0)) / 2
        return (means.sum(axis=0) - means.diagonal()) / (len(means) - 1)

    def fit(self, words: list[str], foreign: np.ndarray) -> np.ndarray:
        """How much more probable the letter sequences of words are than ``foreign`` ones, summed by word."""
        slots, owners = _slots(words)
        return np.stack([np.bincount(owners, self.sequences[slots, k] - foreign[k], len(words))[: len(words)] for k in range(len(foreign))], 1)

    def score(self, words: list[str]) -> np.ndarray:
        """Scores of words, one row each and one column per language."""
        slots, owners = _slots(words)
        total = np.stack([np.bincount(owners, self.sequences[slots, k], len(words))[: len(words)] for k in range(len(self.languages))], 1)
        return total - total.max(axis=1, keepdims=True) - self.scripts[_scripts(words)]


def train(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Count letter sequences and scripts in ``labelled`` (doc_id, text, lang), of which at most about
    ``per_language`` documents per language are read. Tasks count, the driver gets tables of fixed size."""
    sizes = {r.lang: r["count"] for r in labelled.where("lang IS NOT NULL AND text IS NOT NULL").groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0)), np.zeros((len(_SCRIPT_NO), 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences, scripts = np.zeros((len(languages), SLOTS), np.int32), np.zeros((len(languages), len(_SCRIPT_NO)), np.int32)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if text and (words := words_of(text)):
                    k = languages.index(lang)
                    sequences[k] += np.bincount(_slots(words)[0], minlength=SLOTS).astype(np.int32)
                    scripts[k] += np.bincount(_scripts(words), minlength=len(_SCRIPT_NO)).astype(np.int32)
        if sequences.any():
            yield pd.DataFrame({"k": range(len(languages)), "sequences": [x.tobytes() for x in sequences], "scripts": [x.tobytes() for x in scripts]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        whole = {c: [sum(np.frombuffer(x, np.int32).astype(np.int64) for x in rows[c]).astype(np.int32).tobytes()] for c in ("sequences", "scripts")}
        return pd.DataFrame({"k": rows["k"].iloc[:1], **whole})

    schema = "k int, sequences binary, scripts binary"
    sequences, scripts = np.zeros((SLOTS, len(languages))), np.zeros((len(_SCRIPT_NO), len(languages)))
    with small_batches(sample.sparkSession):
        rows = added_in_steps(sample.mapInPandas(count, schema), "k", add).collect()
    for row in rows:
        sequences[:, row.k] = np.frombuffer(row.sequences, np.int32)
        scripts[:, row.k] = np.frombuffer(row.scripts, np.int32)
    used = scripts >= 0.01 * scripts.sum(axis=0)
    used[~used.any(axis=1)] = True  # a script that no language uses narrows nothing
    smooth = sequences + 0.5
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=0)), np.where(used, 0.0, OTHER_SCRIPT_PENALTY))


def viterbi(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word, for many texts side by side. ``starts``: where each text begins in
    ``scores``, with the end of the last. All texts move on by one word at a time."""
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = starts[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    stays, best = np.ones(scores.shape, bool), np.zeros(len(scores), np.int16)
    state = np.zeros((len(sizes), scores.shape[1]))
    for t, n in enumerate(active):
        at, now = first[:n] + t, state[:n]
        top = now.max(axis=1, keepdims=True) - penalty
        best[at], stays[at] = now.argmax(axis=1), now >= top
        state[:n] = np.maximum(now, top) + scores[at]
    labels = np.zeros(len(scores), np.int16)
    current = state.argmax(axis=1).astype(np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        labels[at] = current[:n]
        current[:n] = np.where(stays[at, current[:n]], current[:n], best[at])
    return labels


class Labeller:
    """Labels texts with a model; keeps the scores of words it has seen."""

    def __init__(self, model: LanguageModel, penalty: float, known_only: bool = False) -> None:
        self.model, self.penalty = model, penalty
        self.foreign = model.foreign() if known_only and model.languages else None
        self._reset()

    def _reset(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)))

    def _rows(self, words: list[str]) -> np.ndarray:
        if len(self.known) > _CACHED_WORDS:
            self._reset()
        if new := [w for w in dict.fromkeys(words) if w not in self.known]:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            parts = [self.model.score(new[k : k + _SCORED_WORDS]) for k in range(0, len(new), _SCORED_WORDS)]
            self.scores = np.concatenate([self.scores, *parts])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def label(self, texts: list[str | None]) -> list[list[tuple[int, int, int]]]:
        """Per text its spans: label, first word and number of words."""
        out: list[list[tuple[int, int, int]]] = []
        words: list[str] = []
        starts = [0]
        for k, text in enumerate(texts):
            own = words_of(text) if text else []
            words += own if any(c.isalpha() for w in own for c in w) else []
            starts.append(len(words))
            if len(words) >= _BATCH_WORDS or k == len(texts) - 1:
                out += self._spans(words, np.array(starts))
                words, starts = [], [0]
        return out

    def _spans(self, words: list[str], starts: np.ndarray) -> list[list[tuple[int, int, int]]]:
        if not words or not self.model.languages:
            return [[] for _ in starts[1:]]
        labels = viterbi(self._rows(words), starts, self.penalty)
        known = np.ones(len(starts) - 1, bool) if self.foreign is None else self._fits(words, labels, starts)
        cuts = np.union1d(np.flatnonzero(np.diff(labels)) + 1, starts)
        at = np.searchsorted(cuts, starts)
        return [[(int(labels[p]), int(p - starts[k]), int(q - p)) for p, q in zip(cuts[a:b], cuts[a + 1 : b + 1])] if known[k] else []
                for k, (a, b) in enumerate(zip(at[:-1], at[1:]))]

    def _fits(self, words: list[str], labels: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether the words of each text fit the languages they are labelled with better than foreign words."""
        total = np.zeros(len(words) + 1)
        for k in range(0, len(words), _SCORED_WORDS):
            part = words[k : k + _SCORED_WORDS]
            total[k + 1 : k + 1 + len(part)] = self.model.fit(part, self.foreign)[np.arange(len(part)), labels[k : k + len(part)]]
        total = total.cumsum()
        return total[starts[1:]] > total[starts[:-1]]


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY, known_only: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, lang_pred, score and spans.

    ``spans`` lists language, first word and number of words of each stretch. lang_pred is the language
    with the most words, the first by name among equals, and score its share of the words. A text that is
    null or has no letter gives ``und`` with score 0 and no spans, as does a model without languages. With
    ``known_only``, so does a text whose letter sequences fit its languages no better than those of other
    languages do; a mixed text is held against the language of each span."""
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller, names = Labeller(model, penalty, known_only), model.languages
        for batch in batches:
            found = labeller.label(list(batch["text"]))
            best, score = [], []
            for spans in found:
                sizes = np.bincount([k for k, _, _ in spans], [n for _, _, n in spans], len(names)) if spans else np.zeros(0)
                best.append(names[int(sizes.argmax())] if spans else UNKNOWN)
                score.append(float(sizes.max() / sizes.sum()) if spans else 0.0)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": best, "score": score,
                                "spans": [[{"lang": names[k], "first_word": a, "words": n} for k, a, n in spans] for spans in found]})

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(label, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first_word:long,words:long>>"))
