"""Find stretches of a text in which a sequence of words repeats over and over, and cut the repeats.

The words of a text are compared with themselves shifted by a lag: on the diagonal of a lag, a word matches if it
equals the word that many places before. A stretch that repeats with a period is a long match on the diagonal of
that lag. A single word has many earlier occurrences, so most diagonals would match only to break off at once. The table is
therefore kept sparse: words are looked up together with those that follow, in windows of 1, 2, 4, ... words, and
the latest earlier occurrence of the window gives the one diagonal that can hold a run with a period of about that
width. Going from left to right, the match grows while the lag stays the same. Where it changes, the diagonal ends,
and gives a run if it is long enough. This finds every run, in nearly linear time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.word_arrays import row_slices

LEAST_WORDS = 6
LEAST_TURNS = 4


def periodic_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_turns: int = LEAST_TURNS) -> np.ndarray:
    """Rows of start, length and period, by start and period, of the runs in a sequence of numbers.

    A run is a stretch that can't be extended without losing its smallest period. ``least_turns`` is 4 at least."""
    found, width = [np.zeros((0, 3), np.int64)], 1
    at, names = np.arange(len(words)), np.unique(words, return_inverse=True)[1]
    while len(at) and 2 * width <= len(words):
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        later, before = at[order[1:][again]], at[order[:-1][again]]
        lags = np.zeros(len(words) + 2, np.int64)  # with an end on either side
        lags[later + 1] = later - before
        lags[(lags <= width // 2) | (lags > width)] = 0
        breaks = np.flatnonzero(lags[1:] != lags[:-1])
        first, last = breaks[:-1][lags[breaks[:-1] + 1] > 0], breaks[1:][lags[breaks[:-1] + 1] > 0] - 1
        period = lags[first + 1]
        runs = np.stack([first - period, last - first + width + period, period], 1)
        found.append(runs[runs[:, 1] >= np.maximum(least_words, least_turns * period)])
        # Only a window of which both halves occur again can itself occur again.
        name = np.full(len(words) + width, -1)
        name[later], name[before] = names[order[1:][again]], names[order[:-1][again]]
        at = np.flatnonzero((name[:-width] >= 0) & (name[width:] >= 0))
        names = np.unique(name[at] * len(words) + name[at + width], return_inverse=True)[1]
        width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_turns: int = LEAST_TURNS) -> DataFrame:
    """``docs`` (doc_id, text) to doc_id, runs and text, one row per row, repeated rows included.

    Words are parted by ASCII white space. ``runs`` lists start (the number of the word, from 0), length and period, in
    words, of the stretches of at least ``least_words`` words in which the smallest period fits ``least_turns`` times, 4 or more.
    Of each run the first period stays; words that a run holds after it are dropped. ``text`` is what stays, joined by single
    spaces. A null, empty or blank text has no run and becomes empty. A text of any length is worked on whole. Further
    columns are ignored."""
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            texts = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            numbers, known = [], 0
            for words in texts:  # numbers of its own for each text, so that nothing matches across them
                seen: dict[bytes, int] = {}
                numbers += [seen.setdefault(word, known + len(seen)) for word in words]
                known += len(seen)
            starts = np.cumsum([0, *map(len, texts)])
            runs = periodic_runs(np.array(numbers, np.int64), least_words, least_turns)
            dropped = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            stays = np.cumsum(dropped) == 0
            rows = [b" ".join(words if stays[a:b].all() else compress(words, stays[a:b].tolist())) for words, a, b in zip(texts, starts[:-1], starts[1:])]
            first = np.searchsorted(runs[:, 0], starts)
            runs[:, 0] -= np.repeat(starts[:-1], np.diff(first))
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(column)) for column in runs.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), fields),
                                              pa.array(rows, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"))
