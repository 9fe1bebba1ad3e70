"""Rearrange documents so that a language model learns to fill in a missing middle.

A document is cut at two places, each after a whole number of tokens, and its parts change places around
marks. To find the places, a rolling hash over the text cuts it into chunks that depend on the content alone.
A chunk is summed up once: its tokens, its characters, and whether a word may go on over either edge. Passages
that documents share give the same chunks, so their summaries come from a cache that compares the content
itself. Adding up summaries tells which chunk holds a cut, and only that chunk is looked into."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.word_arrays import mix, row_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHUNK_BYTES = 512
CACHED_BYTES = 32 << 20
_BASE = 0x01000193
_OF_BYTE = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_CONTINUATION = bytes(range(0x80, 0xC0))
# One byte for each character: a for a letter, a dot for any other.
_KINDS = bytes(0x61 if chr(b).isalpha() and b < 0x80 else 0x2E for b in range(256))


def chunks(text: bytes) -> Iterator[bytes]:
    """``text`` in pieces that start where the hash of the 16 bytes before has a fixed value."""
    start = 0
    if len(text) > 16:
        data = np.frombuffer(text, np.uint8)
        state = _OF_BYTE[data]
        for step in (1, 2, 4, 8):
            state = state[:-step] * np.uint32(pow(_BASE, step, 1 << 32)) + state[step:]
        ends = np.flatnonzero(state[:-1] >> np.uint32(16) & np.uint32(CHUNK_BYTES - 1) == 0) + 16
        for end in ends[data[ends] & 0xC0 != 0x80].tolist():
            yield text[start:end]
            start = end
    yield text[start:]


class Summaries:
    """Tokens, characters, and whether the first and last character are letters, of chunks."""

    def __init__(self) -> None:
        self._known: dict[bytes, tuple[int, int, bool, bool]] = {}
        self._held = 0

    def __call__(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        found = self._known.get(chunk)
        if found is None:
            kinds = chunk.translate(_KINDS, _CONTINUATION)
            opens = kinds.startswith(b"a")
            found = kinds.count(b".") + kinds.count(b".a") + opens, len(kinds), opens, kinds.endswith(b"a")
            self._held += len(chunk) + 200
            if self._held > CACHED_BYTES:
                self._known, self._held = {}, len(chunk) + 200
            self._known[chunk] = found
        return found


class TokenPlaces:
    """Number of tokens of a text, and the characters before each of them."""

    def __init__(self, text: bytes, summaries: Summaries) -> None:
        self.tokens = self.chars = 0
        self._first, self._chunks = [], []
        in_word = False
        for chunk in chunks(text):
            tokens, chars, opens, closes = summaries(chunk)
            goes_on = in_word and opens
            self._first.append(self.tokens)
            self._chunks.append((chunk, self.chars, goes_on))
            self.tokens += tokens - goes_on
            self.chars += chars
            in_word = closes if chars else in_word

    def __getitem__(self, token: int) -> int:
        if token >= self.tokens:
            return self.chars
        at = bisect_right(self._first, token) - 1
        chunk, before, goes_on = self._chunks[at]
        within = re.finditer(rb"a+|\.", chunk.translate(_KINDS, _CONTINUATION))
        return before + next(islice(within, token - self._first[at] + goes_on, None)).start()


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) to doc_id, n, form, prefix_chars, middle_chars and text, one row per row.

    Tokens are runs of the letters A to Z, and every other character. Of the n tokens, both cuts and the form follow
    from a hash of seed and doc_id, so reruns agree and repeated rows are treated alike. Form psm gives prefix, suffix,
    middle, each behind its mark; spm gives the suffix first. In ``suffix_first_percent`` of the rearranged documents
    that is so. Left as they are, in form plain, are ``plain_percent`` of the documents, texts that hold a mark, and
    empty texts, as which null counts; they have null for prefix_chars and middle_chars. Any length of text will do, but a
    text is worked on whole. Further columns are ignored."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)

    def number(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")

    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike("<[PSM]>") | (number(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm")

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = Summaries()
        for batch in row_slices(batches, "text"):
            rows = []
            for doc_id, text, form, one, other in zip(*(column.to_pylist() for column in batch.columns)):
                places = TokenPlaces(text.encode(), summaries)
                n, start, end = places.tokens, None, None
                if form != "plain":
                    start, end = sorted((places[one % (n + 1)], places[other % (n + 1)]))
                    prefix, middle, suffix = PREFIX + text[:start], MIDDLE + text[start:end], SUFFIX + text[end:]
                    text = prefix + suffix + middle if form == "psm" else suffix + prefix + middle
                rows.append((doc_id, n, form, start, None if end is None else end - start, text))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("text", pa.string())])
    prepared = docs.select(F.col("doc_id").cast("long"), text.alias("text"), form.alias("form"), number(0).alias("one"), number(1).alias("other"))
    return prepared.mapInArrow(rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def original_text(form: Column, text: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``text``."""
    parts = F.split(text, "<[PSM]>", -1)  # an empty one before the first mark, then the three in the order of the form
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))
