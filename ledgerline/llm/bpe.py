"""Byte-level BPE encoding of a corpus with reuse of text that documents share, and decoding.

A hash over the bytes before each candidate place cuts texts into chunks. The cuts depend on the content
alone, so a passage gives the same chunks wherever it stands, and a task encodes each of them once. The
ids of two chunks agree with those of the whole text if the vocabulary's word splitter always parts the
text there, which holds between a letter and a space that a letter follows. The hash is asked at such
places alone; everywhere else the text on both sides is encoded as one chunk."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.word_arrays import SLICE_BYTES, mix, row_slices, text_buffer

# How byte-level vocabularies of this family part a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Looking ahead over longer white space would overflow the stack of the splitter.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
WINDOW = 16
WORDS_PER_CHUNK = 64
CACHED_BYTES = 32 << 20
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def printable_bytes() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself where it is one, else the
    next free character from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def load_encoding(path: str, words: str = WORDS) -> tiktoken.Encoding:
    """Read a byte-level BPE vocabulary in the JSON format of the tokenizers library, to split texts by ``words``."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    byte = printable_bytes()
    ranks = {bytes(byte[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=words, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Token ids of a text of any kind as little-endian 32-bit integers."""

    def __init__(self, vocabulary: str) -> None:
        self._vocabulary, self._words = vocabulary, load_encoding(vocabulary)

    @cached_property
    def _space(self) -> tiktoken.Encoding:
        return load_encoding(self._vocabulary, r"\s+")

    def __call__(self, text: str) -> bytes:
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last character goes with the word that follows, if one does.
            at_end = run.end() == len(text) or text.startswith(tuple(self._words.special_tokens_set), run.end())
            end = run.end() if at_end else run.end() - 1
            ids += [self._words.encode_to_numpy(text[start : run.start()], allowed_special="all"), self._space.encode_to_numpy(text[run.start() : end])]
            start = end
        ids.append(self._words.encode_to_numpy(text[start:], allowed_special="all"))
        return b"".join(part.astype("<u4").tobytes() for part in ids)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets at which chunks end, the ends of texts included."""
    found = [offsets]
    for start in range(0, len(data), SLICE_BYTES):
        first = max(0, start - WINDOW)
        part = data[first : start + SLICE_BYTES + 2]
        seams = np.flatnonzero(_LETTER[part[:-2]] & (part[1:-1] == 0x20) & _LETTER[part[2:]]) + 1
        seams = seams[seams >= WINDOW]
        state = np.zeros(len(seams), np.uint64)
        for k in range(1, WINDOW + 1):
            state = state * np.uint64(0x100000001B3) + part[seams - k]
        found.append(seams[mix(state) % np.uint64(WORDS_PER_CHUNK) == 0] + first)
    return np.unique(np.concatenate(found))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` (doc_id, text) to doc_id and ids, the token ids as little-endian 32-bit integers.

    ``vocabulary`` is a path that every executor can read. Strings of special tokens become those tokens.
    Null and empty texts have no ids. Every row gives one row, repeated rows included."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded, known, held = TextEncoder(vocabulary), {}, 0
        for batch in row_slices(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
            ends = chunk_ends(data, offsets)
            ids = []
            for a, b in zip(ends[:-1], ends[1:]):
                chunk = data[a:b].tobytes()
                found = known.get(chunk)
                if found is None:
                    found = encoded(chunk.decode())
                    held += len(chunk) + len(found)
                    if held > CACHED_BYTES:
                        known, held = {}, 0
                    known[chunk] = found
                ids.append(found)
            at = np.searchsorted(ends, offsets)
            rows = [b"".join(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text`` to a table with doc_id and ids. Bytes that are no valid UTF-8 become U+FFFD."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for batch in row_slices(batches, "ids"):
            texts = [encoding.decode(np.frombuffer(x.as_buffer(), "<u4").tolist()) if x.is_valid else None for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "ids"]).columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
