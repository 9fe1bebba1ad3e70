"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence fill whole ones, and their ends are packed with the shorter documents. The
pieces are dealt into groups of bounded size, and each group is balanced by multiway differencing: every piece
starts as a partial partition of its own, with all windows but one empty. The two partial partitions with the
greatest imbalance merge, the fullest window of one with the emptiest of the other, until one is left. What then
exceeds the capacity is cut off and balanced again. If a window still exceeds it, the group is partitioned anew
into more windows."""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.bpe import printable_bytes
from ledgerline.llm.tables import stored
from ledgerline.llm.word_arrays import row_slices

CAPACITY = 4096
END_ID = 2
GROUP_PIECES = 2048
CACHED_BYTES = 96 << 20
_LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!,.:;?]*)")
_PRINTABLE = {byte: char for char, byte in printable_bytes().items()}


class WordIds:
    """Token ids of words as little-endian 32-bit integers, each worked out once."""

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._known: dict[bytes, bytes] = {}
        self._held = 0

    def _encode(self, word: str) -> bytes:
        plain = _LETTERS.fullmatch(word)
        if plain:  # nothing to normalise or to split but the marks at the end
            letters = plain[1].lower().encode().decode("latin-1").translate(_PRINTABLE)
            ids = [token.id for token in self._tokenizer.model.tokenize(letters)]
            return array("I", ids).tobytes() + (self[plain[2].encode()] if plain[2] else b"")
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __getitem__(self, word: bytes) -> bytes:
        found = self._known.get(word)
        if found is None:
            found = self._encode(word.decode())
            self._held += len(word) + len(found) + 150
            if self._held > CACHED_BYTES:
                self._known, self._held = {}, 0
            self._known[word] = found
        return found

    def of_text(self, text: bytes) -> bytes:
        """The ids of all words of ``text``. Only special tokens, which hold <|, depend on case."""
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


def encode_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``docs`` (doc_id, text) to pieces of at most ``capacity`` ids: doc_id, doc_tokens, start, length and ids, as
    little-endian 32-bit integers.

    ``vocabulary`` is a file of the tokenizers library that every executor can read, for a byte-level model in lower case that
    drops white space and never joins words over it; so each word is encoded once and then taken from a cache. Every document ends with
    ``end_id``, which is all that a null, empty or blank text has. Repeated rows give pieces each."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, step = WordIds(vocabulary), array("I", [end_id]).tobytes(), 4 * capacity
        for batch in row_slices(batches, "text"):
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = words.of_text((text or "").encode()) + end
                rows += [(doc_id, len(ids) // 4, at // 4, min(step, len(ids) - at) // 4, ids[at : at + step]) for at in range(0, len(ids), step)]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, doc_tokens long, start long, length long, ids binary")


def balanced_windows(sizes: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """The window of each size, such that the windows, which hold ``filled`` already, have nearly equal sums."""
    n, windows = len(sizes), len(filled)
    joined = np.arange(n + windows)  # a member of the same window, in the end the same one for all
    order = np.argsort(-filled, kind="stable")
    partitions = [(int(filled.min() - filled.max()), n, filled[order], order + n)]
    for k, size in enumerate(sizes.tolist()):
        sums, members = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], members[0] = size, k
        partitions.append((-size, k, sums, members))
    heapq.heapify(partitions)
    for k in range(n + 1, 2 * n + 1):
        (_, _, sums, members), (_, _, others, theirs) = heapq.heappop(partitions), heapq.heappop(partitions)
        sums, theirs = sums + others[::-1], theirs[::-1]
        both = (members >= 0) & (theirs >= 0)
        joined[theirs[both]] = members[both]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(partitions, (-int(sums[0]), k, sums, np.where(members >= 0, members, theirs)[order]))
    while (joined[joined] != joined).any():
        joined = joined[joined]
    window = np.zeros(n + windows, np.int64)
    window[joined[n:]] = np.arange(windows)
    return window[joined[:n]]


def fitting_windows(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces into windows of at most ``capacity``: the number, start, length and window of each part.

    What stands over in a window is cut off its largest piece and balanced once more. So a piece has two parts at most."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        window = balanced_windows(sizes, np.zeros(windows, np.int64))
        piece = np.lexsort((sizes, window))
        size, window = sizes[piece], window[piece]
        before = np.cumsum(size) - size
        before -= before[np.searchsorted(window, window)]
        stays = np.clip(capacity - before, 0, size)
        held = np.bincount(window, stays, windows).astype(np.int64)
        cut = stays < size
        moved = balanced_windows((size - stays)[cut], held)
        excess = np.maximum(held + np.bincount(moved, (size - stays)[cut], windows) - capacity, 0).sum()
        if not excess:
            kept = stays > 0
            return (np.concatenate([piece[kept], piece[cut]]), np.concatenate([np.zeros(kept.sum(), np.int64), stays[cut]]),
                    np.concatenate([stays[kept], (size - stays)[cut]]), np.concatenate([window[kept], moved]))
        windows += 1 + int(excess) // capacity


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (piece, length), a stored table with piece as key, to the parts that lie in one sequence each: piece, skipped
    (the ids of the piece before the part), length, sequence_id and offset (the ids before it in the sequence)."""
    short = pieces.where(F.col("length") < capacity).select("piece", "length")
    groups = -(-short.count() // GROUP_PIECES) or 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece", ignore_index=True)
        number, skipped, length, window = fitting_windows(group["length"].to_numpy(), capacity)
        parts = pd.DataFrame({"piece": group["piece"].to_numpy()[number], "skipped": skipped, "length": length, "window": window})
        parts["sequence_id"] = 2 * parts["piece"] + (parts["skipped"] > 0)  # each sequence is named for one of its parts
        rows = parts.sort_values("sequence_id").groupby("window")
        return parts.assign(sequence_id=rows["sequence_id"].transform("min"), offset=rows["length"].cumsum() - parts["length"]).drop(columns="window")

    packed = (short.groupBy(F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("_group"))
              .applyInPandas(pack, "piece long, skipped long, length long, sequence_id long, offset long"))
    none = F.lit(0).cast("long")
    whole = pieces.where(F.col("length") == capacity).select("piece", none.alias("skipped"), "length", (2 * F.col("piece")).alias("sequence_id"),
                                                             none.alias("offset"))
    return packed.unionByName(whole)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """``docs`` (doc_id, text) to the parts of documents in sequences of at most ``capacity`` ids: sequence_id, offset, doc_id,
    doc_tokens, start (the ids of the document before the part), length and ids."""
    pieces = stored(encode_pieces(docs, vocabulary, capacity).withColumn("piece", F.monotonically_increasing_id()), "pieces")
    part = F.substring(F.col("ids"), (4 * F.col("skipped") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return (pieces.drop("length").join(place_pieces(pieces, capacity), "piece")
            .select("sequence_id", "offset", "doc_id", "doc_tokens", (F.col("start") + F.col("skipped")).alias("start"), "length", part.alias("ids")))


def training_sequences(packed: DataFrame) -> DataFrame:
    """The packed parts put together: sequence_id, doc_ids in order, and ids, without padding."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", F.hex("ids").alias("ids"))))
    return (packed.groupBy("sequence_id").agg(parts.alias("_parts"))
            .select("sequence_id", F.transform("_parts", lambda p: p["doc_id"]).alias("doc_ids"),
                    F.unhex(F.array_join(F.transform("_parts", lambda p: p["ids"]), "")).alias("ids")))
