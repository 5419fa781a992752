"""Packs tokenized documents into training sequences by minimum bin slack.

Documents longer than a sequence give full windows; what remains of each waits
in a pool.  For every sequence the longest waiting piece is set, and a subset-sum
dynamic program over the lengths in the pool, kept as the bits of one integer,
finds the multiset that fills the rest of the window best.  Spark packs each of
its partitions on its own, so no token is shuffled, and only the last pieces of a
partition can leave padding.
"""

from __future__ import annotations

import functools
import heapq
import os
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def fullest(counts: Counter[int], room: int) -> list[int]:
    """Lengths from the multiset ``counts`` whose sum comes closest to ``room``.

    Bit s of an integer says that the sum s can be reached.  A length with a
    count c enters in parts of 1, 2, 4, ... copies, so that c costs log c steps.
    """
    within, reached, steps = (1 << room + 1) - 1, 1, []
    for length, count in sorted(counts.items(), reverse=True):
        part = 1
        while count > 0 and length <= room:
            part = min(part, count)
            steps.append((length, part, reached))
            reached |= reached << length * part & within
            count -= part
            part *= 2
        if reached >> room:
            break
    best, chosen = reached.bit_length() - 1, []
    for length, part, before in reversed(steps):
        if not before >> best & 1:
            chosen += [length] * part
            best -= length * part
    return chosen


class WordTokenizer:
    """Token ids of whole texts; remembers the ids of words it has met.

    Only for byte-level BPE tokenizers that ignore case and never merge across white
    space, nor a letter or digit with a mark.  The first ``memory`` different words
    are kept, which holds all common ones; others are forgotten after their texts.
    """

    #: ASCII marks that start a new token behind a letter or digit; an apostrophe may not.
    MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'")
    #: Byte-level vocabularies write bytes that don't print as the characters from 256 on.
    UNPRINTED = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}

    def __init__(self, path: str, memory: int = 800_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._pieces = self._tokenizer.model.tokenize
        self._ids: dict[bytes, bytes] = {}
        self._memory = memory

    def _learn(self, word: bytes) -> list[bytes]:
        """Adds the ids of ``word``; returns the words added, its parts included."""
        if word in self._ids:
            return []
        text, stem, parts = word.decode(), word.rstrip(self.MARKS), []
        lower = text.lower()
        # Letters whose lower case depends on their place or takes several characters are left to the tokenizer.
        if text.isalpha() and (text.isascii() or "\u03a3" not in text and len(lower) == len(text) and is_normalized("NFC", text) and is_normalized("NFC", lower)):
            ids = array("I", [t.id for t in self._pieces(lower.encode().decode("latin-1").translate(self.UNPRINTED))]).tobytes()
        elif stem and stem != word and b"<|" not in word and stem.decode()[-1].isalnum():
            parts = self._learn(stem) + self._learn(word[len(stem) :])
            ids = self._ids[stem] + self._ids[word[len(stem) :]]
        else:
            ids = array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self._ids[word] = ids
        return [*parts, word]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # A special token's name counts only as it is written, so its case must stay.
        split = [(t.encode() if "<|" in t else t.encode().lower()).split() for t in texts]
        room = max(self._memory - len(self._ids), 0)
        added = [w for word in set().union(*split).difference(self._ids) for w in self._learn(word)]
        encoded = [np.frombuffer(b"".join(map(self._ids.__getitem__, words)), "<u4") for words in split]
        for word in added[room:]:
            del self._ids[word]
        return encoded


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(path)


def pack_documents(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2,
    length: int = 4096, waiting: int = 256, with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document and its place in a sequence.

    ``tokenizer`` is the file of a tokenizer that every executor can read.  Each
    document is its ids and ``end_id``; a null or empty text is only that.
    ``start`` is where the piece begins in its document, ``offset`` where it lies
    in sequence ``sequence_id``; ``ids_crc32`` digests its ids as little-endian
    32-bit numbers.  ``with_ids`` adds the ids themselves (``ids``).  ``waiting``
    pieces at most are in the pool.  Repeated rows are packed as often as they
    come; columns other than the two named are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = word_tokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        pool: dict[int, list[tuple]] = defaultdict(list)
        counts: Counter[int] = Counter()
        longest: list[int] = []
        rows: list[tuple] = []

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset, ids if with_ids else None))
                offset += len(ids)
            sequence += 1

        def take(size: int) -> tuple:
            counts[size] -= 1
            if not counts[size]:
                del counts[size]
            return pool[size].pop()

        def fill() -> None:
            while -longest[0] not in counts:
                heapq.heappop(longest)
            first = -longest[0]
            pieces = [take(first)]
            place(pieces + [take(n) for n in fullest(counts, length - first)])

        def emit() -> pa.RecordBatch:
            names = [c.split()[0] for c in PIECES.split(", ")]
            columns = list(zip(*rows)) or [()] * 8
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
            if with_ids:
                arrays.append(pa.array(columns[7], pa.list_(pa.int32())))
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, names + ["ids"] * with_ids)

        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), model.encode(texts), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    whole = len(ids) - len(ids) % length
                    for start in range(0, whole, length):
                        place([(doc, start, ids[start : start + length], len(ids))])
                    if rest := len(ids) - whole:
                        pool[rest].append((doc, whole, ids[whole:].copy(), len(ids)))
                        counts[rest] += 1
                        heapq.heappush(longest, -rest)
                    while counts.total() > waiting:
                        fill()
                yield emit()
        while counts:
            fill()
        yield emit()

    return docs.select(doc_id, text).mapInArrow(pack, PIECES + ", ids array<int>" * with_ids)
