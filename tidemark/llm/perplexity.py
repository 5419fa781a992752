"""Quality rules: base text statistics and language-specific perplexity bands.

Spark counts every word and every pair of neighbouring words of the corpus for a bigram
model with modified Kneser-Ney discounts.  Under it, the log probability of a text is a
sum of one value for each of its words and pairs.  Common ones are broadcast: as shares
add up to one, their number is bounded however large the corpus is.  Pairs that occur
once have the same value everywhere.  All others are sent to where their count is known,
and their values back to their text.  On these ways, words and pairs travel as packed
columns of hashes, since one row for each would take several times the disk and time.

Every document is scored at both orders.  The lower order counts in how many
contexts a word occurs, which copies of a text don't raise: its perplexity tells
endlessly repeated symbols (low) and gibberish (high) from prose.  The full model
has an upper bound only, since a text with many copies is easy to predict and still
good.  Each language gets its bounds from its own quartiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import SPACE, byte_words, drop_clashes, written

SYMBOLS = "#*$%&|<>"
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A word or pair is common if it makes up at least one in so many: at most so many are.
COMMON_SHARE = 1 << 23
#: Pairs that occur less often are never broadcast.
OFTEN = 16
#: Bits of the filter that spares most pairs that occur once the way to their count.
FILTER_BITS = 27
#: First bits of a hash by which common ones are found.
START_BITS = 22
#: Words that are looked at together.
BLOCK = 1 << 20
#: Stands before and after each text; no word can be equal to it.
MARK = b"\n"
#: Spreads the hash of the word before over that of a pair.
SPREAD = -0x61C8864680B583EB
#: Words whose hashes a task remembers.
REMEMBERED = 1 << 19

#: Hashes have 50 bits; the first ten name the part of all words and pairs that they belong to.
PART_BITS = 10
REST_BITS = 40
REST = (1 << REST_BITS) - 1
#: Bits of the word before that a pair is known by, next to the whole hash of its last word.
BEFORE_BITS = 36
#: Words of fewer bytes have the most neighbours.  Their hashes are odd, and their pairs dealt over 128 parts.
SHORT = 4


class WordHashes(dict):
    """Hash of each word."""

    def __missing__(self, word: bytes) -> int:
        found = word_hash(word) & ~1 | (len(word) < SHORT)
        if len(self) < REMEMBERED:
            self[word] = found
        return found

    def blocks(self, texts: list[str], size: int = BLOCK) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray]]:
        """Some texts at a time, without those that have no words: the texts, their lengths, their
        words with a mark after each text, and what is kept of the word before each."""
        lengths, held, some = [], [], []
        for i, text in enumerate(texts, 1):
            words = byte_words(text.lower())
            if words:
                words.append(MARK)
                held.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
                lengths.append(len(words))
                some.append(text)
            if some and (i == len(texts) or sum(lengths) >= size):
                words = np.concatenate(held)
                # The last mark comes first here, as the start of the first text.
                yield some, np.array(lengths), words, np.roll(words, 1) >> (PART_BITS + REST_BITS - BEFORE_BITS)
                lengths, held, some = [], [], []


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) >> (64 - PART_BITS - REST_BITS)


def text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _dealt(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """What the part of a pair differs by from that of its last word."""
    return (words & 1) * (before >> (BEFORE_BITS - 7))


def pair_hashes(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    part = (words >> REST_BITS) ^ _dealt(words, before)
    return (part << REST_BITS) | ((before * SPREAD + words) & REST)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, byte by byte, so that bytes that are alike stand together."""
    planes = np.stack(columns).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, columns: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * columns * size, "zstd", asbytes=True), np.uint8)
    return planes.reshape(columns, 8, size).transpose(0, 2, 1).copy().view(np.int64)[..., 0]


def _slices(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each part of a sorted column and where it stands."""
    edges = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1], True]) if len(parts) else [0]
    for start, end in zip(edges[:-1], edges[1:]):
        yield int(parts[start]), slice(start, end)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(seen) + ids[1:]
    if len(seen) >= 1 << 20:  # keeps the product below within 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(seen) + ids[2:]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    hit = np.flatnonzero(np.isin(windows, twice))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[hit + k] = True
    return int(covered.sum())


def text_statistics(text: str) -> tuple[int, int, int, int, int, bool]:
    words = byte_words(text)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
    chars = len(text) - sum(map(text.count, SPACE))
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, failed


PAIRS = "part int, n_words int, words binary, n_pairs int, pairs binary"
COUNTS = "part int, have array<long>, words array<long>, n array<long>, contexts array<long>, pairs array<long>, times array<long>, repeated binary"


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different pairs of some texts and how often they occur, in one row for each part."""
    hashes = WordHashes()
    for batch in batches:
        for _, _, words, before in hashes.blocks([t for t in batch.column(0).to_pylist() if t], 2 * BLOCK):
            keys, at, n = np.unique(pair_hashes(words, before), return_index=True, return_counts=True)
            keys = (keys & ~REST) | (words[at] & REST)
            order = np.argsort(keys)
            keys, before, n = keys[order], before[at[order]], n[order]
            rows = []
            for part, s in _slices(keys >> REST_BITS):
                words, at = np.unique(keys[s] & REST, return_index=True)
                contexts = np.diff(at, append=s.stop - s.start)
                rows.append((part, len(words), packed(np.diff(words, prepend=0), contexts), s.stop - s.start, packed(before[s], n[s])))
            yield _batch(rows, PAIRS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)], list(names))


def _add_counts(key: tuple, found: pa.Table, slots: int) -> pa.Table:
    """Counts of all pairs of a part, and what they tell of the words that they end in."""
    part, held = key[0].as_py(), []
    for r in found.to_pylist():
        words, contexts = unpacked(r["words"], 2, r["n_words"])
        held.append(np.stack([np.repeat(np.cumsum(words), contexts), *unpacked(r["pairs"], 2, r["n_pairs"])]))
    rest, before, n = np.concatenate(held, axis=1)
    words = ((part ^ _dealt(rest, before)) << REST_BITS) | rest
    keys, at, same = np.unique(pair_hashes(words, before), return_index=True, return_inverse=True)
    n = np.bincount(same, n).astype(np.int64)
    words, same, contexts = np.unique(words[at], return_inverse=True, return_counts=True)
    repeated = np.zeros(slots, bool)
    repeated[keys[n > 1] % slots] = True
    often = n >= OFTEN
    row = [part, [(n == k).sum() for k in (1, 2, 3, 4)], words, np.bincount(same, n).astype(np.int64), contexts, keys[often], n[often], np.packbits(repeated, bitorder="little").tobytes()]
    return pa.table({c.split()[0]: pa.array([v], pa.list_(pa.int64()) if "array" in c else pa.int32() if "int" in c else pa.binary()) for c, v in zip(COUNTS.split(", "), row)})


def _discounts(have: list[int]) -> list[float]:
    """What to take off a count of 1, 2 and 3 or more, given how many counts are 1, 2, 3 and 4."""
    have = [max(1, n) for n in have]
    y = have[0] / (have[0] + 2 * have[1])
    return [min(max(c - (c + 1) * y * have[c] / have[c - 1], 0.1), c - 0.1) for c in (1, 2, 3)]


@dataclass
class Common:
    """Values of the common words and pairs, as what they add to those of one that occurs once."""

    keys: np.ndarray  #: sorted hashes, and a last one that is larger than all
    full: np.ndarray
    alone: np.ndarray
    once: tuple[float, float]  #: log probabilities of a word that occurs once, in a pair that does
    repeated: np.ndarray  #: bits set for all pairs that occur more than once

    def __post_init__(self):
        #: Where the hashes with the same first bits start: much faster than a binary search.
        self.starts = np.searchsorted(self.keys, np.arange(1 << START_BITS) << (PART_BITS + REST_BITS - START_BITS)).astype(np.int32)

    def __reduce__(self) -> tuple:
        """Packed, as the driver and every executor keep a broadcast on disk."""
        keys = packed(np.diff(self.keys, prepend=0))
        values = packed(self.full.view(np.int64), self.alone.view(np.int64))
        return _common, (len(self.keys), keys, values, self.once, len(self.repeated), pa.compress(self.repeated.tobytes(), "zstd", asbytes=True))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Of the first common hash that is not smaller, for each key."""
        at = self.starts[keys >> (PART_BITS + REST_BITS - START_BITS)]
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        return at

    def sums(self, lengths: np.ndarray, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log probabilities of some texts at both orders, but for the words and pairs that come
        with them: the number of their text, and their hashes, by part."""
        keys = np.concatenate([words, pairs])
        owner = np.tile(np.repeat(np.arange(len(lengths)), lengths), 2)
        at = self.places(keys)
        common = self.keys[at] == keys
        full, alone = (np.bincount(owner[common], v[at[common]], len(lengths)) for v in (self.full, self.alone))
        slots = 8 * len(self.repeated) >> PART_BITS
        slot = (pairs >> REST_BITS) * slots + pairs % slots
        other = ~common
        other[len(words) :] &= (self.repeated[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
        owner, keys = owner[other], keys[other]
        order = np.argsort((keys >> REST_BITS).astype(np.int16), kind="stable")
        return full + lengths * self.once[0], alone + lengths * self.once[1], owner[order], keys[order]


def _common(size: int, keys: bytes, values: bytes, once: tuple[float, float], n_bytes: int, repeated: bytes) -> Common:
    full, alone = unpacked(values, 2, size - 1).view(np.float64)
    bits = np.frombuffer(pa.decompress(repeated, n_bytes, "zstd", asbytes=True), np.uint8)
    return Common(np.cumsum(unpacked(keys, 1, size)[0]), full, alone, once, bits)


def fit_model(docs: DataFrame, text: str = "text") -> tuple[Common, list[float], DataFrame] | None:
    """Count every text with Spark; the common words and pairs, what to take off the counts of
    pairs, and a table (part, key, full, alone) of all other words that occur more than once.
    None without words.

    P(word | word before) = (count of the pair - discount) / count of the word before, as
    every pair that is scored has been counted.  So a pair adds the logarithm of the first
    part and each word, being the one before another once, that of the second.
    """
    found = docs.select(text).mapInArrow(_count_pairs, PAIRS)
    slots = 1 << (FILTER_BITS - PART_BITS)
    parts = written(found.groupBy("part").applyInArrow(lambda key, rows: _add_counts(key, rows, slots), COUNTS), "pairs")
    of_words = parts.select(F.inline(F.arrays_zip("words", "n", "contexts")))
    words = written(of_words.groupBy(F.col("words").alias("key")).agg(F.sum("n").alias("n"), F.sum("contexts").alias("contexts")), "words")
    have = [F.count_if(F.col("contexts") == k) for k in (1, 2, 3, 4)]
    total, n_words, n_pairs, *contexts = words.agg(F.sum("n"), F.count(F.lit(1)), F.sum("contexts"), *have).first()
    if not total:
        return None
    high, low = _discounts(list(parts.agg(*[F.sum(F.col("have")[k]) for k in range(4)]).first())), _discounts(contexts)
    cut = lambda c, by: F.col(c) - F.when(F.col(c) == 1, by[0]).when(F.col(c) == 2, by[1]).otherwise(by[2])
    spare = words.agg(F.sum(F.col("contexts") - cut("contexts", low))).first()[0] / n_words
    once = math.log(1 - high[0]), math.log((1 - low[0] + spare) / n_pairs)

    in_pairs = parts.select(F.inline(F.arrays_zip("pairs", "times"))).toDF("key", "n")
    in_pairs = in_pairs.select("key", "n", (F.log(cut("n", high)) - once[0]).alias("full"), F.lit(0.0).alias("alone"))
    alone = F.log((cut("contexts", low) + spare) / n_pairs) - once[1]
    of_words = words.filter("n > 1").select("key", "n", (-F.log("n")).alias("full"), alone.alias("alone"))
    is_common = F.col("n") >= total / COMMON_SHARE
    common = in_pairs.union(of_words).filter(is_common).drop("n").toArrow().sort_by("key")
    others = of_words.filter(~is_common).select(F.shiftright("key", REST_BITS).cast("int").alias("part"), "key", "full", "alone")

    repeated = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, bits in parts.select("part", "repeated").toLocalIterator():
        repeated[part * len(bits) : (part + 1) * len(bits)] = np.frombuffer(bits, np.uint8)
    keys, *values = (common[c].to_numpy() for c in ("key", "full", "alone"))
    return Common(np.append(keys, np.iinfo(np.int64).max), *values, once, repeated), high, others


#: Of a block of texts: the words and pairs of one part, or (without keys) the texts themselves.
ASKED = "part int, block long, size int, owners binary, keys binary"
ANSWERED = "block long, size int, owners binary, logs binary"
SCORES = "_text long, log_perplexity double, word_log_perplexity double"


def _answer(key: tuple, asked: pa.Table, words: pa.Table, high: list[float]) -> pa.Table:
    """Values of the words and pairs of a part: as all of a pair's places ask, they are its count."""
    rows = asked.to_pylist()
    asking = [r for r in rows if r["keys"] is not None]
    out = [(r["block"], r["size"], r["owners"], None) for r in rows if r["keys"] is None]
    if asking:
        keys, same, n = np.unique(np.concatenate([unpacked(r["keys"], 1, r["size"])[0] for r in asking]), return_inverse=True, return_counts=True)
        full = np.log(n - np.array([0, *high])[np.minimum(n, 3)]) - math.log(1 - high[0])
        alone = np.zeros(len(keys))
        known = words["key"].to_numpy() & REST
        at = np.minimum(np.searchsorted(keys, known), len(keys) - 1)
        hit = keys[at] == known
        full[at[hit]], alone[at[hit]] = words["full"].to_numpy()[hit], words["alone"].to_numpy()[hit]
        ends = np.cumsum([r["size"] for r in asking])[:-1]
        both = np.stack([full, alone], 1).astype(np.float32).view(np.int64)[:, 0]
        out += [(r["block"], r["size"], r["owners"], packed(both[s])) for r, s in zip(asking, np.split(same, ends))]
    return pa.Table.from_batches([_batch(out, ANSWERED)])


def _add_up(answers: pa.Table) -> pa.Table:
    """Log perplexities of a block's texts."""
    rows = answers.to_pylist()
    (texts,) = [r for r in rows if r["logs"] is None]
    names, lengths, *sums = unpacked(texts["owners"], 4, texts["size"])
    sums = [s.view(np.float64) for s in sums]
    for r in rows:
        if r["logs"] is not None:
            owners = np.cumsum(unpacked(r["owners"], 1, r["size"])[0])
            for s, values in zip(sums, unpacked(r["logs"], 1, r["size"])[0].view(np.float32).reshape(-1, 2).T):
                s += np.bincount(owners, values, len(s))
    return pa.table([names, *(-s / lengths for s in sums)], [c.split()[0] for c in SCORES.split(", ")])


def text_perplexities(docs: DataFrame, text: str = "text") -> DataFrame:
    """Log perplexities of each different text with words, by its hash."""
    fitted = fit_model(docs, text)
    if fitted is None:
        return docs.sparkSession.createDataFrame([], SCORES)
    common, high, others = fitted
    model = docs.sparkSession.sparkContext.broadcast(common)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, block = WordHashes(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts, lengths, words, before in hashes.blocks([t for t in batch.column(0).to_pylist() if t]):
                full, alone, owners, keys = model.value.sums(lengths, words, pair_hashes(words, before))
                names = np.array([text_hash(t) for t in texts])
                rows = [(block % (1 << PART_BITS), block, len(texts), packed(names, lengths, full.view(np.int64), alone.view(np.int64)), None)]
                for part, s in _slices(keys >> REST_BITS):
                    rows.append((part, block, s.stop - s.start, packed(np.diff(owners[s], prepend=0)), packed(keys[s] & REST)))
                yield _batch(rows, ASKED)
                block += 1

    asked = docs.select(text).mapInArrow(ask, ASKED).groupBy("part")
    answers = asked.cogroup(others.groupBy("part")).applyInArrow(lambda key, a, w: _answer(key, a, w, high), ANSWERED)
    scores = answers.groupBy("block").applyInArrow(_add_up, SCORES)
    return written(scores.groupBy("_text").agg(*[F.max(c).alias(c) for c in ("log_perplexity", "word_log_perplexity")]), "texts")


def quality_verdicts(
    docs: DataFrame, keep: list[str] | None = None, text: str = "text", lang: str = "lang", width: float = 3.0, least: float = 0.3, min_docs: int = 20
) -> DataFrame:
    """Text statistics, log perplexities, their bounds and the verdict for every row.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, log_perplexity, word_log_perplexity, upper, word_lower, word_upper,
    kept`` to the columns ``keep`` (default: all), replacing input columns of the same
    names.  A language's bounds lie ``width`` interquartile ranges, and at least
    ``least``, beyond its quartiles; languages with fewer than ``min_docs`` usable
    documents, too few for quartiles, are judged by the bounds of all documents.
    Null and empty texts fail the base rules.  Repeated rows are judged alike; an
    empty table gives an empty result.
    """
    stats = [c.split()[0] for c in STATS.split(", ")]
    orders = ["log_perplexity", "word_log_perplexity"]
    added = [*stats, *orders, "upper", "word_lower", "word_upper", "kept"]
    perplexities = text_perplexities(docs, text)

    @F.pandas_udf(STATS + ", _text long")
    def judge(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*text_statistics(t or ""), text_hash(t or "")) for t in column], columns=[*stats, "_text"])

    kept = drop_clashes(docs.select(*[f"`{c}`" for c in keep]) if keep else docs, added)
    missing = [c for c in (text, lang) if c not in kept.columns]
    source = docs.select(*[F.col(f"`{c}`") for c in kept.columns], *missing)
    judged = source.withColumn("_q", judge(F.col(text)))
    judged_rows = written(judged.select(*kept.columns, F.col(lang).alias("_lang"), F.monotonically_increasing_id().alias("_row"), "_q.*"), "quality")
    scored = written(judged_rows.select("_row", "_lang", "base_failed", "_text").join(perplexities, "_text", "left").drop("_text"), "perplexity")

    usable = scored.filter(~F.col("base_failed"))
    quartiles = [F.percentile_approx(c, [0.25, 0.75], 10_000) for c in orders]

    def bounds(full, word) -> list:
        reach = lambda q: F.greatest(width * (q[1] - q[0]), F.lit(least))
        return [(full[1] + reach(full)).alias("upper"), (word[0] - reach(word)).alias("word_lower"), (word[1] + reach(word)).alias("word_upper")]

    general = usable.agg(*bounds(*quartiles)).first()
    own = usable.groupBy(F.col("_lang").alias("_l")).agg(F.struct(*bounds(*quartiles)).alias("_own"), F.count(F.lit(1)).alias("_n"))
    # Written first, so that the join is planned by the size of the table of bounds.
    verdicts = scored.join(written(own.filter(F.col("_n") >= min_docs), "bands"), F.col("_lang").eqNullSafe(F.col("_l")), "left")
    for name in general.__fields__:
        verdicts = verdicts.withColumn(name, F.coalesce(f"_own.{name}", F.lit(general[name]).cast("double")))
    inside = (F.col("log_perplexity") <= F.col("upper")) & F.col("word_log_perplexity").between(F.col("word_lower"), F.col("word_upper"))
    verdicts = verdicts.select("_row", *orders, *general.__fields__, (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))
    return judged_rows.join(verdicts, "_row").select(*kept.columns, *added)
