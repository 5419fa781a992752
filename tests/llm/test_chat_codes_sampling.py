"""Chat formatting, vector codes and target sampling against plain versions."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat_format, part_codes, target_sampling

TURNS = "conv_id long, turn long, role string, text string, formatted int, loss string, late int"


def test_conversations_read_back_exactly(spark):
    # Made-up turns: control strings in texts and roles, escapes, adjacent equal roles, nulls and repeated rows.
    marks = ["<|turn|>", "<|says|>", "<|more|>", "<|end|>", "</s>[INST] ok [/INST]", "<\\|end|>", "<\\\\s>", "[\\INST]", "<", "[", "\\", "", "é\n𝄞 ", None]
    rng = random.Random(4)
    rows = [
        (conv, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "assistant", "system", "<|says|>\n", None]), "".join(m or "" for m in rng.choices(marks, k=3)))
        for conv in [*range(40), None] for _ in range(rng.randint(1, 9))
    ]
    rows += [(50, 0, "assistant", None), (50, 0, "assistant", None), (51, 1, "user", "later"), (51, 0, "user", "first")]
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], TURNS)
    formatted = chat_format.format_conversations(table)
    got = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    texts = {r.conv_id: r for r in formatted.collect()}
    expected = defaultdict(list)
    for conv, turn, role, text in rows:
        expected[conv].append((turn is None, turn or 0, role or "", text or ""))
    assert set(got) == set(expected)
    for conv, turns in expected.items():
        turns = [t[2:] for t in sorted(turns)]
        learned = "".join(text for role, text in turns if role == "assistant")
        row = got[conv]
        assert (row.n_turns, row.loss_chars, row.formatted_chars) == (len(turns), len(learned), len(texts[conv].formatted))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert texts[conv].formatted.count("<|turn|>") == len(list(itertools.groupby(turns, key=lambda t: t[0])))
        assert not re.search(r"</?s>|\[/?INST\]", texts[conv].formatted)
    assert texts[51].formatted == "<|turn|>user<|says|>first<|more|>later<|end|>"
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_templates_that_cannot_be_read_back_are_refused():
    for bad in ({"end": ""}, {"end": "<<|end|>"}, {"others": ("a\\b",)}):
        with pytest.raises(ValueError):
            chat_format.Template(**bad)


def test_nearest_entries_by_brute_force():
    rng = np.random.default_rng(3)
    for span, together in ((2, 1), (3, 4), (50, 64), (4000, 2)):
        parts = np.unique(rng.integers(-span, span, (400, 5)), axis=0)
        entries = rng.integers(-span, span, (7, 5))
        all_distances = ((parts[:, None] - entries) ** 2).sum(-1)
        index, distance = part_codes.nearest_entries(parts, entries, together)
        assert (index == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by loops over all vectors."""
    rows = sorted((i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label in rows)
    width = len(rows[0][1]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for _, v, _ in rows]
    books = [[cut[i][p] for i in range(min(entries, len(rows)))] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut:
                members[near(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(members[at]) for c in zip(*members[at])) if at in members else old for at, old in enumerate(book)]
    out, by_label = {}, Counter()
    for (i, _, label), v in zip(rows, cut):
        found = [near(part, book) for part, book in zip(v, books)]
        out[i] = ("".join(f"{at:02x}" for _, at in found), sum(d for d, _ in found), label)
        by_label[label] += out[i][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: (code, error, by_label[label], digest) for i, (code, error, label) in out.items()}


def test_vector_codes_by_brute_force(spark):
    rng = np.random.default_rng(8)
    few = rng.normal(size=(5, 16)).round(2)
    rows = [(i * 3 % 151, [float(x) for x in (few[i % 5] if i % 3 else rng.normal(size=16))], i % 4 or None) for i in range(150)]
    odd = [(900, None, 1), (901, [1.0, None] * 8, 1), (902, [float("nan")] * 16, 1), (903, [float("-inf")] * 16, 2)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, embedding array<float>, label int, code string, v int")
    got = {r.vec_id: tuple(r)[1:] for r in part_codes.compress_vectors(table).collect()}
    assert got == plain_codes(rows)
    small = part_codes.compress_vectors(table.filter("vec_id in (0, 3)"))
    assert {r.vec_id: (r.code, r.error) for r in small.collect()} == {0: ("00" * 8, 0), 3: ("01" * 8, 0)}


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows = [(1, [1.0, 2.0, 3.0], 1), (1, [1.0, 2.0, 3.0], 1), (None, [], None), (2, [1e30] * 20, 1)]  # other lengths, repeats, huge numbers
    assert part_codes.compress_vectors(spark.createDataFrame(rows, schema)).count() == 4
    for none in ([], [(1, None, 1)]):
        assert part_codes.compress_vectors(spark.createDataFrame(none, schema)).count() == 0
    assert part_codes.compress_vectors(spark.createDataFrame([(1, [], 1)], schema)).first().code == "00" * 8


def plain_sample(docs, target, percent, longest, buckets, least):
    def features(text):
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    ours, theirs = (Counter(b for text in texts for b in features(text)[1]) for texts in (docs.values(), target))
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + buckets) / ((ours[b] + 1) * (theirs.total() + buckets))))
    out, fit = {}, []
    for doc, text in docs.items():
        words, found = features(text)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[doc] = (len(found), weight, score)
        if words >= least:
            fit.append((-score, doc))
    ranks = {doc: at for at, (_, doc) in enumerate(sorted(fit)[: len(fit) * percent // 100], 1)}
    return {doc: (*row, ranks.get(doc)) for doc, row in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_target_sampling_by_brute_force(spark, longest):
    rng = random.Random(5)
    words = ["Tide", "mark", "ÉTÉ", "été", "x1", "don't", "a_b", "  ", "\n", "--", "漢字", "Ümlaut", " ", "\x85"]
    text = lambda most: "".join(rng.choice(words) + rng.choice([" ", ", ", "", "\t"]) for _ in range(rng.randint(0, most)))
    docs = {i: text(60) for i in range(300)} | {300: None, 301: "", 302: "tide " * 50_000}
    target = [text(30) for _ in range(20)] + [None]
    table = spark.createDataFrame([(*r, 1, "y") for r in docs.items()], "doc_id long, text string, score int, features string")
    wanted = spark.createDataFrame(list(enumerate(target)), "item_id long, text string")
    got = target_sampling.sample_like(table, wanted, percent=25, longest=longest, buckets=50, least_words=20)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain_sample(docs, target, 25, longest, 50, 20)


def test_target_sampling_of_odd_tables(spark, odd_documents, no_documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    got = target_sampling.sample_like(odd_documents, nothing, percent=100)
    assert got.count() == 9 and got.agg(F.max("rank")).first()[0] == 3
    assert target_sampling.sample_like(no_documents, nothing).count() == 0
