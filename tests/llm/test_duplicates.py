"""Near-copies, repeated spans and vector search against brute force."""

import itertools
import os
import random

import numpy as np
import xxhash

from tidemark.llm import components, near_copies, prefix_forest, sentence_spans


def groups_of(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def test_components_of_a_random_graph(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(40)] + [(rng.randrange(50, 200), rng.randrange(50, 200)) for _ in range(120)] + [(7, 7)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = groups_of(200, edges)
    assert got == {i: expected[i] for i in {x for e in edges if e[0] != e[1] for x in e}}


def test_some_mask_misses_any_three_bits():
    masks = near_copies.covering_masks((1 << 64) - 1, 3)
    assert len(masks) == 15
    for bits in itertools.combinations(range(64), 3):
        differing = sum(1 << b for b in bits)
        assert any(not mask & differing for mask in masks)


def test_simhash_by_definition():
    def plain(text, k=3):
        words = text.encode().lower().split()
        runs = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("", "One", "one two", "A b C d é e f a b c", "x y z " * 50):
        assert near_copies.simhash(text) == plain(text)
    assert near_copies.simhash(None) == 0


def test_links_equal_all_pairs_even_with_tiny_buckets(spark):
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for _ in range(300):  # chains of neighbours, and a dense group
        prints.add(rng.choice(sorted(prints)) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    dense = rng.getrandbits(64)
    prints = sorted(prints | {dense ^ i for i in range(200)})
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    number = {s: i for i, s in enumerate(signed)}
    table = spark.createDataFrame([(s,) for s in signed], "fp long")
    for bucket in (2048, 300):
        found = [(number[r.a], number[r.b]) for r in near_copies.close_pairs(table, 3, bucket).collect()]
        assert groups_of(len(prints), found) == groups_of(len(prints), links)


def test_near_copies_of_odd_rows(odd_documents, no_documents):
    got = {(r.doc_id, r.fingerprint): r.component_id for r in near_copies.near_copies(odd_documents).collect()}
    zero = "0" * 16
    assert got[2, zero] == got[3, zero] == got[6, zero] == got[None, zero] == 2
    assert near_copies.without_near_copies(odd_documents).filter("doc_id in (3, 6)").count() == 0
    assert near_copies.near_copies(no_documents).count() == 0


def test_repeated_passages_survive_once(spark, odd_documents, no_documents):
    passage = "This passage is shared by several texts. It has a few sentences of words! Does it end here? Yes, it ends here now."
    rows = [(1, "A start of its own with words. " + passage), (2, passage + " Another ending that only this text has."), (3, "Nothing in common at all here. Really nothing."), (4, passage)]
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]
    assert got[2].text == "Another ending that only this text has." and got[4].text == "" and got[4].n_removed == 4
    odd = sentence_spans.remove_repeated_spans(odd_documents)
    assert odd.count() == 9 and odd.filter("text is null").count() == 2
    assert sentence_spans.remove_repeated_spans(no_documents).count() == 0


def test_repeated_runs_by_brute_force(spark):
    """Made-up texts of a few sentences in all orders, against hashing every run there is."""
    rng = random.Random(11)
    stock = ["Thanks.", "Sign up now.", "One two three four five six seven eight.", "A long sentence that has fifteen words in it, so that it could stand alone, really.", "Red blue green.", "\n", "Ten words are what this sentence has, no more here."]
    texts = [" ".join(rng.choices(stock, k=rng.randint(0, 7))) for _ in range(60)] + [None, stock[3], stock[3]]
    gone, seen = [set() for _ in texts], set()
    for i, text in enumerate(texts):
        parts = [" ".join(s.split()) for s in sentence_spans.sentences(text or "")]
        spoken = [k for k, part in enumerate(parts) if part]
        for a in range(len(spoken)):
            for b in range(a + 2, len(spoken) + 1):
                run = tuple(parts[k] for k in spoken[a:b])
                if len(" ".join(run).split()) >= 12:
                    gone[i] |= set(range(spoken[a], spoken[b - 1] + 1)) if run in seen else set()
                    seen.add(run)
    expected = {i: text and "".join(s for k, s in enumerate(sentence_spans.sentences(text)) if k not in gone[i]) for i, text in enumerate(texts)}
    got = sentence_spans.remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == expected
    assert expected[61] == expected[62] == stock[3] and any(gone)


def test_sentences_join_to_their_text():
    rng = random.Random(8)
    for _ in range(500):
        text = "".join(rng.choice(["a", " ", ".", "!", "\n", "b c", "\t", "3.5"]) for _ in range(rng.randrange(30)))
        assert "".join(sentence_spans.sentences(text)) == text


def test_nearest_vectors_recall(spark, tables):
    vectors = spark.read.parquet(os.path.join(tables, "embeddings.parquet"))
    rows = vectors.collect()
    matrix, ids = np.array([r.embedding for r in rows], float), np.array([r.vec_id for r in rows])
    found = {}
    for r in prefix_forest.nearest(vectors, vectors.filter("vec_id % 5 = 0"), block=200).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    recall = []
    for q, got in found.items():
        scores = matrix @ matrix[ids == q][0]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        recall.append(len({i for i, _ in got} & set(ids[best].tolist())) / 20)
        assert len(got) == 20 and all(abs(scores[ids == i][0] - s) < 1e-12 for i, s in got)
    assert np.mean(recall) >= 0.9


def test_unusable_vectors_and_ties(spark):
    rows = [(i, [1.0, 0.0]) for i in range(6)] + [(10, None), (11, [0.0, 0.0]), (12, [float("nan"), 1.0]), (13, [None, 1.0]), (14, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = prefix_forest.nearest(table, table.filter("vec_id in (2, 11)"), k=3).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(2, 1, 0, 1.0), (2, 2, 1, 1.0), (2, 3, 3, 1.0)]
    assert prefix_forest.nearest(table.limit(0), table.limit(0)).count() == 0
