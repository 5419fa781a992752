"""Packing, mixing, sharding, page text and the whole pipeline."""

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import jobs, kd_shards, mixing, packing, site_tree
from tidemark.llm.text import CLEAN_UP, written


def test_fullest_multiset_by_brute_force():
    rng = random.Random(6)
    for _ in range(200):
        lengths, room = [rng.randint(1, 12) for _ in range(rng.randint(0, 8))], rng.randint(0, 30)
        best = max(s for n in range(len(lengths) + 1) for c in itertools.combinations(lengths, n) if (s := sum(c)) <= room)
        chosen = packing.fullest(Counter(lengths), room)
        assert sum(chosen) == best and not Counter(chosen) - Counter(lengths)


def test_packed_pieces_rebuild_every_document(spark, tables, odd_documents, no_documents):
    path = jobs.tokenizer_file()
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text")
    odd = odd_documents.select((F.monotonically_increasing_id() + 10_000_000).alias("doc_id"), "text")
    texts = {r.doc_id: r.text or "" for r in docs.union(odd).collect()}
    rows = packing.pack_documents(docs.union(odd), path, with_ids=True).orderBy("doc_id", "start").collect()
    model = Tokenizer.from_file(path)
    for doc, pieces in itertools.groupby(rows, lambda r: r.doc_id):
        pieces = list(pieces)
        ids = [i for p in pieces for i in p.ids]
        assert ids == [*model.encode(texts.pop(doc), add_special_tokens=False).ids, 2]
        assert [p.start for p in pieces] == [0, *itertools.accumulate(p.length for p in pieces)][:-1]
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.doc_tokens == len(ids) for p in pieces)
    assert not texts
    for _, pieces in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for p in pieces:
            assert p.offset == at
            at += p.length
        assert at <= 4096
    assert packing.pack_documents(no_documents, path).count() == 0


def test_words_are_encoded_as_the_tokenizer_does():
    # Made-up words: capitals, marks, numbers, letters with odd lower cases, composed and loose accents, special tokens.
    stems = ["Tide", "ÉTÉ", "cafe\u0301", "ΟΔΟΣ", "\u0130x", "x1", "½", "漢字", "don't", "'sea", "…", "ß", "\u212bm", "", "<|endoftext|>", "<|ENDOFTEXT|>", "ǅ", "a\u00adb", "\x85"]
    rng = random.Random(2)
    texts = [" ".join(rng.choice(stems) + rng.choice(stems) + rng.choice(["", ",", "!?", ",***", "'s", ").", "\n", "\u3000"]) for _ in range(30)) for _ in range(300)]
    plain = Tokenizer.from_file(jobs.tokenizer_file())
    for memory in (0, 50, 800_000):
        ours = packing.WordTokenizer(jobs.tokenizer_file(), memory)
        for at in range(0, 300, 50):
            for text, ids in zip(texts[at : at + 50], ours.encode(texts[at : at + 50]), strict=True):
                assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_sequences_are_nearly_full(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).coalesce(1)
    packed = packing.pack_documents(docs, jobs.tokenizer_file()).groupBy("sequence_id").agg(F.sum("length").alias("n")).toPandas().n
    # Only the last pieces, when nothing else waits, can leave more than a few tokens open.
    assert len(packed) - packed.sum() / 4096 < 1 and (packed >= 4090).mean() > 0.98


def test_mix_meets_its_targets(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    mix = mixing.Mix(docs)
    taken = mix.taken().join(docs.select("doc_id", "source"), "doc_id").toPandas()
    sources = taken.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), most=("size", "max"))
    weights, full = dict(zip(sorted(sources.index), itertools.cycle((5, 2, 1)))), set()
    while True:  # share by weight, stop at three times a source, share the rest again
        rest = sources["size"].sum() - sum(3 * sources["size"][s] for s in full)
        unit = rest / sum(w for s, w in weights.items() if s not in full)
        over = {s for s, w in weights.items() if s not in full and unit * w > 3 * sources["size"][s]}
        if not over:
            break
        full |= over
    for s, row in sources.iterrows():
        assert row.target == pytest.approx(3 * row["size"] if s in full else unit * weights[s])
        assert abs(row.taken - row.target) <= row.most
    copies = mix.documents().groupBy("doc_id").count()
    assert {r.doc_id: r["count"] for r in copies.collect()} == {r.doc_id: r.times for r in taken.itertuples() if r.times}
    assert mix.taken().exceptAll(mixing.Mix(docs.repartition(5)).taken()).count() == 0
    quotas = mix.shards().groupBy("shard").count().toPandas()["count"]
    assert len(quotas) == 16 and quotas.max() - quotas.min() <= 4


def test_blocks_of_a_mix_have_a_bounded_size(spark):
    docs = spark.createDataFrame([(i, "some words here " * 10, f"s{i % 2}") for i in range(2000)], "doc_id long, text string, source string")
    mix = mixing.Mix(docs, blocks=4, block_words=600)
    assert {r.n_blocks for r in mix.sources.collect()} == {50}
    assert mix.taken().filter("times > 0").count() > 1000


def test_taken_counts_what_the_shards_hold(spark, monkeypatch):
    # Made-up documents, one id twice.
    docs = spark.createDataFrame([(i % 299, "some words " * (i % 7 + 1), f"s{i % 3}") for i in range(300)], "doc_id long, text string, source string")
    whole = mixing.Mix(docs).taken().toPandas()
    assert len(whole) == 300 and (whole.times == whole.shards.map(len)).all() and (whole.taken == whole["size"] * whole.times).all()
    deal = mixing.Mix.shards
    monkeypatch.setattr(mixing.Mix, "shards", lambda self: deal(self).filter("_s <> 's0'"))
    lost = mixing.Mix(docs).taken().join(docs.distinct(), "doc_id").filter("source = 's0'")
    assert lost.count() and not lost.filter("taken > 0").count()


def test_mix_of_odd_rows(odd_documents, no_documents):
    mix = mixing.Mix(odd_documents)
    assert mix.taken().count() == 9 and mix.documents().columns == odd_documents.columns
    assert mixing.Mix(no_documents).taken().count() == 0


def test_shards_have_equal_bytes(spark, tables, odd_documents, no_documents):
    shards = jobs.document_shards(spark, tables).toPandas()
    sizes = shards.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= shards["size"].max()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in shards.groupby("shard"))
    odd = kd_shards.shard_documents(odd_documents, {"n": F.col("n_chars"), "lang": kd_shards.text_rank(F.col("lang"))}, shards=3)
    assert odd.count() == 9
    assert kd_shards.shard_documents(no_documents, {"n": F.col("n_chars")}).count() == 0


def test_repeated_notices_inside_main_go(spark):
    page = "<body><main><div class='box'><p>The same notice</p></div><p>Text {} of its own</p></main>"
    rows = [(i, f"https://x.example/{i}", page.format(i)) for i in range(12)]
    got = site_tree.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Text {i} of its own" for i in range(12)}


def test_main_text_keeps_the_article_only(spark):
    page = (
        "<html><head><title>no</title><style>p{}</style></head><body><nav>no</nav><div class='site-header'>no</div>"
        "<article><header><h1>A  title</h1></header><p>One &amp; two<br>three<p>four <b>five</b>six<script>var a='<p>no</p>'</script>"
        "<div class='comments'><p>no</p></div><!-- no --></article><aside>no</aside><form>no</form><footer>no</footer>"
    )
    same = [(i, f"https://x.example/{i}", f"<body><div><p>Same words</p></div><section><p>Text {i} of its own</p></section>") for i in range(10, 20)]
    rows = [(1, "http://a.example/", page), (2, None, "<p>alone"), (3, "http://a.example/b", None), (4, "nonsense", ""), *same]
    got = {r.page_id: r.text for r in site_tree.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "A title\nOne & two three\nfour fivesix"
    assert (got[2], got[3], got[4]) == ("alone", "", "")
    assert all(got[i] == f"Text {i} of its own" for i in range(10, 20))


def test_articles_in_forms_and_layout_wrappers_stay(spark):
    # Made-up pages; "no" is what must go, "yes" what must stay.
    bodies = {
        "<form><nav>no</nav><article><h1>yes</h1><p>yes</article><p>no</form>": "yes\nyes",
        "<div class='page sidebar-left'><article>yes</article></div><div class='sidebar-right'>no</div>": "yes",
        "<div class='article-header'><h1>yes</h1></div><p class='share-price'>yes<div id='related-work'>yes</div>": "yes\nyes\nyes",
        "<article>yes<section class='comment-list'><article>no</article></section><div class='related-posts'>no</div></article>": "yes",
        "<div class='siteHeader'>no</div><p>yes<![foo[ no>yes<![>yes<![endif]-->": "yesyesyes",
        "<p>yes<![foo[ no": "yes",
        "<div>" * 5000 + "yes": "yes",
        "<b>" * 3000 + "<p>yes" + "</p></div>" * 3000: "yes",
    }
    rows = [(i, None, body) for i, body in enumerate(bodies)]
    got = site_tree.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(got)] == list(bodies.values())


def test_branch_importance_by_brute_force(spark):
    rng = random.Random(7)
    part = lambda: rng.choice(["<div class='a'><p>{}</p></div>", "<section><p>{}</p><ul><li>{}</ul></section>", "<p>{}</p>"]).replace("{}", rng.choice(["same", "now and then", str(rng.random())]))
    pages = [(i, f"https://h{i % 2}.example/{i}", "".join(part() for _ in range(rng.randint(0, 5)))) for i in range(40)]
    pages += [pages[0], (90, "https://h0.example/", None), (91, None, "<p>alone")]  # a repeated row, a null page, no host
    got = {(r.host, r.path): (r.pages, r.importance) for r in site_tree.branch_importance(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    expected = {}
    for host in ("h0.example", "h1.example"):
        parsed = [site_tree.PageBlocks(html or "") for _, url, html in pages if url and host in url]
        texts = [{(path, text) for path, text, _ in page.blocks} for page in parsed]
        layouts = [set(page.layouts) for page in parsed]
        held = [{p[:i] for p, _ in t | l for i in range(1, len(p) + 1) if i == len(p) or p[i] == "/"} for t, l in zip(texts, layouts)]
        on = Counter(path for paths in held for path in paths)
        base = {path: math.log(max(n, 2)) for path, n in on.items()}
        shares = {path: math.log(n) / base[path[0]] for path, n in Counter(x for t in texts for x in t).items()}
        for path, n in on.items():
            below = [share for (p, _), share in shares.items() if (p + "/").startswith(path + "/")]
            kinds = Counter(children for page in layouts for p, children in page if p == path)
            spread = -sum(k / kinds.total() * math.log(k / kinds.total()) for k in kinds.values()) / base[path] if kinds else 0
            if below:
                expected[host, path] = (n, max(1 - sum(below) / len(below), spread))
    assert got.keys() == expected.keys()
    assert all(n == expected[k][0] and abs(i - expected[k][1]) < 1e-9 for k, (n, i) in got.items())


def test_pipeline_stages_pass_documents_on(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    packed = corpus_pipeline.run(spark, tables)
    assert packed.select("doc_id").distinct().join(docs, "doc_id").count() > 500
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near-duplicates", "secret scans", "source mixing", "packing"]


def test_pipeline_takes_odd_and_empty_documents(spark, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            columns = docs.columns
            docs = stage(spark, docs, "")
            assert docs.columns == columns
            docs.count()


def test_written_steps_leave_no_shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = shuffled()
    assert written(spark.range(100_000).groupBy((F.col("id") % 30_000).alias("k")).count(), "counts").count() == 30_000
    # Counting the rows afterwards shuffles a few bytes itself.
    assert all(os.path.getsize(name) < 1000 for name in shuffled() - before if name.endswith(".data"))
    assert spark.conf.get(CLEAN_UP) == "false"
