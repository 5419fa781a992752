"""Mixes sources to target weights with exact quotas, in DataFrame operations only.

Every source gets a target number of words.  A source's documents are put in a
random order by a hash of their id and cut into blocks; whole passes and one
partial pass over that order bring the source to its target.  Which output shard
gets how many blocks of each source is decided by a splitting tree: at each node
a random half of the node's block quotas goes left, so the counts by source follow
a multivariate hypergeometric distribution and add up exactly.  Shards then draw
disjoint runs of each source's permuted blocks and shuffle them on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import WORD, written

HASH_BITS = 40


def _place(doc_id: Column, seed: int) -> Column:
    """A document's place in its source's random order, 40 bits."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Adds ``target`` to (source, source_size), one row per source.

    Sources in code point order, null last, take the weights in turn.  All sizes
    together are shared by weight; a target stops at ``most`` times its source
    and the rest shares the excess.  The result is min(most * size, level *
    weight), and that level is the largest of the levels at which the k sources
    that fill up first are full.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    full_first = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    levels = weighed.withColumn("_level", left / F.sum("weight").over(rest))
    target = F.least(most * F.col("source_size"), F.max("_level").over(everything) * F.col("weight"))
    return levels.withColumn("target", F.greatest(target, F.lit(0.0))).drop("_level", "weight")


def _split(tickets: DataFrame, shards: int, seed: int) -> DataFrame:
    """Adds ``shard`` to (source, ticket) rows, a random half to each side per level."""
    tickets = tickets.withColumn("low", F.lit(0)).withColumn("high", F.lit(shards))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("low")
        rank = F.row_number().over(node.orderBy(F.xxhash64("source", "ticket", F.lit(seed + level)), "source", "ticket"))
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        share = F.count(F.lit(1)).over(node) * (middle - F.col("low")) / (F.col("high") - F.col("low"))
        tickets = (
            tickets.withColumn("_left", rank <= F.round(share)).withColumn("_middle", middle)
            .select(
                "source", "ticket",
                F.when(F.col("_left") & (F.col("_middle") > F.col("low")), F.col("low")).otherwise(F.col("_middle")).alias("low"),
                F.when(F.col("_left") & (F.col("_middle") > F.col("low")), F.col("_middle")).otherwise(F.col("high")).alias("high"),
            )
        )
    return tickets.select("source", "ticket", F.col("low").alias("shard"))


class Mix:
    """What a mix takes of each document, and where it goes.

    ``weights`` are dealt to the sources in code point order; no document is
    taken more than ``most`` times.  The corpus is cut into about
    ``blocks`` blocks, or more if they would hold over ``block_words`` words; the tables
    that the quotas need have a row per block and pass.  The same
    rows, parameters and ``seed`` give the same mix.  Null texts have no words;
    null sources form one source; rows that repeat a doc_id are taken alike.
    """

    def __init__(
        self, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, shards: int = 16, blocks: int = 4096,
        block_words: int = 8_000_000, seed: int = 17, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    ):
        self._docs, self._id, self._source, self._seed, self._shards = docs, doc_id, source, seed, shards
        words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
        self.sizes = written(
            docs.select(
                F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), words.alias("size"), _place(F.col(doc_id), seed).alias("place")
            ), "sizes",
        )
        totals = self.sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = source_targets(totals, weights, float(most))
        everything = F.sum("source_size").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        passes = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0)).cast("int")
        number = F.greatest(F.lit(blocks), F.ceil(everything / block_words))
        plain = written(
            targets.withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(number * F.col("source_size") / everything)).cast("long"))
            .withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "targets",
        )
        self.sources = written(self._with_cut(plain), "sources")

    @staticmethod
    def _block() -> Column:
        return F.shiftright(F.col("place") * F.col("n_blocks"), HASH_BITS)

    def _with_cut(self, plain: DataFrame) -> DataFrame:
        """Adds ``cut``: the partial pass takes the documents up to that place."""
        rows = self._joined(self.sizes, plain).withColumn("block", self._block())
        sums = rows.groupBy("source", "block", "rest").agg(F.sum("size").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("block")) - F.col("words")
        last = sums.withColumn("before", so_far).filter("rest > 0 and before <= rest and rest < before + words")
        last = last.select(F.col("source").alias("_s"), F.col("block").alias("_b"), "before")
        inside = rows.join(last, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")))
        ahead = F.col("before") + F.sum("size").over(
            Window.partitionBy("source", "block").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("size") / 2
        cuts = inside.withColumn("_in", ahead < F.col("rest")).groupBy("source").agg(
            F.coalesce(F.max(F.when(F.col("_in"), F.col("place"))), F.min("place") - 1).alias("cut")
        )
        return self._joined(plain, cuts, "left").withColumn("cut", F.coalesce("cut", F.lit(-1)))

    @staticmethod
    def _joined(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
        named = sources.withColumnRenamed("source", "_source")
        return rows.join(named, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")

    @staticmethod
    def _times() -> Column:
        return F.col("passes") + (F.col("place") <= F.col("cut")).cast("int")

    def taken(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken, times, shards`` for every document.

        The mix is dealt and written, and what its shards hold is counted:
        ``shards`` has the shard of each pass that takes the document.
        """
        copy = F.struct(F.col("_pass").alias("pass"), F.col("_shard").alias("shard"))
        held = written(self._dealt(), "mix").groupBy(F.col("_doc")[self._id].alias("_d"), F.col("_source").alias("_s"))
        held = held.agg(F.count(F.lit(1)).alias("_held"), F.array_sort(F.collect_set(copy))["shard"].alias("_shards"))
        # Rows that repeat an id within a source are taken alike, so they share what is held.
        alike = self.sizes.groupBy(F.col("doc_id").alias("_i"), F.col("source").alias("_o")).agg(F.count(F.lit(1)).alias("_rows"))
        held = alike.join(held, F.col("_i").eqNullSafe(F.col("_d")) & F.col("_o").eqNullSafe(F.col("_s")), "left")
        times = F.coalesce(F.col("_held") / F.col("_rows"), F.lit(0)).cast("int")
        held = held.select("_i", "_o", times.alias("times"), F.coalesce("_shards", F.array().cast("array<int>")).alias("shards"))
        return (
            self._joined(self.sizes, self.sources)
            .join(held, F.col("doc_id").eqNullSafe(F.col("_i")) & F.col("source").eqNullSafe(F.col("_o")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times", "shards")
        )

    def shards(self) -> DataFrame:
        """``source, pass, block, shard``: where each pass over each block goes."""
        drawn = self.sources.filter("source_size > 0").select(
            "source", F.explode(F.sequence(F.lit(0), F.col("passes"))).alias("pass"), "passes", "n_blocks",
            F.shiftright(F.greatest(F.col("cut"), F.lit(0)) * F.col("n_blocks"), HASH_BITS).alias("_last"), "cut",
        ).filter("pass < passes or cut >= 0")
        last = F.when(F.col("pass") < F.col("passes"), F.col("n_blocks") - 1).otherwise(F.col("_last"))
        draws = drawn.select("source", "pass", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
        permuted = Window.partitionBy("source").orderBy(F.xxhash64("pass", "block", F.lit(self._seed)), "pass", "block")
        draws = draws.withColumn("ticket", F.row_number().over(permuted))
        leaves = _split(draws.select("source", "ticket"), self._shards, self._seed)
        runs = Window.partitionBy("source").orderBy("shard", "ticket")
        quotas = leaves.select(F.col("source").alias("_s"), "shard", F.row_number().over(runs).alias("_t"))
        return draws.join(quotas, F.col("source").eqNullSafe(F.col("_s")) & (F.col("ticket") == F.col("_t"))).select(
            F.col("source").alias("_s"), F.col("pass").alias("_p"), F.col("block").alias("_b"), "shard"
        )

    def documents(self) -> DataFrame:
        """The mixed rows: each document as often as it is taken, in its old columns.

        Rows of a shard come together in random order; a shard larger than a
        partition is spread over several by block.
        """
        return self._dealt().select("_doc.*")

    def _dealt(self) -> DataFrame:
        """The mixed rows as ``_doc``, with their ``_source``, ``_pass`` and ``_shard``."""
        names = [F.col(f"`{c}`") for c in self._docs.columns]
        named = self.sources.select(F.col("source").alias("_source"), "passes", "cut", "n_blocks")
        packed = self._docs.select(F.struct(*names).alias("_doc"), F.col(self._source).alias("source"), _place(F.col(self._id), self._seed).alias("place"))
        placed = packed.join(named, F.col("source").eqNullSafe(F.col("_source")))
        copies = placed.filter(self._times() > 0).withColumn("pass", F.explode(F.sequence(F.lit(0), self._times() - 1)))
        where = written(self.shards(), "shards")
        return (
            copies.withColumn("block", self._block())
            .join(where, F.col("source").eqNullSafe(F.col("_s")) & (F.col("pass") == F.col("_p")) & (F.col("block") == F.col("_b")))
            .withColumn("_order", F.xxhash64("place", "pass", F.lit(self._seed)))
            .repartition("shard", "block").sortWithinPartitions("shard", "_order")
            .select("_doc", "_source", F.col("pass").alias("_pass"), F.col("shard").alias("_shard"))
        )
