"""Mixing sources to target weights, dealt out over equally filled shards.

1. Weights become word targets per source.  No source is repeated more than
   ``most`` times; what it can't fill is shared out by weight among the others.
2. Documents are dealt into blocks of a few hundred by hash.  A source that is
   needed 2.4 times gives every block twice and, of each block, documents with
   about 0.4 of its words once more.  Documents too long for a block's part are
   chosen first, per source, and the blocks fill what these leave of the target.
   A source of a single block gets the closest of many draws.
3. A splitting tree halves the block counts of all sources together, again and
   again, until every output shard has its exact share.  Each split draws from
   the multivariate hypergeometric distribution: the counts are those of a full
   random shuffle of all blocks, found without shuffling any.
4. Shards take disjoint runs of each source's blocks and are shuffled locally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.llm.staging import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 256
# Documents of more than this share of a block's part are long; parts under LEAST_PART count as that.
LONG, LEAST_PART = 0.25, 1 / 16
DRAWS = 64


def word_count(text: Column) -> Column:
    """White-space separated words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weight(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by the source's place in code point order."""
    return (position - 1) % 3 + 1


def source_targets(sizes: DataFrame, most: float = 3.0, weight=cycling_weight) -> DataFrame:
    """Word targets for ``sizes`` (source, words, docs): one row per source.

    The targets share the sum of all words by weight, but none exceeds ``most``
    times its source's words.  The level that fills the sum is found in one
    pass over the sources, ordered by the level at which each reaches its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("position", F.row_number().over(by_name)).withColumn(
        "weight", weight(F.col("position")).cast("double"))
    by_limit = Window.orderBy(F.col("words") * most / F.col("weight"), "position")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("words").over(everything) - F.coalesce(F.sum(F.col("words") * most).over(before), F.lit(0.0))
    levels = ranked.withColumn("level", rest / F.sum("weight").over(after))
    fits = F.col("level") * F.col("weight") <= F.col("words") * most * (1 + 1e-12)
    level = F.max(F.when(fits, F.col("level"))).over(everything)
    return levels.withColumn("fill", level).select(
        "source", "position", "docs", F.col("words").alias("source_size"),
        F.least(F.col("words") * most, F.coalesce("fill", F.lit(0.0)) * F.col("weight")).alias("target"))


def _hypergeometric(total: Column, marked: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` from ``total`` blocks are among the ``marked`` ones.

    Inverts the distribution function from 12 standard deviations below the
    mean; what lies outside is less than a double can tell from zero.
    """
    mean = draws * marked / F.greatest(total, F.lit(1))
    reach = 12 * F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1)))) + 12
    low = F.greatest(F.lit(0), draws + marked - total, F.floor(mean - reach)).cast("long")
    high = F.least(draws, marked, F.ceil(mean + reach)).cast("long")
    step = lambda w, x: w * (marked - x) * (draws - x) / ((x + 1) * (total - marked - draws + x + 1))
    start = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"), low.alias("at"))
    values = F.sequence(low, high)
    mass = F.aggregate(values, start, lambda a, x: F.struct(
        step(a["w"], x).alias("w"), (a["sum"] + a["w"]).alias("sum"), x.alias("at")), lambda a: a["sum"])
    # Carrying the mass still to pass keeps the second fold free of the first.
    begin = F.struct(F.lit(1.0).alias("w"), (mass * chance).alias("sum"), low.alias("at"))
    return F.aggregate(values, begin, lambda a, x: F.struct(
        step(a["w"], x).alias("w"), (a["sum"] - a["w"]).alias("sum"),
        F.when(a["sum"] > 0, x).otherwise(a["at"]).alias("at")), lambda a: a["at"])


def split_quotas(quotas: DataFrame, levels: int, seed: int = 7) -> DataFrame:
    """Deal the block counts of all sources out to ``2 ** levels`` shards.

    ``quotas`` has position (from 1) and slots.  Returns position and ``ends``:
    the shards' running totals of that source's blocks.
    """
    nodes = quotas.groupBy().agg(F.transform(
        F.array_sort(F.collect_list(F.struct("position", "slots"))), lambda x: x["slots"]).alias("counts"),
    ).select(F.lit(0).alias("node"), "counts")
    for level in range(levels):
        total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
        chance = lambda j: F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(level), "node", j), 11) / float(1 << 53)
        nodes = nodes.withColumn("total", total).where(F.size("counts") > 0)
        none = F.lit(0).cast("long")
        start = F.struct(F.array().cast("array<bigint>").alias("left"), none.alias("last"), F.col("total").alias("total"),
                         F.floor((F.col("total") + F.col("node") % 2) / 2).cast("long").alias("draws"))

        # Each source draws from what the sources before it have left; its own draw is booked one step later.
        def draw(a, j):
            marked, draws = F.get("counts", j), a["draws"] - a["last"]
            return F.struct(
                F.concat(a["left"], F.array(a["last"])).alias("left"),
                _hypergeometric(a["total"], marked, draws, chance(j)).alias("last"),
                (a["total"] - marked).alias("total"), draws.alias("draws"))

        left = F.aggregate(F.sequence(F.lit(0), F.size("counts") - 1), start, draw, lambda a: F.slice(
            F.concat(a["left"], F.array(a["last"])), 2, F.size(a["left"])))
        nodes = nodes.withColumn("left", left).select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("counts")),
            F.struct((F.col("node") * 2 + 1).alias("node"),
                     F.zip_with("counts", "left", lambda c, x: c - x).alias("counts")),
        )).alias("half")).select("half.*")
    shards = nodes.select("node", F.posexplode("counts").alias("place", "slots"))
    running = F.sum("slots").over(Window.partitionBy("place").orderBy("node"))
    return (
        shards.withColumn("end", running).groupBy((F.col("place") + 1).alias("position"))
        .agg(F.array_sort(F.collect_list(F.struct("node", "end"))).alias("ends"))
        .select("position", F.transform("ends", lambda x: x["end"]).alias("ends"))
    )


def _draw(items: Column, budget: Column) -> Column:
    """Documents drawn in order until about ``budget`` words are reached: ``gap`` to it and ``rows``.

    Documents that no longer fit are skipped; the smallest of them is added at
    the end where that comes closer to the budget.
    """
    start = F.struct(budget.cast("double").alias("left"), F.array().cast("array<bigint>").alias("rows"),
                     F.lit(None).cast("struct<size:bigint,row:bigint>").alias("spare"))
    pair = lambda x: F.struct(x["size"].alias("size"), x["row"].alias("row"))
    result = lambda gap, rows: F.struct(gap.cast("double").alias("gap"), rows.alias("rows"))
    return F.aggregate(items, start, lambda a, x: F.when(
        x["size"] <= a["left"],
        F.struct((a["left"] - x["size"]).alias("left"), F.array_append(a["rows"], x["row"]).alias("rows"),
                 a["spare"].alias("spare")),
    ).otherwise(F.struct(a["left"].alias("left"), a["rows"].alias("rows"),
                         F.least(a["spare"], pair(x)).alias("spare"))),
        lambda a: F.when(a["spare"]["size"] < 2 * a["left"], result(
            F.abs(a["spare"]["size"] - a["left"]), F.array_append(a["rows"], a["spare"]["row"])))
        .otherwise(result(a["left"], a["rows"])))


def _partial_picks(items: Column, budget: Column, alone: Column) -> Column:
    """Hashes of a block's documents whose words add up to about ``budget``.

    Over many blocks the gaps cancel.  A source with one block only (``alone``)
    is drawn ``DRAWS`` times in different orders, and the closest draw counts.
    """
    shuffled = lambda turn: F.array_sort(F.transform(items, lambda x: F.struct(
        F.xxhash64(x["row"], turn).alias("place"), x["size"].alias("size"), x["row"].alias("row"))))
    draws = F.transform(F.sequence(F.lit(1), F.lit(DRAWS)), lambda turn: _draw(shuffled(turn), budget))
    return F.when(alone, F.array_min(draws)["rows"]).otherwise(_draw(F.array_sort(items), budget)["rows"])


def _long_picks(long: DataFrame) -> DataFrame:
    """Which of the long documents are taken: position, row, size and ``taken``.

    Of all long documents by size, every (1 / part)-th is taken, so that they
    never exceed their part.  Where the other documents can't fill the rest of
    the target, the shortest ones left are added.
    """
    by_size = Window.partitionBy("position").orderBy(F.desc("size"), "row")
    rank = F.row_number().over(by_size)
    drawn = long.withColumn("rank", rank).withColumn(
        "drawn", F.floor(F.col("part") * F.col("rank") + 1e-9) > F.floor(F.col("part") * (F.col("rank") - 1) + 1e-9))
    whole = Window.partitionBy("position")
    words = lambda drawn: F.when(F.col("drawn") == drawn, F.col("size")).otherwise(0)
    gap = F.col("part") * F.col("source_size") - F.sum(words(True)).over(whole) - (
        F.col("source_size") - F.sum("size").over(whole))
    running = F.sum(words(False)).over(Window.partitionBy("position").orderBy("size", "row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return drawn.withColumn("gap", gap).withColumn("running", running).select(
        "position", "row", "size", (F.col("drawn") | (F.col("running") - F.col("size") / 2 < F.col("gap"))).alias("taken"))


def mix_assignment(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                   most: float = 3.0, shards: int | None = None) -> DataFrame:
    """Which shards each document goes to, once per copy.

    Returns ``key``, row (hash of the document), size, source_size, target and
    ``shards`` (an array with one entry per copy; empty: not taken).  Null keys,
    sources and texts are values of their own; a text without words has size 0.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    levels = max(0, math.ceil(math.log2(shards)))
    rows = stored(docs.select(
        F.col(key).alias("key"), F.xxhash64(key, source, text).alias("row"),
        F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "mix-documents")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"))
    ratio = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    plan = (
        stored(source_targets(sizes, most), "mix-targets").withColumn("ratio", ratio)
        .withColumn("full", F.floor(F.col("ratio") + 1e-9).cast("int"))
        .withColumn("part", F.greatest(F.col("ratio") - F.col("full"), F.lit(0.0)))
        .withColumn("blocks", F.ceil(F.col("docs") / BLOCK_ROWS).cast("long"))
        .withColumn("slots", F.col("blocks") * (F.col("full") + (F.col("part") > 1e-9).cast("int")))
    )
    plan = stored(plan.join(split_quotas(plan, levels), "position"), "mix-plan")
    placed = rows.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    placed = placed.withColumn("block", F.pmod("row", "blocks"))
    partial = placed.where("part > 1e-9").withColumn("long", (F.col("blocks") > 1) & (F.col("size") > LONG * F.greatest(
        F.col("part"), F.lit(LEAST_PART)) * F.col("source_size") / F.col("blocks")))
    long = stored(_long_picks(partial.where("long")), "mix-long-documents")
    sums = long.groupBy("position").agg(
        F.sum("size").alias("long_words"), F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("long_taken"))
    none = lambda c: F.coalesce(c, F.lit(0))
    # The part of the other documents that fills the target.
    share = (F.col("part") * F.col("source_size") - none("long_taken")) / F.nullif(
        F.col("source_size") - none("long_words"), F.lit(0))
    blocks = (
        partial.where("not long").join(F.broadcast(sums), "position", "left").withColumn("share", share)
        .groupBy("position", "block")
        .agg(F.first("share").alias("share"), F.sum("size").alias("words"), (F.max("blocks") == 1).alias("alone"),
             F.collect_list(F.struct("row", "size")).alias("items"))
        .withColumn("budget", F.greatest(none("share"), F.lit(0.0)) * F.col("words"))
        .select("position", _partial_picks(F.col("items"), F.col("budget"), F.col("alone")).alias("again"))
    )
    again = blocks.select("position", F.explode("again").alias("row"))
    again = again.union(long.where("taken").select("position", "row")).distinct().withColumn("again", F.lit(1))
    copies = F.col("full") + F.coalesce("again", F.lit(0))
    shard = lambda p: F.size(F.filter("ends", lambda e: e <= F.col("block") + p * F.col("blocks")))
    return (
        placed.join(again, ["position", "row"], "left").withColumn("copies", copies)
        .select(F.col("key").alias(key), "row", "size", "source_size", "target",
                F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), shard))
                .otherwise(F.array().cast("array<int>")).alias("shards"))
    )


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                **options) -> DataFrame:
    """The mixture itself: ``docs`` with a column ``shard``, one row per copy.

    Rows of one shard lie together, in an order of their own; the copies of a
    document go to shards far apart.  Options are those of ``mix_assignment``.
    """
    assigned = mix_assignment(docs, key, source, text, **options)
    taken = assigned.where(F.size("shards") > 0).dropDuplicates(["row"]).select(F.col("row").alias("_row"), "shards")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"),
                       F.xxhash64(key, source, text).alias("_row"))
    mixed = rows.join(taken, "_row").select("_doc", "_row", F.posexplode("shards").alias("_copy", "_shard"))
    place = F.xxhash64("_row", "_copy", "_shard")
    columns = [F.col(f"_doc.`{c}`").alias(c) for c in docs.columns if c != "shard"]
    return (
        mixed.withColumn("_place", place).repartition("_shard").sortWithinPartitions("_shard", "_place")
        .select(*columns, F.col("_shard").alias("shard"))
    )
