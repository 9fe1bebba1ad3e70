"""Mix sources to target weights.

Each source is one long stream of words, its documents in a fixed pseudorandom order, packed into
blocks of equal length. Every source gets as many slots of the mixture as its target holds blocks.
The slots fall on output shards at random, which draws the source counts of each shard from a
multinomial distribution given the totals of the corpus. A pseudorandom permutation of its own maps
the slots of a source to its blocks, pass after pass, so no block is used more than once more often
than another. Joining slots and blocks by index gives what the mixture takes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import brought_back, running_totals, set_aside, small_side, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
LEAST_BLOCK_WORDS = 4
LEAST_BLOCKS = 64
MOST_REPEATS = 3
SHARD_SLOTS = 8192
# A multiplier that does not divide the number of blocks permutes their indexes.
MULTIPLIERS = (2147483647, 2147483629)
_SLICE = 65_536
_WORD_STARTS = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int = MOST_REPEATS) -> DataFrame:
    """Add source_no and target to a table with one row per source (source, source_size).

    Sources in the order of their code points, null last, weigh ``weights``, repeating. They share
    the size of the corpus by weight; no target exceeds ``most`` times its source's size, and the
    excess goes to the others by weight. The common level is the largest that any split into full and
    open sources gives, so one sorted pass over the sources finds it."""
    ranked = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    capped = ranked.withColumns({"_w": weight.cast("double"), "_cap": F.col("source_size").cast("double") * most})
    by_fill = Window.orderBy(F.col("_cap") / F.col("_w"), "source_no")
    full = F.coalesce(F.sum("_cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_w").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = F.max("_level").over(everything)
    return (capped.withColumn("_level", (F.sum("source_size").over(everything) - full) / open_weight)
            .withColumn("target", F.least(F.col("_cap"), level * F.col("_w"))).drop("_w", "_cap", "_level"))


def _permuted(index: Column, blocks: Column, source_no: Column, turn: Column) -> Column:
    a = F.when(blocks % MULTIPLIERS[0] != 0, F.lit(MULTIPLIERS[0])).otherwise(F.lit(MULTIPLIERS[1]))
    shift = F.pmod(F.xxhash64(source_no, turn), blocks)
    return F.pmod(index.cast("decimal(18,0)") * a.cast("decimal(10,0)") + shift, blocks.cast("decimal(18,0)")).cast("long")


def mixture_slots(sources: DataFrame) -> DataFrame:
    """The slots of the mixture: shard, source_no, turn (the pass over the source) and block.

    ``sources`` holds source_no, source_size, target and block_words, the length of its blocks."""
    blocks = F.ceil(F.col("source_size") / F.col("block_words"))
    turns = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round((F.col("target") / F.col("source_size") - turns) * blocks)
    counted = (sources.where("source_size > 0").withColumn("blocks", blocks.cast("long"))
               .withColumn("slots", (turns * blocks + rest).cast("long")))
    total = F.sum("slots").over(Window.partitionBy())
    slices = (counted.withColumn("_shards", F.ceil(total / SHARD_SLOTS)).where("slots > 0")
              .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_SLICE).cast("long"))))
              .repartition(F.col("source_no"), F.col("_from")))
    slots = slices.withColumn("_slot", F.explode(F.sequence("_from", F.least(F.col("_from") + _SLICE, F.col("slots")) - 1)))
    turn = F.floor(F.col("_slot") / F.col("blocks"))
    return slots.select(F.pmod(F.xxhash64("source_no", "_slot"), F.col("_shards")).alias("shard"), "source_no", turn.alias("turn"),
                        _permuted(F.col("_slot") % F.col("blocks"), F.col("blocks"), F.col("source_no"), turn).alias("block"))


def mix_sources(docs: DataFrame, weights: Sequence[int], block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, source, text) to ``weights``. Gives two tables.

    The first has one row per row of ``docs``: row_no (its place in the order of the streams), doc_id,
    size in words, source_size, target of the source in words, and taken, the words that the mixture
    takes of it, repeats counted. The second has the pieces: row_no, from_word, words, uses and shards, the
    output shard of each use.

    A null text has no words and is never taken; null is a source of its own. Repeated rows count
    each. Reruns give the same mixture. An empty table gives empty results."""
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    order = [F.col("source").asc_nulls_last(), F.xxhash64("doc_id"), F.col("doc_id"), F.col("size")]
    streams = stored(running_totals(sized, order, "size").withColumnRenamed("rows_before", "row_no"), "streams")
    sizes = streams.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("_start"))
    # A small source has shorter blocks, so that whole ones come near its target.
    length = F.greatest(F.lit(min(LEAST_BLOCK_WORDS, block_words)), F.least(F.lit(block_words), F.floor(F.col("source_size") / LEAST_BLOCKS)))
    sources = stored(source_targets(sizes, weights).withColumn("block_words", length.cast("long")), "sources")
    placed = streams.join(small_side(sources), streams["source"].eqNullSafe(sources["source"])).drop("source")
    first = F.col("before") - F.col("_start")
    last = first + F.col("size") - 1
    pieces = (placed.where("size > 0").withColumns({"_first": first, "_last": last})
              .withColumn("block", F.explode(F.expr("sequence(_first div block_words, _last div block_words)")))
              .withColumn("_from", F.greatest("_first", F.col("block") * F.col("block_words")))
              .withColumn("words", F.least(F.col("_last") + 1, (F.col("block") + 1) * F.col("block_words")) - F.col("_from"))
              .select("source_no", "block", "row_no", (F.col("_from") - F.col("_first")).alias("from_word"), "words"))
    uses = mixture_slots(sources).groupBy("source_no", "block").agg(F.count("*").alias("uses"), F.sort_array(F.collect_list("shard")).alias("shards"))
    # Both sides of these joins grow with the corpus, whatever their compressed files suggest, so neither is broadcast.
    used = stored(pieces.join(uses.hint("merge"), ["source_no", "block"]).select("row_no", "from_word", "words", "uses", "shards"), "pieces")
    taken = used.groupBy("row_no").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    counts = (placed.join(taken.hint("merge"), "row_no", "left")
              .select("row_no", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
    return counts, used


def mixed_documents(docs: DataFrame, weights: Sequence[int], block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixture as text: the columns of ``docs``, with a row for each stretch of a document that is taken,
    and for each time that it is.

    A stretch is what adjacent blocks hold of the text, white space included, so no text runs on over a gap.
    Documents that the mixture doesn't take, or without words, have no row. doc_id must be a key."""
    counts, pieces = mix_sources(docs, weights, block_words)
    parts = F.sort_array(F.collect_list(F.struct("from_word", "words", "uses")))
    taken = (pieces.join(counts.select("row_no", "doc_id").hint("merge"), "row_no").groupBy("doc_id")
             .agg(parts.alias("_parts"), F.max("uses").alias("_most")))

    def end(part: Column) -> Column:
        return part["from_word"] + part["words"]

    def stretches(words: Column, time: Column) -> Column:
        def edge(part: Column, other: Column, gap: Column) -> Column:
            return (part["uses"] >= time) & F.coalesce((other["uses"] < time) | gap, F.lit(True))

        before, after = lambda at: F.get("_parts", at - 1), lambda at: F.get("_parts", at + 1)
        firsts = F.filter("_parts", lambda p, at: edge(p, before(at), end(before(at)) < p["from_word"]))
        lasts = F.filter("_parts", lambda p, at: edge(p, after(at), end(p) < after(at)["from_word"]))
        return F.zip_with(firsts, lasts, lambda a, b: F.array_join(
            F.slice(words, (a["from_word"] + 1).cast("int"), (end(b) - a["from_word"]).cast("int")), ""))

    # An array of one element holds the words, so that a text is split once and not for each stretch.
    split = F.array(F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), _WORD_STARTS, -1))
    times = F.sequence(F.lit(1).cast("long"), "_most")
    texts = F.flatten(F.flatten(F.transform(split, lambda words: F.transform(times, lambda time: stretches(words, time)))))
    return (set_aside(docs, "doc_id", "text").join(taken.hint("shuffle_hash"), "doc_id").withColumn("text", F.explode(texts))
            .select(*brought_back(docs, "doc_id", "text")))
