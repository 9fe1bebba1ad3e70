"""Delete runs of lines that stood earlier in the corpus.

Prefix doubling names every run of 1, 2, 4, ... lines that occurs more than once: the name of a run is
made from the names of its halves, and only places whose halves both repeat go on to the next round. So
unique text leaves after the first round, and the number of rounds follows the longest repeated run. The
names tell which suffixes of the corpus share how long a prefix, which a sorted suffix array would tell by
neighbours. Repeated windows that overlap join to the maximal repeated run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import brought_back, concat, discard, set_aside, stored

MIN_WORDS = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def repeated_windows(lines: DataFrame) -> list[DataFrame]:
    """``lines`` (doc_id, at, name, words) to stored tables of the windows that occur more than once: doc_id, at, name, words,
    lines, and later, which is false for the first occurrence."""
    found, size, current = [], 1, lines
    while True:
        groups = (current.groupBy("name").agg(F.count("*").alias("_n"), F.min(F.struct("doc_id", "at")).alias("_first"))
                  .where("_n > 1").drop("_n"))
        tied = stored(current.join(groups, "name").select("doc_id", "at", "name", "words", (F.struct("doc_id", "at") != F.col("_first")).alias("later"),
                                                          F.lit(size).alias("lines")), "windows")
        found.append(tied)
        if tied.isEmpty():
            return found
        second = tied.select("doc_id", (F.col("at") - size).alias("at"), F.col("name").alias("_second"), F.col("words").alias("_words"))
        current = tied.join(second, ["doc_id", "at"]).select("doc_id", "at", F.unhex(F.md5(F.concat("name", "_second"))).alias("name"),
                                                             (F.col("words") + F.col("_words")).alias("words"))
        size *= 2


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """The runs of lines that windows with an earlier copy and at least ``min_words`` words cover: doc_id, first and last line."""
    text = docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    tables = repeated_windows(text.select("doc_id", "at", F.unhex(F.md5("line")).alias("name"),
                                          F.regexp_count("line", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")))
    # A window counts by itself: two short ones with copies in different places are no repeated run together.
    longest = concat(tables).where(F.col("later") & (F.col("words") >= min_words)).groupBy("doc_id", "at").agg(F.max("lines").alias("lines"))
    in_order = Window.partitionBy("doc_id").orderBy("at")
    ends = F.max(F.col("at") + F.col("lines")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    joined = (longest.withColumn("_new", F.coalesce(F.col("at") >= ends, F.lit(True)).cast("int"))
              .withColumn("_run", F.sum("_new").over(in_order)))
    runs = stored(joined.groupBy("doc_id", "_run").agg(F.min("at").alias("first"), (F.max(F.col("at") + F.col("lines")) - 1).alias("last"))
                  .select("doc_id", "first", "last"), "runs")
    discard(*tables)
    return runs


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with doc_id and text, further columns kept, to the same rows with the repeated runs cut from
    ``text``, and n_lines and n_removed added.

    Of equal runs the one in the smallest doc_id, and there the first, stays. Only what stood earlier as a whole, with at least
    ``min_words`` words in 1, 2, 4, ... lines, goes. A null text stays null and has no lines; an empty text has one
    empty line. A text whose lines all go becomes empty. doc_id must be a key."""
    texts = docs.select("doc_id", "text")
    runs = (repeated_runs(texts, min_words).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_runs")))
    cut = F.filter(_lines(F.col("text")), lambda _, at: ~F.exists("_runs", lambda run: at.between(run["first"], run["last"])))
    removed = F.aggregate("_runs", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    text = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(cut, "\n"))
    found = set_aside(docs, "doc_id", "text").join(runs.hint("shuffle_hash"), "doc_id", "left").withColumns({
        "_left": text, "_lines": F.coalesce(F.size(_lines(F.col("text"))), F.lit(0)), "_gone": F.coalesce(removed, F.lit(0))})
    return found.select(*brought_back(docs.drop("text", "n_lines", "n_removed"), "doc_id"), F.col("_left").alias("text"),
                        F.col("_lines").alias("n_lines"), F.col("_gone").alias("n_removed"))
