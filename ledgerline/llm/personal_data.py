"""Find personal data: fixed forms, and identifiers that stand where such data usually stands.

The fixed forms (mail and IP addresses, card and phone numbers) are the seeds. The words before a seed are a
pattern. Patterns and the strings that follow them make a graph in which scores go back and forth: a pattern
is as good as the strings that it precedes, a string as good as its best pattern. Patterns of high score
then mark identifiers that have none of the fixed forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import discard, stored

# Each expression starts at the end of the last match or where no match of its own kind could start earlier,
# and never gives back what it has taken, so the time is linear in the text.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Strings that may be an identifier in another form: an address without a domain, or a number.
CANDIDATE = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++|[0-9](?:[\x20().-]{0,2}+[0-9]){5,}+"
# What a string without a fixed form keeps of its pattern's score. Without loss, a pattern would end up proving itself.
PASSED_ON = 0.8
# Scores have settled when none rises by more than this.
SETTLED = 0.01
LEAST_SEEDS = 5
LEAST_SCORE = 0.8


def _matches(text: Column, pattern: str, no: int) -> Column:
    """All matches in order, each with the number of characters since the last one, and the last two words in these."""
    gaps = F.split(text, pattern, -1)
    return F.transform(F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")),
                       lambda x, at: F.struct(F.lit(no).alias("kind"), at.alias("at"), F.length(x["gap"]).alias("gap"), x["value"].alias("value"),
                                              F.when(x["value"].isNotNull(), _last_words(x["gap"])).alias("pattern")))


def _last_words(text: Column) -> Column:
    """The last two words in lower case, joined by a blank, or null if there are fewer."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]++"), F.lit(0))
    return F.when(F.size(words) > 1, F.lower(F.array_join(F.slice(words, -2, 2), " ")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts twice, less 9 from 10 on; the sum must end in 0."""
    def part(digit: Column, at: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(at % 2 == 0, digit.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda k: F.substring(F.reverse(digits), k, F.lit(1)))
    return F.aggregate(F.transform(each, part), F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: F.regexp_replace(x, "^0+(?=[0-9])", ""))
    size = F.length(_digits(value))
    return (F.when(kind == 0, F.lit(True))
            .when(kind == 1, F.forall(parts, lambda x: F.when(F.length(x) <= 3, x.try_cast("int") <= 255).otherwise(F.lit(False))))
            .when(kind == 2, F.when(size.between(13, 19), passes_luhn(_digits(value))).otherwise(F.lit(False)))
            .when(kind == 3, size.between(9, 15)).otherwise(F.lit(True)))


def matches(docs: DataFrame) -> DataFrame:
    """Valid matches of the fixed forms (kind 0 to 3) and of ``CANDIDATE`` (kind 4): doc_id, kind, start, end,
    value, and pattern, the two words before, or null where fewer stand between it and the last match. Positions
    count code points."""
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = [*FORMS.values(), CANDIDATE]
    found = docs.select("doc_id", F.explode(F.flatten(F.array(*(_matches(text, p, k) for k, p in enumerate(kinds))))).alias("m"))
    # The gap after the last match has no value.
    raw = found.where("m.value IS NOT NULL").select("doc_id", "m.*")
    before = Window.partitionBy("doc_id", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("value")).over(before)
    placed = raw.withColumn("end", end.cast("long")).withColumn("start", F.col("end") - F.length("value"))
    return placed.where(_valid(F.col("kind"), F.col("value"))).select("doc_id", "kind", "start", "end", "value", "pattern")


def learned_patterns(places: DataFrame, settled: float = SETTLED) -> DataFrame:
    """``places`` (pattern, value, seed: kind or null) to pattern, kind, score and seeds.

    A string that is a seed of a kind has score 1 for it. Others start at 0 and take, in each round, the
    score of their best pattern that precedes enough seeds, times ``PASSED_ON``; a pattern has the mean of its strings. Scores only rise,
    and the rounds end when none rises by more than ``settled``."""
    edges = stored(places.where("pattern IS NOT NULL").groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "edges")
    kinds = stored(edges.where("seed IS NOT NULL").groupBy("pattern", F.col("seed").alias("kind")).agg(F.count("*").alias("seeds"))
                   .where(F.col("seeds") >= LEAST_SEEDS), "pattern-kinds")
    graph = stored(edges.join(kinds, "pattern").withColumn("known", F.coalesce((F.col("seed") == F.col("kind")).cast("double"), F.lit(0.0))), "graph")
    def scored(valued: DataFrame) -> DataFrame:
        return stored(valued.groupBy("pattern", "kind").agg(F.avg("score").alias("score"), F.max("seeds").alias("seeds"), F.max("last").alias("last")),
                      "pattern-scores")

    scores = scored(graph.withColumns({"score": F.col("known"), "last": F.lit(0.0)}))
    while not scores.where(F.col("score") > F.col("last") + settled).isEmpty():
        last = scores
        rated = graph.join(last.select("pattern", "kind", F.col("score").alias("last")), ["pattern", "kind"])
        strings = rated.groupBy("value", "kind").agg((F.max("last") * PASSED_ON).alias("score"))
        scores = scored(rated.join(strings, ["value", "kind"]).withColumn("score", F.greatest("known", "score")))
        discard(last)
    discard(edges, kinds, graph)
    return scores


def find_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The spans of personal data in ``docs`` (doc_id, text): doc_id, kind, start, end and base, which is false
    for spans that only their context gives away.

    Spans of the fixed forms are the leftmost non-overlapping ones of each kind. A context marks a string if
    it scores at least ``least_score`` for one kind and the string overlaps no fixed form. Null counts as
    empty; a text without personal data has no rows. doc_id must be a key."""
    found = stored(matches(docs), "matches")
    names = F.array(*map(F.lit, FORMS))
    base, others = found.where("kind < 4"), found.where("kind = 4")
    taken = base.select("doc_id", F.col("start").alias("_start"), F.col("end").alias("_end"))
    free = others.join(taken, (others["doc_id"] == taken["doc_id"]) & (taken["_start"] < others["end"]) & (others["start"] < taken["_end"]), "left_anti")
    places = stored(base.unionByName(free).withColumn("seed", F.when(F.col("kind") < 4, F.col("kind"))).drop("kind"), "places")
    patterns = learned_patterns(places.select("pattern", "value", "seed"))
    best = patterns.where(F.col("score") >= least_score).groupBy("pattern").agg(F.max_by("kind", F.struct("score", "seeds", -F.col("kind"))).alias("kind"))
    more = places.where("seed IS NULL").join(best, "pattern").select("doc_id", "kind", "start", "end", F.lit(False).alias("base"))
    spans = base.select("doc_id", "kind", "start", "end", F.lit(True).alias("base")).unionByName(more)
    result = stored(spans.select("doc_id", names[F.col("kind")].alias("kind"), F.col("kind").alias("kind_no"), "start", "end", "base"), "spans")
    discard(found, places, patterns)
    return result
