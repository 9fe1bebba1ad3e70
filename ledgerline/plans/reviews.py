"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.scalars import with_scalars

WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
LOW_SCORE = 2


def review_complaint_words(review_texts: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per word of the reviews: how many low and other scores go with it, the ratio of their odds, and the share of late orders.

    A word counts once per review, in lower case. Half a review is added to each count, so that no ratio is infinite."""
    words = F.array_distinct(F.flatten(F.transform(F.array("review_comment_title", "review_comment_message"), lambda text: F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), F.lower))))
    reviews = (review_texts.filter(F.col("review_score").between(1, 5))
               .select("order_id", (F.col("review_score") <= LOW_SCORE).alias("low"), words.alias("words")).filter(F.size("words") > 0))
    totals = reviews.agg(F.count_if("low").alias("_low"), F.count_if(~F.col("low")).alias("_other"))
    late = fact_orders.select("order_id", (F.col("delivery_delay_days") > 0).alias("late"))
    per_word = (reviews.join(late, "order_id", "left").select(F.explode("words").alias("word"), "low", "late").groupBy("word").agg(
        F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("other_reviews"),
        F.count_if("late").alias("_late"), F.count("late").alias("_known")))
    low, other = F.col("low_reviews"), F.col("other_reviews")
    odds = ((low + 0.5) / (F.col("_low") - low + 0.5)) / ((other + 0.5) / (F.col("_other") - other + 0.5))
    return with_scalars(per_word, totals).select("word", "low_reviews", "other_reviews", odds.cast("double").alias("odds_ratio"),
                                                 F.try_divide(100.0 * F.col("_late"), F.col("_known").cast("double")).alias("late_pct"))
