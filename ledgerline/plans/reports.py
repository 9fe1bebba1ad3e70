"""Report documents and the whole analytics job.

``findings`` and ``kpi_bundle`` are one-row DataFrames whose nested columns gather the headline
results; only bounded marts (five segments, about a hundred Lorenz points, at most a thousand
scatter points, per-month and per-category tables) are folded into arrays, never an entity-sized
table. ``analytics_run`` reads a written star schema, writes the marts and the findings document,
and reports the rows written.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.scalars import with_scalars
from ledgerline.plans.analytics import Analytics
from ledgerline.plans.rfm import SEGMENTS
from ledgerline.plans.star import default_output_dir, star_schema_load
from ledgerline.sources.star import StarFiles, write_table

# Marts written by the analytics job, by name, and the analysis that each one holds.
MARTS = {"customer_rfm": "rfm_segments"} | {name: name for name in (
    "rfm_segment_summary", "category_summary", "cohort_retention", "at_risk_customers", "monthly_trend", "payment_summary", "state_delay_review")}

FINDINGS_SCHEMA = """
    segments array<struct<segment: string, total_revenue: decimal(18,2), pct_of_revenue: double>>,
    top_shares array<struct<top_fraction: double, top_share_pct: double>>,
    gini struct<gini: double>,
    categories struct<overall_margin_pct: double>,
    delay_review_regression array<struct<model: string, slope: double, confound_pct: double>>,
    anova_price_by_category struct<f_statistic: double>,
    ttest_slow_states struct<t_statistic: double>,
    cohorts struct<avg_month1_retention_pct: double>,
    at_risk struct<pct_of_customers_at_risk: double, at_risk_revenue: decimal(18,2)>"""


def _rows(df: DataFrame, name: str, order: list[str] | None = None) -> DataFrame:
    """Fold a bounded result into a one-row frame holding an array of its rows."""
    packed = F.struct(*df.columns)
    arr = F.collect_list(packed)
    if order:
        keys = F.struct(*[F.col(c) for c in order])
        arr = F.transform(F.array_sort(F.collect_list(F.struct(keys.alias("k"), packed.alias("v")))), lambda e: e["v"])
    return df.agg(arr.alias(name))


def _one(df: DataFrame, name: str) -> DataFrame:
    """A one-row result as a single struct column."""
    return df.select(F.struct(*df.columns).alias(name))


def _combine(parts: list[DataFrame]) -> DataFrame:
    """Side by side columns of one-row frames, as one row."""
    return with_scalars(parts[0], *parts[1:])


def segment_table(summary: DataFrame) -> DataFrame:
    """All five segments in their fixed order; segments without customers carry NULL figures."""
    spark = summary.sparkSession
    domain = spark.createDataFrame(list(enumerate(SEGMENTS)), "ord int, segment string")
    return domain.join(summary, "segment", "left").orderBy("ord")


def findings(a: Analytics) -> DataFrame:
    """Every headline result in one nested row."""
    parts = [
        _one(a.dataset_overview, "overview"),
        _rows(a.rfm_segment_summary, "segments", ["total_revenue"]),
        _rows(a.revenue_top_share, "top_shares", ["top_fraction"]),
        _one(a.revenue_gini, "gini"),
        _rows(a.lorenz_curve, "lorenz_curve", ["point_no"]),
        _one(a.category_headline, "categories"),
        _rows(a.delay_review_regression, "delay_review_regression", ["model"]),
        _one(a.anova_price_by_category, "anova_price_by_category"),
        _rows(a.anova_order_value_by_payment_type, "anova_order_value_by_payment_type", ["payment_type"]),
        _one(a.ttest_slow_states, "ttest_slow_states"),
        _one(a.month1_retention_headline, "cohorts"),
        _one(a.at_risk_summary, "at_risk"),
    ]
    return _combine(parts)


def write_findings(a: Analytics, out_dir: str) -> str:
    """Write the findings as one JSON document, replacing that of an earlier run; return its folder."""
    path = os.path.join(out_dir, "findings")
    findings(a).coalesce(1).write.mode("overwrite").json(path)
    return path


def read_findings(spark: SparkSession, path: str) -> DataFrame:
    """The headline figures of a stored findings document, in their declared types. Other parts are not read."""
    return spark.read.schema(FINDINGS_SCHEMA).json(path)


def findings_report(document: DataFrame) -> DataFrame:
    """The headline figures of the report's seven sections, one row each, from a findings document."""
    def share(fraction: float) -> Column:
        return F.get(F.filter("top_shares", lambda s: s["top_fraction"] == fraction), F.lit(0))["top_share_pct"]

    fixed = F.get(F.filter("delay_review_regression", lambda m: m["model"] == "state_fixed_effects"), F.lit(0))
    richest = F.array_max(F.transform("segments", lambda s: F.struct(s["total_revenue"], s["pct_of_revenue"])))
    figures = [
        (1, "top_segment_pct_of_revenue", richest["pct_of_revenue"], 2), (1, "top_10pct_customers_revenue_share", share(0.1), 2),
        (1, "top_20pct_customers_revenue_share", share(0.2), 2), (1, "gini_coefficient", F.col("gini.gini"), 4),
        (2, "overall_margin_pct", F.col("categories.overall_margin_pct"), 2),
        (3, "state_demeaned_slope_per_day", fixed["slope"], 4), (3, "pct_difference_pooled_vs_demeaned", fixed["confound_pct"], 1),
        (4, "f_statistic", F.col("anova_price_by_category.f_statistic"), 2), (5, "t_statistic", F.col("ttest_slow_states.t_statistic"), 3),
        (6, "avg_month1_retention_pct", F.col("cohorts.avg_month1_retention_pct"), 2),
        (7, "pct_of_customers_at_risk", F.col("at_risk.pct_of_customers_at_risk"), 2), (7, "at_risk_revenue", F.col("at_risk.at_risk_revenue"), 2)]
    rows = F.array(*(F.struct(F.lit(section).alias("section"), F.lit(name).alias("figure"), F.round(value.cast("double"), places).alias("value"))
                     for section, name, value, places in figures))
    return document.select(F.inline(rows))


def kpi_bundle(a: Analytics, seed: int = 42) -> DataFrame:
    """The dashboard's data: KPI tiles, chart tables and a JSON rendering of all of it."""
    kpis = with_scalars(a.kpi_measures, a.month1_retention_headline.select("avg_month1_retention_pct"),
                        a.revenue_gini.select("gini"))
    segments = segment_table(a.rfm_segment_summary)
    parts = [
        _one(kpis, "kpis"),
        _rows(segments, "segments", ["ord"]),
        _rows(a.monthly_trend, "monthly_trend", ["month"]),
        _rows(a.top_categories, "top_categories", ["position"]),
        _rows(a.cohort_curve, "cohort_curve", ["month_index"]),
        _rows(a.payment_summary, "payment_summary", ["value_rank", "payment_type"]),
        _rows(a.state_delay_review, "state_delay_review", ["customer_state"]),
        _rows(a.delay_review_scatter(seed), "delay_review_scatter", ["review_id"]),
        _rows(a.regression_line_ends, "regression_line", ["end"]),
    ]
    bundle = _combine(parts)
    return bundle.withColumn("document", F.to_json(F.struct(*bundle.columns)))


def write_marts(a: Analytics, out_dir: str) -> dict[str, str]:
    """Write the eight marts (overwrite) and the findings document; return their paths.

    Later marts and the findings start from the marts already written, so none is computed twice."""
    paths = {}
    for name, analysis in MARTS.items():
        mart = getattr(a, analysis)
        paths[name] = write_table(mart, out_dir, name)
        setattr(a, analysis, mart.sparkSession.read.parquet(paths[name]))
    paths["findings"] = write_findings(a, out_dir)
    return paths


def analytics_run(spark: SparkSession, raw_dir: str | None = None, star_dir: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Whole analytics job over a written star schema (built from ``raw_dir`` first when no
    ``star_dir`` is given): write the marts and findings, return rows written per mart."""
    if star_dir is None:
        if raw_dir is None:
            raise ValueError("give raw_dir or star_dir")
        star_dir = default_output_dir(spark, "star")
        star_schema_load(spark, raw_dir, star_dir).collect()
    target = out_dir or default_output_dir(spark, "marts")
    paths = write_marts(Analytics(StarFiles(spark, star_dir)).pin(), target)
    counts = [spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("mart_name"), "row_count") for name in MARTS]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result
