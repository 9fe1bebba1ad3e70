"""Attach one-row aggregates (totals, medians, fitted slopes) to other rows as scalar subqueries."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_scalars(df: DataFrame, *one_rows: DataFrame) -> DataFrame:
    """Append every column of each one-row DataFrame to every row of ``df``.

    Each value becomes a scalar subquery that runs once and is inlined into the projection, so
    the one-row side never takes part in a join: no cartesian product and no broadcast exchange.
    The optimizer merges the columns of one aggregate into a single subquery. Every input in
    ``one_rows`` must be a global aggregate (exactly one row); column names must not clash with
    ``df``.
    """
    extra = [one_row.select(name).scalar().alias(name) for one_row in one_rows for name in one_row.columns]
    return df.select("*", *extra)


__all__ = ["with_scalars"]
