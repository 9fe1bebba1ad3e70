"""Probabilities from a logistic regression that is fitted and applied on the cluster.

Newton's method needs few passes over the training rows, whatever their number. In each, every task sums slopes and
curvature of the loss over its rows, and only the sums, as many as pairs of features, are added up and come back."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranking import reliable_checkpoint

SETTLED = 1e-12
MOST_PASSES = 100


def _loss(training: DataFrame, scales: np.ndarray, levels: list[list[str]], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean log loss, its gradient and its second derivatives at ``weights``: the intercept, numbers in units of ``scales``,
    and an indicator for each of ``levels``."""
    size = len(weights)
    upper = np.triu_indices(size)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 + size + len(upper[0]))
        for rows in batches:
            numbers = rows.iloc[:, 1 : 1 + len(scales)].to_numpy(float) / scales
            kinds = [np.eye(len(values))[pd.Index(values).get_indexer(rows.iloc[:, 1 + len(scales) + k])] for k, values in enumerate(levels)]
            x, y = np.column_stack([np.ones(len(rows)), numbers, *kinds]).astype(float), rows["_label"].to_numpy(float)
            z = x @ weights
            p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
            curvature = (x * (p * (1 - p))[:, None]).T @ x
            total += np.concatenate([[len(rows), (np.logaddexp(0, z) - y * z).sum()], x.T @ (p - y), curvature[upper]])
        yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    rows = training.mapInPandas(sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(len(rows))
    total[[row.place for row in rows]] = [row.value for row in rows]
    second = np.zeros((size, size))
    second[upper] = second.T[upper] = total[2 + size :] / total[0]
    return total[1] / total[0], total[2 : 2 + size] / total[0], second


def with_probability(rows: DataFrame, training: DataFrame, label: str, numbers: Sequence[str], categories: Sequence[str] = (),
                     penalty: float = 0.001, name: str = "probability") -> DataFrame:
    """``rows`` with ``name``, the chance that ``label`` is 1, learned from ``training``.

    The features are the columns ``numbers`` and a 0/1 indicator for each value of the columns ``categories``, which have few
    values. The weights minimise the mean log loss plus ``penalty`` times the sum of their squares; the intercept is free and
    no feature is scaled. Training rows with a NULL feature or label are left out, and rows with one get NULL. A value that the
    training rows lack counts as no indicator. Without training rows, or if their labels are all equal, every probability is
    NULL."""
    known = reliable_checkpoint(training.dropna(subset=[label, *numbers, *categories])
                                .select(F.col(label).cast("double").alias("_label"), *(F.col(c).cast("double") for c in numbers), *categories))
    seen = known.agg(F.min("_label"), F.max("_label"), *(F.max(F.abs(c)) for c in numbers), *(F.sort_array(F.collect_set(c)) for c in categories)).first()
    if seen[0] == seen[1]:
        return rows.withColumn(name, F.lit(None).cast("double"))
    scales = np.array([most or 1.0 for most in seen[2 : 2 + len(numbers)]])
    levels = [*seen[2 + len(numbers) :]]
    ridge = penalty * np.concatenate([[0.0], scales**-2, np.ones(sum(map(len, levels)))])
    weights = step = np.zeros(len(ridge))
    least = np.inf
    for _ in range(MOST_PASSES):
        loss, slope, curvature = _loss(known, scales, levels, weights)
        loss += ridge @ weights**2
        if loss > least + SETTLED:  # the step went too far
            step = step / 2
            weights = weights - step
            continue
        least = loss
        step = -np.linalg.solve(curvature + 2 * np.diag(ridge), slope + 2 * ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-10:
            break
    each = iter((weights / np.concatenate([[1.0], scales, np.ones(sum(map(len, levels)))])).tolist())
    z = F.lit(next(each))
    for number in numbers:
        z = z + F.lit(next(each)) * F.col(number).cast("double")
    for category, values in zip(categories, levels):
        of_value = F.create_map(*(F.lit(x) for value in values for x in (value, next(each))))
        z = z + F.when(F.col(category).isNotNull(), F.coalesce(of_value[F.col(category)], F.lit(0.0)))
    return rows.withColumn(name, 1 / (1 + F.exp(-z)))
