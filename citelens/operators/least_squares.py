"""Least-squares regression from one aggregate over the rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Predictors whose correlation matrix has a smaller eigenvalue count as dependent.
LEAST_EIGENVALUE = 1e-10


def least_squares(rows: DataFrame, target: str, predictors: list[str]) -> DataFrame:
    """Fit ``target`` to the ``predictors`` with an intercept.

    Returns a row for the intercept and each predictor: ``term``,
    ``coefficient``, its classical standard error ``std_error``, and ``n``, the
    number of rows. Both are null unless there are more rows than terms, all
    values are finite and no predictor follows from the others.

    Tasks return means and centred sums of products, which are exact for
    constant columns and merge without cancellation; rows stay where they are.
    The fit then solves one system as small as the number of predictors.
    Rows with a null in any of the columns must be removed before.
    """
    names = [*predictors, target]
    x = [F.col(f"`{name}`").cast("double") for name in names]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    row = rows.agg(F.count("*"), *[F.avg(v) for v in x], *[F.covar_pop(x[i], x[j]) for i, j in pairs]).first()
    n, terms = row[0], ["intercept", *predictors]
    coefficients = errors = [None] * len(terms)
    if n > len(terms):
        means = np.array(row[1 : len(x) + 1], float)
        spread = np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, row[len(x) + 1 :]):
            spread[i, j] = spread[j, i] = n * value
        if np.isfinite(spread).all():
            coefficients, errors = _solve(n, means, spread) or (coefficients, errors)
    found = list(zip(terms, coefficients, errors, [n] * len(terms)))
    return rows.sparkSession.createDataFrame(found, "term string, coefficient double, std_error double, n bigint")


def inverse_products(products: np.ndarray) -> np.ndarray | None:
    """The inverse of predictors' centred sums of products; None if a predictor
    is constant or follows from the others."""
    scale = np.sqrt(np.diag(products))
    if not scale.all() or np.linalg.eigvalsh(products / np.outer(scale, scale))[0] < LEAST_EIGENVALUE:
        return None
    return np.linalg.inv(products / np.outer(scale, scale)) / np.outer(scale, scale)


def _solve(n: int, means: np.ndarray, spread: np.ndarray) -> tuple[list[float], list[float]] | None:
    """Coefficients and standard errors, the intercept first; the last column
    is the target. None if the predictors are dependent."""
    inner, outer = spread[:-1, :-1], spread[:-1, -1]
    inverse = inverse_products(inner)
    if inverse is None:
        return None
    slopes = inverse @ outer
    residual = max(0.0, spread[-1, -1] - slopes @ outer) / (n - len(means))
    at_zero = 1 / n + means[:-1] @ inverse @ means[:-1]
    errors = np.sqrt(residual * np.append(at_zero, np.diag(inverse)))
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], errors.tolist()
