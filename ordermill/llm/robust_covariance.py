"""Per-group minimum covariance determinant (MCD) estimation using DataFrame expressions.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's vectors whose
covariance has the smallest determinant. It is computed with the concentration steps (C-steps) of
Rousseeuw and Van Driessen (1999): refit on the vectors closest to the previous estimate until the
determinant converges. Because a feature may be constant, the covariance is regularized by adding a
small variance to each dimension, as in Boudt et al. (2020).

A *model* is a row with a ``group``, its ``centre``, and a ``whitener``: the inverse Cholesky factor
of its covariance, stored as a packed lower triangle in row-major order.
"""

from collections.abc import Sequence
from math import sqrt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    rint,
)

from ordermill.sources.scratch import IterationCheckpointer

# Squared distances are binned on a log scale, with each bin 3% wider than the previous one.
_BINS_PER_E = 32
# Histogram resolution for coordinates, in grid points per minimum standard deviation.
_GRID_POINTS = 8
# A model is a few dozen numbers, so this caps the broadcast at tens of megabytes.
_MAX_BROADCAST_MODELS = 100_000
# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dimensions)
    return (
        dimensions
        * (1 - variance + NormalDist().inv_cdf(probability) * sqrt(variance)) ** 3
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` under the model in the same row."""
    whitened = [
        " + ".join(
            f"whitener[{row * (row + 1) // 2 + column}] * (vector[{column}] - centre[{column}])"
            for column in range(row + 1)
        )
        for row in range(dimensions)
    ]
    return expr(" + ".join(f"pow({component}, 2)" for component in whitened))


def fit_models(
    vectors: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    min_rows: int = 50,
    tolerance: float = 0.02,
    max_iterations: int = 30,
) -> DataFrame:
    """Fit a model for each ``group`` with at least ``min_rows`` values of ``vector``.

    ``support_fraction`` is the fraction of each group used in the fit, and ``min_stddevs`` are the
    per-dimension standard deviations used for regularization. Iteration stops once every log
    determinant decreases by less than ``tolerance``. The result carries a join strategy hint.

    Each iteration aggregates all vectors in one pass: it sums moments by group and distance bin,
    then combines the nearest bins. This avoids shuffling a large group's vectors to a single task.
    """
    checkpointer = IterationCheckpointer()
    init_metrics = Observation()
    initial_models = _init_models_from_quartiles(vectors, min_stddevs, min_rows)
    models = checkpointer.materialize(
        initial_models.observe(init_metrics, count("*").alias("groups"))
    )
    join_hint = (
        "broadcast" if init_metrics.get["groups"] <= _MAX_BROADCAST_MODELS else "merge"
    )
    for _ in range(max_iterations if init_metrics.get["groups"] else 0):
        moments = _compute_trimmed_moments(
            vectors, models.hint(join_hint), len(min_stddevs), support_fraction
        )
        metrics = Observation()
        max_decrease = expr(
            "max(coalesce(earlier - log_determinant, double('inf'))) AS fall"
        )
        models = checkpointer.materialize(
            _build_models_from_moments(moments, min_stddevs).observe(
                metrics, max_decrease
            )
        )
        if metrics.get["fall"] < tolerance:
            break
    # Trimming underestimates the covariance, so rescale it to match the chi-square median.
    expected_median = chi_square_quantile(0.5, len(min_stddevs))
    scaled_whitener = f"transform(whitener, entry -> entry / sqrt(greatest(median / {expected_median}D, 1)))"
    return models.selectExpr("group", "centre", f"{scaled_whitener} AS whitener").hint(
        join_hint
    )


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(dimensions) for column in range(row + 1)]


def _init_models_from_quartiles(
    vectors: DataFrame, min_stddevs: Sequence[float], min_rows: int
) -> DataFrame:
    """Build outlier-robust initial models from medians and interquartile ranges.

    Values are rounded to a grid and counted first, so the quartiles come from small histograms.
    """
    axes = range(len(min_stddevs))
    bin_width = get(lit([stddev / _GRID_POINTS for stddev in min_stddevs]), "axis")
    histograms = (
        vectors.select("group", posexplode("vector").alias("axis", "value"))
        .groupBy(
            "group", "axis", (rint(col("value") / bin_width) * bin_width).alias("value")
        )
        .count()
    )
    percentiles = "percentile(value, array(0.25, 0.5, 0.75), count)"
    quartiles = [
        expr(f"{percentiles} FILTER (WHERE axis = {axis}) AS q{axis}") for axis in axes
    ]
    whitener = [
        (
            f"1 / hypot((q{row}[2] - q{row}[0]) / {_NORMAL_IQR}D, {min_stddevs[row]}D)"
            if row == column
            else "0D"
        )
        for row, column in _lower_triangle_indices(len(min_stddevs))
    ]
    group_stats = histograms.groupBy("group").agg(
        F.sum("count").alias("values"), *quartiles
    )
    return group_stats.filter(col("values") >= min_rows * len(min_stddevs)).selectExpr(
        "group",
        f"array({', '.join(f'q{axis}[1]' for axis in axes)}) AS centre",
        f"array({', '.join(whitener)}) AS whitener",
        "double(NULL) AS log_determinant",
        "0D AS median",
    )


def _compute_trimmed_moments(
    vectors: DataFrame, models: DataFrame, dimensions: int, support_fraction: float
) -> DataFrame:
    """Compute means ``m<i>`` and second moments ``m<i>_<j>`` of each group's nearest vectors."""
    terms = {f"m{axis}": f"vector[{axis}]" for axis in range(dimensions)}
    terms |= {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in _lower_triangle_indices(dimensions)
    }
    bins = (
        vectors.join(models, "group")
        .groupBy(
            "group",
            floor(log1p(squared_distance(dimensions)) * _BINS_PER_E).alias("bin"),
        )
        .agg(
            count("*").alias("rows"),
            F.max("log_determinant").alias("earlier"),
            *[expr(f"sum({term}) AS {name}") for name, term in terms.items()],
        )
    )
    window = Window.partitionBy("group")
    bin_rows = col("rows")
    total_rows = F.sum(bin_rows).over(window)
    preceding_rows = F.sum(bin_rows).over(window.orderBy("bin")) - bin_rows
    # The bin at the support cutoff gets a fractional weight, which also handles ties.
    weight = greatest(
        least((total_rows * support_fraction - preceding_rows) / bin_rows, lit(1.0)),
        lit(0.0),
    )
    return (
        bins.withColumns(
            {"part": weight, "is_lower_half": 2 * preceding_rows < total_rows}
        )
        .groupBy("group")
        .agg(
            F.max("earlier").alias("earlier"),
            expr(
                f"expm1((max(if(is_lower_half, bin, 0)) + 0.5D) / {_BINS_PER_E}) AS median"
            ),
            *[
                expr(f"sum(part * {name}) / sum(part * rows) AS {name}")
                for name in terms
            ],
        )
    )


def _build_models_from_moments(
    moments: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Build models from moments by computing the Cholesky factor ``l`` and its inverse ``w``."""
    axes, entries = range(len(min_stddevs)), []
    for i, j in _lower_triangle_indices(len(min_stddevs)):
        residual = f"m{i}_{j} - m{i} * m{j}" + "".join(
            f" - l{i}_{k} * l{j}_{k}" for k in range(j)
        )
        entry = (
            f"sqrt({residual} + {min_stddevs[i] ** 2}D)"
            if i == j
            else f"({residual}) / l{j}_{j}"
        )
        entries.append(f"{entry} AS l{i}_{j}")
    for i, j in _lower_triangle_indices(len(min_stddevs)):
        solved_terms = "".join(f" - l{i}_{k} * w{k}_{j}" for k in range(j, i))
        entries.append(f"({int(i == j)}{solved_terms}) / l{i}_{i} AS w{i}_{j}")
    return moments.selectExpr("*", *entries).selectExpr(
        "group",
        f"array({', '.join(f'm{axis}' for axis in axes)}) AS centre",
        f"array({', '.join(f'w{i}_{j}' for i, j in _lower_triangle_indices(len(min_stddevs)))}) AS whitener",
        f"2 * ({' + '.join(f'ln(l{axis}_{axis})' for axis in axes)}) AS log_determinant",
        "earlier",
        "median",
    )
