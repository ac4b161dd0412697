"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

A group's estimate is the mean and covariance of the most concentrated ``support_fraction`` of its
points. It is found by concentration steps (Rousseeuw and Van Driessen, 1999), starting from the
coordinate-wise median. Each step is one aggregation over all points, so no group is ever collected
into a single task.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    log2,
    percentile,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from paysift.llm.numerics import chi_square_cdf, chi_square_quantile
from paysift.operators.joins import is_broadcastable
from paysift.sources.scratch import checkpoint

_BANDS_PER_DOUBLING = 32
_NORMAL_IQR = 1.349
_CONVERGENCE_TOLERANCE = 0.005


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``centre`` given ``precision``."""
    terms = (
        f"{1 if i == j else 2} * `precision`[{i * n_dims + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def fit_robust_covariance(
    points: DataFrame,
    scale_floors: Sequence[float],
    min_points: int,
    support_fraction: float = 0.75,
    max_steps: int = 10,
) -> DataFrame:
    """Estimate ``centre`` and ``precision`` (the row-major inverse covariance) for each ``scope``.

    ``points`` needs a ``scope`` column and a ``point`` array column, and is scanned once per step.
    Scopes with fewer than ``min_points`` points are omitted. The squared ``scale_floors`` are added
    to the variances to keep the covariance invertible when a feature is constant for most points.
    """
    estimates = checkpoint(_initialize_from_quartiles(points, scale_floors, min_points))
    join_hint = "broadcast" if is_broadcastable(estimates) else "merge"
    for _ in range(max_steps):
        unconverged_df = estimates.filter(~col("settled"))
        if unconverged_df.isEmpty():
            break
        updated_df = _concentration_step(
            points.join(unconverged_df.hint(join_hint), "scope"),
            scale_floors,
            support_fraction,
        )
        estimates = checkpoint(updated_df.unionByName(estimates.filter("settled")))
    return estimates.select("scope", "centre", "precision").hint(join_hint)


def _initialize_from_quartiles(
    points: DataFrame, scale_floors: Sequence[float], min_points: int
) -> DataFrame:
    """Compute outlier-resistant initial estimates from the median and interquartile range.

    Rounding limits the number of distinct values that the exact percentile keeps in memory.
    """
    dims = range(len(scale_floors))
    quartiles = [
        percentile(
            rint(col("point")[i] * (10 / floor)) * (floor / 10), [0.25, 0.5, 0.75]
        )
        for i, floor in enumerate(scale_floors)
    ]
    variances = [
        ((q[2] - q[0]) / _NORMAL_IQR) ** 2 + f**2
        for q, f in zip(quartiles, scale_floors)
    ]
    precision = [1 / variances[i] if i == j else lit(0.0) for i in dims for j in dims]
    return (
        points.groupBy("scope")
        .agg(
            count("*").alias("n_points"),
            array(*(q[1] for q in quartiles)).alias("centre"),
            array(*precision).alias("precision"),
        )
        .filter(col("n_points") >= min_points)
        .drop("n_points")
        .withColumns({"log_determinant": lit(float("inf")), "settled": lit(False)})
    )


def _concentration_step(
    joined_df: DataFrame, scale_floors: Sequence[float], support_fraction: float
) -> DataFrame:
    """Run one C-step: refit on the points closest to the current estimate.

    Points are aggregated into narrow distance bands to avoid sorting them. The band at the support
    cutoff gets a fractional weight, so no tie-breaking is needed.
    """
    n = len(scale_floors)
    pairs = list(combinations_with_replacement(range(n), 2))
    moments = {f"m_{i}": f"point[{i}]" for i in range(n)}
    moments |= {f"m_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}
    band = F.floor(_BANDS_PER_DOUBLING * log2(1 + squared_distance(n)))
    bands = joined_df.groupBy(
        "scope", col("log_determinant").alias("before"), band.alias("band")
    )
    bands = bands.agg(
        count("*").alias("size"),
        *(expr(f"sum({x}) AS {name}") for name, x in moments.items()),
    )

    scope_window = Window.partitionBy("scope")
    support_size = support_fraction * F.sum("size").over(scope_window)
    n_closer = F.sum("size").over(scope_window.orderBy("band")) - col("size")
    band_fraction = greatest(
        least((support_size - n_closer) / col("size"), lit(1.0)), lit(0.0)
    )
    means = bands.withColumn("weight", band_fraction / support_size).groupBy(
        "scope", "before"
    )
    means = means.agg(*(expr(f"sum(weight * {name}) AS {name}") for name in moments))

    # Consistency correction for normal data, since the support excludes the tails.
    correction = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n), n + 2
    )
    covariance = [
        expr(f"m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j}") * correction
        + (i == j) * scale_floors[i] ** 2
        for i in range(n)
        for j in range(n)
    ]
    return means.withColumn("inverse", _invert_matrix(array(*covariance), n)).select(
        "scope",
        array(*(f"m_{i}" for i in range(n))).alias("centre"),
        col("inverse.cells").alias("precision"),
        "inverse.log_determinant",
        (col("before") - col("inverse.log_determinant") < _CONVERGENCE_TOLERANCE).alias(
            "settled"
        ),
    )


def _invert_matrix(matrix: Column, n: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    Returns a struct with the inverse (``cells``) and the input's ``log_determinant``.
    """

    def make_state(cells: Column, log_determinant: Column) -> Column:
        return struct(cells.alias("cells"), log_determinant.alias("log_determinant"))

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["cells"]
        pivot = cells[k * n + k]

        def update_cell(value: Column, position: Column) -> Column:
            row = (position / n).cast("int")
            column = position % n
            return (
                when((row == k) & (column == k), 1 / pivot)
                .when(row == k, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(value - cells[row * n + k] * cells[k * n + column] / pivot)
            )

        return make_state(
            transform(cells, update_cell), state["log_determinant"] + log(pivot)
        )

    return aggregate(
        sequence(lit(0), lit(n - 1)), make_state(matrix, lit(0.0)), eliminate
    )
