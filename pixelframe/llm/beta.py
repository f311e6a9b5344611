"""Beta distribution quantiles using only built-in DataFrame functions.

The log odds of a beta variable have a smooth, unimodal density for any shape parameters, whereas
the variable itself may concentrate at 0 or 1. The density is therefore integrated numerically over
the log odds, on a grid that is fine at the mode and coarser towards the tails. The total mass
serves as the normalising constant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelframe.llm.columns import bind

_GRID_CELLS = 256
# The grid extends until the log density has dropped by roughly this much or more from its peak.
_TAIL = 12.0


def beta_quantile(a: Column, b: Column, probability: float) -> Column:
    """Return the quantile of Beta(a, b) at ``probability``, for any positive ``a`` and ``b``.

    The true CDF at the result is within 0.001 of ``probability``. Returns null if ``a`` or ``b``
    is null.
    """
    if not 0 < probability < 1:
        raise ValueError("the share must lie between 0 and 1")
    counts = F.struct(a.cast("double").alias("a"), b.cast("double").alias("b"))
    return bind(bind(counts, _build_grid), lambda grid: _quantile(grid, probability))


def _build_grid(counts: Column) -> Column:
    """Build the integration grid, allowing for a near-Gaussian peak and exponential tails."""
    spread = F.sqrt(1 / counts.a + 1 / counts.b)
    scale = F.least(spread, F.lit(1.0))
    left_extent, right_extent = (
        F.asinh(((2 * _TAIL) ** 0.5 * spread + _TAIL / count) / scale)
        for count in (counts.a, counts.b)
    )
    grid = counts.withField("scale", scale).withField("first", -left_extent)
    return grid.withField("step", (left_extent + right_extent) / _GRID_CELLS)


def _quantile(grid: Column, probability: float) -> Column:
    log_mean, log1m_mean = (
        F.log(count / (grid.a + grid.b)) for count in (grid.a, grid.b)
    )

    def log_odds(position: Column) -> Column:
        return F.log(grid.a / grid.b) + grid.scale * F.sinh(
            grid.first + position * grid.step
        )

    def log_density(x: Column) -> Column:
        """Return the log density relative to the mode, to avoid underflow with large counts."""
        return -grid.a * (_softplus(-x) + log_mean) - grid.b * (
            _softplus(x) + log1m_mean
        )

    def cell_mass(cell: Column) -> Column:
        width = F.cosh(grid.first + (cell + 0.5) * grid.step)
        return F.exp(bind(log_odds(cell + 0.5), log_density)) * width

    masses = F.transform(F.sequence(F.lit(0), F.lit(_GRID_CELLS - 1)), cell_mass)
    position = bind(
        masses, lambda values: _count_cells_to_quantile(values, probability)
    )
    return 1 / (1 + F.exp(-log_odds(position)))


def _count_cells_to_quantile(masses: Column, probability: float) -> Column:
    """Return the fractional number of cells needed to cover ``probability`` of the total mass."""

    def make_state(remaining: Column, n_cells: Column) -> Column:
        return F.struct(remaining.alias("wanted"), n_cells.alias("n_cells"))

    def accumulate(acc: Column, mass: Column) -> Column:
        fraction = F.when(acc.wanted <= 0, 0.0).when(acc.wanted >= mass, 1.0)
        return make_state(
            acc.wanted - mass, acc.n_cells + fraction.otherwise(acc.wanted / mass)
        )

    total = F.aggregate(masses, F.lit(0.0), lambda acc, mass: acc + mass)
    return F.aggregate(
        masses, make_state(probability * total, F.lit(0.0)), accumulate
    ).n_cells


def _softplus(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
