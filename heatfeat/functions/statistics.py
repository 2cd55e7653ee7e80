"""Weighted and unweighted aggregates that are exact for constant values, e.g. a stuck sensor.

Duplicate heat records and overlapping operations make one log row count multiple times. Storing
that count in a ``weight`` column gives the same statistics as duplicating the row, without fan-out.
Only built-in Spark aggregates are used, so map-side partial aggregation and streaming both work.

``expr`` is a column name or a SQL expression; rows where it is null are skipped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT = "weight"


@dataclass(frozen=True)
class Statistics:
    """Builder for aggregate expressions, using frequency weights if ``weighted`` is set."""

    weighted: bool = False

    @classmethod
    def of(cls, df: DataFrame) -> "Statistics":
        """Create an instance that is weighted if ``df`` has a ``weight`` column."""
        return cls(WEIGHT in df.columns)

    def count(self, expr: str = "1") -> Column:
        """Return the number of observations, or 0 if there are none."""
        return F.expr(self._count(expr))

    def sum(self, expr: str) -> Column:
        """Return the sum of the observations, or 0 if there are none."""
        return F.expr(f"coalesce({self._sum(expr)}, 0)")

    def mean(self, expr: str) -> Column:
        """Return the mean of the observations, or null if there are none."""
        return F.expr(f"IF({_is_non_constant(expr)}, {self._mean(expr)}, min({expr}))")

    def std(self, expr: str) -> Column:
        """Return the sample standard deviation: null below two observations, 0 if all are equal."""
        return F.expr(
            f"CASE WHEN {_is_non_constant(expr)} THEN sqrt({self._variance(expr)}) "
            f"WHEN {self._count(expr)} > 1 THEN 0D END"
        )

    def _count(self, expr: str) -> str:
        return (
            f"sum(IF({expr} IS NULL, 0, {WEIGHT}))"
            if self.weighted
            else f"count({expr})"
        )

    def _sum(self, expr: str) -> str:
        return f"sum({WEIGHT} * {expr})" if self.weighted else f"sum({expr})"

    def _mean(self, expr: str) -> str:
        return f"try_divide({self._sum(expr)}, {self._count(expr)})"

    def _variance(self, expr: str) -> str:
        if not self.weighted:
            return f"var_samp({expr})"
        # The weighted sum of squared deviations is C(w * x, x) - m * C(w, x), where C is the
        # co-moment and m is the weighted mean. Unlike a raw sum of squares, co-moments are
        # numerically stable when the spread is tiny relative to the mean.
        sum_squared_deviations = (
            f"regr_sxy({WEIGHT} * {expr}, {expr})"
            f" - {self._mean(expr)} * regr_sxy({WEIGHT}, {expr})"
        )
        return f"try_divide(greatest({sum_squared_deviations}, 0), {self._count(expr)} - 1)"


UNWEIGHTED = Statistics()


def correlation(x: str, y: str) -> Column:
    """Return the unweighted Pearson correlation of non-null pairs; null if x or y is constant."""
    x, y = f"IF({y} IS NULL, NULL, {x})", f"IF({x} IS NULL, NULL, {y})"
    corr = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return F.expr(
        f"IF({_is_non_constant(x)} AND {_is_non_constant(y)}, greatest(-1, least(1, {corr})), NULL)"
    )


def _is_non_constant(expr: str) -> str:
    # Summing equal values accumulates floating-point error, which would mask a stuck sensor.
    return f"min({expr}) < max({expr})"
