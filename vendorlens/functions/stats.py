"""Statistical helpers: Student-t critical values as a Column.

Spark SQL has no inverse Student-t function, but a confidence interval needs
t(p, n - 1) where n is only known inside the plan.  For fewer than 100
degrees of freedom the value comes from a table solved on the driver (99
numbers, computed from the exact finite-series form of the t distribution
function for integer degrees of freedom, Abramowitz and Stegun 26.7.3 and
26.7.4).  From 100 on, the four-term Cornish-Fisher expansion (A&S 26.7.5)
is accurate to about 1e-9.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

TABLE_LIMIT = 100


def t_two_sided_mass(t: float, dof: int) -> float:
    """P(|T| <= t) for Student's t with integer ``dof`` (A&S 26.7.3, 26.7.4)."""
    theta = math.atan(t / math.sqrt(dof))
    s, c = math.sin(theta), math.cos(theta)
    if dof % 2 == 1:
        if dof == 1:
            return 2 * theta / math.pi
        term, total = c, c
        for k in range(3, dof - 1, 2):
            term *= c * c * (k - 1) / k
            total += term
        return 2 / math.pi * (theta + s * total)
    term, total = 1.0, 1.0
    for k in range(2, dof - 1, 2):
        term *= c * c * (k - 1) / k
        total += term
    return s * total


def t_critical(p: float, dof: int) -> float:
    """The p-quantile (p > 0.5) of Student's t, solved by bisection."""
    target = 2 * p - 1
    lo, hi = 0.0, 1.0
    while t_two_sided_mass(hi, dof) < target:
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if t_two_sided_mass(mid, dof) < target:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * hi:
            break
    return (lo + hi) / 2


@lru_cache(maxsize=16)
def t_table(p: float) -> tuple[float, ...]:
    """t(p, d) for d = 1 .. TABLE_LIMIT - 1."""
    return tuple(t_critical(p, d) for d in range(1, TABLE_LIMIT))


def t_quantile_col(p: float, dof: Column) -> Column:
    """Column of the p-quantile of Student's t with ``dof`` degrees of freedom."""
    x = NormalDist().inv_cdf(p)
    g1 = (x ** 3 + x) / 4
    g2 = (5 * x ** 5 + 16 * x ** 3 + 3 * x) / 96
    g3 = (3 * x ** 7 + 19 * x ** 5 + 17 * x ** 3 - 15 * x) / 384
    g4 = (79 * x ** 9 + 776 * x ** 7 + 1482 * x ** 5 - 1920 * x ** 3 - 945 * x) / 92160
    d = dof.cast("double")
    expansion = F.lit(x) + F.lit(g1) / d + F.lit(g2) / (d * d) + F.lit(g3) / (d * d * d) \
        + F.lit(g4) / (d * d * d * d)
    table = F.array(*[F.lit(v) for v in t_table(p)])
    return (F.when(dof < 1, F.lit(None).cast("double"))
            .when(dof < TABLE_LIMIT, F.element_at(table, dof.cast("int")))
            .otherwise(expansion))
