"""Small dense linear systems solved as column expressions.

Least-squares trends reduce to normal equations of at most 4 x 4 per series. Solving them with
Cramer's rule in plain arithmetic keeps the work inside Spark's generated code: no Python runs
per row and no row leaves its partition. The callers scale the regressor to [-1, 1] first, which
keeps the systems well conditioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def determinant(m: list[list[Column]]) -> Column:
    """Determinant of a square matrix of columns, by cofactor expansion along the first row."""
    n = len(m)
    if n == 1:
        return m[0][0]
    if n == 2:
        return m[0][0] * m[1][1] - m[0][1] * m[1][0]
    total = None
    for j in range(n):
        minor = [row[:j] + row[j + 1 :] for row in m[1:]]
        term = m[0][j] * determinant(minor)
        if j % 2:
            term = -term
        total = term if total is None else total + term
    return total


def solve(a: list[list[Column]], b: list[Column]) -> list[Column]:
    """Solution x of ``a x = b``; NULL entries when ``a`` is singular."""
    det = determinant(a)
    solution = []
    for j in range(len(b)):
        replaced = [row[:j] + [b[i]] + row[j + 1 :] for i, row in enumerate(a)]
        solution.append(F.try_divide(determinant(replaced), det))
    return solution


def normal_equations(power_sums: list[Column], moment_sums: list[Column], degree: int):
    """The normal equations of a degree-``degree`` polynomial fit.

    ``power_sums[k]`` is the (weighted) sum of ``u**k`` for k = 0..2*degree and
    ``moment_sums[k]`` the sum of ``u**k * y`` for k = 0..degree.
    """
    a = [[power_sums[i + j] for j in range(degree + 1)] for i in range(degree + 1)]
    return a, moment_sums[: degree + 1]
