"""Array-column helpers: literal parameter arrays and element-wise transforms.

Fitted parameters (means, ranges, cut points) are model-sized lists held on the driver.
They enter plans as literal arrays, so every transform stays a JVM expression inside
whole-stage code generation instead of a Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _double_sql(v: float) -> str:
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return repr(v) + "D"


def _doubles_sql(values: Sequence[float]) -> str:
    if not len(values):
        return "CAST(array() AS ARRAY<DOUBLE>)"
    return "array(" + ", ".join(_double_sql(v) for v in values) + ")"


def lit_doubles(values: Sequence[float]) -> Column:
    """A literal ``array<double>`` (parsed once as SQL: one call, folded to a constant)."""
    return F.expr(_doubles_sql(values))


def lit_double_matrix(rows: Sequence[Sequence[float]]) -> Column:
    """A literal ``array<array<double>>`` (empty inner arrays allowed)."""
    if not len(rows):
        return F.expr("CAST(array() AS ARRAY<ARRAY<DOUBLE>>)")
    return F.expr("array(" + ", ".join(_doubles_sql(r) for r in rows) + ")")


def lit_ints(values: Sequence[int]) -> Column:
    if not len(values):
        return F.expr("CAST(array() AS ARRAY<INT>)")
    return F.expr("array(" + ", ".join(str(int(v)) for v in values) + ")")


def pick(col: str, indices: Sequence[int], cast: str | None = None) -> Column:
    """Elements ``indices`` (0-based) of array column ``col``, in the given order, as one array."""
    if not len(indices):
        return F.expr("CAST(array() AS ARRAY<DOUBLE>)")
    items = [f"`{col}`[{int(i)}]" for i in indices]
    if cast:
        items = [f"CAST({x} AS {cast})" for x in items]
    return F.expr("array(" + ", ".join(items) + ")")


def columns_array(cols: Sequence[str], cast: str | None = "DOUBLE") -> Column:
    """Named columns packed into one array (one parsed expression, not one call per column)."""
    items = [f"CAST(`{c}` AS {cast})" if cast else f"`{c}`" for c in cols]
    return F.expr("array(" + ", ".join(items) + ")")


def names_array(names: Sequence[str]) -> Column:
    """A literal ``array<string>``."""
    quoted = ["'" + n.replace("\\", "\\\\").replace("'", "\\'") + "'" for n in names]
    return F.expr("array(" + ", ".join(quoted) + ")")


def flatten_exprs(col: str, width: int, prefix: str = "f") -> list[str]:
    """SQL for ``f0 .. f{width-1}`` double columns from an array column, for one ``selectExpr``."""
    return [f"CAST(`{col}`[{i}] AS DOUBLE) AS `{prefix}{i}`" for i in range(width)]
