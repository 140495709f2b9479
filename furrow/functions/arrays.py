"""Element-wise array expressions kept inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_add(a: Column, b: Column) -> Column:
    """Element-wise sum of two equal-length arrays (NULL when lengths differ)."""
    return F.when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x + y))


def add_offsets(a: Column, offsets: Sequence[float]) -> Column:
    """``a + offsets`` position by position; a NULL element stays NULL and an
    array of another length gives NULL."""
    lit_offsets = F.array(*[F.lit(float(v)) for v in offsets])
    return F.when(F.size(a) == len(offsets), F.zip_with(a, lit_offsets, lambda x, y: x + y))


def argmax_first(a: Column) -> Column:
    """Zero-based index of the largest element, the first one on ties."""
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def array_mean_non_null(a: Column) -> Column:
    """Mean of the non-NULL elements, NULL if there are none."""
    kept = F.filter(a, lambda v: v.isNotNull())
    total = F.aggregate(kept, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(kept) > 0, total / F.size(kept))


def sum_squared_error(y: Column, pred: Column) -> Column:
    """Sum over elements of (pred - y)^2 for two equal-length arrays."""
    return F.aggregate(
        F.zip_with(pred, y, lambda p, t: (p - t) * (p - t)), F.lit(0.0), lambda acc, v: acc + v
    )


def shape_product(shape: Column) -> Column:
    """Number of values a parameter of this shape holds."""
    return F.aggregate(shape, F.lit(1).cast("long"), lambda acc, d: acc * d.cast("long"))
