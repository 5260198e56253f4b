"""Distances between an array column and literal centre vectors.

Centres are k x d numbers (k and d are parameters, not data sizes), so they
are inlined as literals: each distance is plain arithmetic that whole-stage
code generation compiles, with no join and no higher-order function.
Dimensions are summed left to right so every engine adds in the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def l1_to(x: Column, centre: Sequence[float]) -> Column:
    """Manhattan distance from array column ``x`` to a literal centre."""
    total = None
    for i, c in enumerate(centre):
        term = F.abs(x[i] - F.lit(float(c)))
        total = term if total is None else total + term
    return total


def sq_l2_to(x: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from ``x`` to a literal centre."""
    total = None
    for i, c in enumerate(centre):
        diff = x[i] - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


METRICS = {"l1": l1_to, "sq_l2": sq_l2_to}


def nearest_struct(x: Column, centres: Sequence[Sequence[float]], metric: str = "l1") -> Column:
    """struct(d, j): distance to and index of the nearest centre.

    ``array_min`` over (distance, index) structs orders by distance, then
    index, so ties go to the lowest index; each distance appears once in the
    expression, which keeps generated code small for many centres.
    """
    dist = METRICS[metric]
    return F.array_min(F.array(*[
        F.struct(dist(x, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centres)]))


def nearest(x: Column, centres: Sequence[Sequence[float]], metric: str = "l1") -> tuple[Column, Column]:
    """(cluster_id, distance) of the nearest centre; ties go to the lowest id."""
    best = nearest_struct(x, centres, metric)
    return best["j"].cast("int"), best["d"]


def distance_to_chosen(x: Column, centres: Sequence[Sequence[float]], index: Column, metric: str = "l1") -> Column:
    """Distance from ``x`` to ``centres[index]`` for a per-row 0-based index."""
    dist = METRICS[metric]
    return F.element_at(F.array(*[dist(x, c) for c in centres]), index + 1)


def min_distance(x: Column, centres: Sequence[Sequence[float]], metric: str = "l1") -> Column:
    ds = [METRICS[metric](x, c) for c in centres]
    return ds[0] if len(ds) == 1 else F.least(*ds)
