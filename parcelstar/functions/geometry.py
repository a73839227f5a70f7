"""Distances: on a spherical Earth, from degrees to kilometres, and to the centres of clusters."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """The haversine distance; null when a coordinate is."""
    north = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    east = F.sin(F.radians(lng_b - lng_a) / 2) ** 2
    haversine = north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(lat: Column | str, lng: Column | str) -> dict[str, Column]:
    """The point's ``x``, ``y`` and ``z``, which have no seam at the poles or the date line."""
    from_axis = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": from_axis * F.cos(F.radians(lng)),
        "y": from_axis * F.sin(F.radians(lng)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }


def chord_km(arc_km: float) -> float:
    """The straight-line length between two points that are ``arc_km`` apart on the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def nearest_centre(
    columns: Sequence[str], centres: Iterable[Sequence[float]]
) -> Column:
    """The number, from 1, of the centre closest to the point in ``columns``; ties to the lower."""
    # The centres form one constant array, so the generated code is reused when they move.
    known = ", ".join(
        f"array({', '.join(f'{float(x)!r}D' for x in centre)})" for centre in centres
    )
    squared = " + ".join(
        f"pow({name} - centre[{n}], 2)" for n, name in enumerate(columns)
    )
    ranked = (
        f"transform(array({known}), (centre, n) -> struct({squared}, n + 1 AS number))"
    )
    return F.expr(f"array_min({ranked}).number")
