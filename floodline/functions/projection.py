"""Reprojection from EPSG:4326 degrees to planar metres, as column expressions.

EPSG:7794 (RDN2008 / Italy zone) is a transverse Mercator projection on the
GRS80 ellipsoid.  The forward mapping uses Krüger's series to fourth order in
the third flattening n, as given by Karney, "Transverse Mercator with an
accuracy of a few nanometers" (J. Geodesy, 2011); over Italy it agrees with a
numerical integration of the meridian arc to well below a millimetre.

Everything is built from native Spark functions (``sin``, ``atanh``,
``atan2``, ``sinh``, ``cosh``), so projecting a column stays inside
whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodline.functions.fence import fenced


@dataclass(frozen=True)
class TransverseMercator:
    a: float                 # semi-major axis, metres
    inv_f: float             # inverse flattening
    lon0: float              # central meridian, degrees
    k0: float                # scale on the central meridian
    false_easting: float
    false_northing: float

    @property
    def coefficients(self):
        f = 1.0 / self.inv_f
        n = f / (2.0 - f)
        e = math.sqrt(f * (2.0 - f))
        big_a = self.a / (1.0 + n) * (1.0 + n ** 2 / 4.0 + n ** 4 / 64.0)
        alpha = (
            n / 2.0 - 2.0 * n ** 2 / 3.0 + 5.0 * n ** 3 / 16.0 + 41.0 * n ** 4 / 180.0,
            13.0 * n ** 2 / 48.0 - 3.0 * n ** 3 / 5.0 + 557.0 * n ** 4 / 1440.0,
            61.0 * n ** 3 / 240.0 - 103.0 * n ** 4 / 140.0,
            49561.0 * n ** 4 / 161280.0,
        )
        return e, big_a, alpha


# Projection parameters by EPSG code: GRS80 ellipsoid, central meridian 12 E,
# scale 0.9985, false easting 7,000,000 m, false northing 0.
PROJECTIONS = {
    7794: TransverseMercator(a=6378137.0, inv_f=298.257222101, lon0=12.0, k0=0.9985,
                             false_easting=7000000.0, false_northing=0.0),
}


def projection_for(srid: int) -> TransverseMercator:
    try:
        return PROJECTIONS[srid]
    except KeyError:
        raise ValueError(f"unsupported target SRID {srid}; known: {sorted(PROJECTIONS)}") from None


def with_projection(df: DataFrame, lon: str, lat: str, x_out: str, y_out: str,
                    srid: int = 7794) -> DataFrame:
    """Add projected ``x_out``/``y_out`` metres for the ``lon``/``lat`` degree columns.

    The series is evaluated in successive projections (latitude terms,
    then the conformal coordinates, then the sums) so each trigonometric
    intermediate is computed once per row.  NULL in gives NULL out.
    """
    tm = projection_for(srid)
    e, big_a, alpha = tm.coefficients
    t = f"_{x_out}_tm_"
    df = df.withColumns({
        f"{t}s": F.sin(F.radians(F.col(lat))),
        f"{t}lam": F.radians(F.col(lon) - F.lit(tm.lon0)),
    })
    s = F.col(f"{t}s")
    df = df.withColumn(f"{t}t", F.sinh(F.atanh(s) - F.lit(e) * F.atanh(F.lit(e) * s)))
    tt, lam = F.col(f"{t}t"), F.col(f"{t}lam")
    df = df.withColumns({
        f"{t}xi": F.atan2(tt, F.cos(lam)),
        f"{t}eta": F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + tt * tt)),
    })
    xi, eta = F.col(f"{t}xi"), F.col(f"{t}eta")
    sx, sy = eta, xi
    for j, aj in enumerate(alpha, start=1):
        sx = sx + F.lit(aj) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        sy = sy + F.lit(aj) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    df = df.withColumns({
        x_out: fenced(F.lit(tm.false_easting) + F.lit(tm.k0 * big_a) * sx),
        y_out: fenced(F.lit(tm.false_northing) + F.lit(tm.k0 * big_a) * sy),
    })
    return df.drop(*[c for c in df.columns if c.startswith(t)])


def project(lon: Column, lat: Column, srid: int = 7794) -> tuple[Column, Column]:
    """Project longitude and latitude expressions (degrees) to (x, y) metres.

    For use inside higher-order functions, where a staged projection is not
    possible; on table columns prefer ``with_projection``.
    """
    tm = projection_for(srid)
    e, big_a, alpha = tm.coefficients
    phi = F.radians(lat)
    lam = F.radians(lon - F.lit(tm.lon0))
    s = F.sin(phi)
    t = F.sinh(F.atanh(s) - F.lit(e) * F.atanh(F.lit(e) * s))
    xi = F.atan2(t, F.cos(lam))
    eta = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    sx = eta
    sy = xi
    for j, aj in enumerate(alpha, start=1):
        sx = sx + F.lit(aj) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        sy = sy + F.lit(aj) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    x = F.lit(tm.false_easting) + F.lit(tm.k0 * big_a) * sx
    y = F.lit(tm.false_northing) + F.lit(tm.k0 * big_a) * sy
    return x, y


def project_struct(vertex: Column, srid: int = 7794) -> Column:
    """Project a ``struct<x, y>`` vertex in degrees to a ``struct<x, y>`` in metres."""
    x, y = project(vertex.getField("x"), vertex.getField("y"), srid)
    return F.struct(x.alias("x"), y.alias("y"))
