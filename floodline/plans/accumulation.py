"""Accumulation: how many properties one event can hit together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.operators.spatial_join import cell_of
from floodline.plans.exposure import portfolio_points

EVENT_RADIUS_M = 1_000.0
#: A task sweeps around this many positions; busier cells are shared out.
CENTRES = 1_000
#: Rounding of angles: about a tenth of a micrometre on a circle of a kilometre.
ANGLE_SLACK = 1e-10


def fullest_circles(x: np.ndarray, y: np.ndarray, weight: np.ndarray, at: int, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The most weight that a circle through position ``at`` can hold together with each position near it.

    While the circle turns around ``at``, every other position is inside over an arc of
    the turn.  The weight inside can only rise where an arc begins, so the best circle
    holding a position is found at one of the beginnings within its own arc.
    """
    dx, dy = x - x[at], y - y[at]
    distance = np.hypot(dx, dy)
    near = np.flatnonzero(distance <= 2 * radius)
    near = near[near != at]
    if not len(near):
        return np.array([at]), weight[[at]]
    half = np.arccos(np.minimum(1.0, distance[near] / (2 * radius))) + ANGLE_SLACK
    begin = (np.arctan2(dy[near], dx[near]) - half) % (2 * np.pi)
    order = np.argsort(begin)
    near, begin, length = near[order], begin[order], 2 * half[order]
    end, turn = begin + length, 2 * np.pi
    # Weight inside at each beginning: arcs begun, less those ended, plus those that began before the turn's start.
    begun = np.cumsum(weight[near])[np.searchsorted(begin, begin, "right") - 1]
    by_end = np.argsort(end)
    ended = np.append(0, np.cumsum(weight[near][by_end]))
    inside = begun - ended[np.searchsorted(end[by_end], begin)] + ended[-1] - ended[np.searchsorted(end[by_end], begin + turn)]
    # The largest value in each arc, from maxima over stretches of 1, 2, 4, ... beginnings.
    stretches = [np.append(inside, inside)]
    while 2 ** len(stretches) <= len(near):
        last, step = stretches[-1], 2 ** (len(stretches) - 1)
        stretches.append(np.maximum(last, np.append(last[step:], last[-step:])))
    first = np.arange(len(near))
    count = np.minimum(np.searchsorted(np.append(begin, begin + turn), end, "right") - first, len(near))
    size = np.frexp(count)[1] - 1
    table = np.stack(stretches)
    best = np.maximum(table[size, first], table[size, first + count - 2 ** size])
    return np.append(near, at), np.append(best, inside.max()) + weight[at]


def portfolio_accumulation(places: DataFrame, radius: float = EVENT_RADIUS_M) -> DataFrame:
    """For each portfolio property, the most properties that one event holding it can hit.

    An event is a closed circle of ``radius`` metres with its centre anywhere.  ``peak``
    counts the property itself.  Properties without a usable position are left out.
    """
    from floodline.session import ship_package
    ship_package(places.sparkSession)
    points = portfolio_points(places).select("pid", "px", "py").where(F.col("px").isNotNull())
    positions = points.groupBy("px", "py").agg(F.count("pid").alias("weight"))
    cell = 2.0 * radius
    homes = positions.withColumns({"cx": cell_of(F.col("px"), cell), "cy": cell_of(F.col("py"), cell)})
    shares = homes.groupBy("cx", "cy").agg(F.ceil(F.count("px") / CENTRES).alias("shares"))
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    spread = homes.select("px", "py", "weight", F.col("cx").alias("hx"), F.col("cy").alias("hy"), F.explode(around).alias("i")) \
        .withColumn("j", F.explode(around)) \
        .withColumns({"cx": F.col("hx") + F.col("i"), "cy": F.col("hy") + F.col("j")}).join(shares, ["cx", "cy"])
    dealt = spread.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    own = (F.col("i") == 0) & (F.col("j") == 0) & (F.pmod(F.xxhash64("px", "py"), F.col("shares")) == F.col("share"))

    def swept(rows):
        x, y, weight = (rows.column(c).to_numpy() for c in ("px", "py", "weight"))
        peak = np.zeros(len(x), np.int64)
        for at in np.flatnonzero(rows.column("own").to_numpy(zero_copy_only=False)):
            found, best = fullest_circles(x, y, weight, at, radius)
            peak[found] = np.maximum(peak[found], best)
        seen = peak > 0
        return pa.table({"px": x[seen], "py": y[seen], "peak": peak[seen]})

    peaks = dealt.select("cx", "cy", "share", "px", "py", "weight", own.alias("own")).groupBy("cx", "cy", "share").applyInArrow(
        swept, "px double, py double, peak bigint").groupBy("px", "py").agg(F.max("peak").alias("peak"))
    return points.join(peaks, ["px", "py"]).select(F.col("pid").alias("id"), "peak")
