"""Well-known binary (WKB) import and export.

Points, the bulk of the data, are decoded with native column expressions:
the eight bytes of each ordinate are read as a signed 64-bit integer with
``conv(hex(...), 16, -10)`` and turned into the IEEE-754 double exactly, so
the scan, the filter and the decode share one whole-stage-codegen span and
no row leaves the JVM.

Lines and polygons have a variable layout (ring counts, multipart members),
so they are decoded in Arrow batches by ``decode_geometry`` through
``mapInArrow``: one pass per batch fills flat vertex buffers that become the
nested column directly, with no per-row Python objects on the way out.
Malformed rows are flagged with a status, never raised.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodline.functions.fence import fenced

# ---------------------------------------------------------------------------
# native point decoding
# ---------------------------------------------------------------------------

_TWO_52 = float(2 ** 52)


def _le_to_be(hex8: Column) -> Column:
    """Reverse the byte order of a 16-hex-digit string."""
    return F.concat(*[F.substring(hex8, 15 - 2 * i, 2) for i in range(8)])


def bits_to_double(bits: Column) -> Column:
    """Exact IEEE-754 double from its 64 raw bits held in a bigint."""
    exponent = F.shiftright(bits, 52).bitwiseAND(F.lit(0x7FF))
    mantissa = bits.bitwiseAND(F.lit((1 << 52) - 1)).cast("double")
    magnitude = (
        F.when(exponent == 0, mantissa * F.pow(F.lit(2.0), F.lit(-1074.0)))
        .when(exponent == 2047,
              F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .otherwise((F.lit(1.0) + mantissa / F.lit(_TWO_52))
                   * F.pow(F.lit(2.0), exponent.cast("double") - F.lit(1023.0)))
    )
    return F.when(bits < 0, -magnitude).otherwise(magnitude)


def with_point(df: DataFrame, wkb_col: str = "geometry", prefix: str = "") -> DataFrame:
    """Add ``<prefix>status``, ``<prefix>byte_order``, ``<prefix>lon``, ``<prefix>lat`` from a WKB point.

    status is ``null`` (no bytes), ``truncated`` (bytes end before the
    declared content), ``not_point`` (another type or more than two
    dimensions), ``empty`` (a NaN ordinate) or ``ok``.  lon and lat are set
    only for ``ok`` and are never repaired.

    The decode runs as successive projections (hex, then raw bits, then
    doubles, then status) so that each intermediate is computed once per
    row instead of being inlined into every expression that reads it.
    """
    t = f"_{prefix}wkb_"
    wkb = F.col(wkb_col)
    df = df.withColumns({f"{t}h": F.hex(wkb), f"{t}n": F.octet_length(wkb)})
    h, n = F.col(f"{t}h"), F.col(f"{t}n")
    order_byte = F.substring(h, 1, 2)
    df = df.withColumns({
        f"{t}little": order_byte == F.lit("01"),
        f"{t}readable": (n >= 1) & order_byte.isin("00", "01"),
        f"{t}type": F.substring(h, 3, 8),
        f"{t}xh": F.substring(h, 11, 16),
        f"{t}yh": F.substring(h, 27, 16),
    })
    little = F.col(f"{t}little")
    type_hex = F.col(f"{t}type")
    df = df.withColumns({
        f"{t}code": F.conv(F.when(little, F.concat(
            F.substring(type_hex, 7, 2), F.substring(type_hex, 5, 2),
            F.substring(type_hex, 3, 2), F.substring(type_hex, 1, 2))).otherwise(type_hex), 16, 10),
        f"{t}xb": F.conv(F.when(little, _le_to_be(F.col(f"{t}xh"))).otherwise(F.col(f"{t}xh")),
                         16, -10).cast("bigint"),
        f"{t}yb": F.conv(F.when(little, _le_to_be(F.col(f"{t}yh"))).otherwise(F.col(f"{t}yh")),
                         16, -10).cast("bigint"),
    })
    df = df.withColumns({f"{t}x": bits_to_double(F.col(f"{t}xb")),
                         f"{t}y": bits_to_double(F.col(f"{t}yb"))})
    x, y = F.col(f"{t}x"), F.col(f"{t}y")
    readable = F.col(f"{t}readable")
    status = (
        F.when(wkb.isNull(), F.lit("null"))
        .when(n < 5, F.lit("truncated"))
        .when(~readable, F.lit("not_point"))
        .when(F.col(f"{t}code") != F.lit("1"), F.lit("not_point"))
        .when(n < 21, F.lit("truncated"))
        .when(F.isnan(x) | F.isnan(y), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    df = df.withColumn(f"{prefix}status", status)
    ok = F.col(f"{prefix}status") == F.lit("ok")
    df = df.withColumns({
        f"{prefix}byte_order": F.when(wkb.isNull() | ~readable, F.lit(None).cast("string"))
        .when(little, F.lit("little")).otherwise(F.lit("big")),
        f"{prefix}lon": fenced(F.when(ok, x)),
        f"{prefix}lat": fenced(F.when(ok, y)),
        f"{prefix}status": fenced(F.col(f"{prefix}status")),
    })
    return df.drop(*[c for c in df.columns if c.startswith(t)])


# ---------------------------------------------------------------------------
# general geometry decoding, Arrow-batched
# ---------------------------------------------------------------------------

POINT_KIND, LINE_KIND, POLYGON_KIND = 0, 1, 2

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
PART = T.StructType([
    T.StructField("kind", T.IntegerType()),
    T.StructField("rings", T.ArrayType(T.ArrayType(VERTEX))),
])
GEOMETRY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("byte_order", T.StringType()),
    T.StructField("geom_type", T.StringType()),
    T.StructField("members", T.IntegerType()),
    T.StructField("polygons", T.IntegerType()),
    T.StructField("rings", T.IntegerType()),
    T.StructField("vertices", T.IntegerType()),
    T.StructField("unclosed_rings", T.IntegerType()),
    T.StructField("short_rings", T.IntegerType()),
    T.StructField("has_nan", T.BooleanType()),
    T.StructField("min_x", T.DoubleType()),
    T.StructField("max_x", T.DoubleType()),
    T.StructField("min_y", T.DoubleType()),
    T.StructField("max_y", T.DoubleType()),
    T.StructField("parts", T.ArrayType(PART)),
])

# OGC Simple Features type names by WKB type code
TYPE_NAMES = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint",
              5: "MultiLineString", 6: "MultiPolygon", 7: "GeometryCollection"}


class _Truncated(Exception):
    pass


class _Unsupported(Exception):
    pass


class _Collector:
    """Flat buffers for one batch of decoded geometries."""

    def __init__(self):
        self.xs: list[np.ndarray] = []
        self.ys: list[np.ndarray] = []
        self.ring_len: list[int] = []
        self.part_rings: list[int] = []
        self.part_kind: list[int] = []

    def mark(self):
        return len(self.xs), len(self.ring_len), len(self.part_kind)

    def rollback(self, mark):
        a, b, c = mark
        del self.xs[a:], self.ys[a:], self.ring_len[b:], self.part_rings[c:], self.part_kind[c:]


def _read_header(buf: bytes, pos: int):
    if pos + 5 > len(buf):
        raise _Truncated
    order = buf[pos]
    if order not in (0, 1):
        raise _Unsupported
    endian = "<" if order == 1 else ">"
    (code,) = struct.unpack_from(endian + "I", buf, pos + 1)
    pos += 5
    dims = 2
    if code & 0x80000000:
        dims += 1
    if code & 0x40000000:
        dims += 1
    if code & 0x20000000:
        pos += 4
    base = code & 0x0FFFFFFF
    if base >= 3000:
        base, dims = base - 3000, dims + 2
    elif base >= 1000:
        base, dims = base % 1000, dims + 1
    if base not in TYPE_NAMES:
        raise _Unsupported
    return order, endian, base, dims, pos


def _read_coords(buf, pos, endian, dims, count, out: _Collector):
    size = 8 * dims * count
    if pos + size > len(buf):
        raise _Truncated
    arr = np.frombuffer(buf, dtype=endian + "f8", count=dims * count, offset=pos).reshape(count, dims)
    out.xs.append(arr[:, 0].astype(np.float64))
    out.ys.append(arr[:, 1].astype(np.float64))
    out.ring_len.append(count)
    return pos + size


def _read_count(buf, pos, endian):
    if pos + 4 > len(buf):
        raise _Truncated
    return struct.unpack_from(endian + "I", buf, pos)[0], pos + 4


def _read_geometry(buf, pos, out: _Collector, stats: dict, top: bool):
    order, endian, base, dims, pos = _read_header(buf, pos)
    if top:
        stats["order"] = order
        stats["type"] = base
    if base == 1:
        pos = _read_coords(buf, pos, endian, dims, 1, out)
        out.part_rings.append(1)
        out.part_kind.append(POINT_KIND)
        stats["members"] += top
    elif base == 2:
        n, pos = _read_count(buf, pos, endian)
        pos = _read_coords(buf, pos, endian, dims, n, out)
        out.part_rings.append(1)
        out.part_kind.append(LINE_KIND)
        stats["members"] += top
    elif base == 3:
        rings, pos = _read_count(buf, pos, endian)
        for _ in range(rings):
            n, pos = _read_count(buf, pos, endian)
            pos = _read_coords(buf, pos, endian, dims, n, out)
        out.part_rings.append(rings)
        out.part_kind.append(POLYGON_KIND)
        stats["members"] += top
    else:
        members, pos = _read_count(buf, pos, endian)
        for _ in range(members):
            pos = _read_geometry(buf, pos, out, stats, False)
        if top:
            stats["members"] = members
    return pos


def _decode_batch(values: list) -> pa.StructArray:
    out = _Collector()
    row_parts: list[int] = []
    status, order, gtype, members = [], [], [], []
    for buf in values:
        if buf is None:
            status.append("null"), order.append(None), gtype.append(None), members.append(None)
            row_parts.append(0)
            continue
        mark = out.mark()
        stats = {"order": buf[0] if len(buf) and buf[0] in (0, 1) else None, "type": None,
                 "members": 0}
        try:
            _read_geometry(buf, 0, out, stats, True)
            state = "ok"
        except _Truncated:
            state = "truncated"
        except (_Unsupported, struct.error, ValueError):
            state = "truncated"
        if state != "ok":
            out.rollback(mark)
        status.append(state)
        order.append(None if stats["order"] is None else ("little" if stats["order"] == 1 else "big"))
        gtype.append(TYPE_NAMES.get(stats["type"]) if state == "ok" else None)
        members.append(stats["members"] if state == "ok" else None)
        row_parts.append(len(out.part_kind) - mark[2])

    xs = np.concatenate(out.xs) if out.xs else np.zeros(0)
    ys = np.concatenate(out.ys) if out.ys else np.zeros(0)
    ring_len = np.asarray(out.ring_len, dtype=np.int64)
    part_rings = np.asarray(out.part_rings, dtype=np.int64)
    row_parts_a = np.asarray(row_parts, dtype=np.int64)
    ring_off = np.concatenate([[0], np.cumsum(ring_len)]).astype(np.int32)
    part_off = np.concatenate([[0], np.cumsum(part_rings)]).astype(np.int32)
    row_off = np.concatenate([[0], np.cumsum(row_parts_a)]).astype(np.int32)

    # per-ring facts
    nrings_total = len(ring_len)
    starts, ends = ring_off[:-1], ring_off[1:]
    nonempty = ring_len > 0
    if len(xs):
        first_i = np.minimum(starts, len(xs) - 1)
        last_i = np.maximum(ends - 1, 0)
        first_x, first_y = xs[first_i], ys[first_i]
        last_x, last_y = xs[last_i], ys[last_i]
    else:
        first_x = first_y = last_x = last_y = np.zeros(nrings_total)
    ring_part = np.repeat(np.arange(len(part_rings)), part_rings) if len(part_rings) else np.zeros(0, int)
    part_kind = np.asarray(out.part_kind, dtype=np.int32)
    ring_is_poly = part_kind[ring_part] == POLYGON_KIND if nrings_total else np.zeros(0, bool)
    unclosed = ring_is_poly & nonempty & ((first_x != last_x) | (first_y != last_y))
    # distinct vertices per ring (fewer than three makes a polygon ring degenerate)
    short = np.zeros(nrings_total, dtype=bool)
    for r in np.nonzero(ring_is_poly)[0]:
        s, e = starts[r], ends[r]
        pts = set(zip(xs[s:e].tolist(), ys[s:e].tolist()))
        short[r] = len(pts) < 3

    # per-row aggregates
    part_row = np.repeat(np.arange(len(values)), row_parts_a)
    ring_row = part_row[ring_part] if nrings_total else np.zeros(0, int)
    vert_row = np.repeat(ring_row, ring_len) if nrings_total else np.zeros(0, int)
    n = len(values)

    def per_row(weights, rows):
        return np.bincount(rows, weights=weights, minlength=n).astype(np.int64) if len(rows) else np.zeros(n, np.int64)

    vertices = per_row(np.ones(len(vert_row)), vert_row)
    rings_n = per_row(np.ones(nrings_total), ring_row)
    unclosed_n = per_row(unclosed.astype(float), ring_row)
    short_n = per_row(short.astype(float), ring_row)
    polygons_n = per_row((part_kind == POLYGON_KIND).astype(float), part_row)
    nan_v = np.isnan(xs) | np.isnan(ys)
    has_nan = per_row(nan_v.astype(float), vert_row) > 0
    min_x = np.full(n, np.inf)
    max_x = np.full(n, -np.inf)
    min_y = np.full(n, np.inf)
    max_y = np.full(n, -np.inf)
    if len(vert_row):
        np.fmin.at(min_x, vert_row, xs)
        np.fmax.at(max_x, vert_row, xs)
        np.fmin.at(min_y, vert_row, ys)
        np.fmax.at(max_y, vert_row, ys)

    ok = np.asarray([s == "ok" for s in status])
    has_v = ok & (vertices > 0)

    def masked(arr, mask, typ):
        return pa.array(arr, type=typ, mask=~mask)

    vertex = pa.StructArray.from_arrays([pa.array(xs, pa.float64()), pa.array(ys, pa.float64())],
                                        names=["x", "y"])
    ring_arr = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), vertex)
    rings_arr = pa.ListArray.from_arrays(pa.array(part_off, pa.int32()), ring_arr)
    part_arr = pa.StructArray.from_arrays([pa.array(part_kind, pa.int32()), rings_arr],
                                          names=["kind", "rings"])
    parts = pa.ListArray.from_arrays(pa.array(row_off, pa.int32()), part_arr,
                                     mask=pa.array(~ok))
    fields = [
        pa.array(status, pa.string()),
        pa.array(order, pa.string()),
        pa.array(gtype, pa.string()),
        pa.array(members, pa.int32()),
        masked(polygons_n.astype(np.int32), ok, pa.int32()),
        masked(rings_n.astype(np.int32), ok, pa.int32()),
        masked(vertices.astype(np.int32), ok, pa.int32()),
        masked(unclosed_n.astype(np.int32), ok, pa.int32()),
        masked(short_n.astype(np.int32), ok, pa.int32()),
        masked(has_nan, ok, pa.bool_()),
        masked(np.where(has_v, min_x, 0.0), has_v, pa.float64()),
        masked(np.where(has_v, max_x, 0.0), has_v, pa.float64()),
        masked(np.where(has_v, min_y, 0.0), has_v, pa.float64()),
        masked(np.where(has_v, max_y, 0.0), has_v, pa.float64()),
        parts,
    ]
    return pa.StructArray.from_arrays(fields, names=[f.name for f in GEOMETRY.fields])


def decode_geometry(df: DataFrame, wkb_col: str = "geometry", out_col: str = "geom") -> DataFrame:
    """Replace a WKB column by a decoded geometry struct (see ``GEOMETRY``).

    ``parts`` holds one entry per point, line or polygon member, each with
    its rings of ``(x, y)`` vertices as stored; ``status`` is ``null``,
    ``truncated`` (unreadable for any reason) or ``ok``.  Runs on executors, one Arrow
    batch at a time; select only the columns a query needs before calling.
    """
    from floodline.session import ship_package
    ship_package(df.sparkSession)
    keep = [f for f in df.schema.fields if f.name != wkb_col]
    out_schema = T.StructType(keep + [T.StructField(out_col, GEOMETRY)])
    keep_names = [f.name for f in keep]

    def run(batches):
        for batch in batches:
            decoded = _decode_batch(batch.column(wkb_col).to_pylist())
            cols = [batch.column(c) for c in keep_names] + [decoded]
            yield pa.RecordBatch.from_arrays(cols, names=keep_names + [out_col])

    return df.mapInArrow(run, out_schema)


def usable(geom: Column) -> Column:
    """True for decoded geometry that has vertices and no NaN ordinate."""
    return (geom.getField("status") == "ok") & (geom.getField("vertices") > 0) & ~geom.getField("has_nan")


# ---------------------------------------------------------------------------
# export
# ---------------------------------------------------------------------------

@F.pandas_udf(T.StringType())
def point_wkb_hex(lon, lat):
    """Upper-case hex of a 21-byte little-endian 2-D WKB point, NULL when either ordinate is."""
    missing = lon.isna() | lat.isna()
    rec = np.zeros(len(lon), dtype=[("o", "u1"), ("t", "<u4"), ("x", "<f8"), ("y", "<f8")])
    rec["o"] = 1
    rec["t"] = 1
    rec["x"] = lon.fillna(0.0).to_numpy(dtype=np.float64)
    rec["y"] = lat.fillna(0.0).to_numpy(dtype=np.float64)
    raw = rec.tobytes()
    out = [raw[i * 21:(i + 1) * 21].hex().upper() for i in range(len(rec))]
    import pandas as pd
    return pd.Series(out, dtype=object).where(~missing.to_numpy(), None)
