import os
import struct
import tempfile

import pytest

from floodline.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="floodline-tests-")
    session = build_session("local[4]", 8, app_name="floodline-tests", extra={
        "spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and odd/)."""
    return os.environ["TEST_DATA_DIR"]


def wkb_point(x, y, big_endian=False):
    if big_endian:
        return struct.pack(">BIdd", 0, 1, x, y)
    return struct.pack("<BIdd", 1, 1, x, y)


def wkb_line(coords, big_endian=False):
    e = ">" if big_endian else "<"
    body = struct.pack(f"{e}BII", 0 if big_endian else 1, 2, len(coords))
    return body + b"".join(struct.pack(f"{e}dd", x, y) for x, y in coords)


def wkb_polygon(rings, big_endian=False):
    e = ">" if big_endian else "<"
    out = struct.pack(f"{e}BII", 0 if big_endian else 1, 3, len(rings))
    for ring in rings:
        out += struct.pack(f"{e}I", len(ring)) + b"".join(struct.pack(f"{e}dd", x, y) for x, y in ring)
    return out


def wkb_multipolygon(polygons):
    out = struct.pack("<BII", 1, 6, len(polygons))
    return out + b"".join(wkb_polygon(p) for p in polygons)
