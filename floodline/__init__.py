"""floodline: geospatial exposure analytics on Apache Spark.

Builds a portfolio of insured-property stand-ins from nested place records,
measures how close each property lies to a river, matches properties to the
building footprints that contain them, and keeps a current view of places
from their change feed.  Every job is a Spark DataFrame plan: WKB points are
decoded and projected with native column expressions, polygons and lines are
decoded once per batch through Arrow, and spatial predicates become
grid-keyed equi-joins that Catalyst plans as hash joins.
"""

__version__ = "0.1.0"
