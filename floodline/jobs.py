"""Runnable jobs: each reads the map tables from a folder and returns its result.

Every job has the signature ``job(spark, folder) -> DataFrame``; ``folder``
holds ``places.parquet``, ``buildings.parquet``, ``water.parquet`` and
``place_revisions.parquet``.  Jobs that write (tables, partitioned folders,
streaming state) write under a fresh folder inside the session's
``spark.checkpoint.dir``, so reruns never collide and a cluster run writes to
shared storage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodline.plans import accumulation
from floodline.plans import buildings as bld
from floodline.plans import chains
from floodline.plans import exposure as exp
from floodline.plans import feed
from floodline.plans import heights
from floodline.plans import maps
from floodline.plans import portfolio as pf
from floodline.plans import positions
from floodline.plans import quality
from floodline.plans import refresh
from floodline.plans import summaries as summ
from floodline.plans import waters
from floodline.plans import zones
from floodline.session import scratch_path
from floodline.sources.tables import read_table, table_path, write_by_region
from floodline.streaming import closures, feed_stream


def _places(spark, folder):
    return read_table(spark, folder, "places")


def _buildings(spark, folder):
    return read_table(spark, folder, "buildings")


def _water(spark, folder):
    return read_table(spark, folder, "water")


def _revisions(spark, folder):
    return read_table(spark, folder, "place_revisions")


def _feed_path(spark, folder):
    read_table(spark, folder, "place_revisions")
    return table_path(folder, "place_revisions")


# --- portfolio and place scans -------------------------------------------

def build_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "portfolio")
    refresh.ensure_namespace(spark, refresh.NAMESPACE, base)
    return pf.build_portfolio(_places(spark, folder), f"{refresh.NAMESPACE}.portfolio", f"{base}/portfolio")


def scan_places(spark: SparkSession, folder: str) -> DataFrame:
    return pf.scan_places(_places(spark, folder))


def flatten_place_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return pf.flatten_place_addresses(_places(spark, folder))


def filter_places_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return pf.filter_places_by_name(_places(spark, folder))


def filter_places_by_category_country(spark: SparkSession, folder: str) -> DataFrame:
    return pf.filter_places_by_category_country(_places(spark, folder))


def list_properties_projected(spark: SparkSession, folder: str) -> DataFrame:
    return pf.list_properties_projected(_places(spark, folder))


def write_places_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return write_by_region(_places(spark, folder), scratch_path(spark, "places_by_region"))


# --- summaries ------------------------------------------------------------

def distribution_by_chosen_levels(spark: SparkSession, folder: str) -> DataFrame:
    return summ.distribution_by_levels(_places(spark, folder))


def distribution_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return summ.distribution_by_area(_places(spark, folder))


def status_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return summ.status_by_category(_places(spark, folder))


def coverage_area(spark: SparkSession, folder: str) -> DataFrame:
    return summ.coverage_area(_places(spark, folder))


def building_value_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return summ.building_value_dictionary(_buildings(spark, folder))


def water_value_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return summ.water_value_dictionary(_water(spark, folder))


def building_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summ.building_column_profile(_buildings(spark, folder))


def name_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    return summ.name_match_audit(_places(spark, folder))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return summ.category_distribution(_places(spark, folder))


def locality_counts_normalised(spark: SparkSession, folder: str) -> DataFrame:
    return summ.locality_counts_normalised(_places(spark, folder))


def brand_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return summ.brand_name_variants(_places(spark, folder))


def chain_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    return chains.chain_portfolios(_places(spark, folder))


def frequent_place_names(spark: SparkSession, folder: str) -> DataFrame:
    return summ.frequent_place_names(_places(spark, folder))


def source_provenance(spark: SparkSession, folder: str) -> DataFrame:
    return summ.source_provenance(_places(spark, folder), _buildings(spark, folder), _water(spark, folder))


def approx_distinct_names_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return summ.approx_distinct_names_by_region(_places(spark, folder))


def approx_height_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return summ.approx_height_quantiles(_buildings(spark, folder))


def swapped_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return summ.swapped_coordinates(_places(spark, folder))


def building_height_band(spark: SparkSession, folder: str) -> DataFrame:
    return summ.building_height_band(_buildings(spark, folder))


# --- maps -----------------------------------------------------------------

def export_properties_wkb(spark: SparkSession, folder: str) -> DataFrame:
    return maps.export_properties_wkb(_places(spark, folder))


def map_features(spark: SparkSession, folder: str) -> DataFrame:
    return maps.map_features(_places(spark, folder), out_path=scratch_path(spark, "map_features"))


def map_extent(spark: SparkSession, folder: str) -> DataFrame:
    return maps.map_extent(_places(spark, folder))


def map_bins(spark: SparkSession, folder: str) -> DataFrame:
    return maps.map_bins(_places(spark, folder))


def map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return maps.map_tiles(_water(spark, folder), _buildings(spark, folder))


# --- geometry decoding and validation ---------------------------------------

def decode_place_points(spark: SparkSession, folder: str) -> DataFrame:
    return quality.decode_place_points(_places(spark, folder))


def decode_building_footprints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.decode_building_footprints(_buildings(spark, folder))


def decode_water_geometries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.decode_water_geometries(_water(spark, folder))


def validate_places(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "validate_places")
    return quality.validate(quality.place_issues(_places(spark, folder)),
                            f"{base}/clean", f"{base}/quarantine")


def repair_place_positions(spark: SparkSession, folder: str) -> DataFrame:
    return positions.repair_place_positions(_places(spark, folder), _revisions(spark, folder),
                                            scratch_path(spark, "repaired_places"))


def validate_buildings(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "validate_buildings")
    return quality.validate(quality.building_issues(_buildings(spark, folder)),
                            f"{base}/clean", f"{base}/quarantine")


def reproject_buildings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reproject_buildings(_buildings(spark, folder))


def flood_zones(spark: SparkSession, folder: str) -> DataFrame:
    return zones.flood_zones(_water(spark, folder))


def merged_water_geometry(spark: SparkSession, folder: str) -> DataFrame:
    return waters.merged_water_geometry(_water(spark, folder))


def union_water_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return quality.union_water_by_name(_water(spark, folder))


def river_length(spark: SparkSession, folder: str) -> DataFrame:
    return quality.river_length(_water(spark, folder))


def building_footprint_area(spark: SparkSession, folder: str) -> DataFrame:
    return quality.building_footprint_area(_buildings(spark, folder))


def impute_building_height(spark: SparkSession, folder: str) -> DataFrame:
    return heights.impute_building_height(_buildings(spark, folder))


# --- river exposure ---------------------------------------------------------

def river_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return exp.river_exposure(_places(spark, folder), _water(spark, folder))


def building_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return exp.building_exposure(_places(spark, folder), _water(spark, folder), _buildings(spark, folder))


def building_exposure_keep_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    return exp.building_exposure(_places(spark, folder), _water(spark, folder), _buildings(spark, folder),
                                 keep_unmatched=True)


def building_exposure_by_river(spark: SparkSession, folder: str) -> DataFrame:
    return exp.building_exposure_by_river(_places(spark, folder), _water(spark, folder),
                                          _buildings(spark, folder))


def building_exposure_by_band(spark: SparkSession, folder: str) -> DataFrame:
    return exp.building_exposure_by_band(_places(spark, folder), _water(spark, folder),
                                         _buildings(spark, folder))


def property_building_summary(spark: SparkSession, folder: str) -> DataFrame:
    return exp.property_building_summary(_places(spark, folder), _water(spark, folder),
                                         _buildings(spark, folder))


def property_river_distance(spark: SparkSession, folder: str) -> DataFrame:
    return exp.property_river_distance(_places(spark, folder), _water(spark, folder))


def exposure_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    return exp.exposure_by_distance_band(_places(spark, folder), _water(spark, folder))


def exposure_by_locality(spark: SparkSession, folder: str) -> DataFrame:
    return exp.exposure_by_locality(_places(spark, folder), _water(spark, folder))


def exposure_per_river(spark: SparkSession, folder: str) -> DataFrame:
    return exp.exposure_per_river(_places(spark, folder), _water(spark, folder))


def properties_near_water(spark: SparkSession, folder: str) -> DataFrame:
    return exp.properties_near_water(_places(spark, folder), _water(spark, folder))


def nearest_water_per_place(spark: SparkSession, folder: str) -> DataFrame:
    return exp.nearest_water_per_place(_places(spark, folder), _water(spark, folder))


def connected_water_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return waters.connected_water_exposure(_places(spark, folder), _water(spark, folder))


def portfolio_accumulation(spark: SparkSession, folder: str) -> DataFrame:
    return accumulation.portfolio_accumulation(_places(spark, folder))


def river_exposure_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return exp.river_exposure_by_category(_places(spark, folder), _water(spark, folder))


def exposure_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.exposure_refresh(_places(spark, folder), _water(spark, folder), _buildings(spark, folder),
                                    scratch_path(spark, "exposure_refresh"))


def saved_portfolio_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return exp.saved_portfolio_exposure(build_portfolio(spark, folder), _water(spark, folder), _buildings(spark, folder))


# --- buildings and places ---------------------------------------------------

def places_in_buildings(spark: SparkSession, folder: str) -> DataFrame:
    return bld.places_in_buildings(_places(spark, folder), _buildings(spark, folder))


def building_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return bld.building_occupancy(_places(spark, folder), _buildings(spark, folder))


def places_inside_water(spark: SparkSession, folder: str) -> DataFrame:
    return bld.places_inside_water(_places(spark, folder), _water(spark, folder))


def nearest_buildings_per_property(spark: SparkSession, folder: str) -> DataFrame:
    return bld.nearest_buildings_per_property(_places(spark, folder), _buildings(spark, folder))


def buildings_near_river(spark: SparkSession, folder: str) -> DataFrame:
    return bld.buildings_near_river(_buildings(spark, folder), _water(spark, folder))


def tallest_buildings_near_river(spark: SparkSession, folder: str) -> DataFrame:
    return bld.tallest_buildings_near_river(_buildings(spark, folder), _water(spark, folder))


def duplicate_places(spark: SparkSession, folder: str) -> DataFrame:
    return bld.duplicate_places(_places(spark, folder))


def building_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return bld.building_clusters(_buildings(spark, folder))


def river_piece_components(spark: SparkSession, folder: str) -> DataFrame:
    return bld.river_piece_components(_water(spark, folder))


# --- change feed --------------------------------------------------------------

def dedupe_place_revisions(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "feed")
    refresh.ensure_namespace(spark, refresh.NAMESPACE, base)
    return feed.write_deduplicated_feed(_revisions(spark, folder), f"{refresh.NAMESPACE}.place_revisions_dedup",
                                        f"{base}/place_revisions_dedup")


def place_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "history")
    refresh.ensure_namespace(spark, refresh.NAMESPACE, base)
    return feed.write_history(_revisions(spark, folder), f"{refresh.NAMESPACE}.place_history",
                              f"{base}/place_history")


def places_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return feed.places_as_of(_revisions(spark, folder))


def version_changes(spark: SparkSession, folder: str) -> DataFrame:
    return feed.version_changes(_revisions(spark, folder))


def late_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_revisions(_revisions(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return feed.status_transitions(_revisions(spark, folder))


def revisions_reconcile_places(spark: SparkSession, folder: str) -> DataFrame:
    return feed.revisions_reconcile_places(_revisions(spark, folder), _places(spark, folder))


def compare_portfolio_to_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed.compare_portfolio_to_feed(_places(spark, folder), _revisions(spark, folder))


def moved_places(spark: SparkSession, folder: str) -> DataFrame:
    return feed.moved_places(_revisions(spark, folder))


def monthly_exposure_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feed.monthly_exposure_counts(_revisions(spark, folder), _water(spark, folder))


# --- change feed as a stream ----------------------------------------------------

def _stream_paths(spark, job):
    base = scratch_path(spark, job)
    return f"{base}/state", f"{base}/checkpoint"


def exposure_history_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return feed.exposure_history_by_month(_revisions(spark, folder), _water(spark, folder))


def current_places_from_revisions(spark: SparkSession, folder: str) -> DataFrame:
    state, ckpt = _stream_paths(spark, "current_places")
    return feed_stream.current_places_from_revisions(spark, _feed_path(spark, folder), state, ckpt, files_per_batch=None)


def incremental_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    state, ckpt = _stream_paths(spark, "incremental_portfolio")
    return feed_stream.incremental_portfolio(spark, _feed_path(spark, folder), state, ckpt, files_per_batch=None)


def stream_river_exposure(spark: SparkSession, folder: str) -> DataFrame:
    state, ckpt = _stream_paths(spark, "stream_river_exposure")
    return feed_stream.stream_river_exposure(spark, _feed_path(spark, folder), _water(spark, folder), state, ckpt,
                                             files_per_batch=None)


def daily_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    state, ckpt = _stream_paths(spark, "daily_change_counts")
    return feed_stream.daily_change_counts(spark, _feed_path(spark, folder), state, ckpt, files_per_batch=None)


def stream_long_closures(spark: SparkSession, folder: str) -> DataFrame:
    state, ckpt = _stream_paths(spark, "long_closures")
    return closures.stream_long_closures(spark, _feed_path(spark, folder), state, ckpt, files_per_batch=None)
