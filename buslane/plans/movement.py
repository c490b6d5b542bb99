"""Jobs that analyze GPS tracks, trips, vehicle spacing and the route network from report history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buslane.analytics import network, planning, simplify, spacing, tracks, trips
from buslane.sources import archive


def gps_jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-point GPS outliers in each vehicle's track."""
    return tracks.detect_jump_outliers(archive.reports(spark, data_dir))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance driven and time tracked per vehicle and day."""
    return tracks.daily_distance(archive.reports(spark, data_dir))


def vehicle_dwells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of each vehicle dwell (stationary period)."""
    return tracks.detect_dwells(archive.reports(spark, data_dir))


def fleet_playback_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's position to whole minutes for fleet playback."""
    return tracks.build_playback_frames(archive.reports(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each vehicle's daily track with a tolerance of 50 metres."""
    return simplify.simplify_tracks(archive.reports(spark, data_dir))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each vehicle's reports into trips along one route in one direction."""
    return trips.vehicle_trips(archive.reports(spark, data_dir))


def trip_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and upper-tail running times per route and direction for timetabling."""
    return trips.running_times(archive.reports(spark, data_dir))


def leader_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each bus to its leading vehicle's last reported position."""
    return spacing.leader_spacing(archive.reports(spark, data_dir))


def leader_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bus to its leader-follower chain for each minute."""
    return spacing.leader_chains(archive.reports(spark, data_dir))


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly bus bunching rate per route and direction."""
    return spacing.bunching(archive.reports(spark, data_dir))


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways and expected wait times at each location on a route."""
    return spacing.headways(archive.reports(spark, data_dir))


def peak_vehicles_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's daily peak vehicle requirement."""
    return spacing.peak_vehicles(archive.reports(spark, data_dir))


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of routes that run on the same streets."""
    return network.route_overlap(archive.reports(spark, data_dir))


def off_route_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports outside their route's usual corridor, indicating detours or misassigned routes."""
    return network.find_off_route_reports(archive.reports(spark, data_dir))


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rider wait times for transfers between routes."""
    return network.transfer_waits(archive.reports(spark, data_dir))


def route_transfer_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of transfers between each pair of connected routes."""
    return network.transfer_hops(archive.reports(spark, data_dir))


def stop_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer stops and terminals, which the feed does not list."""
    return network.discover_stops(archive.reports(spark, data_dir))


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the travel time from the nearest hub to every location reachable by bus."""
    return network.hub_travel_times(archive.reports(spark, data_dir))


def route_service_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend vehicle count, headway, and respacing, merge or priority measures per route."""
    return planning.build_service_plan(archive.reports(spark, data_dir))
