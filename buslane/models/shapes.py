"""Infer route shapes from noisy GPS tracks and snap reports to positions along them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslane.analytics import trips
from buslane.analytics.reports import (
    with_map_cell,
    filter_valid_positions,
    vehicle_order,
)
from buslane.analytics.tracks import TOP_SPEED_KPH, implied_kph
from buslane.functions import geo
from buslane.functions.geo import CELL_COLUMNS, METRES_PER_DEGREE
from buslane.runtime import broadcast_if_small, materialize

VERTEX_SPACING_M = 150

# To get a shape, a direction needs at least this fraction of the trip count of its route's busiest
# direction. The same threshold applies to the count of complete (end-to-end) trips.
MIN_TRIP_SHARE = 0.25

# A trip contributes to a shape if its length is within this fraction of the typical trip length.
LENGTH_TOLERANCE = 0.2

# With fewer complete trips, adjacent vertices would come from different trips and zigzag between
# them. In that case the shape follows the single trip of typical length instead.
MIN_TRIPS_TO_BLEND = 8

# A stationary bus drifts by up to this distance between GPS fixes, so such steps are ignored.
_JITTER_M = 25

_LINE_KEYS = ["routeid", "directionid"]
_LOCATION_KEYS = [*CELL_COLUMNS, "routeid", "way"]
_SNAP_CELLS_PER_DEGREE = 800
_AREAS_PER_DEGREE = 100

# Distance penalty for segments opposing a report's heading, used if its direction has no shape.
_WRONG_WAY_PENALTY_M = 100

# Position of (lat, lon) relative to the midpoint of segment s, and its distance from the segment.
_ALONG_TRACK_M = "((lat - s.lat) * s.ahead_per_lat + (lon - s.lon) * s.ahead_per_lon)"
_CROSS_TRACK_M = "((lat - s.lat) * s.aside_per_lat + (lon - s.lon) * s.aside_per_lon)"
_OFFSET_M = f"sqrt(pow({_CROSS_TRACK_M}, 2) + pow(greatest(abs({_ALONG_TRACK_M}) - s.flat_m / 2, 0), 2))"


def infer_shapes(reports: DataFrame) -> DataFrame:
    """Return the vertices of one shape per route and direction, with their cumulative distance.

    Trips are aligned by the fraction of their length travelled, and each vertex is the median
    position of the reports at one stage. Medians are robust to detours and GPS outliers. Truncated
    trips are excluded when complete ones are available. Direction IDs are normalized for case,
    quotes and whitespace, and rare directions get no shape.
    """
    progress = materialize(_compute_trip_progress(reports))
    route_window = Window.partitionBy("routeid")
    typical_lengths = materialize(
        progress.where("closes")
        .groupBy(*_LINE_KEYS)
        .agg(
            F.expr("""coalesce(percentile_approx(if(whole, trip_m, NULL), 0.5),
                            percentile_approx(trip_m, 0.9)) AS usual_m"""),
            F.count_if("whole").alias("whole"),
            F.count("*").alias("trips"),
        )
        .withColumn("most_trips", F.max("trips").over(route_window))
        .where(f"trips >= {MIN_TRIP_SHARE} * most_trips")
        .withColumn("most_whole", F.max("whole").over(route_window))
        .where(f"whole >= {MIN_TRIP_SHARE} * most_whole")
        .selectExpr(*_LINE_KEYS, "usual_m", f"whole >= {MIN_TRIPS_TO_BLEND} AS blended")
    )
    num_stages = f"ceil(usual_m / {VERTEX_SPACING_M})"
    vertices = (
        progress.join(broadcast_if_small(typical_lengths), _LINE_KEYS)
        .where("NOT shaky")
        .where(f"abs(trip_m - usual_m) <= if(blended, {LENGTH_TOLERANCE} * usual_m, 0)")
        .groupBy(
            *_LINE_KEYS, F.expr(f"int(rint(driven_m / trip_m * {num_stages})) AS stage")
        )
        .agg(
            F.percentile_approx("lat", 0.5, 200).alias("lat"),
            F.percentile_approx("lon", 0.5, 200).alias("lon"),
            F.count("*").alias("reports"),
        )
    )
    stage_window = Window.partitionBy(*_LINE_KEYS).orderBy("stage")
    previous = F.lag(F.struct("lat", "lon")).over(stage_window)
    with_previous = _add_corner_vertices(vertices).withColumn("previous", previous)
    return with_previous.select(
        *_LINE_KEYS,
        F.row_number().over(stage_window).alias("vertex_no"),
        "lat",
        "lon",
        F.sum(F.coalesce(geo.distance_m("previous"), F.lit(0)))
        .over(stage_window)
        .alias("along_m"),
        "reports",
    )


def _normalize_direction() -> Column:
    return F.nullif(F.upper(F.regexp_replace("directionid", r"[\s\"']", "")), F.lit(""))


def _add_corner_vertices(vertices: DataFrame) -> DataFrame:
    """Add the street corners that fall between two vertices and would otherwise be cut.

    A corner is the intersection of the extended segments before and after the two vertices. It is
    added only if it is nearby and the shape turns there.
    """
    stage_window = Window.partitionBy(*_LINE_KEYS).orderBy("stage")
    point = F.struct("lat", "lon")
    # a, b, c and d are consecutive vertices; the candidate corner lies between b and c.
    neighbours = {
        name: F.lead(point, i - 1).over(stage_window) for i, name in enumerate("abcd")
    }

    def cross(p: str, q: str, r: str, s: str) -> str:
        """Return SQL for the cross product of the vectors p -> q and r -> s."""
        return f"({q}.lat - {p}.lat) * ({s}.lon - {r}.lon) - ({q}.lon - {p}.lon) * ({s}.lat - {r}.lat)"

    def length(p: str, q: str) -> str:
        return f"hypot({q}.lat - {p}.lat, {q}.lon - {p}.lon)"

    intersections = vertices.withColumns(neighbours).selectExpr(
        "*",
        f"try_divide({cross('b', 'c', 'c', 'd')}, {cross('a', 'b', 'c', 'd')}) AS past_b",
        f"try_divide({cross('a', 'b', 'b', 'c')}, {cross('a', 'b', 'c', 'd')}) AS before_c",
        """struct(lat + past_b * (lat - a.lat) AS lat,
                  lon + past_b * (lon - a.lon) AS lon) AS corner""",
    )
    detour_ratio = f"try_divide({length('b', 'corner')} + {length('corner', 'c')}, {length('b', 'c')})"
    is_corner = f"past_b > 0 AND before_c > 0 AND {detour_ratio} BETWEEN 1.05 AND 1.6"
    stacked = intersections.selectExpr(
        *_LINE_KEYS,
        f"""stack(2, 2 * stage, lat, lon, reports, true,
                     2 * stage + 1, corner.lat, corner.lon, 0L, {is_corner})
            AS (stage, lat, lon, reports, kept)""",
    )
    return stacked.where("kept").drop("kept")


def _compute_trip_progress(reports: DataFrame) -> DataFrame:
    """Return the distance driven and total trip length, in metres, per report of a moving trip.

    A report is flagged ``shaky`` if there is a position jump immediately before or after it.
    """
    trip_reports = trips.filter_trip_reports(
        filter_valid_positions(reports).withColumn(
            "directionid", _normalize_direction()
        )
    )
    order = vehicle_order(trip_reports)
    jump_flags = {
        f"jump_{side}": F.coalesce(implied_kph(side) > TOP_SPEED_KPH, F.lit(False))
        for side in ("previous", "following")
    }
    steps = trips.with_trip_boundaries(trip_reports, order, "lat", "lon").withColumns(
        {**jump_flags, "step_m": geo.distance_m("previous")}
    )
    step_distance = F.expr(
        f"if(opens OR jump_previous OR step_m <= {_JITTER_M}, 0L, bigint(step_m))"
    )
    start = F.expr("if(opens, struct(odometer, after_turn), NULL)")
    finish = F.expr("if(closes, struct(odometer, before_turn), NULL)")
    steps = order.with_running_sum(steps, "odometer", step_distance)
    steps = order.with_filled(steps, "start", start)
    steps = order.with_filled(steps, "finish", finish, backwards=True)
    return steps.selectExpr(
        *_LINE_KEYS,
        "lat",
        "lon",
        "closes",
        "jump_previous OR jump_following AS shaky",
        "odometer - start.odometer AS driven_m",
        "finish.odometer - start.odometer AS trip_m",
        "start.after_turn AND finish.before_turn AS whole",
    ).where(f"trip_m >= {2 * VERTEX_SPACING_M}")


def snap_to_shapes(reports: DataFrame, shapes: DataFrame) -> DataFrame:
    """Snap each report with a position to the nearest point on its shape.

    If a report's direction has no shape, fall back to the route's shape that best matches its
    position and heading, or to nulls if the route has none. Candidate segments are precomputed per
    shape and small map cell, so each report is compared with only a few segments.
    """
    segments = materialize(_build_segments(shapes))
    # Wrap the direction in a struct to make the join null-safe.
    direction_key = F.struct(_normalize_direction().alias("directionid"))
    keyed_reports = with_map_cell(reports, _SNAP_CELLS_PER_DEGREE).withColumn(
        "way", direction_key
    )
    locations = materialize(
        _join_candidate_lines(
            keyed_reports.select(*_LOCATION_KEYS).distinct(), segments
        )
    )
    num_fields = len(segments.schema["s"].dataType)
    segment_lookup = broadcast_if_small(segments, segments.count() * num_fields)
    candidates = materialize(_candidates(locations, segment_lookup))
    num_values = (
        candidates.agg(
            F.sum(len(_LOCATION_KEYS) + num_fields * F.size("segments"))
        ).first()[0]
        or 0
    )
    is_wrong_way = """NOT way.directionid <=> s.line AND heading BETWEEN 0 AND 359 AND
        s.north * cos(radians(heading)) + s.east * cos(radians(lat)) * sin(radians(heading)) < 0"""
    match_cost = f"{_OFFSET_M} + if({is_wrong_way}, {_WRONG_WAY_PENALTY_M}, 0)"
    return (
        keyed_reports.join(
            broadcast_if_small(candidates, num_values), _LOCATION_KEYS, "left"
        )
        .withColumn("misfits", F.expr(f"transform(segments, s -> {match_cost})"))
        .withColumn("best", F.expr("int(array_position(misfits, array_min(misfits)))"))
        .withColumn("s", F.expr("element_at(segments, best)"))
        .withColumn(
            "share",
            F.expr(f"greatest(-0.5D, least({_ALONG_TRACK_M} / s.flat_m, 0.5D))"),
        )
        .selectExpr(
            "record_id",
            "id",
            *_LINE_KEYS,
            "event_time",
            "s.line AS shape_directionid",
            "s.vertex_no AS segment_no",
            "s.lat + share * s.north AS shape_lat",
            "s.lon + share * s.east AS shape_lon",
            "s.along_m + (share + 0.5D) * s.length_m AS along_m",
            "s.shape_m",
            f"{_OFFSET_M} AS offset_m",
        )
    )


def _build_segments(shapes: DataFrame) -> DataFrame:
    """Build a struct ``s`` per segment with its midpoint, planar extent and direction."""
    line_window = Window.partitionBy(*_LINE_KEYS)
    window_columns = {
        "next": F.lead(F.struct("lat", "lon", "along_m")).over(
            line_window.orderBy("vertex_no")
        ),
        "shape_m": F.max("along_m").over(line_window),
    }
    projected = shapes.withColumns(window_columns).selectExpr(
        "*",
        f"{METRES_PER_DEGREE}D AS lat_m",
        "lat_m * cos(radians(lat)) AS lon_m",
        "next.lat - lat AS north",
        "next.lon - lon AS east",
        "hypot(north * lat_m, east * lon_m) AS flat_m",
    )
    return projected.where("flat_m > 0").selectExpr(
        "routeid",
        "directionid AS line",
        f"max(flat_m) OVER (PARTITION BY {', '.join(_LINE_KEYS)}) AS longest_m",
        """struct(vertex_no, lat + north / 2 AS lat, lon + east / 2 AS lon, north, east, flat_m,
                  directionid AS line, along_m, next.along_m - along_m AS length_m, shape_m,
                  north * lat_m * lat_m / flat_m AS ahead_per_lat,
                  east * lon_m * lon_m / flat_m AS ahead_per_lon,
                  east * lon_m * lat_m / flat_m AS aside_per_lat,
                  -north * lat_m * lon_m / flat_m AS aside_per_lon) AS s""",
    )


def _join_candidate_lines(locations: DataFrame, segments: DataFrame) -> DataFrame:
    """Pair each location with its direction's ``line``, falling back to all lines of its route."""
    route_lines = segments.groupBy("routeid").agg(F.collect_set("line").alias("lines"))
    lines = "if(array_contains(lines, way.directionid), array(way.directionid), lines)"
    return locations.join(route_lines, "routeid").selectExpr(
        *_LOCATION_KEYS, f"explode({lines}) AS line"
    )


def _candidates(locations: DataFrame, segments: DataFrame) -> DataFrame:
    """Collect the candidate segments for each location.

    A candidate is at most one cell diagonal further from the cell centre than its line's nearest
    segment. Locations are joined to segments whose midpoint is in the same or an adjacent map area.
    The whole line is searched only when a nearer segment could lie outside those areas.
    """
    cell_centres = locations.selectExpr(
        "*",
        f"(cell_y + 0.5D) / {_SNAP_CELLS_PER_DEGREE} AS lat",
        f"(cell_x + 0.5D) / {_SNAP_CELLS_PER_DEGREE} AS lon",
    )
    diagonal_m = 2**0.5 * METRES_PER_DEGREE / _SNAP_CELLS_PER_DEGREE
    line_keys = ["routeid", "line"]
    location_keys = [*_LOCATION_KEYS, "line"]

    def area_id(prefix: str, north: int = 0, east: int = 0) -> Column:
        y, x = (
            f"floor({prefix}{axis} * {_AREAS_PER_DEGREE})" for axis in ("lat", "lon")
        )
        return geo.encode_cell_id(f"{y} + {north}", f"{x} + {east}")

    def filter_nearest(pairs: DataFrame) -> DataFrame:
        radius = (
            F.min(F.expr(_OFFSET_M)).over(Window.partitionBy(*location_keys))
            + diagonal_m
        )
        return pairs.withColumn("reach_m", radius).where(f"{_OFFSET_M} <= reach_m")

    nearby_areas = F.array(
        *(area_id("s.", north, east) for north in (-1, 0, 1) for east in (-1, 0, 1))
    )
    segments_by_area = segments.withColumn("area", F.explode(nearby_areas))
    area_width_m = f"{METRES_PER_DEGREE / _AREAS_PER_DEGREE}D * cos(radians(lat))"
    local_matches = filter_nearest(
        cell_centres.withColumn("area", area_id("")).join(
            segments_by_area, [*line_keys, "area"]
        )
    )
    resolved = materialize(
        local_matches.where(f"reach_m + longest_m / 2 < {area_width_m}").select(
            *location_keys, "s"
        )
    )
    fallback_matches = filter_nearest(
        cell_centres.join(resolved, location_keys, "left_anti").join(
            segments, line_keys
        )
    )
    matches = resolved.unionByName(fallback_matches.select(*location_keys, "s"))
    return matches.groupBy(*_LOCATION_KEYS).agg(
        F.sort_array(F.collect_list("s")).alias("segments")
    )
