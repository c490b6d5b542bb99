"""Geospatial expressions for positions, distances and grids. Coordinate columns are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195

# The default grid cell is about 550 metres from north to south.
CELLS_PER_DEGREE = 200
CELL_COLUMNS = ("cell_y", "cell_x")


def is_valid_position() -> Column:
    """Check that lat and lon are in range and not (0, 0), which indicates no GPS fix."""
    return F.expr(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)"
    )


def distance_m(other: str) -> Column:
    """Return the haversine distance in metres from lat and lon to the struct column ``other``."""
    haversine = (
        f"pow(sin(radians({other}.lat - lat) / 2), 2) + "
        f"cos(radians(lat)) * cos(radians({other}.lat)) * "
        f"pow(sin(radians({other}.lon - lon) / 2), 2)"
    )
    # For antipodal points, rounding error can push the sine above 1, where asin returns NaN.
    return F.expr(f"{2 * EARTH_RADIUS_M} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def map_cell(cells_per_degree: int = CELLS_PER_DEGREE) -> dict[str, Column]:
    """Return the cell_y and cell_x grid columns for a valid position."""
    return {
        "cell_y": F.expr(f"try_cast(floor(lat * {cells_per_degree}) AS INT)"),
        "cell_x": F.expr(f"try_cast(floor(lon * {cells_per_degree}) AS INT)"),
    }


def encode_cell_id(cell_y: str = "cell_y", cell_x: str = "cell_x") -> Column:
    """Encode a cell as a bigint that sorts like (cell_y, cell_x), for use as a graph node ID."""
    return F.expr(f"shiftleft(bigint({cell_y}), 32) + ({cell_x}) + {1 << 31}")


def position_cell_id(cells_per_degree: int) -> Column:
    """Return the cell ID of the row's position, or null if the position is invalid."""
    cell_id = encode_cell_id(
        f"floor(lat * {cells_per_degree})", f"floor(lon * {cells_per_degree})"
    )
    return F.when(is_valid_position(), cell_id)


def decode_cell_id(
    cell_id: str, output_cols: tuple[str, str] = CELL_COLUMNS
) -> list[Column]:
    """Decode an ID from ``encode_cell_id`` into its two grid columns."""
    return [
        F.expr(f"int(shiftright({cell_id}, 32)) AS {output_cols[0]}"),
        F.expr(f"int(pmod({cell_id}, {1 << 32}) - {1 << 31}) AS {output_cols[1]}"),
    ]


def surrounding_cells() -> Column:
    """Return an array of the row's cell and its eight neighbours."""
    cells = [
        f"named_struct('cell_y', cell_y + {dy}, 'cell_x', cell_x + {dx})"
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    ]
    return F.expr(f"array({', '.join(cells)})")


def ecef_point() -> Column:
    """Convert the position to Earth-centred, Earth-fixed (ECEF) coordinates (x, y, z) in metres.

    A cubic grid in this space is continuous across the antimeridian and undistorted at the poles.
    """
    return F.expr(
        f"named_struct('x', {EARTH_RADIUS_M} * cos(radians(lat)) * cos(radians(lon)), "
        f"'y', {EARTH_RADIUS_M} * cos(radians(lat)) * sin(radians(lon)), "
        f"'z', {EARTH_RADIUS_M} * sin(radians(lat)))"
    )


def _encode_cube_id(x: str, y: str, z: str, side_m: float) -> str:
    """Pack three cube indexes into a bigint; 21 bits each suffice for sides of at least 7 metres."""
    index_x, index_y, index_z = (f"floor(({axis}) / {side_m}D)" for axis in (x, y, z))
    return f"shiftleft({index_x}, 42) + shiftleft({index_y}, 21) + {index_z}"


def containing_cube_id(point: str, side_m: float) -> Column:
    """Return the ID of the cube that contains an ``ecef_point``."""
    return F.expr(_encode_cube_id(f"{point}.x", f"{point}.y", f"{point}.z", side_m))


def cube_ids_within(point: str, radius_m: float, side_m: float) -> Column:
    """Return the IDs of the 1 to 8 cubes that may lie within ``radius_m`` of an ``ecef_point``."""
    if side_m < 2 * radius_m:
        raise ValueError("the side of a cube must be at least twice the radius")
    offsets = (-radius_m, radius_m)
    corner_ids = [
        _encode_cube_id(
            f"{point}.x + {dx}D", f"{point}.y + {dy}D", f"{point}.z + {dz}D", side_m
        )
        for dx in offsets
        for dy in offsets
        for dz in offsets
    ]
    return F.expr(f"array_distinct(array({', '.join(corner_ids)}))")
