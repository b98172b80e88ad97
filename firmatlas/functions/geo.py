"""Geospatial distance expressions. A point is a struct with ``longitude`` and ``latitude`` in degrees."""

EARTH_RADIUS_KM = 6371.0088


def haversine_km(start: str, end: str) -> str:
    lat_term = f"pow(sin(radians({end}.latitude - {start}.latitude) / 2), 2)"
    lon_term = f"pow(sin(radians({end}.longitude - {start}.longitude) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({start}.latitude)) * cos(radians({end}.latitude)) * {lon_term}"
    return f"(2 * {EARTH_RADIUS_KM}D * atan2(sqrt(abs({haversine})), sqrt(abs(1 - ({haversine})))))"


def to_cartesian_km(point: str) -> tuple[str, str, str]:
    """Convert a point to Earth-centred x, y and z. A grid on these has no edge cases at the antimeridian or poles."""
    latitude = f"radians({point}.latitude)"
    longitude = f"radians({point}.longitude)"
    return (
        f"{EARTH_RADIUS_KM}D * cos({latitude}) * cos({longitude})",
        f"{EARTH_RADIUS_KM}D * cos({latitude}) * sin({longitude})",
        f"{EARTH_RADIUS_KM}D * sin({latitude})",
    )
