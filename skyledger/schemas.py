"""Schemas of the input tables and the prepared weather data."""

from __future__ import annotations

from collections.abc import Mapping

# The seven measures, in the column order of the prepared weather file.
MEASURES = (
    "precipitation_hours",
    "temperature_2m_mean",
    "temperature_2m_max",
    "evapotranspiration",
    "shortwave_radiation",
    "sunshine_duration",
    "wind_speed_max",
)
MEASURE_FIELDS = dict.fromkeys(MEASURES, "double")

# Schema of a raw observation file, in column order.
OBSERVATION_FIELDS = {
    "location_id": "string",
    "date": "string",
    "weather_code": "int",
    "temperature_2m_max": "double",
    "temperature_2m_min": "double",
    "temperature_2m_mean": "double",
    "relative_humidity": "int",
    "sea_level_pressure": "double",
    "cloud_cover": "int",
    "sunshine_duration": "double",
    "daylight_duration": "double",
    "precipitation_sum": "double",
    "snowfall_sum": "double",
    "precipitation_hours": "double",
    "wind_speed_max": "double",
    "wind_gusts_max": "double",
    "wind_direction": "int",
    "shortwave_radiation": "double",
    "evapotranspiration": "double",
    "remark": "string",
}
READINGS = tuple(
    name for name, dtype in OBSERVATION_FIELDS.items() if dtype != "string"
)

# Schema of a location file, in column order.
LOCATION_FIELDS = {
    "location_id": "string",
    "latitude": "double",
    "longitude": "double",
    "elevation": "int",
    "utc_offset_seconds": "int",
    "timezone": "string",
    "timezone_abbreviation": "string",
    "city_name": "string",
}

# Schema of a prepared weather file, in column order.
PREPARED_FIELDS = {
    "district": "string",
    "year": "int",
    "month": "int",
    **MEASURE_FIELDS,
}

FEED_FIELDS = {
    "message_id": "bigint",
    "sent_at": "timestamp",
    "kind": "string",
    "location_id": "string",
    "date": "string",
    **MEASURE_FIELDS,
}

LINE_FIELDS = {
    "file_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
}

TABLE_FIELDS = {
    "observations": {"row_no": "bigint", **OBSERVATION_FIELDS},
    "locations": {"row_no": "bigint", **LOCATION_FIELDS},
    "observation_feed": FEED_FIELDS,
    "upload_lines": LINE_FIELDS,
    "partner_lines": LINE_FIELDS,
}


def get_field_positions(fields: Mapping[str, str]) -> dict[str, int]:
    """Map each field name to its zero-based position in a record."""
    return {name: position for position, name in enumerate(fields)}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
