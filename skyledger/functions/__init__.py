"""Column expressions used by the operators. All run inside the JVM except
``decode_html_entities``, an Arrow-batched pandas UDF."""

from skyledger.functions.text import strip_unicode, normalize_text, decode_html_entities
from skyledger.functions.numbers import parse_number, NUMBER_PATTERN
from skyledger.functions.dates import parse_us_datetime, parse_us_date, floor_to_hour, lag_days
from skyledger.functions.geo import haversine_km, unit_vector, EARTH_RADIUS_KM
from skyledger.functions.rounding import round_exact, round_half_even, round_half_up
from skyledger.functions.lookup import map_values

__all__ = [
    "strip_unicode", "normalize_text", "decode_html_entities", "parse_number",
    "NUMBER_PATTERN", "parse_us_datetime", "parse_us_date", "floor_to_hour", "lag_days",
    "haversine_km", "unit_vector", "EARTH_RADIUS_KM", "round_exact", "round_half_even",
    "round_half_up", "map_values",
]
