"""Column expressions shared by the operators; all are built-in Spark functions."""

from fleetlake.functions.text import UNICODE_SPACES, canonical_vin, unicode_trim
from fleetlake.functions.gear import decode_gear, reads_as_number
from fleetlake.functions.time import date_hour_label, utc_date, utc_hour, utc_hour_start_ms
from fleetlake.functions.geo import great_circle_km, position_class

__all__ = [
    "UNICODE_SPACES",
    "canonical_vin",
    "unicode_trim",
    "decode_gear",
    "reads_as_number",
    "date_hour_label",
    "utc_date",
    "utc_hour",
    "utc_hour_start_ms",
    "great_circle_km",
    "position_class",
]
