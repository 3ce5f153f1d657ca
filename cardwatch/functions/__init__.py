"""Column expressions shared by the batch and streaming jobs.

Every function here returns a ``pyspark.sql.Column`` built from Spark built-ins, so the work stays
inside whole-stage code generation; none of them runs Python per row.
"""

from cardwatch.functions.geo import EARTH_RADIUS_KM, haversine_km
from cardwatch.functions.numbers import NUMBER_PATTERN, is_number, java_double_text, java_float_text
from cardwatch.functions.text import code_points, line_has_words, line_words
from cardwatch.functions.times import (
    format_minute,
    lenient_timestamp,
    minutes_between,
    seconds_between,
    strict_timestamp,
    utc_date,
)
from cardwatch.functions.travel import implied_speed_kmh, pair_label

__all__ = [
    "EARTH_RADIUS_KM",
    "NUMBER_PATTERN",
    "code_points",
    "format_minute",
    "haversine_km",
    "implied_speed_kmh",
    "is_number",
    "java_double_text",
    "java_float_text",
    "lenient_timestamp",
    "line_has_words",
    "line_words",
    "minutes_between",
    "pair_label",
    "seconds_between",
    "strict_timestamp",
    "utc_date",
]
