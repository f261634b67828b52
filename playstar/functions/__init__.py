"""Column expressions built only from Spark's built-in functions, so they
stay inside whole-stage code generation."""

from playstar.functions.keys import concat_key, surrogate_key
from playstar.functions.text import blank_to_null, empty_to_null, is_blank, normalize_text
from playstar.functions.timecols import (
    calendar_parts,
    day_of_week_sunday0,
    from_epoch_ms,
    iso_week_monday,
    to_epoch_ms,
    utc_date_of_ms,
)

__all__ = [
    "blank_to_null", "calendar_parts", "concat_key", "day_of_week_sunday0", "empty_to_null",
    "from_epoch_ms", "is_blank", "iso_week_monday", "normalize_text", "surrogate_key",
    "to_epoch_ms", "utc_date_of_ms",
]
