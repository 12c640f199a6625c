"""Column expressions used across the operators. All are native Spark expressions."""

from chartlake.functions.columns import (
    characters_text,
    compact_number,
    countdown_label,
    date_label,
    duration_label,
    episode_key,
    image_url,
    movement_label,
    or_dash,
    pad2,
    ratio_label,
    role_label,
    safe_double,
    season_key,
    short_text,
    type_label,
    unified_runtime,
    utc_date,
    valid_date,
)
