"""Column functions: plain ``Column -> Column`` building blocks, all built-in Spark expressions."""

from starload.functions.text import (
    SEP, SEGMENT_RE, full_match, has_sections, match_count, normalize_token, nth_segment,
    segments, is_video_start, classify_platform, classify_site, video_name, head_segment,
)
from starload.functions.times import (
    ISO_FORMAT, parse_event_time, minute_key, hour_of, day_of, epoch_micros, lag_seconds,
    epoch_millis_to_ntz, format_seconds,
)
