"""Title and event-code functions of the wash.

A title is pipe-separated: device head, section, ..., video name. Segments are the non-empty runs
between pipes, so ``a||b`` has two segments and a leading pipe adds none. The video name is the
text after the last pipe and may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEP = "|"
SEGMENT_RE = "[^|]+"

# The player event code that marks a video start.
START_CODE = "206"

# Platform rules, tested in this order against the normalised head: (pattern, platform).
PLATFORM_RULES = (("IPHONE", "IPHONE"), ("APP", "APP"), ("ANDROID", "ANDROID"), ("NEWS", "DESKTOP"))
UNKNOWN = "UNKNOWN"
# A section whose normalised text starts with this marks a live site.
LIVE = "LIVE"


def segments(title: Column) -> Column:
    """Array of the non-empty runs between pipes (null for a null title)."""
    return F.regexp_extract_all(title, F.lit(SEGMENT_RE), 0)


def nth_segment(title: Column, n: int) -> Column:
    """The n-th (1-based) non-empty segment, or null when there are fewer."""
    return F.try_element_at(segments(title), F.lit(n))


def normalize_token(s: Column) -> Column:
    """Trim spaces (U+0020 only; tabs stay) and upper-case."""
    return F.upper(F.trim(s))


def head_segment(title: Column) -> Column:
    """First segment with spaces trimmed, case kept; null when the title has no segment."""
    return F.trim(nth_segment(title, 1))


def full_match(s: Column, pattern: str) -> Column:
    """Regex match of the whole string (``rlike`` alone matches anywhere)."""
    return s.rlike(r"\A(?:" + pattern + r")\z")


def match_count(s: Column, pattern: str) -> Column:
    """Number of non-overlapping regex matches."""
    return F.regexp_count(s, F.lit(pattern))


def has_sections(title: Column, require_sep: bool = True) -> Column:
    """True when the title holds a pipe; null titles never pass (null, dropped by a filter).

    ``require_sep=False`` reads the section test as always true for non-null titles.
    """
    if require_sep:
        return title.contains(SEP)
    return title.isNotNull()


def is_video_start(events: Column, exact: bool = False) -> Column:
    """True when the event codes mark a video start; null events never pass (the test is null,
    which a filter drops; plain predicates keep it pushable to the Parquet scan).

    The default is a substring test, so ``1206`` and ``2060`` count. ``exact=True`` needs one
    comma-separated code equal to 206.
    """
    if exact:
        return F.array_contains(F.split(events, ","), F.lit(START_CODE))
    return events.contains(START_CODE)


def classify_platform(title: Column, anchored: bool = True) -> Column:
    """Platform from the first segment: rules tested in order, whole-value match by default."""
    return platform_of_head(normalize_token(nth_segment(title, 1)), anchored)


def platform_of_head(head: Column, anchored: bool = True) -> Column:
    """Platform of an already normalised first segment."""
    result = None
    for pattern, platform in PLATFORM_RULES:
        test = (head == F.lit(pattern)) if anchored else head.contains(pattern)
        result = F.when(test, F.lit(platform)) if result is None else result.when(test, F.lit(platform))
    return result.otherwise(F.lit(UNKNOWN))


def classify_site(title: Column, fallback: str = UNKNOWN) -> Column:
    """LIVE when the normalised second segment starts with LIVE, else ``fallback``."""
    return site_of_section(normalize_token(nth_segment(title, 2)), fallback)


def site_of_section(section: Column, fallback: str = UNKNOWN, anchored: bool = True) -> Column:
    """Site of an already normalised second segment."""
    is_live = section.startswith(LIVE) if anchored else section.contains(LIVE)
    return F.when(is_live, F.lit(LIVE)).otherwise(F.lit(fallback))


def video_name(title: Column) -> Column:
    """Text after the last pipe (the whole title without one), spaces trimmed, case kept."""
    return F.trim(F.substring_index(title, SEP, -1))
