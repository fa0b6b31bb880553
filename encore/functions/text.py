"""Text keys derived from log values: platform, state, normalised names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.cleaning import col_

# Platform read from a client string: the first substring that occurs, in
# this order, names the platform (case-sensitive).
PLATFORM_MARKERS = (
    ("iPhone", "iPhone"),
    ("iPad", "iPad"),
    ("Android", "Android"),
    ("Windows", "Windows"),
    ("Macintosh", "Mac"),
    ("Linux", "Linux"),
)


def platform_of(user_agent: Column | str) -> Column:
    """Client platform from a user-agent string; ``other`` if none matches, ``unknown`` for null."""
    ua = col_(user_agent)
    expr = F.when(ua.isNull(), F.lit("unknown"))
    for marker, name in PLATFORM_MARKERS:
        expr = expr.when(ua.contains(marker), F.lit(name))
    return expr.otherwise(F.lit("other"))


def state_of(location: Column | str) -> Column:
    """Text after the last ``', '`` of a location, or null when there is none."""
    loc = col_(location)
    return F.when(
        loc.isNotNull() & loc.contains(", "),
        F.substring_index(loc, ", ", -1),
    )


def _lower(text: Column) -> Column:
    """Every character in lower case by itself; ``lower`` writes a sigma at a word's end in another way."""
    return F.lower(F.translate(text, "Σ", "σ"))


def loose_text_key(c: Column | str) -> Column:
    """Comparison key that ignores case and surrounding white space."""
    return _lower(F.regexp_replace(col_(c), r"^\s+|\s+$", ""))


def normalised_artist_name(name: Column | str) -> Column:
    """Artist name for entity matching.

    Cuts everything from the first ``' feat. '`` (any case), trims white
    space at both ends, collapses inner runs of white space to one space and
    lower-cases; an empty result is null.
    """
    n = col_(name)
    cut = F.regexp_replace(n, r"(?is) feat\. .*$", "")
    collapsed = F.regexp_replace(F.regexp_replace(cut, r"^\s+|\s+$", ""), r"\s+", " ")
    lowered = _lower(collapsed)
    return F.when(lowered != "", lowered)
