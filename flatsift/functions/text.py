"""Column expressions for matching and normalizing free text."""

import re
import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    replace,
    substring_index,
    translate,
    trim,
)

NBSP = "\N{NO-BREAK SPACE}"

# Lowercase accented Latin letters and their unaccented equivalents.
_ACCENTED = "".join(
    c
    for c in map(chr, range(0xE0, 0x180))
    if c.islower() and unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine `conditions` with OR, or return false if empty. Builds a balanced tree to limit expression depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def replace_nbsp(text: Column) -> Column:
    """Replace non-breaking spaces, which portals put between a number and its unit, with regular spaces."""
    return replace(text, lit(NBSP), lit(" "))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains any of `substrings` (case-sensitive)."""
    return any_of([text.contains(substring) for substring in substrings])


def contains_any_ignore_case(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether `text` contains any of `phrases`, ignoring case but not accents. Returns null for null text.

    This runs on every description, so it avoids creating a lowercase copy: the regex scans for the first
    letter in either case and only then matches the rest case-insensitively.
    """
    patterns = []
    for phrase in phrases:
        if not phrase:
            raise ValueError("cannot search for an empty phrase")
        first_chars = {
            char
            for char in (phrase[0], phrase[0].lower(), phrase[0].upper())
            if len(char) == 1
        }
        patterns.append(
            f"[{re.escape(''.join(sorted(first_chars)))}](?iu:{re.escape(phrase[1:])})"
        )
    return text.rlike("|".join(patterns) or r"\A(?!)")


def has_digit(text: Column) -> Column:
    """Check whether `text` contains an ASCII digit. In an address, this indicates a specific building."""
    return text.rlike("[0-9]")


def field_at(text: Column, separator: str, position: int) -> Column:
    """Return the delimited field at the 1-based `position`, or '' past the last field. Faster than `split_part`."""
    padded = concat(text, lit(separator * (position - 1)))
    return substring_index(substring_index(padded, separator, position), separator, -1)


def portal_of(url: Column) -> Column:
    """The second label of the host name: "alpha" for https://www.alpha.example/1; '' if there is none."""
    return field_at(field_at(url, "/", 3), ".", 2)


def room_count(text: Column) -> Column:
    """Extract the room count from the first layout in `text`, such as "2+kk" or "3+1", or null if there is none."""
    return F.substring(regexp_substr(text, lit(r"(?i)[1-9]\+(?:kk|1)")), 1, 1).cast(
        "int"
    )


def folded(text: Column) -> Column:
    """Normalize `text` to lowercase, unaccented alphanumeric words separated by single spaces."""
    unaccented = translate(
        regexp_replace(lower(text), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]++", " "))
