"""Text normalization for comparing values across sources."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    translate,
    trim,
    unhex,
)

# The Angstrom sign is the last character whose canonical decomposition starts with a-z or A-Z.
_LAST_DECOMPOSING_LETTER = 0x212B


def trimmed_lower(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces."""
    return lower(trim(text))


def tokenize(text: Column | str) -> Column:
    """Split text into an array of lowercase alphanumeric tokens, preserving accents."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def normalize_words(text: Column | str) -> Column:
    """Tokenize text and join the tokens with single spaces."""
    return array_join(tokenize(text), " ")


def normalize_ascii(text: Column | str) -> Column:
    """Normalize text to lowercase ASCII alphanumeric tokens separated by single spaces.

    For example, 'Saint-Œstrézac' becomes 'saint oestrezac'.
    """
    unaccented = regexp_replace(
        translate(text, *_build_accent_translation()), r"\p{M}", ""
    )
    lowercased = replace(lower(unaccented), lit("œ"), lit("oe"))
    return trim(regexp_replace(lowercased, "[^a-z0-9]+", " "))


def pad_with_spaces(text: Column | str) -> Column:
    """Add a space at both ends so substring checks only match whole words."""
    return concat(lit(" "), text, lit(" "))


def matches_wildcards(text: Column | str, pattern: Column | str) -> Column:
    """Check whether any substring of `text` matches a LIKE-style pattern.

    % matches any sequence and _ matches one character. There is no escape character. Each
    %-delimited segment is matched atomically at its first occurrence, which avoids the exponential
    backtracking of a plain LIKE without missing any matches.
    """
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    regex_body = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    return regexp_like(text, concat(lit(r"(?s)\A(?>.*?"), regex_body, lit(")")))


def fingerprint(*cols: Column | str) -> Column:
    """Hash named columns with SHA-256 so wide rows can be compared without shuffling them.

    Nulls compare equal to each other and differ from empty strings.
    """
    return unhex(sha2(to_json(struct(*cols)), 256))


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build `translate` arguments that strip accents, since Spark lacks Unicode decomposition."""
    base_letters = {}
    for char in map(chr, range(0x80, _LAST_DECOMPOSING_LETTER + 1)):
        base = unicodedata.normalize("NFD", char)[0]
        if base.isascii() and base.isalpha():
            base_letters[char] = base
    return "".join(base_letters), "".join(base_letters.values())
