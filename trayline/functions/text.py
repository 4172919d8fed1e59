"""Column expressions for parsing and normalising text in point-of-sale (POS) exports."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    get,
    instr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ASCII_SPACE = "".join(filter(str.isascii, WHITE_SPACE))

# POS exports format items as "Group - Name" and categories as "Main > Sub".
GROUP_SEPARATOR = " - "
LEVEL_SEPARATOR = ">"

# No character beyond the first two Unicode planes decomposes into ASCII.
_END_OF_SECOND_PLANE = 0x20000
_END_OF_LATIN = "\u0250"


def strip_whitespace(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` would leave tabs and no-break spaces."""
    # Spark scans the whole trim set at each end, so use the smaller set for ASCII text.
    return btrim(text, when(_is_ascii(text), _ASCII_SPACE).otherwise(WHITE_SPACE))


def split_item_name(
    text: Column, separator: str = GROUP_SEPARATOR
) -> tuple[Column, Column]:
    """Split into untrimmed menu group and item name. Without a separator, both are the input."""
    return _split_once(text, separator)


def split_category(
    text: Column, separator: str = LEVEL_SEPARATOR
) -> tuple[Column, Column]:
    """Split into trimmed main category and remaining levels. A single level is used for both."""
    main_category, sub_category = _split_once(text, separator)
    return strip_whitespace(main_category), strip_whitespace(sub_category)


def split_category_leaf(
    text: Column, separator: str = LEVEL_SEPARATOR
) -> tuple[Column, Column]:
    """Return the first and last levels of a category, untrimmed."""
    return substring_index(text, separator, 1), substring_index(text, separator, -1)


def normalize_flag(text: Column) -> Column:
    """Trim and lowercase a yes/no flag."""
    return lower(strip_whitespace(text))


def parse_yes_flag(text: Column) -> Column:
    """Return true for "yes", ignoring case and padding, and false otherwise, including for null."""
    return normalize_flag(text).eqNullSafe("yes")


def fold_accents(text: Column) -> Column:
    """Decompose to Unicode NFKD and keep the ASCII part, so "Entrée" becomes "Entree".

    Spark has no Unicode normalisation function, but the ASCII part of a decomposition does not
    depend on neighbouring characters. A per-character lookup therefore gives the same result
    without a Python UDF. Accented Latin letters, the common case, need only a ``translate``.
    """
    ascii_map = _build_ascii_folding_map()
    source_chars = lit("".join(ascii_map))
    replacements = split(lit("\n".join(ascii_map.values())), "\n")

    def fold_segment(segment: Column) -> Column:
        replacement = get(replacements, instr(source_chars, segment) - 1)
        return when(_is_ascii(segment), segment).otherwise(replacement)

    segments = regexp_extract_all(text, lit(r"\p{ASCII}+|\P{ASCII}"), 0)
    latin_chars = [
        char for char in ascii_map if char < _END_OF_LATIN and len(ascii_map[char]) == 1
    ]
    unaccented = translate(
        text, "".join(latin_chars), "".join(map(ascii_map.get, latin_chars))
    )
    return (
        when(_is_ascii(text), text)
        .when(_is_ascii(unaccented), unaccented)
        .otherwise(array_join(transform(segments, fold_segment), ""))
    )


def normalize_name(name: Column) -> Column:
    """Reduce a name to lowercase ASCII letters and digits, for matching spelling variants."""
    return regexp_replace(lower(fold_accents(name)), "[^a-z0-9]", "")


def _split_once(text: Column, separator: str) -> tuple[Column, Column]:
    position = instr(text, separator)
    remainder = when(position > 0, substr(text, position + len(separator))).otherwise(
        text
    )
    return substring_index(text, separator, 1), remainder


def _is_ascii(text: Column) -> Column:
    return octet_length(text) == length(text)


@cache
def _build_ascii_folding_map() -> dict[str, str]:
    """Map each non-ASCII character to the ASCII part of its NFKD decomposition, if it has one."""
    characters = filter(
        unicodedata.decomposition, map(chr, range(0x80, _END_OF_SECOND_PLANE))
    )
    decomposed = ((char, unicodedata.normalize("NFKD", char)) for char in characters)
    replacements = (
        (char, "".join(filter(str.isascii, parts))) for char, parts in decomposed
    )
    return {char: replacement for char, replacement in replacements if replacement}
