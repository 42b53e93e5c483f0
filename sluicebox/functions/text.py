"""Tokenization, keyword matching, hashtag extraction and text length."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    encode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    rtrim,
    shiftright,
    sort_array,
    split,
    transform,
    when,
)

WORD_CHARACTERS = r"\p{L}\p{N}_"
# Match a "#" that is not part of a word or HTML entity, then a word with at least one letter.
HASHTAG_PATTERN = (
    rf"(?:\A|[^{WORD_CHARACTERS}&])#([\p{{N}}_]*+\p{{L}}[{WORD_CHARACTERS}]*+)"
)


def is_non_empty(text: Column) -> Column:
    """Check whether ``text`` is non-empty. Null input gives null, so filters also drop nulls."""
    return text != ""


def tokenize(text: Column) -> Column:
    """Trim trailing spaces and split on each single space.

    Case is preserved. Leading or repeated spaces yield empty tokens; blank text yields no tokens.
    """
    trimmed = rtrim(text)
    return when(trimmed == "", array()).otherwise(split(trimmed, " "))


def _keyword_pattern(keywords: Sequence[str]) -> str:
    if not keywords:
        raise ValueError("at least one keyword is needed")
    alternatives = "|".join(re.escape(keyword) for keyword in keywords)
    return rf"(?:\A|[^{WORD_CHARACTERS}])((?i:{alternatives}))(?![{WORD_CHARACTERS}])"


def mentions(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether ``text`` contains any keyword as a whole word (ASCII case-insensitive)."""
    return text.rlike(_keyword_pattern(keywords))


def matched_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """Return the distinct keywords found in ``text``, lowercased and sorted."""
    matches = regexp_extract_all(text, lit(_keyword_pattern(keywords)), 1)
    return sort_array(array_distinct(transform(matches, lower)))


def extract_hashtags(text: Column) -> Column:
    """Extract hashtags from ``text`` in order of appearance, without the leading ``#``."""
    return regexp_extract_all(text, lit(HASHTAG_PATTERN), 1)


def text_length(text: Column) -> Column:
    """Return the length in UTF-16 code units; characters above U+FFFF count as two."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1)
