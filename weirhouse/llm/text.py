"""Column expressions for tokenising and shingling text."""

import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    transform,
    when,
)

# Tokens are either delimited by ASCII whitespace, or are runs of ASCII alphanumeric and non-ASCII characters.
# The character classes list every character because Java uses a lookup table for those but tests ranges one by one.
WHITESPACE_TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"
_ASCII_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_ASCII_SEPARATORS}]+"
SEPARATOR_PATTERN = f"[{_ASCII_SEPARATORS}]*"
_ASCII_UPPERCASE = string.ascii_uppercase


def text_or_empty(name: str) -> Column:
    """Return column ``name`` with nulls replaced by an empty string."""
    return coalesce(col(name), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so that results do not depend on the Unicode version."""
    # 26 byte-level replacements are several times faster than ``translate``, which allocates a string per character.
    replaced = reduce(
        lambda acc, letter: replace(acc, lit(letter), lit(letter.lower())),
        _ASCII_UPPERCASE,
        text,
    )
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(replaced)


def without_blanks(text: Column) -> Column:
    """Remove all ASCII whitespace."""
    return reduce(lambda acc, char: replace(acc, lit(char)), string.whitespace, text)


def word_count(text: Column) -> Column:
    """Count the tokens delimited by ASCII whitespace."""
    return regexp_count(text, lit(WHITESPACE_TOKEN_PATTERN)).cast("long")


def tokenize(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters and dropping ASCII punctuation."""
    return regexp_extract_all(lower_ascii(text), lit(WORD_PATTERN), 0)


def indices(length: Column, step: int = 1) -> Column:
    """Return ``range(0, length, step)`` as an array, which is empty if ``length`` is zero or negative."""
    return when(length > 0, sequence(lit(0), length - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def shingles(words: Column, width: Column | int) -> Column:
    """Return all n-grams of ``width`` words as space-joined strings, in order."""
    return transform(
        indices(size(words) - width + 1),
        lambda i: array_join(F.slice(words, i + 1, width), " "),
    )
