"""Extraction and normalisation of free text in tickets, deposits and entries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sha2,
    trim,
    when,
)

from daybook.functions.missing import ColumnOrName, as_column
from daybook.policy import WORD_BREAK, Patterns

_DIGEST_LENGTH = 64


def barcode_flag(message: ColumnOrName, patterns: Patterns = Patterns()) -> Column:
    """Return whether the message contains a card barcode, or null if the message is null."""
    return regexp_replace(message, patterns.not_a_barcode, "").rlike(patterns.barcode)


def first_barcode(message: ColumnOrName, patterns: Patterns = Patterns()) -> Column:
    """Extract and lowercase the first barcode in the message, or return null if there is none.

    Leading and trailing word delimiters are stripped from the match.
    """
    cleaned = regexp_replace(message, patterns.not_a_barcode, "")
    match = regexp_substr(cleaned, lit(patterns.barcode))
    return lower(regexp_replace(match, rf"^{WORD_BREAK}+|{WORD_BREAK}+\z", ""))


def ticket_type_field(
    description: ColumnOrName, patterns: Patterns = Patterns()
) -> Column:
    """Extract the first ticket type from a deposit description, or return null if there is none."""
    return _first_capture(description, patterns.ticket_type)


def normalise_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name, collapsing repeated spaces."""
    return lower(trim(regexp_replace(name, " {2,}", " ")))


def short_key(text: ColumnOrName) -> Column:
    """Return a bounded-length key: the text itself if short, otherwise its SHA-256 digest."""
    return when(length(text) < _DIGEST_LENGTH, as_column(text)).otherwise(
        sha2(text, 256)
    )


def words(text: ColumnOrName) -> Column:
    """Extract distinct lowercase alphabetic tokens, returning an empty array for null input."""
    return _all_matches(lower(text), r"\p{L}+")


def extract_numbers(text: ColumnOrName) -> Column:
    """Extract distinct digit sequences, such as invoice numbers."""
    return _all_matches(text, "[0-9]+")


def _first_capture(text: ColumnOrName, pattern: str) -> Column:
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def _all_matches(text: ColumnOrName, pattern: str) -> Column:
    return array_distinct(regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0))
