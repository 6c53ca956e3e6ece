"""Normalization of bus body numbers, which staff enter in inconsistent formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.functions.text import strip

# Patterns for the characters to ignore and for the letters and digits that identify the bus. The
# lookbehind and possessive quantifiers keep matching linear-time on long free-text notes.
PUNCTUATION = r"(?U)[^A-Z0-9\s]"
LETTERS_AND_DIGITS = r"(?U)(?<![A-Z])([A-Z]++)\s*+([0-9]++)"
MIN_DIGITS = 3


def trim_and_upper(text: Column | str) -> Column:
    """Uppercase the text and strip leading and trailing whitespace."""
    return strip(F.upper(text))


def unpunctuated(upper_text: Column | str) -> Column:
    """Remove everything except A-Z, digits and whitespace from uppercase text."""
    return F.regexp_replace(upper_text, PUNCTUATION, "")


def code_parts(body_number: Column | str) -> tuple[Column, Column]:
    """Extract the first letters-then-digits match as two columns, both null if nothing matches."""
    cleaned = unpunctuated(trim_and_upper(body_number))
    letters, digits = (
        F.regexp_extract(cleaned, LETTERS_AND_DIGITS, group) for group in (1, 2)
    )
    return F.nullif(letters, F.lit("")), F.nullif(digits, F.lit(""))


def format_body_number(letters: Column | str, digits: Column | str) -> Column:
    """Join letters and digits with a hyphen; the digits are zero-padded but never truncated."""
    width = F.greatest(F.length(digits), F.lit(MIN_DIGITS))
    return F.concat(letters, F.lit("-"), F.lpad(digits, width, "0"))


def normalize_body_number(body_number: Column | str) -> Column:
    """Normalize ``' qhf57_B'`` to ``QHF-057``; unparseable text is only trimmed and uppercased."""
    return F.coalesce(
        format_body_number(*code_parts(body_number)), trim_and_upper(body_number)
    )
