"""Unicode-aware case and whitespace normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone would leave tabs."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_name(text: Column | str) -> Column:
    """Normalize a name for comparison: lowercase it, collapse whitespace and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def is_blank(text: Column | str) -> Column:
    """Check whether text is empty or contains only whitespace."""
    return F.rlike(text, F.lit(r"(?U)\A\s*+\z"))
