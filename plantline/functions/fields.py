"""Field checks for export lines: missing values and whole-number quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" in spreadsheet exports, compared after trimming.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# An optional minus, digits, and optionally a decimal point followed by zeros only.
QUANTITY_PATTERN = r"^(-?\d+)(\.0+)?\z"


def is_missing(field: Column) -> Column:
    """True when the trimmed field is empty or a missing-value token."""
    trimmed = F.trim(field)
    # Most fields are longer than any token, so their text is not compared.
    short = F.octet_length(trimmed) <= max(map(len, MISSING_TOKENS))
    return field.isNull() | (short & trimmed.isin("", *MISSING_TOKENS))


def parse_quantity(field: Column) -> Column:
    """Whole-number value of a quantity text, or NULL when it is not one.

    ``500.0`` reads as 500; ``1,250``, ``12.5`` and ``1e3`` do not read.
    Values beyond the 64-bit range do not read either.
    """
    trimmed = F.trim(field)
    # Nearly all quantities are digits only, which is seen much faster than a pattern matches.
    # So few digits always fit.
    only_digits = F.octet_length(trimmed).between(1, 18) & (F.ltrim(trimmed, F.lit("0123456789")) == "")
    # Empty where the pattern does not match.
    digits = F.regexp_extract(trimmed, QUANTITY_PATTERN, 1)
    return F.when(only_digits, trimmed.try_cast("bigint")).when(digits != "", digits.try_cast("bigint"))
