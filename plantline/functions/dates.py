"""Mixed-format date normalisation.

Exports write the production date in many styles. The accepted styles are
tried in a fixed order; the first that matches the whole trimmed text and
names a real calendar day wins, and a time of day is dropped.

Date texts repeat heavily (one text per day and style), so the parse runs
once per distinct text and the small result is joined back to the lines.
Adaptive execution broadcasts that lookup when its measured size is below
the broadcast threshold and falls back to a shuffle join, with skew
splitting, when it is not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month names, January first; three-letter forms are their prefixes.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Accepted date styles, in the order they are tried.
DATE_FORMATS = [
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M/d/yy",
    "M-d-yyyy",
    "yyyyMMdd",
    "d-MMM-yyyy",
    "d-MMM-yy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "yyyy-M-d H:mm:ss",
    "yyyy-M-d'T'H:mm:ss",
    "M/d/yyyy H:mm",
    "M/d/yyyy h:mm a",
]

_D12 = r"(\d{1,2})"
_Y4 = r"(\d{4})"
_Y2 = r"(\d{2})"
_ABBR = r"([A-Za-z]{3})"
_FULL = r"([A-Za-z]+)"
_H24 = r"(?:[01]?\d|2[0-3])"
_H12 = r"(?:0?[1-9]|1[0-2])"
_MIN = r"[0-5]\d"


@dataclass(frozen=True)
class _Style:
    regex: str
    year: int
    month: int
    day: int
    month_kind: str = "number"  # number | abbr | full
    two_digit_year: bool = False


# One entry per DATE_FORMATS item, same order: whole-text regex and the
# capture groups of year, month and day.
_STYLES = [
    _Style(rf"^{_Y4}-{_D12}-{_D12}\z", 1, 2, 3),
    _Style(rf"^{_Y4}/{_D12}/{_D12}\z", 1, 2, 3),
    _Style(rf"^{_D12}/{_D12}/{_Y4}\z", 3, 1, 2),
    _Style(rf"^{_D12}/{_D12}/{_Y4}\z", 3, 2, 1),
    _Style(rf"^{_D12}/{_D12}/{_Y2}\z", 3, 1, 2, two_digit_year=True),
    _Style(rf"^{_D12}-{_D12}-{_Y4}\z", 3, 1, 2),
    _Style(r"^(\d{4})(\d{2})(\d{2})\z", 1, 2, 3),
    _Style(rf"^{_D12}-{_ABBR}-{_Y4}\z", 3, 2, 1, month_kind="abbr"),
    _Style(rf"^{_D12}-{_ABBR}-{_Y2}\z", 3, 2, 1, month_kind="abbr", two_digit_year=True),
    _Style(rf"^{_ABBR} {_D12}, {_Y4}\z", 3, 1, 2, month_kind="abbr"),
    _Style(rf"^{_FULL} {_D12}, {_Y4}\z", 3, 1, 2, month_kind="full"),
    _Style(rf"^{_Y4}-{_D12}-{_D12} {_H24}:{_MIN}:{_MIN}\z", 1, 2, 3),
    _Style(rf"^{_Y4}-{_D12}-{_D12}T{_H24}:{_MIN}:{_MIN}\z", 1, 2, 3),
    _Style(rf"^{_D12}/{_D12}/{_Y4} {_H24}:{_MIN}\z", 3, 1, 2),
    _Style(rf"^{_D12}/{_D12}/{_Y4} {_H12}:{_MIN} (?i:[AP]M)\z", 3, 1, 2),
]


def _month_number(text: Column, kind: str) -> Column:
    if kind == "number":
        return text.cast("int")
    names = [n[:3] for n in MONTH_NAMES] if kind == "abbr" else MONTH_NAMES
    position = F.array_position(F.array(*[F.lit(n) for n in names]), F.lower(text))
    return F.when(position > 0, position.cast("int"))


def _style_date(text: Column, style: _Style) -> Column:
    pattern = style.regex

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    year = part(style.year).cast("int")
    if style.two_digit_year:
        year = year + F.lit(2000)
    month = _month_number(part(style.month), style.month_kind)
    day = part(style.day).cast("int")
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))


_PARSE_CACHE: dict[str, Column] = {}


def parse_date_text(text: Column | str) -> Column:
    """Calendar date named by ``text``, or NULL when no accepted style fits.

    Spaces around the text are ignored, a time of day is dropped, two-digit
    years mean 2000-2099, four-digit years need four digits, month and day
    numbers take one or two digits, and month names ignore case. Meant for
    distinct texts; see ``with_parsed_date`` for a column of a large table.
    """
    if isinstance(text, str) and text in _PARSE_CACHE:
        return _PARSE_CACHE[text]
    col = F.col(text) if isinstance(text, str) else text

    def parse(trimmed: Column) -> Column:
        return F.coalesce(*[_style_date(trimmed, s) for s in _STYLES])

    # Evaluated inside a higher-order function: the expression is large and
    # runs once per distinct text, so interpreting it beats compiling it.
    parsed = F.get(F.transform(F.array(F.trim(col)), parse), 0)
    if isinstance(text, str):
        # The expression is unresolved, so one copy serves every DataFrame.
        _PARSE_CACHE[text] = parsed
    return parsed


def date_lookup(texts: DataFrame, text: str) -> DataFrame:
    """Each distinct non-NULL value of column ``text`` with the date it names.

    Columns: ``text`` and ``parsed``.
    """
    distinct = texts.select(text).filter(F.col(text).isNotNull()).distinct()
    return distinct.select(text, parse_date_text(text).alias("parsed"))


def with_parsed_date(df: DataFrame, text: str, name: str, lookup: DataFrame) -> DataFrame:
    """Add column ``name``: the date that column ``text`` names, or NULL.

    ``lookup`` maps texts to dates (see ``date_lookup``) and must hold every
    non-NULL value of ``text``; the join keeps the row path free of the
    parse itself.
    """
    keyed = lookup.select(F.col(lookup.columns[0]).alias(text), F.col("parsed").alias(name))
    return df.join(keyed, text, "left")
