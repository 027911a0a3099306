"""Column builders shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations; a report file names its month by the first
# three letters of its second token, in any case.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# Unit categories, in the order their rules are tried.
INDOOR = "Indoor Parking"
OUTDOOR = "Outdoor Parking"
STORAGE = "Storage"
CATEGORIES = [INDOOR, OUTDOOR, STORAGE]

# Case-sensitive substring rules: the first match wins.  Units whose
# description contains the exclusion text are dropped before classifying.
CATEGORY_RULES = [(("Indoor", "EV"), INDOOR), (("Outdoor",), OUTDOOR), (("Storage",), STORAGE)]
EXCLUDED_TEXT = "Bike"

# First-cell values that are report furniture rather than units or headers.
MARKER_CODES = ["Total", "Total for", "Start Here", "Start"]

# Column headers a rent-roll sheet must carry.
RENT_ROLL_COLUMNS = ["Code", "Description", "Market Rent", "Current Rent", "Lease From", "Lease To"]

# The one accepted price-book name (compared ignoring case) and the header
# cells its two sheets must carry.
PRICE_BOOK_NAME = "Parking Storage Rev Final v1.xlsx"
PARKING_SHEET = "Parking Rev"
STORAGE_SHEET = "Storage Rev"
PARKING_SHEET_COLUMNS = ["Average Garage", "Average Surface"]
STORAGE_SHEET_COLUMNS = ["Average Charge"]

# Day thresholds derived from the month-based lease rules (a month is 30.4 days).
DAYS_PER_MONTH = 30.4
IMMINENT_DAYS = 45
RECENT_DAYS = 30
ENDING_DAYS = 91

_PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def _lit_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def file_stem(file_name: Column) -> Column:
    """File name without a trailing extension such as ``.xlsx`` or ``.csv``."""
    return F.regexp_replace(file_name, r"\.[A-Za-z0-9]+$", "")


def name_tokens(file_name: Column) -> Column:
    """White-space tokens of the file stem, ignoring leading and trailing blanks."""
    stem = strip_ws(file_stem(file_name))
    return F.when(stem == "", F.array().cast("array<string>")).otherwise(F.split(stem, r"\s+"))


def period_from_file_name(file_name: Column) -> Column:
    """First day of the month a report's file name names, else null.

    ``2023 June.xlsx`` and ``2023 jun.xlsx`` both give 2023-06-01; the month is
    the first three letters of the second token in any case.
    """
    tokens = name_tokens(file_name)
    year = F.try_element_at(tokens, F.lit(1))
    month_word = F.lower(F.substring(F.try_element_at(tokens, F.lit(2)), 1, 3))
    month_no = F.array_position(_lit_array(MONTH_ABBREVIATIONS), month_word)
    ok = (F.size(tokens) == 2) & year.rlike(r"^[0-9]{4}$") & (month_no > 0)
    return F.when(ok, F.make_date(year.cast("int"), month_no.cast("int"), F.lit(1)))


def period_label(period: Column) -> Column:
    """Year followed by the English three-letter month, e.g. ``2023May``."""
    return F.date_format(period, "yyyyMMM")


def parse_lease_date(text: Column) -> Column:
    """Read a lease date written ``yyyy-mm-dd`` (optionally followed by
    `` 00:00:00``) or ``m/d/yyyy``; any other text or an impossible date is null."""
    iso = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z")
    us = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z")
    return (F.when(iso, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
            .when(us, F.try_to_date(text, "M/d/yyyy")))


def strip_ws(text: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def unreadable_date(text: Column) -> Column:
    """True when date text is present (non-blank) but does not read as a date."""
    return (strip_ws(text) != "") & parse_lease_date(text).isNull()


def property_code_of_header(code: Column) -> Column:
    """Text inside a header's first parentheses, else the whole header text."""
    inner = F.regexp_extract(code, r"\(([^)]*)\)", 1)
    return F.when(code.rlike(r"\([^)]*\)"), inner).otherwise(code)


def is_excluded(description: Column) -> Column:
    return F.coalesce(description.contains(EXCLUDED_TEXT), F.lit(False))


def classify_unit(description: Column) -> Column:
    """Category of a unit description under the ordered substring rules, else null."""
    expr = None
    for needles, category in CATEGORY_RULES:
        cond = None
        for needle in needles:
            c = description.contains(needle)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr


def plain_number(text: Column) -> Column:
    """A quote typed as a plain decimal number (``45``, `` 45.00 ``), else null."""
    t = strip_ws(text)
    return F.when(t.rlike(_PLAIN_NUMBER), t.cast("double"))


def pct(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100 rounded half to even at 2 decimals; 0 without a denominator."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)
    return F.coalesce(F.bround(ratio, 2), F.lit(0.0))


def nonzero(value: Column) -> Column:
    """The value, or null when it is 0 (a zero rent means no rent)."""
    return F.when(value != 0, value)


def flag(condition: Column) -> Column:
    """0/1 flag that is 0 when the condition is null."""
    return F.coalesce(condition, F.lit(False)).cast("int")
