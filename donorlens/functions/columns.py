"""Scalar column transforms: dates, postcodes, titles, logs and decisions."""

from __future__ import annotations

import datetime as _dt
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# French postcode department prefixes (first two characters) of each region;
# any other prefix, including malformed ones, maps to 'Others'.
REGION_PREFIXES: dict[str, list[str]] = {
    "Auvergne Rhone Alpes": ["01", "03", "07", "15", "26", "38", "42", "43", "63", "69", "73", "74"],
    "Bourgogne Franche Comte": ["21", "25", "39", "58", "70", "71", "89", "90"],
    "Bretagne": ["22", "29", "35", "56"],
    "Centre Val de Loire": ["18", "28", "36", "37", "41", "45"],
    "Corse": ["20"],
    "Grand Est": ["08", "10", "51", "52", "54", "55", "57", "67", "68", "88"],
    "Hauts de France": ["02", "59", "60", "62", "80"],
    "Ile de France": ["75", "77", "78", "91", "92", "93", "94", "95"],
    "Normandie": ["14", "27", "50", "61", "76"],
    "Nouvelle Aquitaine": ["16", "17", "19", "23", "24", "33", "40", "47", "64", "79", "86", "87"],
    "Occitanie": ["09", "11", "12", "30", "31", "32", "34", "46", "48", "65", "66", "81", "82"],
    "Outre Mer": ["97", "98"],
    "Pays de la Loire": ["00", "44", "49", "53", "72", "85"],
    "Provence Alpes Cote dAzur": ["04", "05", "06", "13", "83", "84"],
}
OTHER_REGION = "Others"
MISSING = "missing"


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.to_date(F.lit(value))


def years_since(col: Column | str, as_of) -> Column:
    """Whole days from ``col`` to ``as_of`` divided by 365 (not 365.25)."""
    return F.datediff(as_date(as_of), F.col(col) if isinstance(col, str) else col) / F.lit(365.0)


def default_if_null(col: Column | str, value) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(value))


def zip_prefix(zip_code: Column) -> Column:
    """First two characters of the postcode as stored, kept as text.

    Null and the literal text 'NA' give 'missing'; an empty postcode gives ''.
    """
    return (F.when(zip_code.isNull() | (zip_code == F.lit("NA")), F.lit(MISSING))
            .otherwise(F.substring(zip_code, 1, 2)))


def _region_map(mapping: dict[str, list[str]]) -> Column:
    pairs = [(prefix, region) for region, prefixes in mapping.items() for prefix in prefixes]
    return F.create_map(*chain.from_iterable((F.lit(p), F.lit(r)) for p, r in pairs))


def zip_region(prefix: Column, mapping: dict[str, list[str]] | None = None) -> Column:
    """Region of a two-character postcode prefix, compared as text; else 'Others'."""
    lookup = _region_map(mapping or REGION_PREFIXES)
    return F.coalesce(F.try_element_at(lookup, prefix), F.lit(OTHER_REGION))


def title_gender(prefix_id: Column) -> Column:
    """MR gives 'male'; MME and MLLE give 'female'; anything else 'unknown'.

    Compared after upper-casing, with no trimming; a null title is 'unknown'.
    """
    title = F.upper(prefix_id)
    return (F.when(title == "MR", F.lit("male"))
            .when(title.isin("MME", "MLLE"), F.lit("female"))
            .otherwise(F.lit("unknown")))


def upper_code(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c)


def log_positive(col: Column | str) -> Column:
    """Natural logarithm where the value is positive, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, F.log(c))


def log_features(df, cols, prefix: str = "log_"):
    """Add ``log_<c>`` = ln c (null where c is not positive) for each column."""
    return df.select("*", *[log_positive(c).alias(f"{prefix}{c}") for c in cols])


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def expected_value(prob: Column, amount: Column) -> Column:
    """Probability times predicted gift; null (never NaN) when either is missing."""
    return nan_to_null(prob * amount)


def solicit_flag(value: Column, threshold: float = 2.0) -> Column:
    """1 above the threshold, 0 at or below it, null for null or NaN."""
    v = nan_to_null(value)
    return F.when(v.isNotNull(), (v > F.lit(threshold)).cast("int"))
