"""Column expressions shared by the jobs (all built-in Spark functions)."""

from donorlens.functions.columns import (
    REGION_PREFIXES, as_date, default_if_null, expected_value, log_features, log_positive,
    nan_to_null, solicit_flag, title_gender, upper_code, years_since, zip_prefix, zip_region,
)

__all__ = [
    "REGION_PREFIXES", "as_date", "default_if_null", "expected_value", "log_features", "log_positive",
    "nan_to_null", "solicit_flag", "title_gender", "upper_code", "years_since",
    "zip_prefix", "zip_region",
]
