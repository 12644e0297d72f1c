"""Age and polypharmacy bands. They form the stratum, the only join key between reports and participants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRATUM = ("age_group", "polypharmacy_risk")

# Conversion factors for age units shorter than a year.
_UNITS_PER_YEAR = {"MON": 12, "WK": 52, "DY": 365, "HR": 8760}


def age_band(years: Column) -> Column:
    """Map an age in years to the study's age group.

    The ranges are inclusive and assume integer ages, so 44.5, 64.5 and null all fall through to
    ``Elderly``. ``contiguous_age_band`` has no such gaps.
    """
    return (
        F.when(years < 18, "Child")
        .when(years.between(18, 44), "Young Adult")
        .when(years.between(45, 64), "Middle Aged")
        .otherwise("Elderly")
    )


def contiguous_age_band(years: Column) -> Column:
    """Return the age group using half-open ranges, or null if the age is unknown."""
    return (
        F.when(years < 18, "Child")
        .when(years < 45, "Young Adult")
        .when(years < 65, "Middle Aged")
        .when(years >= 65, "Elderly")
    )


def age_in_years(age: Column, unit: Column) -> Column:
    """Convert decades, months, weeks, days or hours to years; return null for an unknown unit."""
    years = F.when(unit == "YR", age).when(unit == "DEC", age * 10)
    for code, per_year in _UNITS_PER_YEAR.items():
        years = years.when(unit == code, age / per_year)
    return years


def polypharmacy_band(n_drugs: Column) -> Column:
    """Return ``Low`` for up to 4 drugs, ``Moderate`` for 5 to 8, and ``High`` otherwise."""
    return (
        F.when(n_drugs <= 4, "Low")
        .when(n_drugs.between(5, 8), "Moderate")
        .otherwise("High")
    )
