"""Confidence intervals for rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortrisk.functions.values import clip

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.959964


def wilson_interval(rate: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Return the Wilson score interval for a rate over ``n`` trials. Handles rates of 0 and 1."""
    z2_over_n = F.try_divide(F.lit(z * z), n)
    centre = (rate + z2_over_n / 2) / (1 + z2_over_n)
    half_width = F.sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4)) / (
        1 + z2_over_n
    )
    # Ensure the interval contains the rate despite floating-point rounding.
    return F.least(clip(centre - half_width), rate), F.greatest(
        clip(centre + half_width), rate
    )
