"""Deterministic pseudorandom numbers generated by hashing a row's key.

``rand`` and ``randn`` depend on partitioning, so their output can change when a task is retried
or the cluster is resized. These functions depend only on the seed, the salt and the key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_bits(keys: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Return 64 pseudorandom bits per key. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def uniform(keys: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(keys, salt, seed), 12) + 0.5) / 2.0**52


def gaussian(keys: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(F.log(uniform(keys, f"{salt}:radius", seed)) * -2.0)
    return radius * F.cos(uniform(keys, f"{salt}:angle", seed) * math.tau)
