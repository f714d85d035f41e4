"""Deterministic pseudorandom values derived from row keys.

``rand`` and ``randn`` depend on partitioning and row order, so a retried task can produce different
values. These functions hash the key columns instead, making results reproducible across runs.
"""

from collections.abc import Sequence

from volspark.functions.expressions import double, comma_separated


def random_bits(keys: Sequence[str], seed: int) -> str:
    """Hash the ``keys`` expressions and ``seed`` into 64 pseudorandom bits."""
    return f"xxhash64({seed}, {comma_separated(keys)})"


def uniform(keys: Sequence[str], seed: int) -> str:
    """Sample uniformly from the open interval (0, 1)."""
    return f"((shiftrightunsigned({random_bits(keys, seed)}, 12) + 0.5D) / {double(2**52)})"


def gaussian(keys: Sequence[str], seed: int) -> str:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = uniform([*keys, "0"], seed)
    angle = uniform([*keys, "1"], seed)
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"
