"""Numerical stability test cases for pooled moments, and an exact reference implementation."""

from __future__ import annotations

from fractions import Fraction

import pytest

# Each partial aggregate is (count, mean, sum of squared deviations).
POOLING_EDGE_CASES = [
    [(700_000_000, 2500040.1, 0.0), (3, 2500041.3, 0.0)],
    [(700_000_000, 2500040.25, 0.0), (1, 2500040.26, 0.0)],
    [(5_000_000_000, 1.6e9, 0.0), (2, 1.6e9 + 60, 0.0)],
    [(1000, 2.4e9 + 0.001, 1e-3), (10, 2.4e9 + 0.003, 1e-5), (400, 2.4e9, 4e-4)],
    [(1 + step * 37 % 11, 1e7 + step / 7, 0.25) for step in range(200)],
    [(700_000_000, 2.5e6, 7e8), (3, 2.5e6 + 9, 2.0), (1, 2.5e6 - 4, 0.0)],
    [(5, -1e12, 3.0), (7, 1e-3, 0.0), (0, None, None)],
    [(3, 0.1, 0.0), (7, 0.1, 0.0), (11, 0.1, 0.0)],
]


def expected_pooled_moments(partials):
    """Return the pooled mean and sum of squared deviations, with a relative tolerance of 1e-12."""
    exact = [
        (count, Fraction(mean), Fraction(m2)) for count, mean, m2 in partials if count
    ]
    pooled_mean = sum(count * mean for count, mean, _ in exact) / sum(
        count for count, _, _ in exact
    )
    pooled_m2 = sum(m2 + count * (mean - pooled_mean) ** 2 for count, mean, m2 in exact)
    return pytest.approx((float(pooled_mean), float(pooled_m2)), rel=1e-12, abs=0)
