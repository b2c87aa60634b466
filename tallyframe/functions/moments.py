"""SQL expressions for mergeable min, max, mean and variance statistics.

``m2`` is the sum of squared deviations from the mean. Unlike a sum of squares, it is numerically
stable when the mean is large and the variance is small.
"""

from __future__ import annotations

MOMENTS = ("min_value", "max_value", "mean", "m2")

# Dividing by this power of two keeps a sum of doubles finite for any row count.
_OVERFLOW_SCALE = f"{2.0**64!r}D"


def moment_aggregates(x: str) -> dict[str, str]:
    """Return aggregates for ``n_finite`` and ``MOMENTS``. ``x`` must be a finite double or null."""
    return {
        "n_finite": f"count({x})",
        "min_value": f"min({x})",
        "max_value": f"max({x})",
        "mean": _mean(x, f"sum({x})", f"sum({x} / {_OVERFLOW_SCALE})", f"count({x})"),
        "m2": f"IF(min({x}) = max({x}), 0D, var_pop({x}) * count({x}))",
    }


def pooled_mean(weight: str) -> str:
    """Return SQL that pools the ``mean`` column, where ``weight`` is each summary's value count."""
    count = f"sum(IF(mean IS NULL, NULL, double({weight})))"
    return _mean(
        "mean",
        f"sum(mean * {weight})",
        f"sum(mean / {_OVERFLOW_SCALE} * {weight})",
        count,
    )


def pool_moments(partials: str, min_mean: str, max_mean: str) -> str:
    """Return SQL for the pooled ``mean``, its ``residue`` and the ``between``-group sum of squares.

    Each partial aggregate has a positive ``weight``, a ``mean`` in ``[min_mean, max_mean]``, and a
    ``residue``, the rounding error from storing that mean as a double. Uses the corrected two-pass
    algorithm (Chan, Golub and LeVeque 1983): deviations are computed from an initial estimate of
    the mean to avoid catastrophic cancellation, and their mean then corrects that estimate.
    The result is null if ``partials`` is empty.
    """
    clamped_estimate = f"least(greatest(estimate, {min_mean}), {max_mean})"
    mean = f"({clamped_estimate} + 2 * half_shift)"
    # Halve the operands so that subtracting two doubles cannot overflow.
    half_deviation = f"(part.mean / 2 - {clamped_estimate} / 2 + part.residue / 2)"

    def sum_partials(term: str, finish: str) -> str:
        return f"aggregate({partials}, 0D, (so_far, part) -> so_far + {term}, {finish})"

    between_ss = sum_partials(
        f"part.weight * pow({half_deviation} - half_shift, 2)", "quarter -> 4 * quarter"
    )
    residue = f"2 * half_shift - ({mean} - {clamped_estimate})"
    result = f"struct({mean} AS mean, {residue} AS residue, {between_ss} AS between)"
    correction_pass = sum_partials(
        f"part.weight / weight * {half_deviation}", f"half_shift -> {result}"
    )
    estimate_pass = sum_partials(
        "part.weight / weight * part.mean", f"estimate -> {correction_pass}"
    )
    return f"IF(size({partials}) > 0, {sum_partials('part.weight', f'weight -> {estimate_pass}')}, NULL)"


def sample_stddev(m2: str, count: str) -> str:
    """Return SQL for the sample standard deviation, which is null for fewer than two values."""
    return f"IF({count} > 1, sqrt({m2} / ({count} - 1)), NULL)"


def _mean(x: str, total: str, scaled_total: str, count: str) -> str:
    """Return SQL for an overflow-safe mean, clamped so it is exact when all values are equal."""
    unscaled, scaled = (
        f"try_divide({sum_sql}, {count})" for sum_sql in (total, scaled_total)
    )
    mean = f"IF(abs({total}) < double('inf'), {unscaled}, {scaled} * {_OVERFLOW_SCALE})"
    return f"least(greatest({mean}, min({x})), max({x}))"
