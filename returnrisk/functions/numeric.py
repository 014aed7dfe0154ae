"""Null- and NaN-safe arithmetic, and sums that do not depend on row order."""

from returnrisk.functions.columns import literal

_LIMB_BASE = literal(2.0**26)


def known(value: str) -> str:
    """Convert NaN to null. Spark would otherwise sort NaN above every number."""
    return f"nanvl({value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def total(value: str, condition: str | None = None) -> str:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return (
        f"coalesce(sum({f'if({condition}, {value}, NULL)' if condition else value}), 0)"
    )


def to_limbs(name: str, value: str) -> dict[str, str]:
    """Split a double into three fixed-point limbs: an integer part and two 26-bit fractions.

    Integer addition is exact, so limb sums do not depend on row order, the number of aggregation
    stages, or streaming versus batch execution. This keeps seeded detectors reproducible at a
    fraction of the cost of decimal arithmetic. The fractional limbs are 64-bit integers and support
    2^38 rows per group. The integer part stays a double so that it can be infinite, and is exact
    up to 2^53.
    """
    fraction = f"(({value}) - rint({value})) * {_LIMB_BASE}"
    return {
        f"{name}_whole": f"rint({value})",
        f"{name}_coarse": f"try_cast(rint({fraction}) AS bigint)",
        f"{name}_fine": f"try_cast(rint(({fraction} - rint({fraction})) * {_LIMB_BASE}) AS bigint)",
    }


def _combine_limbs(whole: str, coarse: str, fine: str) -> str:
    return (
        f"({whole} + coalesce(({coarse} + {fine} / {_LIMB_BASE}) / {_LIMB_BASE}, 0D))"
    )


def from_limbs(name: str) -> str:
    """Reconstruct a double from the summed columns of ``to_limbs(name, ...)``."""
    return _combine_limbs(*to_limbs(name, name))


def stable_sum(value: str) -> str:
    """Sum doubles with a bit-identical result in any row order; null if there are no values."""
    return _combine_limbs(
        *(f"sum({limb})" for limb in to_limbs("value", value).values())
    )
