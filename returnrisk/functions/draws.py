"""Deterministic random values that depend only on a seed and a row key."""

from collections.abc import Sequence
from dataclasses import dataclass

from returnrisk.functions.columns import literal


@dataclass(frozen=True)
class DeterministicRandom:
    """Random SQL expressions hashed from (seed, salt, key). Different salts are independent.

    Unlike ``rand()``, the values are stable across task retries and repartitioning.
    """

    seed: int
    key: str

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> str:
        """Draw a uniform double from ``low`` (inclusive) to ``high`` (exclusive)."""
        hash_expr = f"xxhash64({self.seed}L, {literal(salt)}, {self.key})"
        step = (high - low) / 2.0**53
        return f"({literal(float(low))} + shiftrightunsigned({hash_expr}, 11) * {literal(step)})"

    def chance(self, salt: str, probability: str) -> str:
        """Draw a boolean that is true with the given ``probability``, a SQL expression."""
        return f"({self.uniform(salt)} < {probability})"

    def integer(self, salt: str, low: int, high: int) -> str:
        """Draw an integer from ``low`` to ``high``, inclusive."""
        return f"({low} + floor({self.uniform(salt)} * {high - low + 1}))"

    def choice(self, salt: str, options: Sequence[str]) -> str:
        """Pick one of ``options`` uniformly at random."""
        return (
            f"{literal(tuple(options))}[int({self.integer(salt, 0, len(options) - 1)})]"
        )

    def exponential(self, salt: str, mean: float) -> str:
        """Draw an exponentially distributed double with the given mean."""
        return f"({literal(float(mean))} * abs(ln(1 - {self.uniform(salt)})))"

    def token(self, salt: str) -> str:
        """Generate a UUID-formatted string that is unique per key."""
        hash_expr = f"md5(concat({literal(f'{self.seed}/{salt}/')}, {self.key}))"
        return f"regexp_replace({hash_expr}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"
