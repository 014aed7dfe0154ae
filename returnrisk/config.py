"""Business rules and detector parameters, with their defaults."""

from dataclasses import dataclass

APPROVED = "Approved"
REJECTED = "Rejected"
EMPTY_BOX = "Empty box received"

# Placeholder used in reports for a missing category or location.
UNKNOWN = "unknown"


@dataclass(frozen=True)
class FeatureRules:
    """Rules for classifying a return as quick, late, expensive or suspicious."""

    quick_days: float = 7.0
    late_days: float = 25.0
    expensive_quantile: float = 0.75
    suspicious_reasons: tuple[str, ...] = (EMPTY_BOX, "Item used/worn")


@dataclass(frozen=True)
class DetectorSettings:
    """Hyperparameters for the three detectors in the voting ensemble.

    Attributes:
        seed: Random seed for all sampling.
        z_limit: Absolute z-score above which a feature value is an outlier.
        trees: Number of isolation trees.
        tree_sample: Number of customers sampled to train each tree.
        contamination: Fraction of customers that the isolation forest flags.
        radius: DBSCAN neighbourhood radius (eps) in standardized feature space.
        min_neighbors: Minimum neighbours for a DBSCAN core point, including the point itself.
        sample_size: Number of customers sampled to fit the density detector.
    """

    seed: int = 42
    z_limit: float = 3.0
    trees: int = 100
    tree_sample: int = 256
    contamination: float = 0.1
    radius: float = 0.5
    min_neighbors: int = 5
    sample_size: int = 10_000

    # A fitted model is sent to every task, so cap the number of customer rows it can hold.
    MAX_MODEL_ROWS = 500_000

    def __post_init__(self) -> None:
        for name in ("trees", "tree_sample", "radius", "min_neighbors", "sample_size"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        if not 0 <= self.contamination <= 1:
            raise ValueError("contamination must lie between 0 and 1")
        if self.fitting_rows > self.MAX_MODEL_ROWS:
            raise ValueError(
                f"sample_size and trees * tree_sample may not exceed {self.MAX_MODEL_ROWS}"
            )

    @property
    def fitting_rows(self) -> int:
        """Maximum number of customers needed to fit the isolation forest and density detector."""
        return max(self.sample_size, self.trees * self.tree_sample)


@dataclass(frozen=True)
class Filters:
    """Inclusive thresholds, set by the analyst, for classifying a customer as suspicious."""

    min_score: float = 0.33
    min_return_rate: float = 0.0
