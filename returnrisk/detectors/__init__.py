"""Customer anomaly detectors and the voting ensemble that combines them."""
