"""Generate data with ground-truth fraud labels for testing the detectors at any scale."""
