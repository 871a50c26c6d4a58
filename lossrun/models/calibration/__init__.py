"""Probability calibration: map model scores to probabilities that match observed rates."""

__all__ = []
