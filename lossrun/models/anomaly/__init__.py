"""Unsupervised anomaly scoring: isolation forest, local outlier factor and an ensemble of both."""

__all__ = []
