"""Deduplication of repeated lines, repeated passages and near-duplicate documents."""
