"""Per-document quality scoring and language identification."""
