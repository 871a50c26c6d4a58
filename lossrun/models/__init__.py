"""Feature preprocessing, models and calibrators that can be fitted, saved and applied."""
