"""Models for forecasting, scoring, segmentation, recommendation and matching."""
