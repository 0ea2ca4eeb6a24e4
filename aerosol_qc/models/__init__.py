"""Outlier detectors and classifiers that fit all groups in parallel and scale to any group size."""
