"""Toxicity scores from gradient-boosted trees over dense text features, with isotonic calibration."""
