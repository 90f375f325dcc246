"""Top-up propensity model: feature engineering, training and daily scoring."""
