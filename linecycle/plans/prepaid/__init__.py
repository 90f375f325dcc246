"""Prepaid usage analysis, churn analysis and the port-out prediction mart."""
