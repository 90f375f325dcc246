"""Monitoring of published top-up predictions against actual outcomes."""
