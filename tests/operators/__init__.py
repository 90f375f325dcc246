"""Tests for each operator against a brute-force reference, on small datasets with nulls, ties and a hot key."""
