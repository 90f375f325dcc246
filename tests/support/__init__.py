"""Shared test helpers for building small tables and comparing results."""
