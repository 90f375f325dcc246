"""Tests for the corpus operators. All texts, pages, URLs and conversations are synthetic."""
