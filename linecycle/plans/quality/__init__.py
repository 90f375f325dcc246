"""Prepaid sales quality: sources of activations flagged as bad, and evaluation of the quality model."""
