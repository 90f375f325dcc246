"""Tests for job behaviour that SQL cannot verify: output files, reruns, parameters, models and approximations."""
