"""Prepaid-to-postpaid migration analysis: line value before migration and outcomes afterwards."""
