"""Prepaid balances that expired before they were spent."""
