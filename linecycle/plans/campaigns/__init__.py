"""Audiences and lists for marketing campaigns, and the wide table that campaign managers select them from."""
