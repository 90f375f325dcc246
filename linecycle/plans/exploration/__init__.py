"""Warehouse exploration tools: ad hoc SQL, previews, samples, profiles and exports."""
