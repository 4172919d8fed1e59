"""Analyze menu assortment, item naming and pricing."""
