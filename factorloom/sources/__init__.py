"""Readers for vendor data in the landing zone and writers for downstream exports."""
