"""Catalogue preparation and reports."""
