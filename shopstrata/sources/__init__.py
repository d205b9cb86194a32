"""Schemas, parsers and readers for the shop's raw data."""
