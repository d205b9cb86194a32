"""Ingestion: extract source tables to landing text files and load those into typed raw tables."""
