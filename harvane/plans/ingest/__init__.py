"""Ingestion: parse export lines and load the runs into staging."""
