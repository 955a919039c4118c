"""Readers and writers for input tables, export files, result tables and scratch storage."""
