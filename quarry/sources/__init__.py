"""Readers for the stored tables and writers for results."""
