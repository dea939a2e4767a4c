"""Readers for the stored tables, partner log files and the partner topic."""
