"""Readers for district source data and writers for job output."""
