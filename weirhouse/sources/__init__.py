"""Readers and writers for tables, landing directories and their file formats."""
