"""Readers and writers of position data: delivered CSV files, typed tables, reports."""
