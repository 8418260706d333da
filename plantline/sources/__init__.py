"""Readers and writers: the drop-folder tables, and CSV files in the export layout."""
