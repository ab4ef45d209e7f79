"""Readers and writers: warehouse tables, member-list CSVs, roster CSVs, snapshot JSON files."""
