"""Data sources and sinks: input folders, stored tables, raw files and backups."""
