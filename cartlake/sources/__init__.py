"""Data sources and storage: files, topics, tables and job state."""
