"""Operators: change compaction and merges, quality checks, numbering, sessions, graphs, learning."""
