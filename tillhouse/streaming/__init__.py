"""Live tables, updated by Structured Streaming as feed files and CSV uploads arrive."""
