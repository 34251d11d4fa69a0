"""Data quality: cleaning audits, duplicate and consistency checks, and proposed repairs."""
