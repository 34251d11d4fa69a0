"""Point-of-sale data ingestion: input tables, Parquet and CSV files, and uploaded CSV exports."""
