"""Input sources: Parquet tables, JSON Lines datasets and file streams."""
