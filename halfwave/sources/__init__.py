"""Vector data sources: random generation, Parquet tables and JSON Lines files."""
