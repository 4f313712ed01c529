"""Storage layer: Parquet tables with atomic multi-table commits, and the ledger of ingested files."""
