"""Jobs that ingest sheets and CSV files and publish tables to downstream consumers."""
