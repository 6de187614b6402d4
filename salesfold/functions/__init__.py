"""Column expressions and parameter helpers shared by the reports and the ingest."""
