"""Models and reports: bronze, silver and gold layers, measures, audits and ingestion."""
