"""Query plans over the clean tables: named queries, report, dashboard, audits, ingest."""
