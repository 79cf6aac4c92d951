"""Standard reports on the relational tables, and CSV export for any query result."""
