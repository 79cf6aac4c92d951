"""End-to-end pipelines that build the warehouse, documents and reports from raw files."""
