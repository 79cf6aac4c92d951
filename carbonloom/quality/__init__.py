"""Data quality checks to run before data is loaded or published."""
