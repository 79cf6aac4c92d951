"""The document model: one nested document per country, with maintenance jobs and reports."""
