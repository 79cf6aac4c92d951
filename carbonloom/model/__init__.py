"""The data model: reference codes, input schemas, warehouse tables and their constraints."""
