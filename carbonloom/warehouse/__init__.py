"""Normalise the raw wide-format files into warehouse tables and enforce constraints on load."""
