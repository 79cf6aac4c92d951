"""Grouping and join keys shared by the jobs."""

from carbonloom.model.tables import SOURCE_EMISSIONS

COUNTRY_KEY = ["iso_code"]
COUNTRY_YEAR_KEY = ["iso_code", "ano"]
REGION_YEAR_KEY = ["regiao", "ano"]

# Keys of an emission fact and of its annual time series (country, gas and source).
FACT_KEY = SOURCE_EMISSIONS.key
SERIES_KEY = [column for column in FACT_KEY if column != "ano"]
