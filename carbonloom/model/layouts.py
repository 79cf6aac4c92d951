"""Schemas of the non-relational inputs, as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from carbonloom.model.codes import ENERGY_COLUMNS, GASES, POLLUTANT_SOURCES
from carbonloom.model.tables import SOURCE_EMISSIONS

Layout = Mapping[str, str]

# Raw tables contain the source file's columns plus `line_no`, the line's position in that file.
LINE_NUMBER = {"line_no": "bigint"}

SHARED_COLUMNS = {
    "iso_code": "string",
    "country": "string",
    "year": "int",
    "population": "double",
    "gdp": "double",
}
WIDE_EMISSIONS = {
    **SHARED_COLUMNS,
    "total_ghg": "double",
    "total_ghg_excluding_lucf": "double",
    "trade_co2": "double",
    "consumption_co2": "double",
    **{
        column: "double"
        for source in POLLUTANT_SOURCES
        for column in (source.annual_column, source.cumulative_column)
    },
    **{gas.warming_column: "double" for gas in GASES},
}
WIDE_ENERGY = {**SHARED_COLUMNS, **dict.fromkeys(ENERGY_COLUMNS, "double")}
REGION_LOOKUP = {
    "country_code": "string",
    "country_name": "string",
    "region_code": "string",
    "region_name": "string",
    "survey_year": "int",
}

# CSV files stored as a table with one row per line; line 1 of each file is the header.
TEXT_LINES = {"file_name": "string", "file_line": "int", "line_text": "string"}

REVISIONS = {
    "revision_id": "bigint",
    **{field.name: field.type for field in SOURCE_EMISSIONS.fields},
    "withdrawn": "boolean",
    "published_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

# Annual readings per site (plant, field or estate), so many rows share a country, source and year.
SITE_EMISSIONS = {
    "reading_id": "bigint",
    "site_id": "bigint",
    **{field.name: field.type for field in SOURCE_EMISSIONS.key_fields},
    "emissao": "double",
}

DOCUMENTS = {
    "_id": "string",
    "nome": "string",
    "regiao": "struct<regiao_code: string, nome: string>",
    "emissoes": "array<struct<ano: int, fonte_poluente: string, emissao: double>>",
    "energia": "array<struct<ano: int, fonte_energia: string, consumo: double>>",
    "pib": "array<struct<ano: int, pib: double>>",
}
# Documents written with the narrower schema are read with a null population.
DOCUMENTS_WITH_POPULATION = {
    **DOCUMENTS,
    "pib": "array<struct<ano: int, pib: double, populacao: bigint>>",
}


def ddl(layout: Layout) -> str:
    """Return the layout as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in layout.items())
