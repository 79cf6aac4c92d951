"""Relational model: thirteen warehouse tables, five staging tables and their constraints."""

from __future__ import annotations

from dataclasses import dataclass, replace

from carbonloom.model.codes import (
    CODE_LENGTH,
    ENERGY_NAMES,
    GAS_TYPE_ID,
    GAS_TYPE_NAME,
    GASES,
    NAME_LENGTH,
    POLLUTANT_NAMES,
)

INT32_RANGE = (-(2**31), 2**31 - 1)


@dataclass(frozen=True)
class Field:
    """Column definition. `parent` marks a foreign key; `advised_range` is reported, not enforced."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    parent: Table | None = None
    advised_range: tuple[int, int] | None = None


@dataclass(frozen=True)
class Table:
    """Table definition, primary key first. Static lookup tables define their `fixed_rows`."""

    name: str
    key_fields: tuple[Field, ...]
    value_fields: tuple[Field, ...]
    fixed_rows: tuple[tuple, ...] = ()

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.key_fields + self.value_fields

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return [field.name for field in self.key_fields]

    @property
    def required(self) -> list[str]:
        return self.key + [field.name for field in self.value_fields if field.required]

    @property
    def code_fields(self) -> list[Field]:
        """Foreign keys to static lookup tables, which can be validated without a join."""
        return [
            field for field in self.fields if field.parent and field.parent.fixed_rows
        ]

    @property
    def link_fields(self) -> list[Field]:
        """Foreign keys to tables that are populated from the input data."""
        return [
            field
            for field in self.fields
            if field.parent and not field.parent.fixed_rows
        ]

    @property
    def codes(self) -> list[int]:
        """Primary key values of a static lookup table."""
        return [row[0] for row in self.fixed_rows]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _measure_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "double") for name in names)


_NAME = Field("nome", "string", required=True, max_length=NAME_LENGTH)
_OPTIONAL_NAME = replace(_NAME, required=False)

GAS_TYPES = Table(
    "tipo_gases",
    (Field("tipo_gases_id", "bigint"),),
    (_NAME,),
    fixed_rows=((GAS_TYPE_ID, GAS_TYPE_NAME),),
)
GAS_LIST = Table(
    "gases",
    (Field("gas_id", "bigint"),),
    (
        Field("tipo_gas_id", "bigint", required=True, parent=GAS_TYPES),
        Field("nome", "string", required=True),
    ),
    fixed_rows=tuple((gas.id, GAS_TYPE_ID, gas.name) for gas in GASES),
)
POLLUTANT_LIST = Table(
    "fontes_poluente",
    (Field("fonte_poluente_id", "bigint"),),
    (_OPTIONAL_NAME,),
    fixed_rows=tuple(POLLUTANT_NAMES.items()),
)
ENERGY_LIST = Table(
    "fontes_energia",
    (Field("fonte_energia_id", "bigint"),),
    (_OPTIONAL_NAME,),
    fixed_rows=tuple(ENERGY_NAMES.items()),
)
REGIONS = Table(
    "regiao", (Field("regiao_code", "string", max_length=CODE_LENGTH),), (_NAME,)
)
COUNTRIES = Table(
    "paises",
    (Field("iso_code", "string", max_length=CODE_LENGTH),),
    (
        Field(
            "regiao_code",
            "string",
            required=True,
            max_length=CODE_LENGTH,
            parent=REGIONS,
        ),
        _NAME,
    ),
)

_COUNTRY = Field("iso_code", "string", max_length=CODE_LENGTH, parent=COUNTRIES)
_GAS = Field("gas_id", "bigint", parent=GAS_LIST)
_POLLUTANT = Field("fonte_poluente_id", "bigint", parent=POLLUTANT_LIST)
_ENERGY = Field("fonte_energia_id", "bigint", parent=ENERGY_LIST)
_YEAR = Field("ano", "int")
# Stored as bigint; the largest values overflow in databases that declare the column `integer`.
_POPULATION = Field("populacao", "bigint", advised_range=INT32_RANGE)

ECONOMY = Table("indicadores_economicos", (_COUNTRY, _YEAR), _measure_fields("pib"))
DEMOGRAPHY = Table("demografia", (_COUNTRY, _YEAR), (_POPULATION,))
GHG_TOTALS = Table(
    "emissao_total_ghg",
    (_COUNTRY, _YEAR),
    _measure_fields("total_ghg", "total_ghg_excluding_lucf"),
)
TEMPERATURE_CHANGE = Table(
    "mudanca_temperatura", (_COUNTRY, _GAS, _YEAR), _measure_fields("mudanca_temp")
)
TRADE_EMISSIONS = Table(
    "emissao_comercio",
    (replace(_COUNTRY, max_length=None), _GAS, _YEAR),
    _measure_fields("comercio_co2", "consumo_co2"),
)
SOURCE_EMISSIONS = Table(
    "emissao_poluentes",
    (replace(_COUNTRY, max_length=50), _GAS, _POLLUTANT, _YEAR),
    _measure_fields("emissao", "emissao_cumulativa"),
)
ENERGY_ACTIVITY = Table(
    "atividades_energia",
    (_COUNTRY, _ENERGY, _YEAR),
    _measure_fields("producao", "geracao", "consumo"),
)

CODE_LISTS = (GAS_TYPES, GAS_LIST, POLLUTANT_LIST, ENERGY_LIST)
FACTS = (
    SOURCE_EMISSIONS,
    ENERGY_ACTIVITY,
    ECONOMY,
    DEMOGRAPHY,
    GHG_TOTALS,
    TRADE_EMISSIONS,
    TEMPERATURE_CHANGE,
)
# WAREHOUSE and STAGING are in dependency order: parent tables precede their children.
WAREHOUSE = (*CODE_LISTS, REGIONS, COUNTRIES, *FACTS)


def _make_staging_table(name: str, table: Table, parent: Table | None = None) -> Table:
    """Return a staging copy of `table` whose `link_fields` reference the staging `parent`."""

    def remap_foreign_keys(fields: tuple[Field, ...]) -> tuple[Field, ...]:
        return tuple(
            replace(field, parent=parent) if field in table.link_fields else field
            for field in fields
        )

    return Table(
        name,
        remap_foreign_keys(table.key_fields),
        remap_foreign_keys(table.value_fields),
    )


STAGED_REGIONS = _make_staging_table("stg_regiao", REGIONS)
STAGED_COUNTRIES = _make_staging_table("stg_paises", COUNTRIES, STAGED_REGIONS)
STAGED_EMISSIONS = _make_staging_table(
    "stg_emissao_poluentes", SOURCE_EMISSIONS, STAGED_COUNTRIES
)
STAGED_ENERGY = _make_staging_table(
    "stg_atividades_energia", ENERGY_ACTIVITY, STAGED_COUNTRIES
)
STAGED_INDICATORS = _make_staging_table(
    "stg_indicadores",
    replace(ECONOMY, value_fields=ECONOMY.value_fields + DEMOGRAPHY.value_fields),
    STAGED_COUNTRIES,
)

STAGED_FACTS = (STAGED_EMISSIONS, STAGED_ENERGY, STAGED_INDICATORS)
STAGING = (STAGED_REGIONS, STAGED_COUNTRIES, *STAGED_FACTS)

TABLES_BY_NAME = {table.name: table for table in (*WAREHOUSE, *STAGING)}

# Maps a warehouse table to the staging table that holds its data before a load.
STAGING_NAME_BY_TABLE = {
    REGIONS.name: STAGED_REGIONS.name,
    COUNTRIES.name: STAGED_COUNTRIES.name,
    SOURCE_EMISSIONS.name: STAGED_EMISSIONS.name,
    ENERGY_ACTIVITY.name: STAGED_ENERGY.name,
    ECONOMY.name: STAGED_INDICATORS.name,
}
