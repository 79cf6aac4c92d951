"""Reference codes for gases and sources, and their measure columns in the wide input files."""

from __future__ import annotations

from dataclasses import dataclass

CODE_LENGTH = 4
NAME_LENGTH = 50

# Default region for countries without one. It is a regular region, not a grand total.
FALLBACK_REGION_CODE = "WLD"
FALLBACK_REGION_NAME = "World"


@dataclass(frozen=True)
class Gas:
    id: int
    name: str
    warming_column: str


@dataclass(frozen=True)
class PollutantSource:
    id: int
    name: str
    annual_column: str
    cumulative_column: str


@dataclass(frozen=True)
class EnergySource:
    id: int
    name: str
    stem: str
    renewable: bool = False
    fossil: bool = False

    @property
    def measure_columns(self) -> dict[str, str]:
        """Map each fact measure to its wide-format column. Only fossil fuels report production."""
        production = {"producao": f"{self.stem}_production"} if self.fossil else {}
        return {
            "consumo": f"{self.stem}_consumption",
            **production,
            "geracao": f"{self.stem}_electricity",
        }


GAS_TYPE_ID = 1
GAS_TYPE_NAME = "Greenhouse Gas"

CO2_ID = 1
GASES = (
    Gas(CO2_ID, "CO2", "temperature_change_from_co2"),
    Gas(2, "Methane", "temperature_change_from_ch4"),
    Gas(3, "Nitrous Oxide", "temperature_change_from_n2o"),
)

# The Land Use Change column already includes the other six sources, so summing all seven
# double-counts them. `analytics.series.compute_land_use_corrected_totals` corrects for this.
LAND_USE_ID = 7
POLLUTANT_SOURCES = (
    PollutantSource(1, "Cement", "cement_co2", "cumulative_cement_co2"),
    PollutantSource(2, "Coal", "coal_co2", "cumulative_coal_co2"),
    PollutantSource(3, "Oil", "oil_co2", "cumulative_oil_co2"),
    PollutantSource(4, "Gas", "gas_co2", "cumulative_gas_co2"),
    PollutantSource(5, "Flaring", "flaring_co2", "cumulative_flaring_co2"),
    PollutantSource(6, "Other Industry", "other_industry_co2", "cumulative_other_co2"),
    PollutantSource(
        7, "Land Use Change", "co2_including_luc", "cumulative_co2_including_luc"
    ),
)

# Nuclear and Other Renewables count as neither renewable nor fossil in the reports.
ENERGY_SOURCES = (
    EnergySource(1, "Biofuel", "biofuel", renewable=True),
    EnergySource(2, "Coal", "coal", fossil=True),
    EnergySource(3, "Gas", "gas", fossil=True),
    EnergySource(4, "Hydro", "hydro", renewable=True),
    EnergySource(5, "Nuclear", "nuclear"),
    EnergySource(6, "Oil", "oil", fossil=True),
    EnergySource(7, "Solar", "solar", renewable=True),
    EnergySource(8, "Wind", "wind", renewable=True),
    EnergySource(9, "Other Renewables", "other_renewable"),
)

GAS_NAMES = {gas.id: gas.name for gas in GASES}
POLLUTANT_NAMES = {source.id: source.name for source in POLLUTANT_SOURCES}
ENERGY_NAMES = {source.id: source.name for source in ENERGY_SOURCES}
RENEWABLE_NAMES = {
    source.id: source.name for source in ENERGY_SOURCES if source.renewable
}
FOSSIL_NAMES = {source.id: source.name for source in ENERGY_SOURCES if source.fossil}

ENERGY_COLUMNS = tuple(
    column for source in ENERGY_SOURCES for column in source.measure_columns.values()
)
CONSUMPTION_COLUMNS = tuple(
    source.measure_columns["consumo"] for source in ENERGY_SOURCES
)

# Null markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
