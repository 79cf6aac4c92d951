"""Spark SQL queries for the five standard reports on the warehouse tables.

Each function returns a SQL string, so standard and custom reports are run and exported in the same
way (`sources.sql.run_sql`, `reports.export`). Facts are aggregated by country before the join to
the country table to avoid skew: even a country with a third of all facts joins as one row.

Names are matched exactly, duplicate facts are all counted, and a sum of only nulls is null.
"""

from __future__ import annotations

from collections.abc import Iterable

from carbonloom.model.codes import (
    ENERGY_NAMES,
    FOSSIL_NAMES,
    POLLUTANT_NAMES,
    RENEWABLE_NAMES,
)
from carbonloom.sources.sql import to_sql_literal


def _to_sql_list(codes: Iterable[int]) -> str:
    return ", ".join(map(str, codes))


def _country_totals_sql(year: int) -> str:
    return f"""
        SELECT iso_code, sum(emissao) AS emitted
        FROM emissao_poluentes WHERE ano = {year:d} GROUP BY iso_code
    """


def emission_trend(
    country: str = "BRA", first_year: int = 2000, last_year: int = 2020
) -> str:
    """Return SQL for one country's emissions by year and known source, summed over all gases.

    The year range is inclusive.
    """
    when_clauses = " ".join(
        f"WHEN {code} THEN {to_sql_literal(name)}"
        for code, name in POLLUTANT_NAMES.items()
    )
    return f"""
        SELECT ano, CASE fonte_poluente_id {when_clauses} END AS fonte_poluente,
               sum(emissao) AS total_emissao
        FROM emissao_poluentes
        WHERE iso_code = {to_sql_literal(country)}
          AND ano >= {first_year:d} AND ano <= {last_year:d}
          AND fonte_poluente_id IN ({_to_sql_list(POLLUTANT_NAMES)})
        GROUP BY ano, fonte_poluente_id
        ORDER BY ano, fonte_poluente
    """


def country_ranking(year: int = 2020) -> str:
    """Return SQL ranking countries by emissions, descending. Codes sharing a name are summed."""
    return f"""
        SELECT nome AS pais, sum(emitted) AS total_emissao
        FROM ({_country_totals_sql(year)}) JOIN paises USING (iso_code)
        GROUP BY nome
        ORDER BY total_emissao DESC NULLS FIRST, pais
    """


def energy_mix(year: int = 2020) -> str:
    """Return SQL for renewable and fossil consumption by country name, highest renewable first.

    A source in neither category adds 0 to both, so a country with only such sources still appears.
    """
    return f"""
        SELECT nome AS pais, sum(renewable) AS consumo_renovavel,
               sum(fossil) AS consumo_nao_renovavel
        FROM (
            SELECT iso_code,
                   sum(if(fonte_energia_id IN ({_to_sql_list(RENEWABLE_NAMES)}), consumo, 0)) renewable,
                   sum(if(fonte_energia_id IN ({_to_sql_list(FOSSIL_NAMES)}), consumo, 0)) fossil
            FROM atividades_energia
            WHERE ano = {year:d} AND fonte_energia_id IN ({_to_sql_list(ENERGY_NAMES)})
            GROUP BY iso_code
        ) JOIN paises USING (iso_code)
        GROUP BY nome
        ORDER BY consumo_renovavel DESC NULLS FIRST, pais
    """


def regional_emissions(year: int = 2020) -> str:
    """Return SQL for emissions by region name, descending. Unknown regions are excluded."""
    return f"""
        SELECT regiao.nome AS regiao, sum(emitted) AS total_emissao
        FROM ({_country_totals_sql(year)})
        JOIN paises USING (iso_code) JOIN regiao USING (regiao_code)
        GROUP BY regiao.nome
        ORDER BY total_emissao DESC NULLS FIRST, regiao
    """


def emission_reduction(start_year: int = 2010, end_year: int = 2020) -> str:
    """Return SQL for country codes whose emissions fell between two years, largest decrease first.

    Both years are aggregated in one scan. A code with no value for either year is excluded.
    """
    start_col = f"`emissao_{start_year:d}`"
    end_col = f"`emissao_{end_year:d}`"
    return f"""
        SELECT nome AS pais, {start_col}, {end_col}, {end_col} - {start_col} AS reducao_emissao
        FROM (
            SELECT iso_code,
                   sum(emissao) FILTER (WHERE ano = {start_year}) AS {start_col},
                   sum(emissao) FILTER (WHERE ano = {end_year}) AS {end_col}
            FROM emissao_poluentes WHERE ano IN ({start_year}, {end_year}) GROUP BY iso_code
        ) JOIN paises USING (iso_code)
        WHERE {end_col} < {start_col}
        ORDER BY reducao_emissao, pais, {start_col}
    """


def standard_reports() -> dict[str, str]:
    """Return the SQL for all five reports, keyed by name, using the default country and years."""
    reports = (
        emission_trend,
        country_ranking,
        energy_mix,
        regional_emissions,
        emission_reduction,
    )
    return {report.__name__: report() for report in reports}
