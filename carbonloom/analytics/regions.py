"""Regional analyses. Facts are pre-aggregated by country and year before the join to regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, min_by

from carbonloom.functions.labels import code_to_name
from carbonloom.functions.measures import filled, only_if, ratio, sum_or_zero
from carbonloom.model.codes import FOSSIL_NAMES, GAS_NAMES, RENEWABLE_NAMES
from carbonloom.model.keys import COUNTRY_YEAR_KEY, REGION_YEAR_KEY
from carbonloom.operators.frames import nan_to_null
from carbonloom.operators.selection import top_n_per_group
from carbonloom.warehouse.dimensions import get_region_mapping, region_or_fallback
from carbonloom.warehouse.lines import CO2_FILE, ORIGIN, select_country_year_rows
from carbonloom.warehouse.views import join_country_regions, sum_yearly_emissions


def compute_energy_transition(
    energy: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute the renewable share of consumption and electricity generation by region and year.

    Shares are relative to the sum of renewable and fossil sources.
    """
    source_id = col("fonte_energia_id")
    source_categories = {"renovavel": RENEWABLE_NAMES, "nao_renovavel": FOSSIL_NAMES}
    amounts = {
        f"{measure}_{suffix}": only_if(source_id.isin(*codes), measure)
        for measure in ("consumo", "geracao")
        for suffix, codes in source_categories.items()
    }
    shares = {
        f"{measure}_share": ratio(
            f"{measure}_renovavel",
            expr(f"{measure}_renovavel + {measure}_nao_renovavel"),
        )
        for measure in ("consumo", "geracao")
    }
    return (
        energy.filter(filled("ano") & source_id.isin(*RENEWABLE_NAMES, *FOSSIL_NAMES))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .join(join_country_regions(countries, regions), "iso_code")
        .groupBy(*REGION_YEAR_KEY)
        .agg(
            count("*").alias("countries"),
            *(sum_or_zero(name).alias(name) for name in amounts),
        )
        .withColumns(shares)
        .drop("geracao_renovavel", "geracao_nao_renovavel")
    )


def yearly_top_emitters(
    emissions: DataFrame, countries: DataFrame, regions: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top `limit` emitters per region and year, with their share of the region total."""
    totals = sum_yearly_emissions(emissions).join(
        join_country_regions(countries, regions), "iso_code"
    )
    top_emitters = top_n_per_group(
        totals, REGION_YEAR_KEY, [desc("total_emissao"), "iso_code"], limit
    )
    region_totals = totals.groupBy(*REGION_YEAR_KEY).agg(
        F.sum("total_emissao").alias("whole")
    )
    share = ratio("total_emissao", "whole").alias("share")
    return top_emitters.join(region_totals, REGION_YEAR_KEY).select(
        *REGION_YEAR_KEY, "place", "iso_code", "pais", "total_emissao", share
    )


def compute_fossil_self_sufficiency(
    energy: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compare production and consumption of each fossil fuel, using only rows that report both."""
    source_id = col("fonte_energia_id")
    return (
        energy.filter(
            source_id.isin(*FOSSIL_NAMES) & filled("ano", "producao", "consumo")
        )
        .groupBy(*COUNTRY_YEAR_KEY, source_id)
        .agg(F.sum("producao").alias("produced"), F.sum("consumo").alias("consumed"))
        .join(join_country_regions(countries, regions), "iso_code")
        .groupBy(
            *REGION_YEAR_KEY,
            code_to_name(source_id, FOSSIL_NAMES).alias("fonte_energia"),
        )
        .agg(
            F.sum("produced").alias("total_producao"),
            F.sum("consumed").alias("total_consumo"),
            ratio(F.sum("produced"), F.sum("consumed")).alias("sufficiency"),
            count("*").alias("countries"),
            expr("count_if(produced > consumed)").alias("surplus_countries"),
        )
    )


def compute_trade_balance(co2: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Compute CO2 imported and exported through trade by region code and year from the raw files.

    Rows are deduplicated by country and year, keeping the first with a non-null `trade_co2`.
    """
    measures = ("trade_co2", "consumption_co2")
    trade = col("trade_co2")
    return (
        nan_to_null(select_country_year_rows(co2, CO2_FILE, *measures))
        .filter(filled("trade_co2"))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(*(min_by(measure, ORIGIN).alias(measure) for measure in measures))
        .join(get_region_mapping(region_lookup), "iso_code", "left")
        .groupBy(region_or_fallback(), "ano")
        .agg(
            count_if(trade > 0).alias("importers"),
            count_if(trade < 0).alias("exporters"),
            sum_or_zero(only_if(trade > 0, trade)).alias("imported_co2"),
            sum_or_zero(only_if(trade < 0, -trade)).alias("exported_co2"),
            sum_or_zero("consumption_co2").alias("consumo_co2"),
        )
    )


def compute_warming_by_region(
    temperatures: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute each region's contribution to warming by year and gas, and its share of the total.

    `temperatures` must have one row per country, gas and year.
    """
    gas_name = code_to_name(col("gas_id"), GAS_NAMES).alias("gas")
    total_warming = F.sum("mudanca_temp").over(Window.partitionBy("ano", "gas"))
    return (
        temperatures.join(join_country_regions(countries, regions), "iso_code")
        .groupBy(*REGION_YEAR_KEY, gas_name)
        .agg(count("*").alias("countries"), F.sum("mudanca_temp").alias("mudanca_temp"))
        .withColumn("share", ratio("mudanca_temp", total_warming))
    )
