"""Reports on the country documents. None requires a join to another table.

Null values count as 0, duplicate elements are included, and names are matched exactly. Each report
reads only the arrays it needs, and a document's elements are summed in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    get,
    lit,
    stddev_samp,
    try_divide,
    zeroifnull,
    zip_with,
)

from carbonloom.documents.lists import (
    EMISSIONS,
    ENERGY,
    ARRAY_FIELDS,
    summarise_documents,
    explode_array,
    explode_measures,
)
from carbonloom.functions.measures import only_if, ratio, sum_or_zero
from carbonloom.model.codes import FOSSIL_NAMES, RENEWABLE_NAMES
from carbonloom.operators.frames import with_columns_no_pushdown, create_literal_df

_COUNTRY_NAME = "nome AS pais"
_REGION_NAME = "regiao.nome AS regiao"


def _in_year(year: int) -> Column:
    return col("ano") == year


def _sum_emissions() -> Column:
    return sum_or_zero("emissao").alias("total_emissao")


def _sum_consumption_by_class() -> list[Column]:
    sources_by_column = {
        "consumo_renovavel": RENEWABLE_NAMES,
        "consumo_nao_renovavel": FOSSIL_NAMES,
    }
    return [
        sum_or_zero(
            only_if(col("fonte_energia").isin(*source_names.values()), "consumo")
        ).alias(column)
        for column, source_names in sources_by_column.items()
    ]


def emission_trend(
    documents: DataFrame,
    country: str = "BRA",
    first_year: int = 2000,
    last_year: int = 2020,
) -> DataFrame:
    """Return one country's emissions by year and source name over an inclusive year range."""
    return (
        explode_array(documents.filter(col("_id") == country), EMISSIONS)
        .filter(col("ano").between(first_year, last_year))
        .groupBy("ano", "fonte_poluente")
        .agg(_sum_emissions())
        .select("total_emissao", "ano", "fonte_poluente")
        .orderBy("ano", "fonte_poluente")
    )


def top_emitters(documents: DataFrame, year: int = 2020, limit: int = 5) -> DataFrame:
    """Return the top emitters in a year. Documents with the same name are summed together."""
    return (
        explode_measures(documents, EMISSIONS, _COUNTRY_NAME)
        .filter(_in_year(year))
        .groupBy("pais")
        .agg(_sum_emissions())
        .select("total_emissao", "pais")
        .orderBy(desc("total_emissao"), "pais")
        .limit(limit)
    )


def energy_mix(documents: DataFrame, year: int = 2020, limit: int = 10) -> DataFrame:
    """Return the top renewable energy consumers by country name, with their fossil consumption."""
    return (
        explode_array(documents, ENERGY, _COUNTRY_NAME)
        .filter(_in_year(year))
        .groupBy("pais")
        .agg(*_sum_consumption_by_class())
        .select("consumo_renovavel", "consumo_nao_renovavel", "pais")
        .orderBy(desc("consumo_renovavel"), "pais")
        .limit(limit)
    )


def regional_emissions(documents: DataFrame, year: int = 2020) -> DataFrame:
    """Return total emissions by embedded region name, in descending order."""
    return (
        explode_measures(documents, EMISSIONS, _REGION_NAME)
        .filter(_in_year(year))
        .groupBy("regiao")
        .agg(_sum_emissions())
        .select("total_emissao", "regiao")
        .orderBy(desc("total_emissao"), "regiao")
    )


def _pivot_two_year_totals(
    documents: DataFrame,
    keys: Sequence[str],
    measure: Column,
    start_year: int,
    end_year: int,
) -> DataFrame:
    """Sum `measure` into one column for each of the two years, null if a year has no elements."""
    return (
        explode_measures(documents, EMISSIONS, "_id", _COUNTRY_NAME)
        .filter(col("ano").isin(start_year, end_year))
        .groupBy(*keys)
        .agg(
            *(
                F.sum(only_if(_in_year(year), measure)).alias(f"emissao_{year}")
                for year in (start_year, end_year)
            )
        )
    )


def emission_reduction(
    documents: DataFrame, start_year: int = 2010, end_year: int = 2020, limit: int = 5
) -> DataFrame:
    """Return the largest reductions by country name, among names with elements in both years."""
    start_total = col(f"emissao_{start_year}")
    end_total = col(f"emissao_{end_year}")
    return (
        _pivot_two_year_totals(
            documents, ["pais"], zeroifnull("emissao"), start_year, end_year
        )
        .filter(end_total < start_total)
        .select(
            start_total,
            end_total,
            "pais",
            (end_total - start_total).alias("reducao_emissao"),
        )
        .orderBy("reducao_emissao", "pais")
        .limit(limit)
    )


STANDARD_REPORTS = (
    emission_trend,
    top_emitters,
    energy_mix,
    regional_emissions,
    emission_reduction,
)


def build_document_reports(documents: DataFrame) -> dict[str, DataFrame]:
    """Build the five reports that mirror the relational ones, with defaults and keyed by name."""
    return {f"doc_{report.__name__}": report(documents) for report in STANDARD_REPORTS}


def source_share(
    documents: DataFrame, country: str = "BRA", year: int = 2020
) -> DataFrame:
    """Return each source's percentage of one country's emissions, or null if the total is 0."""
    source_totals = (
        explode_array(documents.filter(col("_id") == country), EMISSIONS, "_id")
        .filter(_in_year(year))
        .groupBy("_id", "fonte_poluente")
        .agg(_sum_emissions())
    )
    country_total = F.sum("total_emissao").over(Window.partitionBy("_id"))
    share = try_divide(100 * col("total_emissao"), country_total)
    return source_totals.select(
        "fonte_poluente", "total_emissao", share.alias("share_pct")
    )


def emission_growth(
    documents: DataFrame, start_year: int = 2015, end_year: int = 2020, limit: int = 5
) -> DataFrame:
    """Return the documents with the highest percentage growth from a positive baseline.

    In this report, a year with only null values is treated as missing.
    """
    start_total = col(f"emissao_{start_year}")
    end_total = col(f"emissao_{end_year}")
    return (
        _pivot_two_year_totals(
            documents, ["_id", "pais"], col("emissao"), start_year, end_year
        )
        .filter((start_total > 0) & (end_total > start_total))
        .withColumn("growth_pct", ratio(100 * (end_total - start_total), start_total))
        .orderBy(desc("growth_pct"), "_id")
        .limit(limit)
    )


def renewable_share(
    documents: DataFrame, year: int = 2020, limit: int = 10
) -> DataFrame:
    """Return the documents with the highest renewable share of renewable plus fossil consumption."""
    total_consumption = col("consumo_renovavel") + col("consumo_nao_renovavel")
    return (
        explode_array(documents, ENERGY, "_id", _COUNTRY_NAME)
        .filter(_in_year(year))
        .groupBy("_id", "pais")
        .agg(*_sum_consumption_by_class())
        .filter(total_consumption > 0)
        .withColumn("share", ratio("consumo_renovavel", total_consumption))
        .orderBy(desc("share"), "_id")
        .limit(limit)
    )


def regional_variability(
    documents: DataFrame, first_year: int = 2010, last_year: int = 2020
) -> DataFrame:
    """Return the mean and sample stddev of each region's yearly totals, highest stddev first."""
    return (
        explode_measures(documents, EMISSIONS, _REGION_NAME)
        .filter(col("ano").between(first_year, last_year))
        .groupBy("regiao", "ano")
        .agg(_sum_emissions())
        .groupBy("regiao")
        .agg(
            count("*").alias("n_years"),
            avg("total_emissao").alias("mean_emissao"),
            stddev_samp("total_emissao").alias("stddev_emissao"),
        )
        .orderBy(desc_nulls_last("stddev_emissao"), "regiao")
    )


def emissions_vs_gdp(
    documents: DataFrame, year: int = 2020, limit: int = 5
) -> DataFrame:
    """Return the top emitters with their GDP, taken from the first GDP element for the year.

    Countries without GDP remain in the ranking.
    """
    first_gdp = get(F.filter("pib", lambda element: element["ano"] == year), 0)
    year_emissions = zip_with(
        "emissoes.ano",
        "emissoes.emissao",
        lambda ano, x: only_if(ano == year, zeroifnull(x)),
    )
    total = aggregate("figures", lit(0.0), lambda acc, x: acc + x)
    return (
        with_columns_no_pushdown(documents, {"figures": array_compact(year_emissions)})
        .filter(array_size("figures") > 0)
        .withColumns({"total_emissao": total, "pib": first_gdp["pib"]})
        .selectExpr("_id", _COUNTRY_NAME, "total_emissao", "pib")
        .withColumn(
            "emissao_per_million_pib", ratio(col("total_emissao") * 1_000_000, "pib")
        )
        .orderBy(desc("total_emissao"), "_id")
        .limit(limit)
    )


def spot_check_documents(
    documents: DataFrame, ids: Sequence[str] = ("BRA", "USA", "ZZZ")
) -> DataFrame:
    """Report whether each id exists, with its document summary and the total document count."""
    ids = list(dict.fromkeys(ids))
    requested = create_literal_df(
        documents.sparkSession, [(doc_id,) for doc_id in ids], "_id string"
    )
    summaries = summarise_documents(documents.filter(col("_id").isin(ids)))
    document_count = documents.agg(count("*")).scalar()
    return requested.join(
        summaries.withColumn("found", lit(True)), "_id", "left"
    ).select(
        "_id",
        col("found").isNotNull().alias("found"),
        "nome",
        "regiao_nome",
        *(f"n_{array_field.name}" for array_field in ARRAY_FIELDS),
        document_count.alias("total_documents"),
    )
