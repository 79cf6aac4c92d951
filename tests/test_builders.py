from __future__ import annotations

import math

import pytest

from carbonloom.model.codes import CONSUMPTION_COLUMNS
from carbonloom.operators.frames import MissingColumnsError
from carbonloom.warehouse import dimensions, facts
from carbonloom.warehouse.lines import ORIGIN
from tests.support import assert_rows_equal, make_df


def line(iso_code="AAA", year=2020, **columns):
    return {"iso_code": iso_code, "year": year, **columns}


def test_regions_keep_first_name_and_add_fallback_region(spark):
    lookup_rows = [
        ("A", "", "ISLE_N", "North"),
        ("B", "", "ISLE_S", "South"),
        ("C", "", None, "Lost"),
    ]
    assert_rows_equal(
        dimensions.regions(
            make_df(
                spark, "raw_regions", [(n, *row) for n, row in enumerate(lookup_rows)]
            )
        ),
        [("ISLE", "North"), ("WLD", "World")],
    )


def test_existing_fallback_region_keeps_its_name(spark):
    lookup_df = make_df(spark, "raw_regions", [(9, "A", "", "WLD", "Globe")])
    assert_rows_equal(dimensions.regions(lookup_df), [("WLD", "Globe")])


def test_countries_are_deduplicated_by_first_occurrence(spark):
    co2_rows = [
        line(country="Zeta", line_no=50),
        line("LONG_B", country="Long", line_no=51),
    ]
    energy_rows = [
        line(country="Alpha"),
        line("LONG_A", country="Other"),
        line("BBB", country="Beta"),
    ]
    lookup_rows = [
        (1, "AAA", "", None, None),
        (2, "AAA", "", "R1", "North"),
        (3, "LONG_A", "", "R1", "North"),
        (4, "LONG_B", "", "SOUTH", "South"),
    ]
    countries_df = dimensions.countries(
        make_df(spark, "raw_co2", co2_rows),
        make_df(spark, "raw_energy", energy_rows),
        make_df(spark, "raw_regions", lookup_rows),
    )
    assert_rows_equal(
        countries_df,
        [("AAA", "WLD", "Zeta"), ("LONG", "SOUT", "Long"), ("BBB", "WLD", "Beta")],
    )


def test_conflicting_gdp_values_are_both_retained(spark):
    co2_rows = [line(year=1, gdp=5.0), line(year=2, gdp=5.0), line(gdp=math.nan)]
    co2_df = make_df(spark, "raw_co2", co2_rows)
    energy_df = make_df(
        spark, "raw_energy", [line(year=1, gdp=5.0), line(year=2, gdp=6.0)]
    )
    assert_rows_equal(
        facts.economy(co2_df, energy_df).drop(ORIGIN),
        [("AAA", 1, 5.0), ("AAA", 2, 5.0), ("AAA", 2, 6.0)],
    )


def test_average_population_rounds_half_to_even(spark):
    def make_population_df(table_name, populations):
        return make_df(
            spark,
            table_name,
            [line(year=y, population=p) for y, p in enumerate(populations)],
        )

    demography_df = facts.demography(
        make_population_df("raw_co2", [2.0, 3.0, 7.0, 5e9]),
        make_population_df("raw_energy", [3.0, 4.0, math.nan, None]),
    )
    assert_rows_equal(
        demography_df,
        [("AAA", 0, 2), ("AAA", 1, 4), ("AAA", 2, 7), ("AAA", 3, 5_000_000_000)],
    )


def test_ghg_totals_require_one_measure_and_source_emissions_require_both(spark):
    co2_df = make_df(
        spark,
        "raw_co2",
        [
            line(
                year=1, total_ghg=1.0, total_ghg_excluding_lucf=math.nan, coal_co2=1.0
            ),
            line(year=2, coal_co2=0.0, cumulative_coal_co2=0.0),
            line(year=3, other_industry_co2=-1.0, cumulative_other_co2=4.0),
            line(None, total_ghg=1.0, coal_co2=1.0, cumulative_coal_co2=1.0),
        ],
    )
    assert_rows_equal(facts.ghg_totals(co2_df).drop(ORIGIN), [("AAA", 1, 1.0, None)])
    assert_rows_equal(
        facts.source_emissions(co2_df).drop(ORIGIN),
        [("AAA", 1, 2, 2, 0.0, 0.0), ("AAA", 1, 6, 3, -1.0, 4.0)],
    )


def test_missing_source_column_is_named_in_error(spark):
    with pytest.raises(MissingColumnsError, match="cumulative_oil_co2"):
        facts.source_emissions(make_df(spark, "raw_co2").drop("cumulative_oil_co2"))


def test_missing_energy_columns_warn_and_default_to_null(spark):
    energy_rows = [line(coal_consumption=2.0, coal_electricity=1.0, oil_production=3.0)]
    energy_df = make_df(spark, "raw_energy", energy_rows).drop(
        "coal_electricity", "wind_consumption"
    )
    with pytest.warns(
        facts.MissingColumnsWarning, match="coal_electricity, wind_consumption"
    ):
        activity_df = facts.energy_activity(energy_df)
    assert_rows_equal(activity_df.drop(ORIGIN), [("AAA", 2, 2020, None, None, 2.0)])


def test_energy_activity_requires_at_least_one_consumption_column(spark):
    with pytest.raises(MissingColumnsError, match="consumption"):
        facts.energy_activity(make_df(spark, "raw_energy").drop(*CONSUMPTION_COLUMNS))
