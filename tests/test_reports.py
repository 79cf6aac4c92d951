"""Test the standard reports on the relational and document models against hand-computed values."""

from __future__ import annotations

from pathlib import Path

import pytest

from carbonloom.documents import reports as on_documents
from carbonloom.documents.nesting import nest_documents
from carbonloom.operators.frames import create_literal_df, preview
from carbonloom.reports import standard
from carbonloom.sources.scratch import materialise
from carbonloom.sources.sql import run_sql
from tests.support import assert_rows_equal, make_df, rows

# (country, source, year, value)
EMISSIONS = [
    ("AAA", 2, 1999, 7.0),
    ("AAA", 2, 2000, 8.0),
    ("AAA", 2, 2010, 10.0),
    ("AAA", 3, 2010, 20.0),
    ("AAA", 2, 2020, 5.0),
    ("AAA", 3, 2020, 15.0),
    ("AAA", 2, 2021, 9.0),
    ("BBB", 2, 2010, 4.0),
    ("BBB", 2, 2020, 4.0),
    ("CCC", 3, 2020, 30.0),
    ("D'\\", 7, 2010, -1.0),
    ("D'\\", 7, 2020, -3.0),
]
CONSUMPTION = [
    ("AAA", 4, 2020, 6.0),
    ("AAA", 2, 2020, 9.0),
    ("AAA", 5, 2020, 100.0),
    ("BBB", 9, 2020, 50.0),
    ("CCC", 7, 2020, 8.0),
    ("CCC", 7, 2019, 99.0),
]


@pytest.fixture(scope="module")
def tables(spark):
    countries = [
        ("AAA", "R1", "Alpha"),
        ("BBB", "R1", "Beta"),
        ("CCC", "R2", "Gamma"),
        ("D'\\", "WLD", "Delta"),
        ("EEE", "R2", "Empty"),
    ]
    return {
        "regiao": make_df(
            spark, "stg_regiao", [("R1", "North"), ("R2", "South"), ("WLD", "World")]
        ),
        "paises": make_df(spark, "stg_paises", countries),
        "emissao_poluentes": make_df(
            spark,
            "stg_emissao_poluentes",
            [(code, 1, *rest) for code, *rest in EMISSIONS],
        ),
        "atividades_energia": make_df(
            spark,
            "stg_atividades_energia",
            [(*key, None, None, value) for *key, value in CONSUMPTION],
        ),
        "indicadores_economicos": make_df(spark, "stg_indicadores"),
    }


@pytest.fixture(scope="module")
def documents(tables):
    return materialise(nest_documents(tables))


@pytest.mark.parametrize(
    ("name", "document_name", "options", "expected"),
    [
        (
            "emission_trend",
            "emission_trend",
            {"country": "AAA", "last_year": 2010},
            [(2000, "Coal", 8.0), (2010, "Coal", 10.0), (2010, "Oil", 20.0)],
        ),
        (
            "emission_trend",
            "emission_trend",
            {"country": "D'\\", "first_year": 2011},
            [(2020, "Land Use Change", -3.0)],
        ),
        (
            "country_ranking",
            "top_emitters",
            {},
            [("Gamma", 30.0), ("Alpha", 20.0), ("Beta", 4.0), ("Delta", -3.0)],
        ),
        ("country_ranking", "top_emitters", {"year": 2021}, [("Alpha", 9.0)]),
        (
            "energy_mix",
            "energy_mix",
            {},
            [("Gamma", 8.0, 0.0), ("Alpha", 6.0, 9.0), ("Beta", 0.0, 0.0)],
        ),
        (
            "regional_emissions",
            "regional_emissions",
            {},
            [("South", 30.0), ("North", 24.0), ("World", -3.0)],
        ),
        (
            "emission_reduction",
            "emission_reduction",
            {},
            [("Alpha", 30.0, 20.0, -10.0), ("Delta", -1.0, -3.0, -2.0)],
        ),
        (
            "emission_reduction",
            "emission_reduction",
            {"start_year": 2020, "end_year": 2021},
            [("Alpha", 20.0, 9.0, -11.0)],
        ),
    ],
)
def test_report_returns_expected_rows_on_both_models(
    spark, tables, documents, name, document_name, options, expected
):
    relational_df = run_sql(spark, getattr(standard, name)(**options), tables)
    document_df = getattr(on_documents, document_name)(documents, **options)
    assert_rows_equal(relational_df, expected, ordered=True)
    assert_rows_equal(
        document_df.select(*relational_df.columns), expected, ordered=True
    )


def test_document_reports_respect_limit(documents):
    assert rows(on_documents.top_emitters(documents, limit=1)) == [(30.0, "Gamma")]
    assert rows(on_documents.energy_mix(documents, limit=1)) == [(8.0, 0.0, "Gamma")]


def test_custom_sql_supports_braces_comments_and_ctes(spark, tables):
    query = """
        -- the first country
        WITH named AS (SELECT '{' || nome || '}' AS label FROM PAISES)
        SELECT min(label) FROM named;
    """
    assert rows(run_sql(spark, query, tables)) == [("{Alpha}",)]
    assert not spark.catalog.tableExists("paises")


def test_preview_handles_nulls_and_dotted_column_names(spark):
    records = [(None, 1), ("b", None), ("b", 2), (" z", 3)]
    df = create_literal_df(spark, records, "`a.b` string, c int")
    assert rows(preview(df, limit=3)) == [(" z", 3), ("b", 2), ("b", None)]
