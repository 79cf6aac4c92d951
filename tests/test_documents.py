from __future__ import annotations

import json
import math
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from carbonloom.documents import queries, restoring, upkeep
from carbonloom.documents.lists import COLLECTION
from carbonloom.documents.nesting import nest_documents
from carbonloom.model.codes import ENERGY_NAMES, POLLUTANT_NAMES
from carbonloom.model.layouts import DOCUMENTS, ddl
from carbonloom.operators.frames import create_literal_df
from carbonloom.plans import migration
from carbonloom.sources import formats
from carbonloom.sources.formats import JSON_LINES
from carbonloom.sources.inputs import read_staged_as_warehouse
from carbonloom.sources.scratch import materialise
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows_equal, make_df, recorded_plans, rows, write_inputs


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables = generate_edge_case_tables(seed=2)
    tables["stg_emissao_poluentes"] += [("BRA", 1, 2, 2020, 1.0, 1.0)] * 300
    return write_inputs(tmp_path_factory.mktemp("documents"), **tables)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_staged_as_warehouse(spark, data_dir)


@pytest.fixture(scope="module")
def whole(tables):
    return materialise(nest_documents(tables))


def test_documents_match_schema_and_have_no_null_arrays(whole):
    assert (
        whole.schema.simpleString() == StructType.fromDDL(ddl(DOCUMENTS)).simpleString()
    )
    empty_document = whole.filter("_id = 'IDLE'").first()
    assert (empty_document.emissoes, empty_document.energia, empty_document.pib) == (
        [],
        [],
        [],
    )
    assert tuple(whole.filter("_id = 'ÇÃO'").first().regiao) == ("UNSET", "World")


def write_inputs_with_collection(folder, documents_df, **tables):
    """Write the input tables, storing the document collection as a plain Parquet directory."""
    write_inputs(folder, **tables)
    (folder / "country_docs.parquet").unlink()
    documents_df.write.parquet(str(folder / "country_docs.parquet"))
    return str(folder)


def test_document_with_large_arrays_stays_single_row_across_jobs(
    spark, store, tmp_path
):
    facts = [
        ("BRA", 1, 1 + n % 7, 2020 - n % 50, float(n), None) for n in range(12_000)
    ]
    countries = [("BRA", "R1", "Bra"), ("USA", "R1", "Usa")]
    staging_dir = write_inputs(
        tmp_path / "staged", stg_paises=countries, stg_emissao_poluentes=facts
    )
    documents_df = migration.migrate(
        read_staged_as_warehouse(spark, staging_dir), store
    )[COLLECTION]
    assert documents_df.schema == StructType.fromDDL(ddl(DOCUMENTS))
    [[elements]] = rows(documents_df.filter("_id = 'BRA'").select("emissoes"))
    assert elements == sorted(
        (year, POLLUTANT_NAMES[s], x) for _, _, s, year, x, _ in facts
    )

    timestamp = datetime(2024, 5, 1)
    revision = (1, "BRA", 1, 2, 1900, 9.0, None, False, timestamp, timestamp)
    nested_dir = write_inputs_with_collection(
        tmp_path / "nested", documents_df, emission_revisions=[revision]
    )
    profile_df = queries.profile_documents(spark, nested_dir, ids=["BRA"])
    assert rows(profile_df.select("n_emissoes", "total_documents")) == [(12_000, 2)]
    revised_df = queries.doc_apply_revisions(spark, nested_dir).filter("_id = 'BRA'")
    assert rows(revised_df.select("n_added", "n_after")) == [(1, 12_001)]
    positions_df = queries.doc_json_store(spark, nested_dir).select("element_no")
    assert sorted(rows(positions_df)) == [(position,) for position in range(1, 12_001)]


def test_oversized_document_raises_and_keeps_previous_version(tables, store):
    previous = migration.migrate(tables, store)
    with pytest.raises(
        PySparkException, match=r"document of BRA would have \d+ elements"
    ):
        migration.migrate(tables, store, max_elements=400)
    assert store.latest().datasets == previous.datasets


def test_nesting_shuffles_narrow_rows_and_preaggregates_by_year(spark, tables):
    with recorded_plans(spark) as plans:
        nest_documents(tables).collect()
    plan_text = re.sub(r"#\d+L?", "", "".join(plans))
    exchange_pattern = (
        r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?), \d+\)"
    )
    shuffled_columns = {
        keys: cols
        for cols, keys in re.findall(exchange_pattern, plan_text)
        if "ano" in cols
    }
    assert shuffled_columns["iso_code, ano"] == "iso_code, ano, list_no, source, figure"
    assert "emissoes_source, emissoes_figure" in shuffled_columns["iso_code"]


def test_nesting_sorts_edge_case_values_and_drops_invalid_keys(spark, tmp_path):
    # Synthetic facts with null keys, unknown codes, duplicates, and null or non-finite values.
    values = [-math.inf, 0.0, 1.5, 1.5, math.inf, math.nan, None]
    facts = [
        (code, source, year, value)
        for code in ("BRA", "bra", "bra", None)
        for source in (*range(11), None)
        for year in (2020, None, -1)
        for value in reversed(values)
    ]
    staging_dir = write_inputs(
        tmp_path,
        stg_paises=[
            ("BRA", "R1", "Bra"),
            ("BRA", None, "Twin"),
            (None, "R1", "Nameless"),
        ],
        stg_emissao_poluentes=[
            (code, None, s, year, x, None) for code, s, year, x in facts
        ],
        stg_atividades_energia=[
            (code, s, year, None, None, x) for code, s, year, x in facts
        ],
        stg_indicadores=[(code, year, x, None) for code, s, year, x in facts if s == 0],
    )
    expected_arrays = [
        [
            (year, name, x)
            for year in (-1, 2020)
            for name in sorted(names.values())
            for x in values
        ]
        for names in (POLLUTANT_NAMES, ENERGY_NAMES)
    ]
    expected_arrays.append([(year, x) for year in (-1, 2020) for x in values])

    limit = sum(map(len, expected_arrays))
    documents_df = nest_documents(
        read_staged_as_warehouse(spark, staging_dir), max_elements=limit
    )
    actual = [
        [list(map(tuple, elements)) for elements in row]
        for row in rows(
            documents_df.orderBy("nome").select("emissoes", "energia", "pib")
        )
    ]
    # Compare reprs because NaN != NaN.
    assert repr(actual) == repr([expected_arrays, [[], [], []], expected_arrays])


def test_all_indicators_embeds_extra_columns(spark, tables):
    indicators_df = create_literal_df(
        spark,
        [
            ("BRA", 2020, 1.0, None),
            ("BRA", 2020, 1.0, "low"),
            ("BRA", 2019, None, None),
        ],
        "iso_code string, ano int, pib double, `income group` string",
    )
    extended_tables = {**tables, "indicadores_economicos": indicators_df}
    documents_df = nest_documents(extended_tables, all_indicators=True)
    embedded = documents_df.filter("_id = 'BRA'").first().pib
    assert embedded == [(2019, None, None), (2020, 1.0, "low"), (2020, 1.0, None)]
    assert embedded[1]["income group"] == "low"


def test_collection_rewrites_preserve_added_field(spark, store, tmp_path):
    documents_df = make_df(
        spark, "country_docs", [("BRA", "Bra", None, [], [], [(2020, 5.0)])]
    )
    indicators = [("BRA", 2020, None, 7)]
    for job in (
        queries.doc_add_population,
        queries.doc_apply_revisions,
        queries.doc_json_store,
    ):
        input_dir = write_inputs_with_collection(
            tmp_path / job.__name__, documents_df, stg_indicadores=indicators
        )
        job(spark, input_dir, store.root)
        documents_df = store.latest()[COLLECTION]
        assert documents_df.first().pib[0].asDict() == {
            "ano": 2020,
            "pib": 5.0,
            "populacao": 7,
        }


def test_field_count_reflects_keys_in_written_json(spark, tmp_path, monkeypatch):
    input_dir = write_inputs(
        tmp_path, country_docs=[("BRA", None, None, [], None, [(2020, None)])]
    )
    assert queries.doc_json_store(spark, input_dir).first().field_count == 1
    monkeypatch.setitem(formats._WRITE_OPTIONS[JSON_LINES], "ignoreNullFields", False)
    assert queries.doc_json_store(spark, input_dir).first().field_count == 2


def test_restore_tables_quarantines_rejected_elements_with_position(spark, store):
    elements = [(2020, "Oil", 1.0), None, (2020, "oil", 2.0), (2020, "Oil", 3.0)]
    documents_df = make_df(
        spark, "country_docs", [("BRA", None, None, elements, None, [])]
    )
    restored = restoring.restore_tables(documents_df, store)
    assert rows(restored["emissao_poluentes"]) == [("BRA", 3, 2020, 1.0)]
    assert rows(restored["regiao"]) == [("WLD", "World")]
    reasons = enumerate(["no_year", "unknown_source", "repeat"], start=2)
    assert_rows_equal(
        restored[restoring.QUARANTINE].select(
            "_id", "list_name", "element_no", "reason"
        ),
        [("BRA", "emissoes", position, reason) for position, reason in reasons],
    )


def test_apply_revisions_replaces_elements_and_is_idempotent(spark, store):
    elements = [
        (2020, "Coal", 1.0),
        (2020, "coal", 2.0),
        (2020, "Coal", 3.0),
        (2019, "Oil", 4.0),
    ]
    elements.append(None)
    documents_df = make_df(
        spark, "country_docs", [("BRA", "Bra", None, elements, None, [(2020, 5.0)])]
    )
    timestamp = datetime(2024, 5, 1)
    revisions_df = make_df(
        spark,
        "emission_revisions",
        [
            (2, "BRA", 1, 2, 2020, 9.0, None, False, timestamp, timestamp),
            (1, "BRA", 1, 2, 2020, 8.0, None, False, timestamp, timestamp),
            (3, "BRA", 1, 3, 2019, None, None, True, timestamp, timestamp),
        ],
    )
    assert rows(upkeep.apply_revisions(documents_df, revisions_df, store)) == [
        ("BRA", 5, 3, 1, 3, 11.0)
    ]
    expected = [
        (
            "BRA",
            "Bra",
            None,
            [elements[1], None, (2020, "Coal", 9.0)],
            None,
            [(2020, 5.0)],
        )
    ]
    assert rows(store.latest()[COLLECTION]) == expected

    upkeep.apply_revisions(store.latest()[COLLECTION], revisions_df, store)
    assert rows(store.latest()[COLLECTION]) == expected


def test_evolved_schema_reads_old_and_new_documents(spark, store):
    documents_df = make_df(
        spark, "country_docs", [("BRA", "Bra", None, [], None, [(2020, 5.0), None])]
    )
    indicators_df = make_df(
        spark, "stg_indicadores", [("BRA", 2020, None, 7), ("BRA", 2020, None, 9)]
    )
    snapshot = store.publish(
        {
            "old": documents_df,
            "new": upkeep.add_indicator(documents_df, indicators_df, "populacao"),
        }
    )
    combined_df = upkeep.read_with_population(
        spark, *snapshot.locations("old"), *snapshot.locations("new")
    )
    assert sorted(rows(combined_df), key=repr) == [
        ("BRA", "Bra", None, [], None, [(2020, 5.0, population), None])
        for population in (9, None)
    ]


def test_json_lines_omit_null_fields_but_keep_null_elements(spark, store):
    document = ("BRA", None, ("R1", None), [], None, [(2020, None), None, (None, None)])
    snapshot = store.publish(
        {COLLECTION: make_df(spark, "country_docs", [document])}, JSON_LINES
    )
    [file] = Path(*snapshot.locations(COLLECTION)).glob("*.json")
    assert json.loads(file.read_text()) == {
        "_id": "BRA",
        "regiao": {"regiao_code": "R1"},
        "emissoes": [],
        "pib": [{"ano": 2020}, None, {}],
    }


def test_incomplete_migration_raises_and_keeps_previous_version(
    tables, whole, store, monkeypatch
):
    previous = migration.migrate(tables, store)
    assert sum(name.startswith("extract_") for name in previous) == 5
    assert previous["fontes_energia"].orderBy("_id").first().asDict() == {
        "_id": 1,
        "nome": "Biofuel",
    }

    monkeypatch.setattr(
        migration, "nest_documents", lambda _: whole.filter("_id != 'USA'")
    )
    with pytest.raises(migration.IncompleteCollectionError, match="7 documents"):
        migration.migrate(tables, store)
    assert store.latest().datasets == previous.datasets
