"""Test sketches and models against exact results, synthetic patterns and holdout data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from carbonloom.analytics import queries as analytics
from carbonloom.estimation import clusters, decline, elasticities, gdp, queries, trends
from carbonloom.estimation.energy_mixes import compute_energy_mixes
from carbonloom.sources.inputs import read_table, read_tables
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows_equal, connect_duckdb, make_df, rows, write_inputs


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=6)
    )


def fetch_rows(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def compute_exact_mixes(data_dir):
    amounts = {}
    for code, year, source, consumption in fetch_rows(
        data_dir,
        """SELECT iso_code, ano, fonte_energia_id, consumo FROM stg_atividades_energia
           WHERE consumo > 0 AND fonte_energia_id BETWEEN 1 AND 9
             AND iso_code IS NOT NULL AND ano IS NOT NULL""",
    ):
        amounts.setdefault((code, year), np.zeros(9))[source - 1] += consumption
    return {key: amount / amount.sum() for key, amount in amounts.items()}


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = fetch_rows(
        data_dir,
        """SELECT fonte_poluente_id, ano, list(emissao ORDER BY emissao) FROM stg_emissao_poluentes
           WHERE gas_id = 1 AND fonte_poluente_id BETWEEN 1 AND 7 AND ano + emissao IS NOT NULL
           GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    actual = sorted(rows(analytics.approx_emission_quantiles(spark, data_dir)))
    assert [row[:3] for row in actual] == [
        (*key, len(values)) for *key, values in groups
    ]
    for row, (*_, values) in zip(actual, groups):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = np.flatnonzero(np.array(values) == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        """SELECT coalesce(month, 'all'), count(*),
                  count(DISTINCT (iso_code, gas_id, fonte_poluente_id, ano)),
                  count(DISTINCT iso_code)
           FROM (SELECT *, strftime(published_at, '%Y-%m') AS month FROM emission_revisions)
           WHERE iso_code IS NOT NULL AND gas_id + fonte_poluente_id + ano IS NOT NULL
           GROUP BY ROLLUP (month) ORDER BY 1""",
    )
    actual = sorted(rows(analytics.approx_revised_facts(spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for estimates, counts in zip(actual, exact):
        assert estimates[2:] == pytest.approx(counts[2:], rel=0.03)


def test_energy_peers_match_exact_nearest_neighbours(spark, data_dir):
    mixes = {
        code: mix
        for (code, year), mix in compute_exact_mixes(data_dir).items()
        if year == 2020
    }
    peers_df = queries.approx_energy_peers(spark, data_dir)
    expected = [
        (code, rank, distance)
        for code, mix in mixes.items()
        for rank, distance in enumerate(
            sorted(math.dist(mix, m) for m in mixes.values())[1:6], 1
        )
    ]
    assert_rows_equal(peers_df.drop("peer_code"), expected)
    for code, _, peer, distance in rows(peers_df):
        assert peer != code and distance == pytest.approx(
            math.dist(mixes[code], mixes[peer])
        )


def test_clusters_are_compact_and_saved_centroids_assign_new_rows(
    spark, sample_dir, store
):
    mixes = compute_exact_mixes(sample_dir)
    assignments = queries.energy_mix_clusters(spark, sample_dir, store.root).collect()
    assert sorted(row[:2] for row in assignments) == sorted(mixes)

    points = np.array([mixes[row[:2]] for row in assignments])
    labels = np.array([row.cluster for row in assignments])
    means = np.array([points[labels == cluster].mean(axis=0) for cluster in range(5)])
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), labels]
    assert [row.distance for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-3
    )
    assert np.mean(distances.argmin(axis=1) == labels) > 0.995
    assert (assigned_distances**2).sum() < 0.17 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    new_records = [
        ("NEW", i + 1, 2030, None, None, 50 * share) for i, share in enumerate(means[3])
    ]
    new_mix_df = compute_energy_mixes(
        make_df(spark, "stg_atividades_energia", new_records)
    )
    centroids_df = store.latest()[clusters.CENTRES_TABLE]
    assert clusters.assign_clusters(new_mix_df, centroids_df).first().cluster == 3


def test_five_distinct_mixes_produce_five_clusters(spark):
    oil_records = [(f"C{n}", 6, 2020, None, None, 1.0 + n) for n in range(300)]
    wind_records = [(f"C{n}", 8, 2020, None, None, 10.0**-n) for n in range(4)]
    mixes_df = compute_energy_mixes(
        make_df(spark, "stg_atividades_energia", oil_records + wind_records)
    )
    assigned_df = clusters.assign_clusters(mixes_df, clusters.fit_centres(mixes_df))
    assert {row.cluster for row in assigned_df.collect()} == set(range(5))


def test_elasticities_match_numpy_least_squares(spark, data_dir):
    records = fetch_rows(
        data_dir,
        """SELECT 1, ln(population), ln(gdp / population), year - 2020, ln(total_ghg_excluding_lucf)
           FROM raw_co2
           WHERE iso_code IS NOT NULL
             AND isfinite(year + population + gdp + total_ghg_excluding_lucf)
             AND least(population, gdp, total_ghg_excluding_lucf) > 0
           QUALIFY row_number() OVER (PARTITION BY iso_code, year ORDER BY line_no) = 1""",
    )
    features = np.array(records)[:, :-1]
    response = np.array(records)[:, -1]
    coefficients, [squared_error], *_ = np.linalg.lstsq(features, response)
    r_squared = float(1 - squared_error / response.var() / len(records))
    names = ("intercept", "log_population", "log_income", "years_since_2020")
    assert_rows_equal(
        queries.emission_driver_model(spark, data_dir),
        [
            (name, value, len(records), r_squared)
            for name, value in zip(names, coefficients.tolist())
        ],
    )


@pytest.mark.parametrize(
    "gdp_of", [lambda population: 3.7 * population, lambda population: population**2]
)
def test_elasticities_are_null_for_collinear_features(spark, gdp_of):
    records = [
        (
            n,
            f"C{n}",
            "",
            2000 + n * n % 7,
            10.0 + n,
            gdp_of(10.0 + n),
            None,
            1.0 + n % 3,
        )
        for n in range(30)
    ]
    coefficients_df = elasticities.estimate_emission_elasticities(
        make_df(spark, "raw_co2", records)
    )
    assert set(rows(coefficients_df.drop("term"))) == {(None, 30, None)}


def test_gdp_imputation_beats_baseline_without_test_set_leakage(spark, sample_dir):
    indicators_df, energy_df = read_tables(
        spark, sample_dir, "stg_indicadores", "stg_atividades_energia"
    )
    result = gdp.impute_gdp(indicators_df, energy_df)
    pdf = result.estimates.toPandas()
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    baseline = test.populacao * np.exp(np.log(train.pib / train.populacao).mean())

    assert (pdf.pib_estimate > 0).all() and set(pdf.role) == {
        "train",
        "test",
        "missing",
    }
    assert result.test_rows == len(test) > 200
    errors_and_estimates = [
        (result.model_error, test.pib_estimate),
        (result.baseline_error, baseline),
    ]
    for error, estimate in errors_and_estimates:
        assert error == pytest.approx(
            np.sqrt(np.mean(np.log(estimate / test.pib) ** 2))
        )
    assert result.model_error < 0.5 * result.baseline_error

    perturbed_df = indicators_df.withColumn(
        "pib", expr("if(ano % 5 = 0, 7 * pib, pib)")
    )
    assert_rows_equal(
        gdp.impute_gdp(perturbed_df, energy_df).estimates.drop("pib"),
        result.estimates.drop("pib"),
    )


def test_gdp_is_estimated_for_every_year_with_population_and_energy_data(
    spark, data_dir
):
    expected = fetch_rows(
        data_dir,
        """SELECT iso_code, ano, max(populacao), max(pib) FILTER (pib > 0) AS gdp,
                  CASE WHEN gdp IS NULL THEN 'missing' WHEN ano % 5 = 0 THEN 'test' ELSE 'train' END
           FROM stg_indicadores
           SEMI JOIN (SELECT * FROM stg_atividades_energia WHERE consumo > 0) USING (iso_code, ano)
           GROUP BY 1, 2 HAVING max(populacao) > 0""",
    )
    estimates_df = queries.gdp_imputation(spark, data_dir).where("pib_estimate > 0")
    assert_rows_equal(estimates_df.drop("pib_estimate"), expected)


def test_declines_are_predicted_without_lookahead_bias(spark, sample_dir):
    emissions_df = read_table(spark, sample_dir, "stg_emissao_poluentes")
    result = decline.predict_declines(emissions_df)
    expected = fetch_rows(
        sample_dir,
        """WITH t AS (SELECT iso_code, ano, sum(emissao) AS total FROM stg_emissao_poluentes
                      WHERE iso_code IS NOT NULL AND emissao IS NOT NULL GROUP BY 1, 2)
           SELECT t.*, later.total < t.total
           FROM t LEFT JOIN t later ON later.iso_code = t.iso_code AND later.ano = t.ano + 1
           WHERE t.ano >= 2015""",
    )
    assert_rows_equal(result.probabilities.drop("probability"), expected)

    scored = rows(result.probabilities)
    positives, negatives = (
        np.array([row[4] for row in scored if row[3] is y]) for y in (True, False)
    )
    auc = np.mean(np.sign(positives[:, None] - negatives) + 1) / 2
    assert result.area_under_roc == pytest.approx(auc, abs=0.005) and auc > 0.6

    perturbed_df = emissions_df.withColumn(
        "emissao", expr("if(ano > 2017, -emissao, emissao)")
    )
    assert_rows_equal(
        decline.predict_declines(perturbed_df)
        .probabilities.where("ano <= 2017")
        .drop("declined"),
        result.probabilities.where("ano <= 2017").drop("declined"),
    )


def test_detects_injected_trend_breaks_and_ignores_transient_anomalies(spark):
    years = np.arange(1970, 2021)
    years_since_break = np.maximum(years - 1995, 0)
    patterns = {
        "level": np.where(years >= 1995, 0.6, 1),
        "growth": np.exp(-0.1 * years_since_break),
        "steady": 1,
        "slip": np.where(years == 1995, 10, 1),
        "dip": np.where((years == 1995) | (years == 1996), 0.6, 1),
        "recent": np.where(years >= 2019, 2, 1),
    }
    rng = np.random.default_rng(1)
    facts = [
        (f"{name} {n}", 1, 2, int(year), float(value), None)
        for name, pattern in patterns.items()
        for n in range(50)
        for year, value in zip(
            years,
            pattern * np.exp(0.02 * (years - 1900) + rng.normal(0, 0.03, len(years))),
        )
        if rng.random() > 0.03
    ]
    facts += [
        ("last digit", 1, 2, int(y), 0.1 if y < 1995 else 0.2, None) for y in years
    ]
    with_duplicates_df = make_df(spark, "stg_emissao_poluentes", facts + facts[::7])
    breaks = trends.detect_trend_breaks(with_duplicates_df).collect()

    true_positives = {
        b.iso_code
        for b in breaks
        if b.iso_code.startswith(b.kind) and abs(b.ano - 1995) <= 3
    }
    assert len(true_positives) >= 90
    assert sum(not b.iso_code.startswith(("level", "growth")) for b in breaks) <= 2
    assert len(breaks) <= 102 and "last digit" not in {b.iso_code for b in breaks}


@pytest.mark.parametrize("noise", [0, 0.03])
def test_detects_trend_breaks_with_zero_negative_and_small_values(spark, noise):
    levels = {
        "phase-out": (1000, 0),
        "start": (0, 1000),
        "sign": (500, -500),
        "deeper sink": (-100, -300),
        "small": (0.625, 0.125),
        "nothing": (0, 0),
    }
    rng = np.random.default_rng(2)
    facts = [
        (name, 1, 2, year, float(pair[year >= 1995] * rng.normal(1, noise)), None)
        for name, pair in levels.items()
        for year in range(1970, 2021)
    ]
    breaks = trends.detect_trend_breaks(
        make_df(spark, "stg_emissao_poluentes", facts)
    ).collect()

    assert sorted((b.iso_code, b.ano) for b in breaks) == [
        (name, 1995) for name in sorted(levels) if name != "nothing"
    ]
    changes = {b.iso_code: b.level_change_pct for b in breaks}
    assert changes.pop("start") is None
    expected = {"phase-out": -100, "sign": -200, "deeper sink": -200, "small": -80}
    assert changes == pytest.approx(expected, rel=0.15)
