from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from carbonloom.llm import queries
from carbonloom.llm.quality import QualityRules
from carbonloom.llm.robust_scatter import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)
from carbonloom.operators.frames import create_literal_df
from carbonloom.sources.inputs import read_table
from tests.llm.support import (
    assert_matches_reference_sql,
    corpus,
    preserves_conflicting_columns,
    make_edge_case_records,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    write_with_edge_case_texts,
)
from tests.support import assert_rows_equal, rows


def test_base_statistics_match_sql_and_verdicts_match_labels(
    spark, sample_dir, tmp_path
):
    input_dir = write_with_edge_case_texts(sample_dir, tmp_path)
    verdicts_df = queries.quality_verdicts(spark, input_dir)
    assert_matches_reference_sql(
        verdicts_df, "base_statistics", documents=read_sample_table(input_dir)
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()

    labels_df = read_table(spark, sample_dir, "labels")
    labelled_df = verdicts_df.filter("NOT base_failed").join(labels_df, "doc_id")
    pass_rates = dict(rows(labelled_df.groupBy("quality").agg(expr("avg(int(kept))"))))
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in [(0.5, 1), (0.975, 2), (0.999, 6)]]
    assert actual == pytest.approx([0.4549, 7.3778, 22.4577], abs=1e-4)


def test_centre_and_scatter_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    centres = {"a": np.array([0, 0]), "b": np.array([100, -50])}
    vectors = []
    for group, centre in centres.items():
        inliers = rng.multivariate_normal(centre, covariance, 4000)
        outliers = rng.normal(centre + (8, -6), 1, (2000, 2))
        vectors += [
            (group, *point) for point in np.vstack([inliers, outliers]).tolist()
        ]
    estimator = MinimumCovarianceDeterminant({"x": 0.01, "y": 0.01})
    for group, centre, whitening in rows(
        estimator.fit(
            create_literal_df(spark, vectors, "group string, x double, y double")
        )
    ):
        scatter_root = np.linalg.inv(np.reshape(whitening, (2, 2)))
        scatter = scatter_root @ scatter_root.T
        assert centre == pytest.approx(centres[group], abs=0.15)
        assert scatter / scatter[1, 1] == pytest.approx(covariance, rel=0.1)


def test_outliers_are_detected_per_source_and_duplicates_do_not_skew_baseline(spark):
    def generate_table_text(seed):
        return generate_text(seed).replace(" ", " | ")

    records = [(n, generate_text(n), "north", "stories") for n in range(80)]
    records += [(n, generate_table_text(n), "north", "tables") for n in range(100, 170)]
    records += [(n, generate_text(n), "north", "tiny") for n in (200, 201)]
    outliers = [
        (300, generate_table_text(300), "north", "stories"),
        (301, generate_text(301), "north", "tables"),
    ]
    outliers += [
        (n, generate_text("spam").upper(), "north", "stories") for n in range(400, 600)
    ]
    outliers += [
        (n, generate_text(n).upper(), "north", "tiny") for n in (600, 601, 602)
    ]
    records += [(n, generate_text(n), "north", f"blog {n}") for n in range(700, 800)]

    verdicts_df = QualityRules().assess(corpus(spark, records + outliers))
    assert_rows_equal(
        verdicts_df.filter("NOT kept").select("doc_id"), [row[:1] for row in outliers]
    )


def test_rejects_mostly_duplicate_lines_but_allows_one_duplicate_in_short_text(spark):
    # Synthetic texts. The repeated lines are single words so that the texts pass the base rules.
    records = [(n, generate_text(n, 200)) for n in range(80)]
    records += [
        (100, generate_text(100, 200) + "\nthering" * 29),
        (101, generate_text(101, 60) + "\nthering" * 2),
    ]
    verdicts_df = QualityRules().assess(corpus(spark, records))
    assert rows(verdicts_df.filter("NOT kept").select("doc_id", "base_failed")) == [
        (100, False)
    ]


def test_filter_preserves_schema_and_duplicates_for_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        corpus(spark, make_edge_case_records()), "kept", "n_words"
    )
    filtered_df = QualityRules().filter(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(
        filtered_df
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), make_edge_case_records()[-5:]
    )


def test_empty_corpus_produces_no_verdicts(spark):
    assert QualityRules().assess(corpus(spark, [])).isEmpty()
