from __future__ import annotations

import re

from carbonloom.llm import queries
from carbonloom.llm.boilerplate import find_boilerplate_lines, strip_boilerplate
from tests.llm.support import (
    assert_matches_reference_sql,
    corpus,
    finishing_within,
    preserves_conflicting_columns,
    make_edge_case_records,
    read_sample_table,
    with_conflicting_columns,
    write_with_edge_case_texts,
)
from tests.support import assert_rows_equal, recorded_plans, rows


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir, tmp_path):
    data_dir = write_with_edge_case_texts(sample_dir, tmp_path)
    with recorded_plans(spark) as plans:
        stripped = queries.boilerplate_free_texts(spark, data_dir)
        assert_matches_reference_sql(
            stripped, "boilerplate_free_texts", documents=read_sample_table(data_dir)
        )
    assert not re.search("Python|Pandas|InArrow|Cartesian", "".join(plans))
    assert stripped.where("n_removed > 0").count() > 100


def test_boilerplate_is_detected_per_host(spark):
    urls = [
        "https://Small.example/a",
        "http://me@small.example:80/b?c",
        "//small.example#d",
    ]
    small_site = [
        (n, f"page {n}\n  Imprint\r\n\nend {n}", None, url)
        for n, url in enumerate(urls)
    ]
    large_site = [
        (n, f"page {n}" + "\nImprint" * (n < 13), None, "large") for n in range(10, 40)
    ]

    stripped = strip_boilerplate(corpus(spark, small_site + large_site), max_ratio=0.1)
    expected = [(n, f"page {n}\n\nend {n}") for n in range(3)] + [
        row[:2] for row in large_site
    ]
    assert_rows_equal(stripped.select("doc_id", "text"), expected)


def test_duplicate_pages_and_repeated_lines_within_a_page_count_once(spark):
    texts = ["fetched often"] * 9 + ["echo\necho\necho", "menu", "menu\na", "menu\nb"]
    docs = corpus(spark, enumerate(texts))
    assert rows(find_boilerplate_lines(docs).select("pages", "ratio")) == [(3, 0.6)]
    assert strip_boilerplate(docs).where("doc_id = 10").first().text == ""


def test_removes_all_template_lines_for_any_template_length(spark):
    def make_page(n_shared, page_id):
        return "\n".join(
            f"shared {line}\nown {page_id} {line}" for line in range(n_shared)
        )

    cases = [(n_shared, page_id) for n_shared in range(1, 19) for page_id in range(3)]
    docs = corpus(
        spark, [(n, make_page(n, page_id), None, f"site {n}") for n, page_id in cases]
    )
    expected = [
        (n, "\n".join(make_page(n, page_id).split("\n")[1::2]), n)
        for n, page_id in cases
    ]
    assert_rows_equal(
        strip_boilerplate(docs).select("doc_id", "text", "n_removed"), expected
    )


def test_long_pages_with_long_template_avoid_quadratic_runtime(spark):
    template = "\n".join(f"line {line}" for line in range(200_000))
    docs = corpus(spark, [(n, f"own {n}\n{template}") for n in range(3)])
    with finishing_within(spark, seconds=40):
        stripped = strip_boilerplate(docs).select("text", "n_removed")
        assert_rows_equal(stripped, [(f"own {n}", 200_000) for n in range(3)])


def test_edge_case_rows_pass_through_unchanged(spark):
    stripped = strip_boilerplate(
        with_conflicting_columns(corpus(spark, make_edge_case_records()), "n_removed")
    )
    assert preserves_conflicting_columns(stripped)
    assert_rows_equal(
        stripped.select("doc_id", "text", "n_removed"),
        [(*r, 0) for r in make_edge_case_records()],
    )
    assert strip_boilerplate(corpus(spark, [])).isEmpty()
