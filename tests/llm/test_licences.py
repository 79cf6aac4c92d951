"""The licence notices in these texts are synthetic test data and grant no rights."""

from __future__ import annotations

import random
import re
import sys
from string import ascii_lowercase

import pytest

from carbonloom.llm import queries
from carbonloom.llm.__main__ import main
from carbonloom.llm.licence_notices import NOTICES, WORD_PATTERN, Notice
from carbonloom.llm.licences import scan_licences, compute_word_idf
from carbonloom.operators.frames import create_literal_df
from tests.llm.support import (
    assert_matches_reference_sql,
    corpus,
    finishing_within,
    preserves_conflicting_columns,
    make_edge_case_records,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import recorded_plans, rows


def brute_force_find_notices(text):
    words = re.findall(WORD_PATTERN, text.lower())
    return sorted(
        (notice.label, start + min(notice.key_phrases))
        for notice in NOTICES
        for start in range(-min(notice.key_phrases), len(words))
        if all(
            words[start + offset :][: len(phrase)] == phrase
            for offset, phrase in notice.key_phrases.items()
        )
    )


def test_base_phrases_match_sql_without_python_udfs_or_cartesian_joins(
    spark, corpus_dir
):
    with recorded_plans(spark) as plans:
        findings_df = queries.licence_findings(spark, corpus_dir)
        assert_matches_reference_sql(
            findings_df, "base_licence_phrases", documents=read_sample_table(corpus_dir)
        )
    assert not re.search("Python|Pandas|InArrow|Cartesian", "".join(plans))
    assert not findings_df.where("n_base > 0").isEmpty()


def test_indexed_scan_matches_brute_force_search(spark):
    rng = random.Random(1)

    def generate_fragment():
        words = list(rng.choice(NOTICES).words)
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = rng.choice(["", "license", "the the"])
        return rng.choice([" ", "\n * ", "-"]).join(words[rng.randrange(3) :])

    texts = [
        " ".join(generate_fragment() for _ in range(4)).title() for _ in range(150)
    ]
    texts += [notice.wording for notice in NOTICES]
    findings_df = scan_licences(corpus(spark, enumerate(texts)))
    for text, matches in rows(findings_df.select("text", "matches")):
        assert sorted(
            (match.label, match.place) for match in matches
        ) == brute_force_find_notices(text)


def test_score_is_idf_weighted_fraction_of_matched_notice_words(spark):
    texts = [
        "Released under the MIT License",
        "under the MIT license",
        "under the MİT license",
    ]
    docs_df = corpus(
        spark, enumerate([*texts, "cc by nc cc by nc. All rights reserved"])
    )
    idf = compute_word_idf(docs_df)
    assert idf["apache"] > idf["released"] > idf["mit"] > idf["the"]

    partial_score = 1 - idf["released"] / sum(map(idf.get, NOTICES[0].words))
    findings_df = scan_licences(docs_df).orderBy("doc_id")
    assert rows(
        findings_df.select("n_base", "first_word", "last_word", "labels", "score")
    ) == [
        (1, 1, 1, "mit", 1.0),
        (1, 0, 0, "mit", pytest.approx(partial_score)),
        (0, None, None, "", 0.0),
        (2, 0, 3, "all-rights-reserved,cc-by-nc", 1.0),
    ]


def test_edge_case_rows_are_scanned_fully_and_independently(spark):
    records = [
        *make_edge_case_records(),
        *[(None, generate_text(1, 50_000) + " Beerware")] * 2,
    ]
    docs_df = with_conflicting_columns(corpus(spark, records), "labels")
    findings_df = scan_licences(docs_df, [Notice("beer", "[beerware]")])
    assert findings_df.count() == len(records)
    assert preserves_conflicting_columns(
        findings_df.drop("matches").selectExpr("*", "'matches' AS matches")
    )
    assert (
        rows(findings_df.where("labels != ''").select("matches.place"))
        == [([50_000],)] * 2
    )
    assert scan_licences(corpus(spark, [])).isEmpty()


def test_words_are_split_without_translate_or_character_ranges(spark):
    with recorded_plans(spark) as plans:
        scan_licences(spark.range(3).selectExpr("string(id) AS text")).collect()
    assert "regexp_extract_all" in "".join(plans)
    assert not re.search(r"translate\(|\\x\w\w-\\x", "".join(plans))


def test_matching_is_case_insensitive_for_ascii_only(spark):
    texts = [
        "KIT",
        "\N{KELVIN SIGN}IT",
        "KİT",
        "kıt",
        "É KIT",
        "ÉtÉ",
        "ÉTÉ",
        "été",
        "",
        None,
    ]
    docs_df = corpus(spark, enumerate(texts))
    for wording, expected in (("[kit]", [(0,), (4,)]), ("[ÉTÉ]", [(5,), (6,)])):
        matched_df = scan_licences(docs_df, [Notice("some", wording)]).where(
            "labels != ''"
        )
        assert sorted(rows(matched_df.select("doc_id"))) == expected


def test_all_code_points_and_invalid_utf8_are_split_by_ascii_rules(spark):
    # Synthetic data: each code point as a separate word, plus deliberately invalid UTF-8.
    rng = random.Random(1)
    texts = [
        " ".join(map(chr, range(sys.maxunicode + 1))).encode(errors="surrogatepass")
    ]
    texts += [
        bytes(rng.choices(b"Kk1 -\xc3\xe2\x84\xaa\xf0\xff", k=30)) for _ in range(500)
    ]
    docs_df = create_literal_df(spark, enumerate(texts), "doc_id bigint, text binary")
    letter_notices = [
        Notice("letter", f"[{letter}]", base=True) for letter in ascii_lowercase
    ]
    for doc_id, *counts in rows(
        scan_licences(docs_df, letter_notices).select("doc_id", "n_words", "n_base")
    ):
        words = re.findall(rb"[0-9A-Za-z\x80-\xff]+", texts[doc_id])
        assert counts == [
            len(words),
            sum(len(word) == 1 and word.isalpha() for word in words),
        ]


def test_scan_time_is_not_quadratic_in_match_count(spark):
    docs_df = corpus(spark, [(1, "under the MIT license. " * 100_000)])
    with finishing_within(spark, seconds=40):
        findings_df = scan_licences(docs_df).select("n_base", "first_word", "last_word")
        assert rows(findings_df) == [(100_000, 0, 399_996)]


def test_cli_writes_findings(spark, corpus_dir, tmp_path):
    main(["licence_findings", corpus_dir, str(tmp_path / "found")])
    assert spark.read.parquet(str(tmp_path / "found")).count() == len(
        read_sample_table(corpus_dir)
    )


def test_notice_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        Notice("vague", "some rights reserved")
