"""Detect licence notices using a positional inverted index of their rarest words.

The first pass computes the document frequency of every word in the notices. Each notice is then
indexed by its anchors: the two required words with the highest inverse document frequency (IDF),
stored with their offsets in the notice. The second pass looks up only those words. Each hit gives a
candidate start position. Where both postings of a notice give the same start, its key phrases are
verified word for word.

Only built-in DataFrame functions are used, and the second pass requires no shuffle.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collate,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from carbonloom.llm.licence_notices import NOTICES, WORD_PATTERN, Notice
from carbonloom.operators.frames import (
    with_columns_no_pushdown,
    get_passthrough_columns,
    quoted,
)

_ANCHORS_PER_NOTICE = 2
_POSTINGS_SCHEMA = "map<string, array<struct<notice: int, offset: int>>>"
_CATALOGUE_SCHEMA = """array<struct<
    label: string, base: boolean,
    phrases: array<struct<offset: int, words: array<string>>>,
    terms: array<struct<offset: int, word: string, weight: double>>>>"""

Postings = dict[str, list[dict[str, int]]]


def _fold_case(text: Column, notices: Sequence[Notice]) -> Column:
    """Lowercase the text so that matching against the notices ignores the case of A-Z only.

    `lower` is much cheaper than `translate`, but also changes non-ASCII letters. That is safe for
    ASCII notices as long as those letters stay non-ASCII, which holds for all but the Kelvin sign.
    """
    if not all(notice.wording.isascii() for notice in notices):
        return translate(text, ascii_uppercase, ascii_lowercase)
    text = replace(text, lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}"))
    # The UNICODE collation makes case mapping independent of the machine's locale.
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def _tokenise(notices: Sequence[Notice]) -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    return regexp_extract_all(_fold_case(text, notices), lit(WORD_PATTERN), 0)


def _nested_literal(value: object, sql_type: str) -> Column:
    """Encode a nested value as a single JSON literal, which Spark parses once at planning time."""
    return from_json(lit(json.dumps(value)), sql_type)


def compute_word_idf(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES
) -> dict[str, float]:
    """Compute the smoothed IDF over all documents for every word in the notices."""
    vocabulary = sorted({word for notice in notices for word in notice.words})
    vocabulary_col = _nested_literal(vocabulary, "array<string>")
    # Append an empty-string sentinel to every document so the same aggregation counts documents.
    doc_terms = array_append(array_intersect(_tokenise(notices), vocabulary_col), "")
    doc_freqs = dict(
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect()
    )
    n_docs = doc_freqs.get("", 0)
    return {
        word: math.log(1 + (n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_inverted_index(
    notices: Sequence[Notice], idf: Mapping[str, float]
) -> list[Postings]:
    """Build postings for each notice's rarest required word and, separately, its second rarest."""
    postings_by_rank: list[Postings] = [
        defaultdict(list) for _ in range(_ANCHORS_PER_NOTICE)
    ]
    for notice_id, notice in enumerate(notices):
        phrases = notice.key_phrases.items()
        required_offsets = [
            i for start, words in phrases for i in range(start, start + len(words))
        ]
        required_offsets.sort(key=lambda offset: -idf[notice.words[offset]])
        for rank, postings in enumerate(postings_by_rank):
            offset = required_offsets[rank % len(required_offsets)]
            postings[notice.words[offset]].append(
                {"notice": notice_id, "offset": offset}
            )
    return postings_by_rank


def _build_catalogue(notices: Sequence[Notice], idf: Mapping[str, float]) -> Column:
    def build_entry(notice: Notice) -> dict[str, object]:
        total_idf = sum(idf[word] for word in notice.words)
        return {
            "label": notice.label,
            "base": notice.base,
            "phrases": [
                {"offset": offset, "words": words}
                for offset, words in notice.key_phrases.items()
            ],
            "terms": [
                {"offset": offset, "word": word, "weight": idf[word] / total_idf}
                for offset, word in enumerate(notice.words)
            ],
        }

    return _nested_literal(
        [build_entry(notice) for notice in notices], _CATALOGUE_SCHEMA
    )


def _find_anchor_positions(postings_by_rank: Sequence[Postings]) -> Column:
    anchors = sorted({word for postings in postings_by_rank for word in postings})
    positions = transform(
        "words", lambda word, position: when(word.isin(anchors), position)
    )
    has_anchor = exists("words", lambda word: word.isin(anchors))
    return when(has_anchor, array_compact(positions)).otherwise(
        array().cast("array<int>")
    )


def _find_candidate_alignments(postings: Postings, n_notices: int) -> Column:
    """Return the candidate (notice, start position) pairs for the document's anchor words.

    Each pair is packed into one integer, `start * n_notices + notice`, because Spark intersects
    numeric arrays with a hash set but struct arrays by pairwise comparison.
    """
    index = _nested_literal(postings, _POSTINGS_SCHEMA)

    def get_alignments(position: Column) -> Column:
        return transform(
            try_element_at(index, get("words", position)),
            lambda posting: (position - posting["offset"]).cast("long") * n_notices
            + posting["notice"],
        )

    return flatten(array_compact(transform("anchors", get_alignments)))


def _verify_alignment(alignment: Column, catalogue: Column, n_notices: int) -> Column:
    """Return the match for an alignment, or null if any key phrase is not at its expected offset."""
    notice = get(catalogue, pmod(alignment, n_notices).cast("int"))
    start = floor(alignment / n_notices).cast("int")

    def word_matches(word: Column, offset: Column) -> Column:
        return get("words", start + offset).eqNullSafe(word)

    def phrase_matches(phrase: Column) -> Column:
        match_flags = transform(
            phrase["words"], lambda word, i: word_matches(word, phrase["offset"] + i)
        )
        return ~array_contains(match_flags, False)

    matched_terms = F.filter(
        notice["terms"], lambda term: word_matches(term["word"], term["offset"])
    )
    score = aggregate(
        matched_terms["weight"], lit(0.0), lambda acc, weight: acc + weight
    )
    match = struct(
        notice["label"].alias("label"),
        notice["base"].alias("base"),
        (start + notice["phrases"][0]["offset"]).cast("long").alias("place"),
        F.round(score, 9).alias("score"),
    )
    return when(forall(notice["phrases"], phrase_matches), match)


def _build_summary_columns() -> dict[str, Column]:
    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match["base"])

    def join_labels(match_array: Column) -> Column:
        return array_join(sort_array(array_distinct(match_array["label"])), ",")

    return {
        "n_words": size("words").cast("long"),
        "n_base": size(base_matches).cast("long"),
        "first_word": array_min(base_matches["place"]),
        "last_word": array_max(base_matches["place"]),
        "base_labels": join_labels(base_matches),
        "labels": join_labels(matches),
        "score": coalesce(array_max(matches["score"]), lit(0.0)),
        "matches": matches,
    }


def scan_licences(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Scan each full text for licence notices and add the results to the `keep` columns (default: all).

    - `matches`: every match, with its `label`, `base` flag, `place` (the zero-based word position of
      its first key phrase) and `score` (the IDF-weighted fraction of the notice's words found at
      their expected positions)
    - `labels` and `base_labels`: distinct, sorted and comma-separated
    - `score`: the highest match score, or 0 if there are no matches
    - `n_words` and `n_base`: the number of words and of base notice matches
    - `first_word` and `last_word`: the positions of the first and last base matches, or null

    Null text is treated as empty. Each row is scanned independently, regardless of its other columns.
    Only required words are indexed, so the index lookup has no false negatives.
    """
    idf = compute_word_idf(docs, notices)
    postings_by_rank = _build_inverted_index(notices, idf)
    catalogue = _build_catalogue(notices, idf)
    summary_cols = _build_summary_columns()
    candidates = array_intersect(
        *(
            _find_candidate_alignments(postings, len(notices))
            for postings in postings_by_rank
        )
    )
    nullable_matches = transform(
        candidates,
        lambda alignment: _verify_alignment(alignment, catalogue, len(notices)),
    )
    matches = array_compact(nullable_matches)

    passthrough_cols = get_passthrough_columns(docs, keep, summary_cols)
    temp_names = [f"_{i}" for i in range(len(passthrough_cols))]
    scanned_df = docs.select(*map(quoted, passthrough_cols), "text").toDF(
        *temp_names, "text"
    )
    intermediate_cols = {
        "words": _tokenise(notices),
        "anchors": _find_anchor_positions(postings_by_rank),
        "matches": matches,
    }
    for name, column in intermediate_cols.items():
        scanned_df = with_columns_no_pushdown(scanned_df, {name: column})
    return scanned_df.select(*temp_names, *summary_cols.values()).toDF(
        *passthrough_cols, *summary_cols
    )
