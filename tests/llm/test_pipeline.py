from __future__ import annotations

import corpus_pipeline
from carbonloom.sources.scratch import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    corpus,
    count_sequences,
    encode_with_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

FOOTER = "Sign up for the newsletter."


def test_each_stage_removes_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    languages = list(SYLLABLES)
    clean_texts = {n: generate_text(n, 200, languages[n % 3]) for n in range(90)}
    clean_texts[90] = generate_text(90, 20_000)
    records = [
        (
            n,
            text + f"\n{FOOTER}" * (n % 2),
            languages[n % 3] if n % 10 else None,
            "site",
        )
        for n, text in clean_texts.items()
    ]
    low_quality_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1).upper(),
        generate_text(2).replace(" ", "### "),
        "buy now " * 90,
    ]
    records += [
        (n, text, "north", "site")
        for n, text in enumerate(low_quality_texts, start=100)
    ]
    non_latin_text = generate_text(3).translate(
        {code_point: code_point + 0x106F for code_point in range(97, 123)}
    )
    records += [(200, non_latin_text, None, "site")]
    records += [
        (300, clean_texts[3], "north", None),
        (301, clean_texts[6] + " Ed.", "north", "mirror"),
    ]
    records += [records[4]]

    docs_df = with_conflicting_columns(corpus(spark, records))
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialise(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        removed_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        docs_df, removed_by_stage[name] = output_df, sorted(
            doc_id for [doc_id] in removed_df.collect()
        )

    assert list(removed_by_stage.values()) == [
        list(range(100, 100 + len(low_quality_texts))),
        [200],
        [],
        [4, 300, 301],
    ]
    actual = sorted(rows(docs_df.select("doc_id", "text", "n_chars")))
    assert actual == [(n, text, len(text)) for n, text in clean_texts.items()]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    token_counts = dict(
        zip(
            clean_texts, map(len, encode_with_reference_tokenizer(clean_texts.values()))
        )
    )
    assert dict(rows(packed_df.groupBy("doc_id").sum("length"))) == token_counts
    assert count_sequences(packed_df, 2048) < 1.1 * sum(token_counts.values()) / 2048


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
