from __future__ import annotations

import random
from datetime import date, datetime

from carbonloom.revisions import history, merge, releases
from carbonloom.session import temporary_settings
from tests import awkward
from tests.support import assert_rows_equal, make_df, rows


def make_revision(
    revision_id, year, value, published_day, withdrawn=False, received_day=None
):
    published_at = datetime(2024, 1, published_day)
    received_at = datetime(2024, 1, received_day or published_day)
    return (
        revision_id,
        "BRA",
        1,
        2,
        year,
        value,
        None,
        withdrawn,
        published_at,
        received_at,
    )


def make_fact(year, value):
    return "BRA", 1, 2, year, value, None


def test_merge_feed_is_order_independent_and_idempotent(spark, store):
    facts = [
        make_fact(2018, 1.0),
        make_fact(2018, 2.0),
        make_fact(2019, 3.0),
        make_fact(2020, 4.0),
        make_fact(None, 5.0),
    ]
    newer_feed = [
        make_revision(1, 2019, None, 9, withdrawn=True),
        make_revision(2, 2020, 40.0, 9),
    ]
    older_feed = [
        make_revision(3, 2019, 7.0, 2),
        make_revision(4, 2020, 7.0, 2),
        make_revision(5, 2021, 6.0, 2),
    ]
    null_key_feed = [make_revision(6, None, 1.0, 2)]

    merge.create_target(store, make_df(spark, "stg_emissao_poluentes", facts))
    for feed in (newer_feed + null_key_feed, older_feed + null_key_feed, older_feed):
        snapshot = merge.merge_feed(store, make_df(spark, "emission_revisions", feed))

    current_df = merge.current_facts(snapshot).select("ano", "emissao", "revision_id")
    assert_rows_equal(current_df, [(2018, 2.0, None), (2020, 40.0, 2), (2021, 6.0, 5)])
    assert rows(snapshot[merge.QUARANTINED_FACTS]) == [
        (*make_fact(None, 5.0), "null ano")
    ]
    assert rows(snapshot[merge.QUARANTINED_REVISIONS]) == [
        (*null_key_feed[0], "null ano")
    ]


def test_history_is_unchanged_when_skewed_keys_are_split_across_tasks(spark):
    revisions_df = make_df(
        spark, "emission_revisions", awkward.revisions(random.Random(4), 1500)
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        split_history_df = history.revision_history(
            revisions_df, max_revisions_per_task=5
        )
    assert_rows_equal(split_history_df, history.revision_history(revisions_df))


def test_as_of_totals_include_only_revisions_received_before_cutoff(spark):
    feed = [
        make_revision(1, 2020, 1.0, 1),
        make_revision(2, 2020, 2.0, 2, received_day=10),
    ]
    totals_df = history.totals_as_published(
        make_df(spark, "emission_revisions", feed),
        ["2024-01-11", "2024-01-01", "2024-01-10"],
    )
    assert_rows_equal(
        totals_df.select("as_of", "total_emissao"),
        [(date(2024, 1, 10), 1.0), (date(2024, 1, 11), 2.0)],
    )


def test_reload_overwrites_only_recent_year_partitions_in_release(spark, store):
    stored_rows = [
        make_fact(None, 1.0),
        make_fact(2019, 1.0),
        make_fact(2020, 1.0),
        make_fact(2020, 2.0),
        make_fact(2021, 1.0),
    ]
    new_rows = [make_fact(2019, 9.0), make_fact(2020, 9.0), make_fact(2022, 9.0)]
    releases.write_partitioned_by_year(
        store, make_df(spark, "stg_emissao_poluentes", stored_rows)
    )
    original_files = set(store.latest()["emissao_poluentes"].inputFiles())

    for _ in range(2):
        reloaded_years = releases.reload_recent_years(
            store, make_df(spark, "stg_emissao_poluentes", new_rows)
        )
        emissions_df = store.latest()["emissao_poluentes"]
        assert reloaded_years == [2020, 2022]
        assert_rows_equal(
            emissions_df,
            [stored_rows[0], stored_rows[1], stored_rows[4], new_rows[1], new_rows[2]],
        )
    assert original_files - set(emissions_df.inputFiles()) == {
        file for file in original_files if "ano=2020" in file
    }
