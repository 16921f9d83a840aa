"""Days added to stored summaries and to the working table, one delivery after the other."""

from __future__ import annotations

import pytest

from sqlcompare import duck_rows
from sorlens.plans import deliveries as P
from sorlens.plans import dumps as D
from sorlens.session import new_run_dir
from sorlens.sources import sinks
from sorlens.sources.tables import DUMP_FILES, RAW_ROWS, read_table


def _close(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want) > 0
    for row, (slug, day, day_rows, day_ids, total_rows, total_ids) in zip(got, sorted(want)):
        assert (row[0], row[1], row[2], row[4]) == (slug, day, day_rows, total_rows)
        assert abs(row[3] - day_ids) <= 0.05 * day_ids and abs(row[5] - total_ids) <= 0.05 * total_ids


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_distinct_ids_are_close_to_the_exact_numbers(request, spark, folder):
    root = request.getfixturevalue(folder)
    got = [tuple(row) for row in D.distinct_ids_by_dump_day(spark, root).collect()]
    _close(got, duck_rows(root, D.DISTINCT_IDS_BY_DUMP_DAY_SQL)[1])


def test_a_new_day_needs_only_its_own_rows(spark, small_root):
    files, rows = read_table(spark, small_root, DUMP_FILES), read_table(spark, small_root, RAW_ROWS)
    store = new_run_dir(spark, "summaries")
    for part in ("dump_day < DATE '2025-06-01'", "dump_day >= DATE '2025-06-01'"):
        listed = files.where(part)
        own = rows.join(listed.selectExpr("file_path AS dump_file"), "dump_file", "left_semi")
        D.add_day_summaries(spark, store, listed, own)
    D.add_day_summaries(spark, store, files, rows)  # all days are held already
    at_once = [tuple(row) for row in D.distinct_ids_by_dump_day(spark, small_root).collect()]
    step_by_step = D.daysketch.distinct_so_far(D.stored_summaries(spark, store)).orderBy("platform_slug", "dump_day")
    assert [tuple(row) for row in step_by_step.collect()] == at_once


def test_redelivery_replaces_a_day_once_and_only_one_publisher_wins(spark, small_root, monkeypatch):
    files, rows = read_table(spark, small_root, DUMP_FILES), read_table(spark, small_root, RAW_ROWS)
    table = new_run_dir(spark, "delivered")
    P.deliver_days(spark, table, files, rows)
    whole = P.read_delivered_table(spark, table)
    before, stored = whole.count(), set(sinks.list_paths(spark, f"{table}/data/*/*/*/*"))
    march = files.where("month(dump_day) = 3")
    again = P.deliver_days(spark, table, march, rows).collect()
    assert again and all(row.rows_before == row.rows_after for row in again)
    assert P.read_delivered_table(spark, table).count() == before
    assert stored <= set(sinks.list_paths(spark, f"{table}/data/*/*/*/*"))
    monkeypatch.setattr(sinks, "latest_number", lambda *_: 1)  # as for a publisher that began before the last delivery
    with pytest.raises(sinks.PublishedMeanwhile):
        P.deliver_days(spark, table, march, rows.where("false"))
    monkeypatch.undo()
    assert P.read_delivered_table(spark, table).count() == before
