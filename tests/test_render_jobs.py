"""Tests that validate the output files of render jobs against their source rows."""

import pytest
from tests.support import (
    read_items_by_chart,
    parse,
    collect_sorted_rows,
    stop,
)
from tilegrid.jobs import publish


def read_published_contents(folder):
    expected = []
    for chart_id, items in sorted(read_items_by_chart(folder).items()):
        n_entries = min(19, len({value for _, value, _ in items})) + 1
        n_ticks = sum(item_id % 75 == 0 for item_id, _, _ in items)
        width = (len(items) + 14) // 15 * 22 + 2
        expected.append((chart_id, len(items), n_ticks, n_entries, n_entries, width))
    return expected


def test_resumed_job_publishes_each_chart_exactly_once(spark, awkward, at_scale):
    publish_log = collect_sorted_rows(publish.publish_resume(spark, awkward))
    assert [row[:-1] for row in publish_log] == read_published_contents(awkward)
    assert {row[-1] for row in publish_log} == {1, 2}
