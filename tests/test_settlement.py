"""Owner revenue after every delivery, on rows that the test makes up."""

from __future__ import annotations

import datetime as dt

from revcast.plans.settlement import revenue_by_delivery
from tests.helpers import extract_frame, extract_row


def test_restated_conflicting_and_moved_days(spark):
    first, may, june, july = dt.date(2016, 5, 1), *(dt.datetime(2016, m, 9) for m in (5, 6, 7))
    second = first + dt.timedelta(days=1)
    rows = [
        extract_row("a", first, 10.0, may, owner_id=1),
        extract_row("a", first, 12.5, june, owner_id=1),  # restated
        extract_row("b", first, 4.0, may, owner_id=1),
        extract_row("b", first, 4.0, july, owner_id=2),  # moved to another owner
        extract_row("c", second, 7.0, may),
        extract_row("c", second, 8.0, june),  # two different rows at once: nothing is known
        extract_row("c", second, 9.0, june),
        extract_row("c", second, 3.0, july, gross_revenue=None),
    ]
    owners = spark.createDataFrame([(1, 0.5)], "owner_id bigint, revenue_share double")
    found = revenue_by_delivery(extract_frame(spark, rows), owners).collect()
    assert {(r["owner_id"], r["delivered"].month): tuple(r)[3:] for r in found} == {
        (1, 5): (2, 14.0, 14.0, 7.0), (1, 6): (2, 16.5, 2.5, 1.25), (1, 7): (1, 12.5, -4.0, -2.0),
        (2, 7): (1, 4.0, 4.0, None),
        (None, 5): (1, 7.0, 7.0, None), (None, 6): (0, 0.0, -7.0, None), (None, 7): (1, 0.0, 0.0, None)}
    assert len(found) == 7 and {r["revenue_month"] for r in found} == {first}
