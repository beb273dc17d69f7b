"""Deliveries to several destinations: awkward text, faulty copies, stops."""

from __future__ import annotations

import os

from propensa.plans import ranking

SCHEMA = "orden long, name string, other string, score double"
# Made up for the test: delimiters, quotes, line breaks, white space, empty and missing text.
ROWS = [(1, 'a|b "c"', "x\ny", 0.1), (2, "", " padded ", None), (3, None, "x\r\ny", 1e-300), (4, "\\", "'", -2.5),
        (5, '"', "a\rb", 3.0)]


def test_a_whole_campaign_delivery_has_nothing_to_resume(spark, scratch, sf0001):
    export = ranking.export_rows(ranking.assign_groups(ranking.held_out_rows(spark, sf0001)))
    ranking.deliver_export(export, [f"{scratch}/a", f"{scratch}/b"], record=f"{scratch}/record")
    done = ranking.resume_delivery(spark, f"{scratch}/record").collect()
    assert [r["rewritten"] for r in done] == [False, False] and done[0]["rows"] == export.count()
