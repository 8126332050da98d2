"""Revision-feed jobs, batch and streaming, compared with DuckDB SQL over the same table."""

import os

import pytest

from lexspark.operators import revisions as R
from lexspark.plans import feed
from oracle import same_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_deleted_then_edited(spark, folder):
    got, want = same_rows(feed.deleted_then_edited(spark, folder), folder, R.DELETED_THEN_EDITED_SQL)
    assert got == want


def test_late_revision_report_streamed(spark, folder, scratch):
    got, want = same_rows(feed.late_revision_report(spark, folder, os.path.join(scratch, "late")), folder, R.LATE_REVISION_REPORT_SQL)
    assert got == want


def test_hourly_counts_streamed(spark, folder, scratch):
    got, want = same_rows(feed.revision_counts_by_window(spark, folder, os.path.join(scratch, "hourly")), folder, R.REVISION_COUNTS_BY_WINDOW_SQL)
    assert got == want


def test_editor_sessions(spark, folder, scratch):
    got, want = same_rows(feed.editor_sessions(spark, folder, os.path.join(scratch, "sessions")), folder, R.EDITOR_SESSIONS_SQL)
    assert got == want


def test_streamed_job_resumes_from_checkpoint(spark, small, scratch):
    out = os.path.join(scratch, "resume")
    first = {tuple(r) for r in feed.revision_counts_by_window(spark, small, out).collect()}
    again = {tuple(r) for r in feed.revision_counts_by_window(spark, small, out).collect()}
    assert first == again


def test_state_as_of_late_instant_equals_applied_feed(spark, small, scratch):
    import datetime as dt

    applied = {tuple(r) for r in feed.apply_revision_feed(spark, small, os.path.join(scratch, "apply")).collect()}
    as_of = {tuple(r) for r in feed.entry_state_as_of(spark, small, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).collect()}
    assert applied == as_of


def test_apply_revision_feed_rules(spark):
    # Entries, revisions and fragment texts here are made up for the test.
    import datetime as dt

    t = lambda h: dt.datetime(2026, 8, 1, h, tzinfo=dt.timezone.utc)
    start = spark.createDataFrame(
        [("L", "a", t(5), "<a0/>"), ("L", "b", t(5), "<b0/>"), ("L", "c", t(5), "<c0/>")],
        "lexicon_id string, entry_id string, instant timestamp, xml string",
    )
    revs = spark.createDataFrame(
        [
            (1, "L", "a", " UPSERT ", t(6), "<a1/>"),
            (2, "L", "a", "delete", t(7), None),
            (3, "L", "b", "upsert", t(4), "<b1/>"),
            (4, "L", "d", "upsert", t(3), "<d1/>"),
            (5, "L", "d", "upsert", t(3), "<d2/>"),
        ],
        "revision_id long, lexicon_id string, entry_id string, op string, revised_at timestamp, xml string",
    )
    got = {r.entry_id: (r.state, r.last_revision_id, r.xml) for r in R.apply_revisions(start, R.winning_revisions(revs)).collect()}
    assert got == {
        "a": ("deleted", 2, None),
        "b": ("live", None, "<b0/>"),
        "c": ("live", None, "<c0/>"),
        "d": ("live", 5, "<d2/>"),
    }


REVISION = "revision_id long, lexicon_id string, entry_id string, op string, revised_at timestamp, received_at timestamp, editor string, xml string"


def test_a_later_file_brings_a_copy_and_a_very_late_row(spark, small, scratch):
    # Made-up revisions in a feed of several files; the second run finds one more file.
    import datetime as dt
    import shutil

    t = lambda h: dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
    first = [(i, "L", f"e{i % 7}", "upsert" if i % 5 else " DELETE", t(i // 4), t(i // 4 + i % 3), f"ed{i % 2}", f"<entry id='e{i % 7}'/>") for i in range(60)]
    late = [first[10], (99, "L", "new", "upsert", t(0), t(200), "ed0", "<entry id='new'/>")]
    table = os.path.join(scratch, "entry_revisions.parquet")
    for name in ("lift_records", "lift_files"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), scratch)
    jobs = {
        feed.revision_counts_by_window: R.hourly_counts,
        feed.late_revision_report: lambda r: R.late_revisions(R.distinct_revisions(r)),
        feed.editor_sessions: R.editor_sessions,
        feed.apply_revision_feed: lambda r: R.apply_revisions(feed.start_state(spark, scratch), R.winning_revisions(r)),
    }
    rows = lambda df: sorted(map(repr, (sorted(r.asDict().items()) for r in df.collect())))
    for turn, more in enumerate([first, late]):
        spark.createDataFrame(more, REVISION).repartition(3 - turn).write.mode("append").parquet(table)
        for job, batch in jobs.items():
            found = job(spark, scratch, os.path.join(scratch, "out", job.__name__))
            assert rows(found) == rows(batch(spark.read.parquet(table))), job.__name__
    assert 99 in {r["revision_id"] for r in feed.late_revision_report(spark, scratch, os.path.join(scratch, "again")).collect()}
