"""Jobs over the entry revision feed, each a function of ``(spark, folder)``.

The streaming jobs keep their checkpoints and tables in a run folder under
the session's ``spark.checkpoint.dir`` (see ``lexspark.plans.workspace``);
pass ``out`` to resume an earlier run instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.operators import current as C
from lexspark.operators import revisions as R
from lexspark.plans.workspace import job_dir
from lexspark.sources import tables as T
from lexspark.sources.upsert_log import upsert
from lexspark.streaming import revisions as RS


def deleted_then_edited(spark: SparkSession, folder: str) -> DataFrame:
    return R.deleted_then_edited(T.entry_revisions(spark, folder))


def revision_counts_by_window(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upserts, deletes and touched entries per lexicon and UTC hour of the edit; also written as a table under ``out``."""
    out = job_dir(spark, "revision_counts_by_window", out)
    landed = RS.land_revisions(spark, folder, out, ["revision_id", "lexicon_id", "entry_id", "op", "revised_at"])
    return upsert(R.hourly_counts(landed), f"{out}/table", ["lexicon_id", "window_start"])


def late_revision_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Revisions that arrived more than an hour after they were made, however late."""
    columns = ["revision_id", "lexicon_id", "entry_id", "editor", "revised_at", "received_at"]
    return R.late_revisions(RS.land_revisions(spark, folder, job_dir(spark, "late_revision_report", out), columns))


def editor_sessions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sessions per editor over the streamed feed."""
    columns = ["revision_id", "lexicon_id", "entry_id", "editor", "revised_at"]
    return R.editor_sessions(RS.land_revisions(spark, folder, job_dir(spark, "editor_sessions", out), columns))


def start_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current entries as the start state: ``lexicon_id, entry_id, instant, xml``."""
    v = C.current_versions(T.lift_records(spark, folder), T.lift_files(spark, folder))
    return v.select("lexicon_id", "entry_id", "instant", "xml")


def apply_revision_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each entry's state after applying the streamed feed on top of the current entries."""
    winners = RS.entry_winners(spark, folder, job_dir(spark, "apply_revision_feed", out))
    winners = RS.with_revision_text(winners, T.entry_revisions(spark, folder))
    return R.apply_revisions(start_state(spark, folder), winners)


def entry_state_as_of(spark: SparkSession, folder: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Entry states as they stood at ``as_of`` (default: 2026-10-01 00:00 UTC)."""
    if as_of is None:
        as_of = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    t = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)
    revs = R.distinct_revisions(T.entry_revisions(spark, folder))
    return R.apply_revisions(start_state(spark, folder), R.winning_revisions(revs, t))
