"""Batch logic over the entry revision feed.

The feed is at-least-once: a redelivered edit repeats its whole row, so rows
are deduplicated on ``revision_id``. Edits arrive late and out of order, so
every result here is a function of the set of revisions, never of arrival
order. The streaming jobs in ``lexspark.streaming.revisions`` feed these
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["lexicon_id", "entry_id"]


def normalized_op(c: Column | str = "op") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """One row per ``revision_id`` (copies of a redelivered edit are identical)."""
    return revisions.dropDuplicates(["revision_id"])


def deleted_then_edited(revisions: DataFrame) -> DataFrame:
    """Entries with an upsert after a delete: the first such delete, the first upsert after it, all deletes.

    Three keyed aggregations instead of a per-entry sort, so a hot entry is
    combined on the map side.
    """
    r = distinct_revisions(revisions).select(
        *KEYS, "revision_id", normalized_op().alias("op"), F.struct("revised_at", "revision_id").alias("k")
    )
    per_entry = r.groupBy(*KEYS).agg(
        F.max(F.when(F.col("op") == "upsert", F.col("k"))).alias("last_up"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("n_deletes"),
    ).where(F.col("last_up").isNotNull() & (F.col("n_deletes") > 0))
    first_del = r.where(F.col("op") == "delete").join(per_entry, KEYS).where(F.col("k") < F.col("last_up")).groupBy(*KEYS).agg(
        F.min("k").alias("d"), F.first("n_deletes").alias("n_deletes")
    )
    first_up = r.where(F.col("op") == "upsert").join(first_del, KEYS).where(F.col("k") > F.col("d")).groupBy(*KEYS).agg(
        F.min("k").alias("u"), F.first("d").alias("d"), F.first("n_deletes").alias("n_deletes")
    )
    return first_up.select(
        *KEYS, F.col("d.revision_id").alias("delete_revision_id"), F.col("u.revision_id").alias("upsert_revision_id"),
        F.col("n_deletes").cast("bigint").alias("n_deletes"),
    )


def late_revisions(revisions: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Revisions received more than ``threshold_seconds`` after they were made, with the delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("revised_at")
    return revisions.where(delay > threshold_seconds * 1_000_000).select(
        "revision_id", "lexicon_id", "entry_id", "editor", F.floor(delay / 1_000_000).cast("bigint").alias("delay_seconds")
    )


def hourly_counts(revisions: DataFrame) -> DataFrame:
    """Upserts, deletes and distinct entries per lexicon and UTC event hour (batch form)."""
    r = distinct_revisions(revisions)
    return r.groupBy("lexicon_id", hour_start("revised_at").alias("window_start")).agg(
        F.count(F.when(normalized_op() == "upsert", 1)).alias("n_upserts"),
        F.count(F.when(normalized_op() == "delete", 1)).alias("n_deletes"),
        F.count_distinct("entry_id").alias("n_entries"),
    )


def hour_start(c: str) -> Column:
    """``c`` truncated to the start of its UTC hour, independent of the session time zone."""
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def editor_sessions(revisions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Work sessions per editor: a gap of more than ``gap_seconds`` between revisions starts a new one.

    A prolific editor would put a third of the feed into one sorted window, so
    sessions are built in two levels. Level one sessionizes each (editor, UTC
    day) on its own. Level two orders only those day-sessions per editor and
    merges neighbours whose gap is within the limit. Each revision is then
    mapped to its final session and counted with ordinary aggregations.
    """
    gap = gap_seconds * 1_000_000
    r = distinct_revisions(revisions).where(F.col("editor").isNotNull()).select(
        "editor", "lexicon_id", "entry_id", "revision_id", F.unix_micros("revised_at").alias("t"),
    ).withColumn("day", F.floor(F.col("t") / F.lit(86_400_000_000)))
    w1 = Window.partitionBy("editor", "day").orderBy("t", "revision_id")
    r = r.withColumn("brk", F.coalesce((F.col("t") - F.lag("t").over(w1) > gap).cast("int"), F.lit(1)))
    r = r.withColumn("part", F.sum("brk").over(w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    parts = r.groupBy("editor", "day", "part").agg(F.min("t").alias("s"), F.max("t").alias("e"))
    w2 = Window.partitionBy("editor").orderBy("s", "day", "part")
    parts = parts.withColumn("brk", F.coalesce((F.col("s") - F.lag("e").over(w2) > gap).cast("int"), F.lit(1)))
    parts = parts.withColumn("sess", F.sum("brk").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    w3 = Window.partitionBy("editor", "sess")
    parts = parts.withColumn("session_start", F.min("s").over(w3)).select("editor", "day", "part", "session_start")
    tagged = r.join(parts, ["editor", "day", "part"])
    per_entry = tagged.groupBy("editor", "session_start", "lexicon_id", "entry_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("t").alias("e")
    )
    out = per_entry.groupBy("editor", "session_start").agg(
        F.sum("n").alias("n_revisions"), F.count(F.lit(1)).alias("n_entries"), F.max("e").alias("session_end")
    )
    return out.select(
        "editor", F.timestamp_micros("session_start").alias("session_start"), F.timestamp_micros("session_end").alias("session_end"),
        F.col("n_revisions").cast("bigint").alias("n_revisions"), F.col("n_entries").cast("bigint").alias("n_entries"),
    )


def winning_revisions(revisions: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per entry the revision with the greatest ``(revised_at, revision_id)``, optionally up to ``as_of``."""
    r = revisions if as_of is None else revisions.where(F.col("revised_at") <= as_of)
    return r.groupBy(*KEYS).agg(
        F.max_by(
            F.struct("revision_id", "revised_at", normalized_op().alias("op"), "xml"),
            F.struct("revised_at", "revision_id"),
        ).alias("w")
    ).select(*KEYS, "w.*")


def apply_revisions(start: DataFrame, winners: DataFrame) -> DataFrame:
    """Entry states from a start state (``lexicon_id, entry_id, instant, xml``) and each entry's winning revision.

    The revision applies when the entry is not in the start state or the
    revision is strictly later than the start state's instant.
    """
    s = start.select(*KEYS, F.col("instant").alias("s_instant"), F.col("xml").alias("s_xml"), F.lit(True).alias("in_start"))
    j = s.join(winners, KEYS, "full_outer")
    applies = F.col("revision_id").isNotNull() & (
        F.col("in_start").isNull() | F.col("s_instant").isNull() | (F.col("revised_at") > F.col("s_instant"))
    )
    deleted = applies & (F.col("op") == "delete")
    return j.select(
        *KEYS,
        F.when(deleted, "deleted").otherwise("live").alias("state"),
        F.when(applies, F.col("revision_id")).alias("last_revision_id"),
        F.when(applies, F.col("revised_at")).alias("revised_at"),
        F.when(deleted, F.lit(None).cast("string")).when(applies, F.col("xml")).otherwise(F.col("s_xml")).alias("xml"),
    )


# DuckDB SQL stating the same results over the raw tables (views named as the tables).
DELETED_THEN_EDITED_SQL = """
WITH r AS (
  SELECT DISTINCT revision_id, lexicon_id, entry_id, lower(trim(op)) AS op, revised_at FROM entry_revisions
),
later AS (
  SELECT d.lexicon_id, d.entry_id, d.revision_id AS del_id, d.revised_at AS del_at,
         u.revision_id AS up_id, u.revised_at AS up_at
  FROM r d JOIN r u ON d.lexicon_id = u.lexicon_id AND d.entry_id = u.entry_id
  WHERE d.op = 'delete' AND u.op = 'upsert'
    AND (u.revised_at > d.revised_at OR (u.revised_at = d.revised_at AND u.revision_id > d.revision_id))
),
first_del AS (
  SELECT lexicon_id, entry_id, arg_min(del_id, del_at::VARCHAR || lpad(del_id::VARCHAR, 20, '0')) AS del_id
  FROM later GROUP BY 1, 2
),
first_up AS (
  SELECT l.lexicon_id, l.entry_id, l.del_id,
         arg_min(l.up_id, l.up_at::VARCHAR || lpad(l.up_id::VARCHAR, 20, '0')) AS up_id
  FROM later l JOIN first_del f USING (lexicon_id, entry_id, del_id) GROUP BY 1, 2, 3
)
SELECT f.lexicon_id, f.entry_id, f.del_id AS delete_revision_id, f.up_id AS upsert_revision_id,
       (SELECT count(*) FROM r WHERE r.lexicon_id = f.lexicon_id AND r.entry_id = f.entry_id AND r.op = 'delete') AS n_deletes
FROM first_up f
"""

LATE_REVISION_REPORT_SQL = """
SELECT DISTINCT revision_id, lexicon_id, entry_id, editor,
       floor((epoch_us(received_at) - epoch_us(revised_at)) / 1000000)::BIGINT AS delay_seconds
FROM entry_revisions
WHERE epoch_us(received_at) - epoch_us(revised_at) > 3600000000
"""

REVISION_COUNTS_BY_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT revision_id, lexicon_id, entry_id, lower(trim(op)) AS op, revised_at FROM entry_revisions)
SELECT lexicon_id,
       make_timestamp((epoch_us(revised_at) - epoch_us(revised_at) % 3600000000)) AS window_start,
       count(*) FILTER (WHERE op = 'upsert') AS n_upserts,
       count(*) FILTER (WHERE op = 'delete') AS n_deletes,
       count(DISTINCT entry_id) AS n_entries
FROM r GROUP BY 1, 2
"""

EDITOR_SESSIONS_SQL = """
WITH r AS (
  SELECT DISTINCT revision_id, lexicon_id, entry_id, editor, revised_at FROM entry_revisions WHERE editor IS NOT NULL
),
g AS (
  SELECT *, CASE WHEN epoch_us(revised_at) - epoch_us(lag(revised_at) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS brk
  FROM r WINDOW w AS (PARTITION BY editor ORDER BY revised_at, revision_id)
),
s AS (
  SELECT *, sum(brk) OVER (PARTITION BY editor ORDER BY revised_at, revision_id ROWS UNBOUNDED PRECEDING) AS sess FROM g
)
SELECT editor, make_timestamp(min(epoch_us(revised_at))) AS session_start, make_timestamp(max(epoch_us(revised_at))) AS session_end,
       count(*) AS n_revisions, count(DISTINCT (lexicon_id, entry_id)) AS n_entries
FROM s GROUP BY editor, sess
"""
