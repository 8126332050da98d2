"""Round trips through the CSV, JSON Lines and XML sinks."""

import glob
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from lexspark.operators import current as C
from lexspark.plans import convert, corpus
from lexspark.sources import export, tables
from lexspark.sources.lift import read_lift, read_lift_files


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_csv_tables_read_back_to_the_written_rows(spark, odd, scratch):
    out = os.path.join(scratch, "csv")
    written = convert.lift_to_csv_tables(spark, odd, out)
    entries, senses = convert.read_csv_tables(spark, out)
    back = entries.select(*[F.to_json(c, {"ignoreNullFields": "false"}).alias(c) if c in convert.ENTRY_CSV_NESTED else F.col(c) for c in convert.ENTRY_CSV_COLUMNS])
    assert _rows(back, convert.ENTRY_CSV_COLUMNS) == _rows(written, convert.ENTRY_CSV_COLUMNS)
    assert senses.count() == corpus.senses_table(spark, odd).count()
    raw = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(os.path.join(out, "entries"))
    guarded = raw.where(F.col("entry_id").startswith(" =")).count()
    assert guarded == written.where(F.col("entry_id").startswith("=")).count()


def test_json_lines_round_trip(spark, odd, scratch):
    out = os.path.join(scratch, "jsonl")
    convert.lift_to_json_lines(spark, odd, out)
    back = convert.json_lines_to_lex(spark, odd, out)
    cur = corpus.current_entries(spark, odd)
    hw = corpus.headwords(spark, odd)
    lex = corpus.current_lex(spark, odd).select("lexicon_id", "entry_id", F.size("entry.sense").alias("ns"), F.size("entry.relation").alias("nr"))
    want = cur.join(hw, ["lexicon_id", "entry_id"]).join(lex, ["lexicon_id", "entry_id"]).select(
        "lexicon_id", "entry_id", "guid", "date_created", "date_modified", "headword",
        F.coalesce("ns", F.lit(0)).alias("n_senses"), F.coalesce("nr", F.lit(0)).alias("n_relations"),
    )
    cols = ["lexicon_id", "entry_id", "guid", "date_created", "date_modified", "headword", "n_senses", "n_relations"]
    assert _rows(back, cols) == _rows(want, cols)


def test_json_records_are_not_kept_whole_and_bad_lines_are_set_aside(spark, scratch):
    """Records made up for the test, some of them corrupted on purpose."""
    good = '{"_id":"a","lexical-unit":[{"form":[{"_lang":"x","text":["w"]}]}],"sense":[{"_id":"s"},{"_id":"t"}]}'
    bad = ['{"_id":"b"', '{"_id":"c","note":5}', "7"]
    os.makedirs(os.path.join(scratch, "in", "lexicon_id=007"))
    with open(os.path.join(scratch, "in", "lexicon_id=007", "part.txt"), "w") as f:
        f.write("\n".join([good, "", *bad]) + "\n")
    cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    found = convert.json_lines_to_lex(spark, scratch, os.path.join(scratch, "in"), os.path.join(scratch, "bad"))
    assert [tuple(r) for r in found.collect()] == [("007", "a", None, None, None, "w", 2, 0)]
    assert sorted(r["text"] for r in spark.read.parquet(os.path.join(scratch, "bad")).collect()) == sorted(bad)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == cached


def test_many_folders_are_listed_by_few_tasks(spark, scratch):
    """Empty records made up for the test, in more folders than Spark lists without a job."""
    for i in range(60):
        os.makedirs(os.path.join(scratch, f"lexicon_id=L{i}"))
        with open(os.path.join(scratch, f"lexicon_id=L{i}", "part.txt"), "w") as f:
            f.write("{}\n")
    spark.sparkContext.setJobGroup("listing", "")
    try:
        records = export.read_json_lines(spark, scratch)
        tracker = spark.sparkContext.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
        assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert records.select("lexicon_id").distinct().count() == 60


def test_dealing_entries_to_files_does_not_shuffle_their_texts(spark):
    """A made-up lexicon that is larger than what Spark sends to every task."""
    entries = spark.range(20_000).selectExpr("concat('L', id % 3) lexicon_id", "concat('e', id) entry_id", "'<entry/>' xml")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20KB")
    try:
        dealt = convert._shards(entries, 1_000)
        assert "Exchange hashpartitioning" not in dealt._jdf.queryExecution().executedPlan().toString()
        assert dealt.count() == 20_000 and dealt.select("lexicon_id", "shard").distinct().count() == 21
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_exported_files_parse_and_read_back(spark, small, scratch):
    out = os.path.join(scratch, "xml")
    summary = convert.export_lexicon_files(spark, small, out, entries_per_file=7)
    files = glob.glob(os.path.join(out, "lexicon_id=*", "shard=*", "*.txt"))
    assert len(files) == sum(r.n_files for r in summary.collect())
    for f in files:
        root = ET.parse(f).getroot()
        assert root.tag == "lift"
        ids = [e.get("id") for e in root.findall("entry")]
        assert ids == sorted(ids, key=lambda s: s.encode("utf-8"))
    back = read_lift_files(spark, os.path.join(out, "*", "*", "*.txt"))
    back = back.withColumn("record_id", F.monotonically_increasing_id()).withColumn("file_id", F.lit(0).cast("bigint")).withColumn("byte_offset", F.col("record_id"))
    files_df = spark.createDataFrame([(0, None)], "file_id bigint, exported_at timestamp")
    reparsed = C.current_lex(back, files_df)
    orig = corpus.current_lex(spark, small)
    a = {(r.lexicon_id, r.entry_id): r.j for r in orig.select("lexicon_id", "entry_id", F.to_json(F.col("entry").dropFields("_corrupt_record")).alias("j")).collect()}
    b = {(r.lexicon_id, r.entry_id): r.j for r in reparsed.select("lexicon_id", "entry_id", F.to_json(F.col("entry").dropFields("_corrupt_record")).alias("j")).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == b[k] for k in a)


def test_sheets_rebuild_one_parsable_file_per_lexicon(spark, small, scratch):
    out = os.path.join(scratch, "fromsheets")
    rows = convert.csv_sheets_to_lift(spark, small, out)
    lexicons = {r.lexicon_id for r in rows.select("lexicon_id").distinct().collect()}
    files = glob.glob(os.path.join(out, "lexicon_id=*", "shard=*", "*.txt"))
    assert len(files) == len(lexicons)
    n = 0
    for f in files:
        root = ET.parse(f).getroot()
        assert root.get("version") == "0.13"
        n += len(root.findall("entry"))
    assert n == rows.count()


def test_flatten_markup_law(spark, odd):
    rep = convert.flatten_markup_report(spark, odd)
    d = corpus.definitions(spark, odd)
    keys = ["lexicon_id", "entry_id", "sense_ord", "def_ord", "form_ord"]
    j = rep.join(d, keys, "full_outer")
    assert j.where(F.col("clean").isNull() | F.col("text").isNull() | (F.col("clean") != F.col("text"))).count() == 0
    assert rep.where(F.col("raw").contains("<span")).count() > 0


def test_ingest_writes_entries_and_quarantine_and_resumes(spark, small, scratch):
    out = os.path.join(scratch, "ingest")
    status = convert.ingest_lift_corpus(spark, small, out)
    n_ok = status.where("status = 'ok'").count()
    n_bad = status.where("status = 'corrupt'").count()
    assert spark.read.parquet(os.path.join(out, "entries")).count() == n_ok
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == n_bad
    again = convert.ingest_lift_corpus(spark, small, out)
    assert spark.read.parquet(os.path.join(out, "entries")).count() == n_ok
    want = {tuple(r) for r in corpus.ingest_status(spark, small).collect()}
    assert {tuple(r) for r in status.collect()} == want
    assert {tuple(r) for r in again.collect()} == want


def test_ingest_writes_small_export_files_together(spark, small, scratch, monkeypatch):
    out, records = os.path.join(scratch, "batches"), tables.lift_records(spark, small)
    later = records.agg(F.max("file_id")).first()[0]
    monkeypatch.setattr(tables, "lift_records", lambda *_: records.where(F.col("file_id") < later))
    convert.ingest_lift_corpus(spark, small, out)
    assert records.select("file_id").distinct().count() > 2
    assert len(glob.glob(os.path.join(out, "entries", "batch=*"))) == 1
    # A file that arrives later is added, and what is there stays.
    monkeypatch.setattr(tables, "lift_records", lambda *_: records)
    status = convert.ingest_lift_corpus(spark, small, out)
    assert len(glob.glob(os.path.join(out, "status", "batch=*"))) == 2
    assert sorted(r["record_id"] for r in status.collect()) == sorted(r["record_id"] for r in records.select("record_id").collect())


def test_a_stopped_ingest_redoes_only_unfinished_files(spark, small, scratch, monkeypatch):
    out, commits, commit = os.path.join(scratch, "stopped"), [], convert.commit_files

    def stops(after):
        def commit_or_stop(heads, folder):
            if len(commits) == after:
                raise KeyboardInterrupt
            commit(heads, folder)
            commits.append({r["file_id"] for r in heads.select("file_id").distinct().collect()})

        return commit_or_stop

    monkeypatch.setattr(convert, "commit_files", stops(2))
    with pytest.raises(KeyboardInterrupt):
        convert.ingest_lift_corpus(spark, small, out, commit_bytes=50_000)
    finished = set.union(*commits)
    monkeypatch.setattr(convert, "commit_files", stops(None))
    status = convert.ingest_lift_corpus(spark, small, out, commit_bytes=50_000)
    later = set.union(*commits[2:])
    assert finished and later and not finished & later
    assert sorted(map(tuple, status.collect())) == sorted(map(tuple, corpus.ingest_status(spark, small).collect()))
    assert spark.read.parquet(os.path.join(out, "entries")).count() == status.where("status = 'ok'").count()


def test_csv_rows_carry_the_entries_table_values(spark, odd, scratch):
    written = convert.lift_to_csv_tables(spark, odd, os.path.join(scratch, "csv2"))
    parsed = written.select(
        "lexicon_id", "entry_id", "headword", "morph_type", "pronunciation", "date", "date_modified",
        F.from_json("note", "map<string,string>").alias("note"), F.from_json("other_forms", "map<string,string>").alias("other_forms"),
        F.from_json("sense", "array<string>").alias("sense"), F.from_json("variant_of", "map<string,struct<type:string>>").alias("variant_of"),
    )
    want = corpus.entries_table(spark, odd).select(
        "lexicon_id", "entry_id", "headword", "morph_type", "pronunciation", "date", "date_modified", "note", "other_forms", "sense",
        F.transform_values("variant_of", lambda k, v: F.struct(v["type"].alias("type"))).alias("variant_of"),
    )

    def freeze(v):
        if isinstance(v, dict):
            return tuple(sorted(((k, freeze(x)) for k, x in v.items()), key=repr))
        if isinstance(v, list):
            return tuple(freeze(x) for x in v)
        return v

    def frozen(df):
        return {tuple(freeze(v) for v in r.asDict(recursive=True).values()) for r in df.collect()}

    assert frozen(parsed) == frozen(want)


def test_read_lift_parses_exported_files(spark, small, scratch):
    out = os.path.join(scratch, "xml-read")
    convert.export_lexicon_files(spark, small, out, entries_per_file=5)
    back = read_lift(spark, os.path.join(out, "*", "*", "*.txt"))
    assert back.where("status != 'ok'").count() == 0
    got = {(r.lexicon_id, r.entry_id, r.j) for r in back.select("lexicon_id", "entry_id", F.to_json("entry").alias("j")).collect()}
    orig = corpus.current_lex(spark, small).select("lexicon_id", "entry_id", F.to_json(F.col("entry").dropFields("_corrupt_record")).alias("j"))
    assert got == {tuple(r) for r in orig.collect()}


def test_strict_check_raises_on_findings(spark, odd):
    import pytest

    assert corpus.check_structure(spark, odd).count() > 0
    with pytest.raises(corpus.AuditFailed):
        corpus.check_structure(spark, odd, strict=True)
