"""Part-of-speech suggestions: held-out accuracy and the shape of the suggestions."""

import os

from pyspark.sql import functions as F

from lexspark.plans import corpus


def test_suggestions_beat_the_majority_label_on_held_out_senses(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch, "pos")
    suggestions = corpus.pos_suggestion(spark, folder, out=out)
    report = spark.read.parquet(f"{out}/report").first()
    assert report.n_held_out > 100
    assert report.accuracy >= report.baseline + 0.08

    held = spark.read.parquet(f"{out}/held_out")
    assert held.count() == report.n_held_out
    assert set(held.columns) >= {"lexicon_id", "entry_id", "sense_ord", "true_pos", "predicted_pos"}

    senses = corpus.senses_table(spark, folder)
    unlabelled = senses.where(F.col("pos").isNull()).select("lexicon_id", "entry_id", "sense_ord")
    got = suggestions.select("lexicon_id", "entry_id", "sense_ord")
    assert got.count() == unlabelled.count() == got.distinct().count()
    assert got.exceptAll(unlabelled).count() == 0

    labels = {r.pos for r in senses.where(F.col("pos").isNotNull()).select("pos").distinct().collect()}
    rows = suggestions.collect()
    assert all(r.predicted_pos in labels and 0.0 <= r.score <= 1.0 for r in rows)
