"""Corpus reports, compared with a plain-Python reading of the same tables."""

import pytest

import brute
from lexspark.plans import corpus


def _rows(df):
    return {tuple(tuple(x) if isinstance(x, list) else (round(x, 9) if isinstance(x, float) else x) for x in r) for r in df.collect()}


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, brute.current(folder)


@pytest.mark.parametrize(
    "job",
    [
        "pos_distribution", "semantic_domain_counts", "relation_type_counts", "homograph_groups",
        "nfc_headword_report", "reversal_index", "gloss_concordance", "gloss_language_coverage",
        "modification_activity_by_month",
    ],
)
def test_report_over_current_entries(spark, case, job):
    folder, cur = case
    assert _rows(getattr(corpus, job)(spark, folder)) == getattr(brute, job)(cur)


def test_lexicon_stats(spark, case):
    folder, cur = case
    assert _rows(corpus.lexicon_stats(spark, folder)) == brute.lexicon_stats(folder, cur)


@pytest.mark.parametrize("job", ["duplicate_fragments", "file_inventory"])
def test_report_over_raw_fragments(spark, case, job):
    folder, _ = case
    assert _rows(getattr(corpus, job)(spark, folder)) == getattr(brute, job)(folder)


def test_semantic_domain_rollup(spark, case):
    folder, cur = case
    assert _rows(corpus.semantic_domain_rollup(spark, folder)) == brute.semantic_domain_rollup(folder, cur)


def test_unused_range_values(spark, case):
    folder, cur = case
    assert _rows(corpus.unused_range_values(spark, folder)) == brute.unused_range_values(folder, cur)


def test_date_anomalies(spark, case):
    folder, cur = case
    got = {(r.lexicon_id, r.entry_id, r.issue) for r in corpus.date_anomalies(spark, folder).collect()}
    assert got == brute.date_anomalies(cur)


def test_entry_version_history(spark, case):
    folder, _ = case
    got = set()
    for r in corpus.entry_version_history(spark, folder).collect():
        exp = r.exported_at.replace(tzinfo=None) if r.exported_at is not None else None
        got.add((r.lexicon_id, r.entry_id, r.version_no, r.record_id, r.date_modified, exp, r.is_current))
    assert got == brute.entry_version_history(folder)


def test_pos_rollup(spark, case):
    folder, cur = case
    assert _rows(corpus.pos_rollup(spark, folder)) == brute.pos_rollup(folder, cur)


def test_relation_reciprocity(spark, case):
    folder, cur = case
    assert _rows(corpus.relation_reciprocity(spark, folder)) == brute.relation_reciprocity(cur)


def test_header_range_catalog(spark, case):
    folder, _ = case
    assert _rows(corpus.header_range_catalog(spark, folder)) == brute.header_range_catalog(folder)


@pytest.mark.parametrize("word", ["water", "TO", "fish"])
def test_entry_search_by_gloss(spark, case, word):
    folder, cur = case
    assert _rows(corpus.entry_search_by_gloss(spark, folder, word)) == brute.entry_search_by_gloss(cur, word)


def test_approx_distinct_headwords_is_exact_for_small_lexicons(spark, case):
    import unicodedata

    folder, cur = case
    want = {}
    for lex, _, hw, _ in brute.headwords(cur):
        if hw is not None:
            want.setdefault(lex, set()).add(unicodedata.normalize("NFC", hw))
    got = {r.lexicon_id: (r.approx_distinct, r.exact_known) for r in corpus.approx_distinct_headwords(spark, folder).collect()}
    assert got == {k: (float(len(v)), False) for k, v in want.items()}


def test_approx_gloss_word_counts_within_bounds(spark, case):
    folder, cur = case
    exact = brute.gloss_word_counts(cur)
    rows = corpus.approx_gloss_word_counts(spark, folder).collect()
    assert len(rows) == min(20, len(exact))
    for r in rows:
        assert abs(r.approx_count - exact[r.word]) <= 0.01 * exact[r.word]
    cut = sorted(exact.values(), reverse=True)[len(rows) - 1]
    got = {r.word for r in rows}
    assert all(w in got for w, n in exact.items() if n > cut * 1.01)


def test_approx_fragment_size_quantiles_within_rank_bounds(spark, case):
    import bisect

    folder, _ = case
    sizes = brute.fragment_sizes(folder)
    rows = corpus.approx_fragment_size_quantiles(spark, folder).collect()
    assert {r.lexicon_id for r in rows} == set(sizes)
    for r in rows:
        s = sizes[r.lexicon_id]
        n = len(s)
        assert r.n_records == n and r.max_bytes == s[-1]
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = bisect.bisect_left(s, v), bisect.bisect_right(s, v)
            assert lo < hi
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_export_changes(spark, case):
    folder, _ = case
    got = {(r.lexicon_id, r.entry_id, r.status, tuple(r.changed)) for r in corpus.export_changes(spark, folder).collect()}
    assert got == brute.export_changes(folder)
