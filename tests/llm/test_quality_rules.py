from lexspark.llm import quality_rules as rules

GOOD = " ".join(f"sensible{i}" for i in range(60))


def measures(text):
    return dict(zip(rules.MEASURES, rules.measure(text, text.encode().split())))


def test_measures_by_hand():
    assert measures("") == {"n_words": 0, "word_chars": 0, "n_symbols": 0, "n_dup_lines": 0, "n_repeat_words": 0}
    assert measures("é# |\n\n \n é# |\né# |\n") == {"n_words": 6, "word_chars": 9, "n_symbols": 6, "n_dup_lines": 1, "n_repeat_words": 6}
    assert measures("a b c x a b c")["n_repeat_words"] == 6
    assert measures("a a a a")["n_repeat_words"] == 4
    assert measures("a b c a b c a b")["n_repeat_words"] == 8
    assert measures("a b\x1cc d")["n_words"] == 2


def test_verdicts_do_not_depend_on_the_order(spark):
    # Made-up bad texts: symbols, capitals, one word over and over, too short, mostly repetition.
    texts = {1: GOOD, 2: GOOD.replace(" ", " *** "), 3: GOOD.upper(), 4: "short", 5: None, 6: "", 7: "the same words " * 40, 8: GOOD + " very" * 40}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id int, text string, verdict string")
    for order in (None, rules.RULES[::-1]):
        found = {r["doc_id"]: r["verdict"] for r in rules.judge(docs, rules=order).collect()}
        assert {i for i, v in found.items() if v["kept"]} == {1}
        assert {i for i, v in found.items() if v["base_failed"]} == {4, 5, 6, 7}
    kept = {r["doc_id"] for r in rules.judge(docs, min_words=1).where("verdict.kept").collect()}
    assert kept == {1, 4}


def test_the_rule_that_rejects_most_for_its_time_goes_first(spark):
    def never(text, words, measured):
        return sum(range(20_000)) < 0

    def often(text, words, measured):
        return True

    docs = spark.createDataFrame([(GOOD,)] * 20, "text string")
    assert rules.rule_order(docs, rules=[never, often]) == [often, never]


def test_no_rows(spark):
    assert rules.judge(spark.createDataFrame([], "doc_id int, text string")).collect() == []
