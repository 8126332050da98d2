import random

from pyspark.sql import functions as F

from lexspark.llm import language_id

# Made-up languages: each has syllables of its own.
SYLLABLES = {"xa": "ba ko mi ru te".split(), "xb": "sch öf tz ein ung".split(), "xc": "ло ка ни ре ту".split()}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(6)
    rows = [(i, made_up_text(rng, lang, rng.randint(3, 80)), lang) for i, lang in enumerate(["xa", "xb", "xc"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    train = docs.where("doc_id % 4 > 0").unionByName(spark.createDataFrame([(0, None, "xa"), (0, "text", None)], docs.schema))
    model = language_id.fit(train, fit_rows=50)
    assert sorted(set(model.languages)) == ["xa", "xb", "xc"]
    found = docs.where("doc_id % 4 = 0").select("lang", language_id.identify(F.col("text"), model).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang"] for r in found) / len(found) > 0.95


def test_a_language_of_mostly_copies_is_learned(spark):
    rng = random.Random(8)
    copied = [made_up_text(rng, "xa", 30) for _ in range(8)]
    rows = [(t, "xa") for t in copied for _ in range(2500)] + [(made_up_text(rng, "xb", 30), "xb") for _ in range(40)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), fit_rows=20)
    assert sorted(model.languages) == ["xa"] * 4 + ["xb"] * 4
    assert model.nearest([made_up_text(rng, "xa", 30)])[0] == ["xa"]


def test_rejection_and_odd_texts(spark):
    rng = random.Random(7)
    rows = [(made_up_text(rng, "xa", 50), "xa") for _ in range(10)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    texts = [None, "", "12 34 !? ½ ² ①", "qqqq wwww", "BAKO MIRU", "bako " * 50_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = [r["f"] for r in docs.select("id", language_id.identify(F.col("text"), model).alias("f")).orderBy("id").collect()]
    assert [f["lang"] for f in found] == ["und", "und", "und", "und", "xa", "xa"]
    assert [f["has_letters"] for f in found] == [False, False, False, True, True, True]
    assert all(0 <= f["cosine"] <= 1 for f in found)


def test_nothing_to_learn_from(spark):
    model = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([("abc",)], "text string")
    assert docs.select(language_id.identify(F.col("text"), model).alias("f")).first()["f"]["lang"] == "und"
