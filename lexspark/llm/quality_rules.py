"""Quality rules that stop at the first rule a text breaks.

Every text is measured once (words, symbols, repeated lines and repeated word
runs). Two base rules on those measures reject texts that are too short or
mostly repetition. The other rules run one after the other until one rejects,
so their order decides how much work is done, never which texts stay. The order
comes from a sample: each rule's time per text and share of rejections are
measured there, and the rule with the most rejections per second goes first.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.llm.memory import spare_memory

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Documents, about, on which the rules' costs and rejections are estimated.
SAMPLE_ROWS = 2000

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found at least twice, the first time included."""
    runs = list(zip(*(words[k:] for k in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    seen, covered, end = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if seen[run] > 1:
            covered += at + window - max(at, end)
            end = at + window
    return covered


def measure(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of a text whose words (runs of anything but ASCII white space) are ``words``."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def base_failed(m: tuple[int, ...], min_words: int = MIN_WORDS) -> bool:
    return m[0] < min_words or 100 * m[4] > MAX_REPEATED_PERCENT * m[0]


def many_symbols(text: str, words: list[bytes], m: tuple[int, ...]) -> bool:
    """More than one symbol in ten words."""
    return 10 * m[2] > m[0]


def many_capitals(text: str, words: list[bytes], m: tuple[int, ...]) -> bool:
    """Over 30% of the words are all capitals."""
    return 10 * sum(map(str.isupper, text.split())) > 3 * m[0]


def odd_word_length(text: str, words: list[bytes], m: tuple[int, ...]) -> bool:
    """Words have fewer than 2 or more than 20 characters on average."""
    return not 2 * m[0] <= m[1] <= 20 * m[0]


def repeated_lines(text: str, words: list[bytes], m: tuple[int, ...]) -> bool:
    """Over 30% of the lines repeat an earlier one, and over 30% of the words lie in repeated runs."""
    return 10 * m[3] > 3 * (text.count("\n") + 1) and 10 * m[4] > 3 * m[0]


def few_letters(text: str, words: list[bytes], m: tuple[int, ...]) -> bool:
    """Under half of the words hold a letter; bytes beyond ASCII count as letters."""
    return 2 * sum(w.translate(None, NO_LETTERS) != b"" for w in words) < m[0]


def one_word_dominates(text: str, words: list[bytes], m: tuple[int, ...]) -> bool:
    """One word makes up over 30% of a text of ten words or more."""
    return m[0] >= 10 and 10 * Counter(words).most_common(1)[0][1] > 3 * m[0]


NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
Rule = Callable[[str, list[bytes], tuple[int, ...]], bool]
RULES: list[Rule] = [many_symbols, many_capitals, odd_word_length, repeated_lines, few_letters, one_word_dominates]


def rule_order(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None, min_words: int = MIN_WORDS, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second on a random sample of about ``sample_rows`` texts, best first."""
    rules = RULES if rules is None else rules
    share = min(1.0, sample_rows / max(1, docs.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = [0.0] * len(rules), [0] * len(rules)
        for b in batches:
            for text in b.column("text").to_pylist():
                words = (text or "").encode().split()
                m = measure(text or "", words)
                for k, rule in enumerate(rules if not base_failed(m, min_words) else []):
                    began = time.perf_counter()
                    rejected[k] += rule(text, words, m)
                    spent[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(spent), pa.array(rejected, pa.int64())], names=["rule", "spent", "rejected"])

    sample = docs.select(F.col(text_col).alias("text")).sample(share, seed=0)
    seen = sample.mapInArrow(run, "rule int, spent double, rejected bigint").groupBy("rule").agg(F.try_divide(F.sum("rejected"), F.sum("spent")))
    worth = {r[0]: r[1] or 0.0 for r in seen.collect()}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (-worth.get(k, 0.0), k))]


def verdict(text: Column, rules: list[Rule], min_words: int = MIN_WORDS) -> Column:
    """A struct of the ``MEASURES``, ``base_failed``, ``kept`` and ``rejected_by``, with the rules tried in the order given.

    A null text has no words and fails the base rules. ``rejected_by`` names
    the first rule that rejected; where a text breaks several, another order
    may name another one, but ``kept`` is the same in every order.
    """
    fields = [*((m, pa.int64()) for m in MEASURES), ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("rejected_by", pa.string())]

    def judge(text: str | None) -> tuple:
        text = text or ""
        words = text.encode().split()
        m = measure(text, words)
        if base_failed(m, min_words):
            return *m, True, False, "base"
        broken = next((rule.__name__ for rule in rules if rule(text, words, m)), None)
        return *m, False, broken is None, broken

    @F.arrow_udf(", ".join(f"{n} {'bigint' if t == pa.int64() else 'boolean' if t == pa.bool_() else 'string'}" for n, t in fields))
    def judged(texts: pa.Array) -> pa.Array:
        spare_memory()
        found = list(zip(*(judge(t.as_py()) for t in texts))) or [()] * len(fields)
        return pa.StructArray.from_arrays([pa.array(v, t) for v, (_, t) in zip(found, fields)], names=[n for n, _ in fields])

    return judged(text)


def judge(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None, min_words: int = MIN_WORDS, into: str = "verdict") -> DataFrame:
    """``docs`` with the struct ``into`` (see ``verdict``), its rules ordered on a sample of ``docs``; all rows and columns stay."""
    return docs.withColumn(into, verdict(F.col(text_col), rule_order(docs, text_col, rules, min_words), min_words))
