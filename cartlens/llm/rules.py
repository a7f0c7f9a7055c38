"""Quality rules as a short-circuit cascade, in DataFrame expressions only.

Each rule rejects documents by a few measures of their text.  On a sample the
cascade times every rule and notes which documents it rejects.  It then puts first
the rule with most rejections per second, next the best one for the documents
that are left, and so on.  Later rules are not evaluated for a rejected document,
nor are the measures that only they need.  The order changes the cost and the rule
named first, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.shared import stage_table, text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur more than once in the text."""
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.get(places, k + 1) - p))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, k: (w["hash"] == F.get(ordered, k - 1)["hash"])
                         | (w["hash"] == F.get(ordered, k + 1)["hash"]))
        return let(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("at")))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0)
                .otherwise(let(F.sort_array(placed), repeated)))

    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    return (F.when(F.size(words) <= WINDOW, 0)
            .otherwise(let(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW))), count)))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


# Measures of a text, given the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
    "n_dup_lines": lambda text, words: _repeated_lines(text),
    "n_repeat_words": lambda text, words: _repeated_words(words),
    "n_shouts": lambda text, words: F.regexp_count(text, F.lit("!!")),
    "n_lettered": lambda text, words: F.regexp_count(text, F.lit(r"\p{L}+")),
    "n_distinct_words": lambda text, words: F.size(F.array_distinct(words)),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``fails``, a condition on its measures, is true."""
    name: str
    fails: Callable[[Mapping[str, Column]], Column]


# Measures that ``measured`` returns for every document.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

BASE_RULES = (
    Rule("few words", lambda m: m["n_words"] < 10),
    Rule("repeated passages", lambda m: m["n_repeat_words"] * 100 > m["n_words"] * 20),
)
STYLE_RULES = (
    Rule("symbols", lambda m: m["n_symbols"] * 100 > m["n_words"] * 30),
    Rule("shouting", lambda m: m["n_shouts"] * 100 > m["n_words"] * 30),
    Rule("word length", lambda m: (m["word_chars"] < m["n_words"] * 2) | (m["word_chars"] > m["n_words"] * 25)),
    Rule("repeated lines", lambda m: m["n_dup_lines"] * 100 > m["n_words"] * 5),
    Rule("few letters", lambda m: m["n_lettered"] * 100 < m["n_words"] * 50),
    Rule("few different words", lambda m: m["n_distinct_words"] * m["n_distinct_words"] < m["n_words"]),
)
RULES = BASE_RULES + STYLE_RULES


class _Lazy(Mapping):
    """Measures as expressions, built only for the rules that read them; some may be known already."""

    def __init__(self, text: Column, words: Column, known: Column | None = None):
        self.text, self.words, self.known = text, words, known

    def __getitem__(self, name: str) -> Column:
        if self.known is not None and name in REPORTED:
            return self.known[name]
        return MEASURES[name](self.text, self.words).cast("long")

    def __iter__(self):
        return iter(MEASURES)

    def __len__(self) -> int:
        return len(MEASURES)


def _first_failure(rules: tuple[Rule, ...], measures: Mapping[str, Column]) -> Column:
    out = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        out = out.when(rule.fails(measures), F.lit(rule.name))
    return out


def _with_words(text_col: str, body: Callable[[Column, Column], Column]) -> Column:
    return let(text_or_empty(text_col), lambda t: let(F.regexp_extract_all(t, F.lit(WORD), 0), lambda w: body(t, w)))


def rejected_by(text_col: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Name of the first rule in order that rejects the text, or NULL; later rules are not evaluated."""
    return _with_words(text_col, lambda t, w: _first_failure(rules, _Lazy(t, w)))


def measured(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """The reported measures of every document, with the verdict of the cascade.

    Columns: ``doc_id``, the measures, and ``rejected_by`` (the first rule that rejects
    the document, NULL if it passes).  Rules reuse these measures; what else they
    need is only computed for documents that no earlier rule rejects.  A NULL text
    has no words.  Rows are returned one for one, whatever their id; other columns are
    not read.
    """
    def verdict(text: Column, words: Column) -> Column:
        every = F.struct(*[MEASURES[name](text, words).cast("long").alias(name) for name in REPORTED])
        return let(every, lambda m: F.struct(m.alias("measures"), _first_failure(rules, _Lazy(text, words, m))
                                             .alias("rejected_by")))

    rows = docs.select(F.col(id_col).alias("doc_id"), _with_words(text_col, verdict).alias("_v"))
    return rows.select("doc_id", "_v.measures.*", "_v.rejected_by")


def best_order(seconds: Mapping[str, float], rejected: Mapping[frozenset, int]) -> list[str]:
    """Rule names by rejections per second among the documents that the rules before them leave.

    ``rejected`` has the number of documents for each set of rules that reject them.
    """
    left, order = dict(rejected), []
    while len(order) < len(seconds):
        gain = {name: sum(n for who, n in left.items() if name in who) / cost
                for name, cost in seconds.items() if name not in order}
        best = max(gain, key=gain.get)
        order.append(best)
        left = {who: n for who, n in left.items() if best not in who}
    return order


def cascade(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
            sample_rows: int = 2000, seed: int = 7) -> tuple[Rule, ...]:
    """The rules in the order of ``best_order``, with costs and rejections from a random sample.

    ``sample_rows`` is the expected size of the sample.  A rule's cost is the least of
    three timings, less the time to find the words, which every rule needs.  With no
    documents the order stays as given.
    """
    n = docs.count()
    if not n:
        return rules
    sample = stage_table(docs.sample(min(1.0, sample_rows / n), seed)
                         .select(text_or_empty(text_col).alias("_text")), "rule-sample")

    def seconds(tried: tuple[Rule, ...]) -> float:
        took = []
        for _ in range(3):
            begun = time.perf_counter()
            sample.agg(F.count(rejected_by("_text", tried))).first()
            took.append(time.perf_counter() - begun)
        return min(took)

    idle = seconds(())
    costs = {rule.name: max(seconds((rule,)) - idle, 1e-3) for rule in rules}
    fails = _with_words("_text", lambda t, w: F.array(*[F.when(rule.fails(_Lazy(t, w)), rule.name) for rule in rules]))
    found = sample.groupBy(F.array_compact(fails).alias("who")).count().collect()  # a row per set of rules
    by_name = {rule.name: rule for rule in rules}
    return tuple(by_name[name] for name in best_order(costs, {frozenset(who): k for who, k in found}))


def passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    A NULL text has no words and is rejected like an empty one; rows that repeat,
    or have no id, are judged by their text alone.
    """
    return docs.where(rejected_by(text_col, cascade(docs, rules, text_col)).isNull())
