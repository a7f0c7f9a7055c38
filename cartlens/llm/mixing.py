"""Mixing sources to target weights by temperature, with whole passes before repeats.

A source's weight is its share of all words raised to an exponent between 0
(all sources alike) and 1 (as they are), normalised.  The exponent is found
by bisection: the flattest mix that keeps every source within a number of
passes, or the mix of a given entropy.  Each source is then read in shuffled
passes over blocks of its documents until its budget of words is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.shared import stage_table, text_or_empty

DOCS_PER_BLOCK = 1000
_WAYS, _ROUNDS = 16, 6


def count_words(text_col: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def find_exponent(shares: DataFrame, max_passes: float | None = None, entropy: float | None = None) -> float:
    """The exponent for ``shares`` (one row per source, ``share`` above 0).

    With ``max_passes``: the least exponent at which no source is read more
    than that often while the largest is read once.  With ``entropy`` (in
    nats): the exponent whose weights have that entropy, or the nearest end.
    Each step tries several exponents in one aggregation.
    """
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        tried = [low + (high - low) * k / _WAYS for k in range(_WAYS + 1)]
        columns = []
        for a in tried:
            part = F.pow("share", F.lit(a))
            if max_passes is not None:
                columns.append(F.max(F.pow("share", F.lit(a - 1.0))) / F.pow(F.max("share"), F.lit(a - 1.0)))
            else:
                columns.append(F.log(F.sum(part)) - a * F.sum(part * F.log("share")) / F.sum(part))
        limit = max_passes if max_passes is not None else entropy
        found = shares.agg(*[c.alias(f"_{k}") for k, c in enumerate(columns)]).first()
        # Passes and entropy both fall as the exponent grows.
        fits = next((k for k, x in enumerate(found) if x is not None and x <= limit * (1 + 1e-12)), _WAYS)
        if fits == 0:
            return tried[0]
        low, high = tried[fits - 1], tried[fits]
    return high


def mix_sources(docs: DataFrame, max_passes: float | None = 2.0, entropy: float | None = None,
                budget: int | None = None, seed: int = 11, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` once for every pass in which they are read, with their columns.

    ``budget`` is the number of words to take in all; by default the mix is as
    large as it must be for every document to be read at least once.  Added
    columns: ``mix_pass`` (from 0), ``mix_words``, ``mix_weight`` (of the source) and
    ``mix_at`` (0 to 1: sorting by it interleaves the sources at their weights
    throughout); columns of ``docs`` with these four names are left out.  A NULL
    source counts as the source "".  Documents without words carry no weight and are
    read once, with the documents around them.  Rows that repeat are read as often
    as they occur.  An empty table gives no rows.
    """
    if (max_passes is None) == (entropy is None):
        raise ValueError("give either max_passes or entropy")
    names = {"mix_pass", "mix_words", "mix_weight", "mix_at"} & {c.lower() for c in docs.columns}
    docs = docs.drop(*names)
    # The row travels as one column, so its names meet none of those below.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), count_words(text_col).alias("mix_words"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source"),
                       F.xxhash64(F.lit(seed), F.col(id_col), text_or_empty(text_col)).alias("_spread"))
    n_blocks = max(1, math.ceil(docs.count() / DOCS_PER_BLOCK))
    block = F.pmod("_spread", F.lit(n_blocks)).alias("_block")
    blocks = stage_table(rows.groupBy("_source", block).agg(F.sum("mix_words").alias("_words")), "mix-blocks")
    totals = blocks.groupBy("_source").agg(F.sum("_words").alias("_total")).where("_total > 0")
    every = totals.agg(F.sum("_total").alias("_all"), F.max("_total").alias("_most"))  # one row
    shares = stage_table(totals.crossJoin(F.broadcast(every)).withColumn("share", F.col("_total") / F.col("_all")),
                         "mix-shares")
    a = find_exponent(shares, max_passes, entropy)
    power = F.pow("share", F.lit(a))
    scale = shares.agg(F.sum(power).alias("_scale"), F.max(F.col("_total") / power).alias("_least"))  # one row
    # By default the source that would be read least is read once.
    whole = F.lit(float(budget)) if budget is not None else F.col("_scale") * F.col("_least")
    plan = (shares.crossJoin(F.broadcast(scale)).withColumn("mix_weight", power / F.col("_scale"))
            .withColumn("_budget", F.round(F.col("mix_weight") * whole).cast("long"))
            .select("_source", "_total", "mix_weight", "_budget"))
    last_pass = F.greatest(F.ceil(F.col("_budget") / F.col("_total")) - 1, F.lit(0))
    order = Window.partitionBy("_source").orderBy("mix_pass", F.xxhash64("_block", "mix_pass", F.lit(seed)), "_block")
    passes = (blocks.join(plan, "_source", "left")
              .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.coalesce(last_pass, F.lit(0)).cast("int"))))
              .withColumn("_before", F.sum("_words").over(order) - F.col("_words"))
              .where(F.coalesce(F.col("_before") < F.col("_budget"), F.lit(True)))
              .select("_source", "_block", "mix_pass", "mix_weight", "_budget", "_before"))
    inside = (Window.partitionBy("_source", "_block", "mix_pass")
              .orderBy(F.xxhash64("_spread", "mix_pass"), "_spread").rowsBetween(Window.unboundedPreceding, 0))
    start = F.col("_before") + F.sum("mix_words").over(inside) - F.col("mix_words")
    return (rows.withColumn("_block", block).join(passes, ["_source", "_block"])
            .withColumn("_start", start)
            .where((F.col("mix_words") == 0) & (F.col("mix_pass") == 0)
                   | (F.col("mix_words") > 0) & (F.col("_start") < F.col("_budget")))
            .select("_row.*", "mix_pass", "mix_words", F.coalesce("mix_weight", F.lit(0.0)).alias("mix_weight"),
                    F.coalesce(F.try_divide("_start", "_budget"), F.lit(0.0)).alias("mix_at")))
