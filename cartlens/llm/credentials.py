"""Secrets in texts, with weak candidates reported only next to their other parts.

Assignments, access keys and long hexadecimal strings are reported wherever
they stand.  A bare random-looking string, a login name or an endpoint means
little alone: it is reported only where the parts that complete a credential
lie within ``reach`` characters, found by an interval join of the parts of
each document.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.shared import stage_table, text_or_empty

# kind: (pattern, group whose length counts, least length)
STRONG = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
WEAK = {
    "bare_secret": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    "login": (r"""(?i:\b(?:user|username|login|client_?id|account))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+""", 0, 1),
    "endpoint": (r"""\b(?:https?|ftp|s3|jdbc:[a-z]+|postgres|mysql|mongodb|redis)://[^\x09-\x0D\x20"'<>]+""", 0, 1),
}
KINDS = {**STRONG, **WEAK}


def _matches(text: Column, kind: str) -> Column:
    """Each match of a kind: characters since the match before it, its own length, whether it counts.

    The pieces between matches give the positions: a match starts where the
    lengths of all earlier pieces and matches end.
    """
    pattern, group, least = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), counted.alias("value"))
    rows = F.transform(parts, lambda p, k: F.struct(
        F.lit(kind).alias("kind"), k.alias("k"), F.length(p["gap"]).alias("gap"),
        F.length(p["match"]).alias("size"), (F.length(p["value"]) >= least).alias("counts")))
    return F.when(text.rlike(pattern), F.filter(rows, lambda r: r["size"].isNotNull()))


def _near(parts: DataFrame, others: DataFrame, reach: int, how: str) -> DataFrame:
    """Parts with (``left_semi``) or without (``left_anti``) one of ``others`` within ``reach`` characters.

    Both sides meet on document and stretch of text, so a very long document is
    spread over its stretches, and the interval condition decides.
    """
    stretch = max(1000, 2 * reach)
    last = F.greatest(F.col("end") + reach - 1, F.col("start"))

    def cells(first: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(F.greatest(first, F.lit(0)) / stretch), F.floor(end / stretch)))

    wide = others.select(F.col("_row").alias("_r"), F.col("start").alias("_s"), F.col("end").alias("_e"),
                         cells(F.col("start") - reach, last).alias("_c"))
    cut = parts.withColumn("_cell", cells(F.col("start"), F.greatest(F.col("end") - 1, F.col("start"))))
    meets = ((F.col("_row") == F.col("_r")) & (F.col("_cell") == F.col("_c"))
             & (F.col("start") < F.col("_e") + reach) & (F.col("_s") < F.col("end") + reach))
    if how == "left_semi":
        return cut.join(wide, meets, "left_semi").drop("_cell").distinct()
    touched = cut.join(wide, meets, "left_semi").select("_row", "kind", "start").distinct()
    return parts.join(touched, ["_row", "kind", "start"], "left_anti")


def linked_parts(spans: DataFrame, reach: int = 300) -> DataFrame:
    """The weak spans that complete a credential together with parts near them.

    A bare secret needs an access key or login near it, a login needs a secret,
    an endpoint needs both.  A weak span that overlaps a strong one adds nothing
    and is left out.
    """
    strong = spans.where(F.col("kind").isin(*STRONG))
    weak = _near(spans.where(F.col("kind").isin(*WEAK)), strong, 0, "left_anti")
    names = strong.where("kind = 'access'").unionByName(weak.where("kind = 'login'"))
    secrets = strong.where("kind != 'access'").unionByName(weak.where("kind = 'bare_secret'"))
    return (_near(weak.where("kind = 'bare_secret'"), names, reach, "left_semi")
            .unionByName(_near(weak.where("kind = 'login'"), secrets, reach, "left_semi"))
            .unionByName(_near(_near(weak.where("kind = 'endpoint'"), names, reach, "left_semi"),
                               secrets, reach, "left_semi")))


def find_credentials(docs: DataFrame, reach: int = 300, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document with the spans of its secrets.

    Columns: ``doc_id``, ``strong`` and ``found`` (arrays of start, rank of the
    kind, kind, end; in order; ``found`` adds the linked weak parts).  Positions
    count code points, ends are exclusive.  A NULL text has no spans, and a row
    that repeats an id gets its own result.
    """
    text = text_or_empty(text_col)
    every = F.flatten(F.array(*[F.coalesce(_matches(text, kind), F.array().cast(
        "array<struct<kind:string,k:int,gap:int,size:int,counts:boolean>>")) for kind in KINDS]))
    rows = stage_table(docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("_row"),
                                   every.alias("_matches")), "secret-parts")
    so_far = Window.partitionBy("_row", "kind").orderBy("k")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    spans = stage_table(rows.where(F.size("_matches") > 0).select("_row", F.inline("_matches"))
                        .withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
                        .where("counts").select("_row", "kind", "start", "end"), "secret-spans")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    strong = F.col("kind").isin(*STRONG)
    span = F.struct("start", rank.alias("rank"), "kind", "end")
    per_row = (spans.where(strong).unionByName(linked_parts(spans, reach))
               .groupBy("_row").agg(F.sort_array(F.collect_list(F.when(strong, span))).alias("strong"),
                                    F.sort_array(F.collect_list(span)).alias("found")))
    none = F.array().cast("array<struct<start:bigint,rank:bigint,kind:string,end:bigint>>")
    return (rows.select("doc_id", "_row").join(per_row, "_row", "left")
            .select("doc_id", *[F.coalesce(c, none).alias(c) for c in ("strong", "found")]))
