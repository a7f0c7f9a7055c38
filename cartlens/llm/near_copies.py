"""Similarity join of documents on the Jaccard index of their word n-grams.

1. Every document gets MinHash band hashes of its n-gram set.  The rows per
   band and the number of bands follow from the similarity and the recall
   wanted at that similarity.
2. Documents with equal n-gram sets become one member with a weight, so exact
   copies never form pairs.
3. Members meet in the buckets of their band hashes.  A bucket is worked on in
   blocks of bounded size, each pair of blocks in a task of its own, and every
   pair is verified on the full n-gram sets in the first band that it shares.
4. A block returns one row per member, its number of links and one linked
   member, so the output stays in proportion to the rows, not to the pairs.
   Connected members form the classes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.llm.shared import free_name, stage_table, text_or_empty, text_slices
from cartlens.llm.words import hash_windows, hash_words, mix

# A block, and the small buckets that share a task, are bounded in members and in bytes of text.
MEMBERS_PER_BLOCK = 512
MEMBERS_PER_TASK = 1000
BYTES_PER_TASK = 16 << 20
_COLUMNS_AT_ONCE = 4096


def choose_bands(similarity: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds a pair at ``similarity`` with ``recall``."""
    best = None
    for rows in range(1, max_hashes + 1):
        hit = similarity ** rows
        bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-hit))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("no banding within max_hashes reaches this recall")
    return best


def _ngram_sets(offsets: np.ndarray, data: np.ndarray, width: int) -> list[np.ndarray]:
    grams, first = hash_windows(*hash_words(offsets, data), width)
    return [np.unique(grams[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def _set_digest(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def _signatures(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    keys = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
    factors = mix(keys) | np.uint64(1)
    for batch, offsets, data in text_slices(batches, 1, 1 << 20):
        sets = _ngram_sets(offsets, data, width)
        full = [i for i, s in enumerate(sets) if len(s)]
        digests: list[bytes | None] = [None] * len(sets)
        hashes: list[np.ndarray | None] = [None] * len(sets)
        if full:
            grams = np.concatenate([sets[i] for i in full])
            starts = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
            least = np.empty((bands * rows, len(full)), np.uint64)
            for k in range(bands * rows):
                least[k] = np.minimum.reduceat((grams ^ keys[k]) * factors[k], starts)
            band = np.zeros((bands, len(full)), np.uint64)
            for r in range(rows):
                band = mix(band * np.uint64(31) + least[r::rows])
            band = band.T.astype(np.int64)
            for j, i in enumerate(full):
                digests[i], hashes[i] = _set_digest(sets[i]), band[j]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array(hashes, pa.list_(pa.int64())),
             pa.array(np.diff(offsets))],
            ["doc_id", "set_digest", "bands", "n_bytes"])


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    grams = np.concatenate(left + right)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    values, code, times = np.unique(grams, return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1  # a gram of one set alone is shared by nobody
    held = (times > 1)[code]
    owner, code = owner[held], column[code[held]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(code, [at, at + _COLUMNS_AT_ONCE])
        table = np.zeros((len(left) + len(right), _COLUMNS_AT_ONCE), np.float32)
        table[owner[a:b], code[a:b] - at] = 1
        total += table[:len(left)] @ table[len(left):].T
    return total


def _linked(left: pd.DataFrame, right: pd.DataFrame, sets: dict[bytes, np.ndarray], similarity: float) -> np.ndarray:
    """Which left and right members are similar and meet in no earlier band than this one."""
    a, b = ([sets[d] for d in side["set_digest"]] for side in (left, right))
    shared = _shared_counts(a, b)
    sizes = np.add.outer([len(s) for s in a], [len(s) for s in b])
    close = shared >= similarity * (sizes - shared) - 1e-6
    bands = [np.stack(side["bands"].to_list()) for side in (left, right)]
    for k in range(int(left["band"].iloc[0])):
        close &= bands[0][:, k][:, None] != bands[1][:, k][None, :]
    return close


def _verify(unit: pd.DataFrame, width: int, similarity: float) -> pd.DataFrame:
    """Links of the members of some buckets: per member, how many documents and one of its component."""
    raw = [t.encode() for t in unit["text"]]
    sets: dict[bytes, np.ndarray] = {}
    for t in dict.fromkeys(raw):
        for grams in _ngram_sets(np.array([0, len(t)]), np.frombuffer(t, np.uint8), width):
            sets[_set_digest(grams)] = grams
    # A row that repeats an id may bring another text along; it has another digest.
    unit = unit[[d in sets for d in unit["set_digest"]]].drop_duplicates(["bucket", "side_a", "side_b", "set_digest"])
    out = []
    for _, group in unit.groupby(["bucket", "side_a", "side_b"], sort=False):
        same = group["side_a"].iloc[0] == group["side_b"].iloc[0]
        left = group if same else group[group["side"] == group["side_a"]]
        right = group if same else group[group["side"] == group["side_b"]]
        if not len(left) or not len(right) or len(group) < 2:
            continue
        close = _linked(left, right, sets, similarity)
        if same:
            np.fill_diagonal(close, False)
        if not close.any():
            continue
        links = close @ right["copies"].to_numpy()
        least_right = _least_linked(close, left["member"].to_numpy(), right["member"].to_numpy(), same)
        out.append(pd.DataFrame({"member": left["member"].to_numpy(), "links": links, "linked": least_right[0]}))
        if not same:
            out.append(pd.DataFrame({"member": right["member"].to_numpy(),
                                     "links": close.T @ left["copies"].to_numpy(), "linked": least_right[1]}))
    found = pd.concat(out) if out else pd.DataFrame({"member": [], "links": [], "linked": []})
    return found[found["links"] > 0].astype({"member": "int64", "links": "int64", "linked": "int64"})


def _least_linked(close: np.ndarray, left: np.ndarray, right: np.ndarray, same: bool
                  ) -> tuple[np.ndarray, np.ndarray]:
    """For each member the smallest member of its connected part of the block."""
    a, b = left.copy(), right.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.where(close, b[None, :], top).min(axis=1))
        new_b = new_a if same else np.minimum(b, np.where(close, new_a[:, None], top).min(axis=0))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def near_copies(docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.999,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the class it belongs to and its number of links.

    Columns: ``doc_id``, ``class_id`` (the smallest id among all documents that
    links lead to) and ``n_links`` (other documents whose n-gram sets have a
    Jaccard index of at least ``similarity``).  Words are compared with A-Z
    lower-cased.  A text with fewer than ``width`` words has one n-gram of all
    of them; texts without words, or NULL, have none and are linked to nothing.
    Rows that repeat an id count as copies.  Rows without an id are returned
    with a class only where a document with an id is the same.
    """
    bands, rows = choose_bands(similarity, recall)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    signed = stage_table(source.mapInArrow(lambda b: _signatures(b, width, bands, rows),
                                           "doc_id long, set_digest binary, bands array<long>, n_bytes long"), "signatures")
    members = stage_table(
        signed.where("set_digest is not null").groupBy("set_digest")
        .agg(F.min("doc_id").alias("member"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
             F.max("n_bytes").alias("n_bytes")),
        "members")
    in_bucket = members.select("set_digest", "n_bytes", F.posexplode("bands").alias("band", "bucket"))
    buckets = (in_bucket.groupBy("band", "bucket")
               .agg(F.count("*").alias("size"), F.sum("n_bytes").alias("bytes"), F.sum(F.xxhash64("set_digest").cast("decimal(20,0)")).alias("who"))
               .where("size > 1"))
    # Buckets of later bands that hold exactly the same members add no pairs.
    buckets = stage_table(buckets.groupBy("size", "who").agg(F.min(F.struct("band", "bucket", "bytes")).alias("b"))
                          .select("size", "b.*"), "buckets")
    meeting = in_bucket.drop("n_bytes").join(buckets, ["band", "bucket"]).join(members, "set_digest")
    n_blocks = F.greatest(F.ceil(F.col("size") / MEMBERS_PER_BLOCK), F.ceil(F.col("bytes") / BYTES_PER_TASK)).cast("int")
    side = F.pmod(F.xxhash64("set_digest", "band"), n_blocks).cast("int")
    placed = stage_table(meeting.withColumn("blocks", n_blocks).withColumn("side", side), "meetings")
    small, small_bytes = placed.where("blocks = 1").agg(F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    tasks = max(1, -(-small // MEMBERS_PER_TASK), -(-small_bytes // BYTES_PER_TASK))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    with_text = placed.join(source.withColumnRenamed("doc_id", "member"), "member")
    units = (with_text.withColumn("other", other)
             .withColumn("side_a", F.least("side", "other")).withColumn("side_b", F.greatest("side", "other"))
             .withColumn("unit", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band", "bucket"), F.lit(tasks)))
                         .otherwise(F.xxhash64("band", "bucket", "side_a", "side_b")))
             .select("unit", "bucket", "band", "side", "side_a", "side_b", "member", "copies", "set_digest",
                     "bands", "text"))
    links = stage_table(units.groupBy("unit").applyInPandas(lambda u: _verify(u, width, similarity),
                                                            "member long, links long, linked long"), "links")
    classes = connected_components(links.select(F.col("member").alias("a"), F.col("linked").alias("b")))
    per_member = (links.groupBy("member").agg(F.sum("links").alias("links"))
                  .join(classes.withColumnRenamed("node", "member"), "member", "left"))
    by_set = members.drop("bands", "n_bytes").join(per_member, "member", "left")
    return (signed.select("doc_id", "set_digest").join(by_set, "set_digest", "left")
            .select("doc_id", F.coalesce("component", "member", "doc_id").alias("class_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links")))


def one_per_class(docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.999,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all columns, when one document of each class does.

    The one with the smallest id stays; NULL is smaller than every other.  A
    document is known here by a hash of its id and text, so ids may repeat.  Rows that
    repeat both stay or go together.  Texts without words all stay.
    """
    key = F.xxhash64(F.col(id_col), text_or_empty(text_col))
    keyed = docs.select(key.alias("doc_id"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    linked = stage_table(near_copies(keyed, similarity, width, recall).where("n_links > 0").select("doc_id", "class_id"),
                         "classes")
    staying = (linked.join(keyed.select("doc_id", "id"), "doc_id").groupBy("class_id")
               .agg(F.min(F.struct("id", "doc_id")).alias("least")).select(F.col("least.doc_id").alias("doc_id")))
    name = free_name(docs, "dropped")
    dropped = linked.join(staying, "doc_id", "left_anti").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(dropped, key == F.col(name), "left_anti")
