"""Groups of spelling variants: words one edit apart, each led to its commonest neighbour.

Every word generates the words one deletion or one replacement away (an insertion
is a deletion seen from the other side).  Their hashes follow from the word's own
hash, and are looked up in a Bloom filter of the vocabulary, which has a part for
each word length and sets all bits of a word in one 64-bit block.  Only the few
edits found there are written out as text, shuffled and joined with the vocabulary,
which removes the false ones.

The filter grows with the vocabulary, so it is broadcast in pieces of bounded size,
each with a pass over the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.shared import stage_table
from cartlens.llm.words import mix

WORDS_PER_BLOCK = 4
BLOCKS_PER_PIECE = 1 << 21  # 16 MB
_BITS = 5
_LENGTHS = 64  # longer words share the last part of the filter
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_PLACES_AT_ONCE = 1 << 14
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class _Words:
    """The letters of many words in one array, with hashes of the words and of their beginnings.

    A word's hash is the sum of its letters' hashes, each times a power of the base
    for its place, so it can be carried over to an edited word.
    """

    def __init__(self, words: pa.Array):
        text = words.to_pylist()
        self.length = np.array([len(w) for w in text], np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.length)])
        self.letters = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32)
        self.word = np.repeat(np.arange(len(text)), self.length)
        self.place = np.arange(len(self.letters)) - self.first[self.word]
        powers = np.full(int(self.length.max(initial=0)) + 1, _BASE, np.uint64)
        powers[:1] = 1
        self.power = np.cumprod(powers)[self.place]
        self.value = mix(self.letters) * self.power
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.value)])  # sums wrap, and so do differences
        self.before = total[:-1] - total[self.first[self.word]]
        self.hash = total[self.first[1:]] - total[self.first[:-1]]


class Filter:
    """Where the words of each length lie among the blocks: ``first`` block and number of ``blocks``."""

    def __init__(self, words_per_length: dict[int, int]):
        self.blocks = np.zeros(_LENGTHS + 1, np.int64)
        for length, n in words_per_length.items():
            self.blocks[length] = -(-n // WORDS_PER_BLOCK)
        self.first = np.cumsum(self.blocks) - self.blocks
        self.size = int(self.blocks.sum())

    def place(self, hashes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(block, bits) of words of the given lengths; the block is -1 where no word has that length."""
        mixed = mix(hashes)
        length = np.minimum(length, _LENGTHS)
        blocks = self.blocks[length]
        block = ((mixed >> np.uint64(32)) * blocks.astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(mixed.shape, np.uint64)
        for k in range(_BITS):
            bits |= np.uint64(1) << (mixed >> np.uint64(6 * k) & np.uint64(63))
        return np.where(blocks > 0, block + self.first[length], -1), bits


def _set_bits(batches: Iterator[pa.RecordBatch], filter_: Filter) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _Words(batch.column(0))
        block, bits = filter_.place(words.hash, words.length)
        yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])


def _edits(batches: Iterator[pa.RecordBatch], filter_: Filter, piece, start: int, alphabet: np.ndarray
           ) -> Iterator[pa.RecordBatch]:
    """Pairs of a word and an edit of it that the filter's piece may hold."""
    held = piece.value
    hashes = mix(alphabet)

    def found(edited: np.ndarray, length: np.ndarray) -> np.ndarray:
        block, bits = filter_.place(edited, length)
        inside = (block >= start) & (block < start + len(held))
        return inside & (held[np.where(inside, block - start, 0)] & bits == bits)

    for batch in batches:
        words = _Words(batch.column(0))
        source, target = [], []
        for at in range(0, len(words.letters), _PLACES_AT_ONCE):
            some = slice(at, at + _PLACES_AT_ONCE)
            word, letter, place = words.word[some], words.letters[some], words.place[some]
            before, value, whole = words.before[some], words.value[some], words.hash[word]
            shorter = before + (whole - before - value) * _BASE_INVERSE
            # Of equal letters in a row, taking out any one gives the same word: take the first.
            first = (place == 0) | (letter != words.letters[np.arange(at, at + len(word)) - 1])
            hits = np.flatnonzero(found(shorter, words.length[word] - 1) & first)
            for i in hits.tolist():
                text, cut = batch.column(0)[int(word[i])].as_py(), int(place[i])
                source.append(text)
                target.append(text[:cut] + text[cut + 1:])
            # Each pair of words of equal length is found once, from its smaller letter.
            replaced = (whole - value)[:, None] + hashes * words.power[some, None]
            larger = alphabet > letter[:, None]
            rows, letters = np.nonzero(larger)
            hits = np.flatnonzero(found(replaced[rows, letters], words.length[word[rows]]))
            for i, new in zip(rows[hits].tolist(), alphabet[letters[hits]].tolist()):
                text, cut = batch.column(0)[int(word[i])].as_py(), int(place[i])
                source.append(text)
                target.append(text[:cut] + chr(new) + text[cut + 1:])
        yield pa.RecordBatch.from_arrays([pa.array(source, pa.string()), pa.array(target, pa.string())],
                                         ["a", "b"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs (a, b) of words of ``vocabulary`` (``word``) that differ by one edit, each once."""
    spark = vocabulary.sparkSession
    words = vocabulary.select("word")
    per_length = words.groupBy(F.least(F.length("word"), F.lit(_LENGTHS)).alias("length")).count().collect()
    filter_ = Filter({length: n for length, n in per_length})
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    alphabet = np.array(sorted(ord(x) for (x,) in letters.where("letter != ''").collect()), np.uint32)
    blocks = stage_table(words.mapInArrow(lambda b: _set_bits(b, filter_), "block long, bits long")
                         .groupBy("block").agg(F.bit_or("bits").alias("bits")), "filter")
    pairs = spark.createDataFrame([], "a string, b string")
    for start in range(0, filter_.size, BLOCKS_PER_PIECE):
        size = min(BLOCKS_PER_PIECE, filter_.size - start)
        rows = blocks.where(F.col("block").between(start, start + size - 1)).toArrow()
        held = np.zeros(size, np.uint64)
        held[rows["block"].to_numpy() - start] = rows["bits"].to_numpy().view(np.uint64)
        piece = spark.sparkContext.broadcast(held)
        pairs = pairs.unionByName(words.mapInArrow(
            lambda b, piece=piece, start=start: _edits(b, filter_, piece, start, alphabet), "a string, b string"))
    return pairs.join(words.withColumnRenamed("word", "b"), "b", "left_semi").select("a", "b")


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3, letters: str = r"[A-Za-z\u00C0-\u00FF]+",
                slip_every: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n): the words of all texts with A-Z lower-cased, of a least length and number of occurrences.

    With ``slip_every``, about one in so many words of a document loses a letter,
    chosen by a checksum of the document's id and the word: typing slips with
    known originals, to measure how well variants are found.
    """
    run = F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(letters), F.lit(0)))
    words = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("doc"), run.alias("raw"))
    words = words.select("doc", F.when(F.lower("raw") == F.col("raw"), F.col("raw"))
                         .otherwise(F.translate("raw", _UPPER, _UPPER.lower())).alias("word"))
    if slip_every:
        words = words.withColumn("sum", F.crc32(F.concat_ws(":", "doc", "word")))
        at = (F.col("sum") % F.length("word")).cast("int")
        words = words.select(F.when(F.col("sum") % slip_every == 0,
                                    F.concat(F.substring("word", F.lit(1), at),
                                             F.substring("word", at + 2, F.length("word"))))
                             .otherwise(F.col("word")).alias("word"))
    return (words.groupBy("word").agg(F.count("*").alias("n"))
            .where((F.length("word") >= min_length) & (F.col("n") >= min_count)))


def spelling_variants(vocabulary: DataFrame, factor: int = 2) -> DataFrame:
    """The standard form of every word of a table of distinct words and counts (``word``, ``n``).

    Columns: ``word``; ``form``, the word's commonest neighbour one edit away (ties:
    smallest in code-point order), NULL unless it is ``factor`` times as common
    (more than 1 at least); ``root``, the end of the chain of forms, or the word itself;
    ``n``; ``n_near``, how many words are one edit away; ``form_n``.  Rows without
    a word or a count are left out.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1, or forms could lead in a circle")
    vocabulary = stage_table(vocabulary.select("word", "n").where("word is not null and n > 0"), "vocabulary")
    pairs = stage_table(near_words(vocabulary), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (both.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
            .groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "b")).alias("best"))
            .select(F.col("a").alias("word"), "n_near", F.col("best.b").alias("near"), (-F.col("best.less")).alias("near_n")))
    has_form = F.col("near_n") >= factor * F.col("n")
    forms = stage_table(vocabulary.join(best, "word", "left")
                        .select("word", F.when(has_form, F.col("near")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(has_form, F.col("near_n")).alias("form_n")), "forms")
    # Counts grow along a chain by the factor at least, so it is short; each round doubles the steps taken.
    chains = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stage_table(chains.join(onward, "root", "left")
                              .select("word", F.coalesce("next", "root").alias("root"),
                                      F.col("next").isNotNull().alias("moved")), "chains")
        chains = stepped.drop("moved")
        if not stepped.where("moved").take(1):
            break
    return (forms.join(chains, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
