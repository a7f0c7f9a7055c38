"""An n-gram language model of a corpus in Elias-Fano tries, and scores of texts under it.

Spark counts the n-grams of all training documents, level by level.  Tasks count
what they read, pack the counts by shard, and one task adds up each shard and
writes it as one file in the shared folder, so every level is shuffled once:

* level 1 holds the hashes of all words, in order, with their counts; a word's
  place is its number;
* higher levels hold the contexts (places in the level below), monotone
  pointers to each context's successors, and the successors' word numbers,
  raised by the last number of the context before so that the whole sequence
  grows.  A successor is found by a search relative to its context;
* probabilities are smoothed by absolute discounting and kept in a byte each.

A shard has all successors of its contexts.  Only contexts that hold more than a
thousandth of all tokens are spread over all shards; there are fewer than a
thousand of these at any size, so the model carries their list.

Scoring tasks memory-map the shards, so executors share their pages and only
what is read takes memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.elias_fano import Sequence, encode, load_arrays, save_arrays
from cartlens.llm.shared import shared_folder, stage_table, text_or_empty, text_slices
from cartlens.llm.words import count_values, distinct, hash_words, mix

DISCOUNT = 0.75
TOKENS_PER_SHARD = 2_000_000
BYTES_PER_WORD_SHARD = 64 << 20
HOT_SHARE = 1000
SLICE_BYTES = 3 << 20
_KEYS_AT_ONCE = 3_000_000
_END = np.uint64(0x5BD1E995A5A5F00D)
_STEPS = 20  # steps of a stored probability per power of ten
_NONE = np.zeros(0, np.int64)


def to_code(p: np.ndarray) -> np.ndarray:
    """Probabilities as bytes, rounded down."""
    return np.minimum(np.ceil(-np.log10(np.maximum(p, 1e-300)) * _STEPS - 1e-9), 255).astype(np.uint8)


_FROM_CODE = 10.0 ** (-np.arange(256) / _STEPS)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte: first all low bytes, last all high ones, which compress to nothing."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of several packed arrays, one after the other."""
    width = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(x.as_buffer(), np.uint8).reshape(width, -1).T.copy().view(kind).ravel()
                           for x in column])


def _runs(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(value, places) for each value of ``group``, with the places in order."""
    small = len(group) and group.max() < 1 << 16  # numpy sorts these without comparing them
    order = np.argsort(group.astype(np.uint16) if small else group, kind="stable")
    start = np.flatnonzero(np.diff(group[order], prepend=-1))
    for a, b in zip(start.tolist(), np.append(start[1:], len(order)).tolist()):
        yield int(group[order[a]]), order[a:b]


@dataclass
class Level:
    """The shards of one level.

    ``sizes`` has the number of n-grams of each shard; ``hot`` the contexts that are
    spread over all shards, with their counts and what they leave to unseen successors.
    """
    folder: str
    order: int
    sizes: np.ndarray
    width: int = 0  # keys are context * width + word
    hot: np.ndarray = field(default_factory=lambda: _NONE)
    hot_counts: np.ndarray = field(default_factory=lambda: _NONE)
    hot_rests: np.ndarray = field(default_factory=lambda: _NONE)
    opened: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.before = np.concatenate([[0], np.cumsum(self.sizes)])

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": {}}

    def path(self, shard: int) -> str:
        return f"{self.folder}/level-{self.order}-{shard:06d}"

    def arrays(self, shard: int) -> dict:
        """A shard's arrays and sequences."""
        if shard not in self.opened:
            arrays = load_arrays(self.path(shard))
            names = {name.partition(".")[0] for name in arrays if "." in name}
            self.opened[shard] = arrays | {name: Sequence(arrays, name) for name in names}
        return self.opened[shard]

    def _of_hot(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places, which): the sorted ``keys`` with a hot context, and which context it is."""
        begin, end = (np.searchsorted(keys, (self.hot + k) * self.width) for k in (0, 1))
        which = np.repeat(np.arange(len(begin)), end - begin)
        return np.arange(len(which)) - (np.cumsum(end - begin) - end)[which], which

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """The shard of each key: a word hash, or context * ``width`` + word; these in order."""
        spread = keys
        if self.order > 1:
            spread = keys // self.width
            places, _ = self._of_hot(keys)
            spread[places] = keys[places]
        return ((mix(spread) >> np.uint64(32)) * np.uint64(len(self.sizes)) >> np.uint64(32)).astype(np.int64)

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, training count) of each word hash; -1 and 0 if unknown."""
        found, counts = np.full(len(hashes), -1), np.zeros(len(hashes))
        for shard, mine in _runs(self.shard_of(hashes)):
            if self.sizes[shard]:
                place = self.arrays(shard)["words"].find(hashes[mine])
                known = place >= 0
                found[mine[known]] = place[known] + self.before[shard]
                counts[mine[known]] = self.arrays(shard)["counts"][place[known]]
        return found, counts

    def successors(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(node, probability, rest) for keys in order: -1 and 0 if unknown, and what the context leaves to others."""
        nodes, direct, rest = np.full(len(keys), -1), np.zeros(len(keys)), np.ones(len(keys))
        for shard, mine in _runs(self.shard_of(keys)):
            if not self.sizes[shard]:
                continue
            arrays = self.arrays(shard)
            context, word = np.divmod(keys[mine], self.width)
            new = np.diff(context, prepend=-1) != 0
            which, one_each = np.cumsum(new) - 1, context[new]
            row = arrays["contexts"].find(one_each)
            known = np.flatnonzero(row >= 0)
            begin, end, base = (np.zeros(len(one_each), np.int64) for _ in range(3))
            begin[known], end[known] = arrays["starts"].ranges(row[known])
            later = known[begin[known] > 0]
            base[later] = arrays["words"].access(begin[later] - 1).astype(np.int64) + 1
            left = np.ones(len(one_each))
            left[known] = _FROM_CODE[arrays["rests"][row[known]]]
            rest[mine] = left[which]
            place = arrays["words"].find(base[which] + word)
            held = (place >= begin[which]) & (place < end[which])
            nodes[mine[held]] = place[held] + self.before[shard]
            direct[mine[held]] = _FROM_CODE[arrays["codes"][place[held]]]
        places, hot = self._of_hot(keys)
        rest[places] = self.hot_rests[hot]
        return nodes, direct, rest


@dataclass
class Model:
    levels: list[Level]
    n_tokens: int
    n_words: int

    def steps(self, tokens: np.ndarray, first: np.ndarray) -> Iterator[tuple]:
        """Per level and token: the node of the n-gram that ends there (or -1), and two numbers.

        They are the word's count and 0 on the first level, and on the others the
        n-gram's probability and what its context leaves to the shorter n-gram.
        """
        keys, which = distinct(tokens)
        words, counts = (x[which] for x in self.levels[0].words(keys))
        yield words, counts, np.zeros(len(tokens))
        nodes = words
        for level in self.levels[1:]:
            keys, at = successor_keys(nodes, words, first, self.n_words)
            keys, which = distinct(keys, often=False)
            found = level.successors(keys)
            nodes, direct, rest = np.full(len(words), -1), np.zeros(len(words)), np.ones(len(words))
            for to, values in zip((nodes, direct, rest), found):
                to[at] = values[which]
            yield nodes, direct, rest

    def log_probabilities(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 probability, training count) of every token after those before it in its text."""
        steps = self.steps(tokens, first)
        _, counts, _ = next(steps)
        # What discounting takes from the known words is the share of unknown ones.
        p = np.where(counts > 0, counts - DISCOUNT, DISCOUNT * self.n_words) / max(self.n_tokens, 1)
        p = np.maximum(p, 1e-12)
        for _, direct, rest in steps:
            p = direct + rest * p
        return np.log10(p), counts


def successor_keys(contexts: np.ndarray, words: np.ndarray, first: np.ndarray, n_words: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """(keys, at): context * (``n_words`` + 1) + word for each token ``at`` that follows a known context.

    An unknown word has the number ``n_words``: its context still tells what is left to it.
    """
    joined = contexts[:-1] >= 0
    inner = first[1:-1]
    joined[inner[(inner > 0) & (inner < len(words))] - 1] = False
    at = np.flatnonzero(joined) + 1
    return contexts[at - 1] * (n_words + 1) + np.where(words[at] >= 0, words[at], n_words), at


def _tokens(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after every text."""
    words, first = hash_words(offsets, data)
    first = first + np.arange(len(first))
    out = np.full(len(words) + len(first) - 1, _END, np.uint64)
    inside = np.ones(len(out), bool)
    inside[first[1:] - 1] = False
    out[inside] = words
    return out, first


def _count(batches: Iterator[pa.RecordBatch], model: Model | None, level: Level) -> Iterator[pa.RecordBatch]:
    """Words, or the n-grams one longer than the model's, counted and packed for each shard of ``level``."""
    def packed(keys: list[np.ndarray]) -> pa.RecordBatch:
        values, n = count_values(np.concatenate(keys))
        shards, columns = [], ([], [])
        for shard, mine in _runs(level.shard_of(values)):
            shards.append(shard)
            # Keys come in order, so the steps between them are small.
            columns[0].append(pack(np.diff(values[mine].astype(np.uint64), prepend=np.uint64(0))))
            columns[1].append(pack(n[mine].astype(np.uint32)))
        return pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), *(pa.array(c, pa.binary()) for c in columns)],
                                          ["shard", "steps", "counts"])

    waiting, size = [], 0
    for _, offsets, data in text_slices(batches, 0, SLICE_BYTES):
        keys, first = _tokens(offsets, data)
        if model:
            found = [nodes for nodes, _, _ in model.steps(keys, first)]
            keys, _ = successor_keys(found[-1], found[0], first, model.n_words)
        waiting.append(keys)
        size += len(keys)
        if size >= _KEYS_AT_ONCE:
            yield packed(waiting)
            waiting, size = [], 0
    if size:
        yield packed(waiting)


def _write_shard(group: pa.Table, level: Level, n_tokens: int) -> pa.Table:
    """Add up the counts of a shard and write it; return its size and what concerns hot contexts."""
    shard = group["shard"][0].as_py()
    keys = np.concatenate([np.cumsum(unpack([x], np.uint64)) for x in group["steps"]])
    n = unpack(group["counts"], np.uint32).astype(np.int64)
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, n = keys[start], np.add.reduceat(n, start)
    wide = n.max() >= 1 << 32
    hot = successors = _NONE
    if level.order == 1:
        arrays = encode(keys, "words") | {"counts": n.astype(np.uint64 if wide else np.uint32)}
    else:
        context, word = np.divmod(keys.astype(np.int64), level.width)
        begin = np.flatnonzero(np.diff(context, prepend=-1))
        end = np.append(begin[1:], len(word))
        contexts, successors_of = context[begin], end - begin
        which = np.repeat(np.arange(len(begin)), successors_of)
        total = np.add.reduceat(n, begin)
        _, hot, mine = np.intersect1d(level.hot, contexts, assume_unique=True, return_indices=True)
        total[mine], successors = level.hot_counts[hot], successors_of[mine]
        largest = word[end - 1] + 1
        arrays = (encode(contexts, "contexts") | encode(np.append(begin, len(word)), "starts")
                  | encode((np.cumsum(largest) - largest)[which] + word, "words")
                  | {"codes": to_code((n - DISCOUNT) / total[which]), "rests": to_code(DISCOUNT * successors_of / total)})
    save_arrays(level.path(shard), arrays)
    often = np.flatnonzero(n * HOT_SHARE > (n_tokens or n.sum()))
    return pa.table({"shard": [shard], "size": [len(n)], "tokens": [n.sum()],
                     "often": pa.array([often]), "often_counts": pa.array([n[often]]),
                     "hot": pa.array([hot]), "successors": pa.array([successors])})


def _write_level(texts: DataFrame, model: Model | None, level: Level) -> tuple[int, np.ndarray, np.ndarray]:
    """Count and write the n-grams of a level, and fill in what its shards tell.

    Returns the number of tokens, and the n-grams with more than a thousandth of these, with their counts.
    """
    n_tokens = model.n_tokens if model else 0
    written = stage_table(
        texts.mapInArrow(lambda b: _count(b, model, level), "shard long, steps binary, counts binary")
        .groupBy("shard").applyInArrow(lambda g: _write_shard(g, level, n_tokens),
                                       "shard long, size long, tokens long, often array<long>, "
                                       "often_counts array<long>, hot array<long>, successors array<long>"), "level")
    sizes = written.select("shard", "size", "tokens").toArrow()  # a row per file
    level.sizes[sizes["shard"].to_numpy()] = sizes["size"].to_numpy()
    level.__post_init__()
    n_tokens = n_tokens or int(sizes["tokens"].to_numpy().sum())
    often = (written.select("shard", F.explode(F.arrays_zip("often", "often_counts")).alias("o"))
             .where(F.col("o.often_counts") * HOT_SHARE > n_tokens).select("shard", "o.*").toArrow())
    nodes = level.before[often["shard"].to_numpy()] + often["often"].to_numpy()
    in_order = np.argsort(nodes)
    spread = (written.select(F.explode(F.arrays_zip("hot", "successors")).alias("h"))
              .groupBy("h.hot").agg(F.sum("h.successors").alias("n")).toArrow())
    successors = np.zeros(len(level.hot))
    successors[spread["hot"].to_numpy()] = spread["n"].to_numpy()
    level.hot_rests = np.where(successors > 0, DISCOUNT * successors / np.maximum(level.hot_counts, 1), 1.0)
    return n_tokens, nodes[in_order], often["often_counts"].to_numpy()[in_order]


def train(docs: DataFrame, order: int = 3, text_col: str = "text") -> Model:
    """A model of all words of ``docs`` and of all their n-grams up to ``order``.

    A NULL text counts as empty.  With no documents every word is unknown.
    """
    folder = shared_folder(docs.sparkSession, "ngrams")
    texts = docs.select(text_or_empty(text_col).alias("text"))
    n_bytes, n_texts = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    level = Level(folder, 1, np.zeros(1 + n_bytes // BYTES_PER_WORD_SHARD, np.int64))
    if not n_texts:
        return Model([level], 0, 0)
    n_tokens, hot, hot_counts = _write_level(texts, None, level)
    model = Model([level], n_tokens, int(level.before[-1]))
    shards = -(-n_tokens // TOKENS_PER_SHARD)
    for n in range(2, order + 1):
        if int(model.levels[-1].before[-1]) * (model.n_words + 1) >= 1 << 63:
            raise ValueError("too many n-grams for keys of 64 bits")
        level = Level(folder, n, np.zeros(shards, np.int64), model.n_words + 1, hot, hot_counts)
        _, hot, hot_counts = _write_level(texts, model, level)
        model = Model([*model.levels, level], n_tokens, model.n_words)
    return model


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    floor = model.n_tokens + 0.1 * (model.n_words + 1)
    for rows, offsets, data in text_slices(batches, 1, SLICE_BYTES):
        tokens, first = _tokens(offsets, data)
        score, counts = model.log_probabilities(tokens, first)
        starts = first[:-1]
        sums = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64),
                                                     np.log10((counts + 0.1) / floor), score)]
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(first)), *map(pa.array, sums)],
                                         ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its log10 probability under the model, and under word counts alone.

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``base_score`` (from word counts with 0.1 added to each) and
    ``score``.  A NULL text counts as empty and has the end alone.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(lambda b: _score(b, model),
                           "doc_id long, n_tokens long, n_known long, base_score double, score double")
