"""Token ids of whole texts from a tokenizer file, fast enough for large corpora.

Most word tokenizers never join characters across blanks, so a text's ids are the
ids of its pieces between blanks in order.  Pieces repeat, so each batch of texts
encodes every distinct piece once and the ids are then gathered with numpy.
Tokenizers that do look at blanks are recognised when loaded and get whole texts.  Plain pieces (Latin letters, then ASCII
punctuation) need none of the tokenizer's Unicode rules and go to its model
in one long text; every other piece goes through the full tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

END_ID = 1
# Letters that lower-casing and normalisation treat one by one, then ASCII
# punctuation but for the apostrophe, which starts pieces of its own.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MARKS = r"[!-&(-/:-@\[-`{-~]"
_PLAIN = f"^(?:{_LETTERS}+{_MARKS}*|{_MARKS}+)$"
_BOTH = f"^({_LETTERS}+)({_MARKS}+)$"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> np.ndarray:
    """The character that byte-level vocabularies write for each byte; the space stays a space."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = np.arange(256, dtype="<u4")
    letters[hidden] = 256 + np.arange(len(hidden))
    letters[0x20] = 0x20
    return letters


def gather(ids: np.ndarray, start: np.ndarray, length: np.ndarray, which: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``ids``, one after another, and where each ends."""
    n_each = length[which]
    ends = np.cumsum(n_each)
    return ids[np.arange(int(n_each.sum())) + np.repeat(start[which] - (ends - n_each), n_each)], ends


class TextEncoder:
    """Encodes Arrow arrays of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.full = Tokenizer.from_file(path)
        self.words = Tokenizer(self.full.model)
        self.words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        suffix = getattr(self.full.model, "end_of_word_suffix", None)
        vocabulary = self.full.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.final[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True
        self.byte_letters = _byte_letters()
        self.has_short_way = bool(suffix) and self._short_way_agrees()
        self.cuts_at_blanks = self._ids_stay_between_blanks()

    def _ids_stay_between_blanks(self) -> bool:
        """Whether texts have the ids of their pieces between blanks and line ends."""
        tried = ["two words", " a  b\nC, 1 2 \n\n(d) ", "don't\t stop.\n"]
        pieces = [self._all(text.replace("\n", " ").split(" ")) for text in tried]
        return self._all(tried) == [[i for ids in text for i in ids] for text in pieces]

    def _short_way_agrees(self) -> bool:
        """Whether this tokenizer treats plain pieces as the short way does."""
        tried = pa.array(["Word,", "Été...", "ÀÉÎ", "(", "straße;", "$$$", "Hello!?", "x", "ÿ_"])
        ids, lengths = self._plain(tried)
        return ids.tolist() == [i for e in self._all(tried.to_pylist()) for i in e]

    def _all(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.full.encode_batch_fast(pieces, add_special_tokens=False)]

    def _plain(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain pieces and how many each has; letters and marks are words of their own."""
        words = pc.split_pattern(pc.utf8_lower(pc.replace_substring_regex(pieces, _BOTH, r"\1 \2")), " ")
        n_words = np.diff(words.offsets.to_numpy())
        coded = words.flatten().dictionary_encode()
        raw = np.frombuffer(" ".join(coded.dictionary.to_pylist()).encode(), np.uint8)
        distinct = self.byte_letters[raw].tobytes().decode("utf-32-le")
        ids = np.array(self.words.encode_batch_fast([distinct], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.final[ids]) + 1  # every word ends with one final id
        starts = np.concatenate([[0], ends[:-1]])
        out, ends_out = gather(ids, starts, ends - starts, coded.indices.to_numpy())
        return out, np.diff(np.concatenate([[0], ends_out])[np.concatenate([[0], np.cumsum(n_words)])])

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, start, length): the ids of each distinct piece."""
        plain = np.zeros(len(pieces), bool)
        if self.has_short_way:
            plain = pc.match_substring_regex(pieces, _PLAIN).to_numpy(zero_copy_only=False)
        length = np.zeros(len(pieces), np.int64)
        start = np.zeros(len(pieces), np.int64)
        ids, length[plain] = self._plain(pieces.filter(pa.array(plain)))
        start[plain] = np.cumsum(length[plain]) - length[plain]
        others = self._all(pieces.filter(pa.array(~plain)).to_pylist())
        length[~plain] = [len(x) for x in others]
        start[~plain] = len(ids) + np.cumsum(length[~plain]) - length[~plain]
        return np.concatenate([ids, np.array([i for x in others for i in x], np.uint32)]), start, length

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): text ``i`` has ``ids[first[i]:first[i + 1]]``, the end id included."""
        pieces, first_piece = pc.fill_null(texts, ""), np.arange(len(texts) + 1)
        if self.cuts_at_blanks:
            split = pc.split_pattern(pc.replace_substring(pieces, "\n", " "), " ")
            pieces, first_piece = split.flatten(), split.offsets.to_numpy().astype(np.int64)
        coded = pieces.dictionary_encode()
        table, start, length = self._pieces(coded.dictionary)
        ids, ends = gather(table, start, length, coded.indices.to_numpy())
        before = np.concatenate([[0], ends])[first_piece - first_piece[0]]
        first = before + np.arange(len(before))  # one end id after every text
        out = np.full(len(ids) + len(texts), END_ID, np.uint32)
        inside = np.ones(len(out), bool)
        inside[first[1:] - 1] = False
        out[inside] = ids
        return out, first


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def small_batches(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = 3 << 20
                  ) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0)
                         .to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
