"""Packing documents into training sequences over several context sizes.

Documents are routed by length to tiers of context sizes. Each tier's windows are
opened by its own documents, gaps in long windows are filled from shorter tiers,
and windows are dealt into step groups of nearly equal tokens and attention cost.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.wordhash import slices
from candlewick.llm.workers import prepare_workers

TIERS = (512, 1024, 2048, 4096)
#: Tokens packed together at a time, and tokens of a step group.
BUFFER_TOKENS, GROUP_TOKENS = 1 << 21, 1 << 16
#: Words whose ids a worker remembers; beyond that it forgets the longer ones, which
#: are the rarer.
_KNOWN_WORDS, _SHORT_WORD = 400_000, 8
#: The worker's tokenizer by its definition's digest, which serves one task after another.
_tokenizers: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """Token ids of whole texts, with each distinct word encoded once.

    For tokenizers that drop white space, encode what lies between by itself and end
    each run of letters with a token that marks a word's end. Texts that may hold
    special tokens go through the tokenizer as they are.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = {m: self._encode(m).tobytes() for m in (",", ".")}
        self.known: dict[bytes, bytes] = {b"": b""}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """The ids of words made of letters, encoded as one text and parted again."""
        ids = self._encode(" ".join(words))
        ends = 4 * (np.flatnonzero(self.ends[ids]) + 1)
        if len(ends) != len(words):
            return [self._encode(w).tobytes() for w in words]
        raw = ids.tobytes()
        return [raw[i:k] for i, k in zip([0, *ends.tolist()], ends.tolist())]

    def _learn(self, words: list[bytes]) -> None:
        joined = b" ".join(words).decode("utf-8", "surrogatepass")
        plain, marked, others = [], [], []
        for word, text, lower in zip(words, joined.split(" "), joined.lower().split(" ")):
            if lower.isalpha():
                plain.append((word, text))
            # A mark after a letter is a word of its own, unless lower-casing parts the letter.
            elif text[-1] in self.marks and lower[:-1].isalpha():
                marked.append((word, word[:-1], self.marks[text[-1]]))
                if word[:-1] not in self.known:
                    plain.append((word[:-1], text[:-1]))
            else:
                others.append((word, text))
        for k in range(0, len(plain), 1000):
            names, texts = zip(*plain[k : k + 1000])
            self.known.update(zip(names, self._encode_words(texts)))
        for word, stem, mark in marked:
            self.known[word] = self.known[stem] + mark
        for k in range(0, len(others), 1000):
            names, texts = zip(*others[k : k + 1000])
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            self.known.update((name, np.array(f.ids, "<u4").tobytes()) for name, f in zip(names, found))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned little-endian 32-bit integers."""
        texts_words = [t.encode("utf-8", "surrogatepass").lower().replace(b"\n", b" ").split(b" ") for t in texts]
        if new := set(chain.from_iterable(texts_words)).difference(self.known):
            self._learn(list(new))
        found = [self._encode(t).tobytes() if any(s in t for s in self.special)
                 else b"".join(map(self.known.__getitem__, words)) for t, words in zip(texts, texts_words)]
        if len(self.known) > _KNOWN_WORDS:
            short = {w: ids for w, ids in self.known.items() if len(w) <= _SHORT_WORD}
            self.known = short if 2 * len(short) < _KNOWN_WORDS else {b"": b""}
        return found


class _Pool:
    """Pieces by length; finds the longest that fits a gap."""

    def __init__(self):
        self.by_length, self.lengths = defaultdict(list), 0

    def add(self, piece: tuple) -> None:
        self.by_length[piece[2]].append(piece)
        self.lengths |= 1 << piece[2]

    def take(self, most: int) -> tuple | None:
        """The longest piece of at most ``most`` tokens."""
        length = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            self.lengths &= ~(1 << length)
        return piece


def fill_windows(pieces: list[tuple], tiers: tuple[int, ...]) -> list[tuple[int, list[tuple]]]:
    """Pack pieces ``(document, start, length, ...)`` into windows ``(size, pieces)``.

    A window takes the size of its first piece's tier. It is filled with the longest
    shorter pieces that fit; the last gap takes the head of a piece that is cut.
    Every window is full but the last, which holds what is left.
    """
    pool, windows = _Pool(), []
    for piece in pieces:
        pool.add(piece)
    while (first := pool.take(tiers[-1])) is not None:
        size = next(t for t in tiers if first[2] <= t)
        window, gap = [first], size - first[2]
        while gap:
            piece = pool.take(gap)
            if piece is None:
                piece = pool.take(tiers[-1])
                if piece is None:
                    break
                doc, start, length, *rest = piece
                piece = (doc, start, gap, *rest)
                pool.add((doc, start + gap, length - gap, *rest))
            window.append(piece)
            gap -= piece[2]
        windows.append((size, window))
    return windows


def step_groups(windows: list[tuple[int, list[tuple]]], tokens: int) -> list[int]:
    """Deal windows into groups, costliest first, each to the group with the least
    tokens, then attention cost (the sum of squared piece lengths)."""
    total = sum(size for size, _ in windows)
    heap = [(0, 0, g) for g in range(max(1, -(-total // tokens)))]
    costs = [sum(p[2] ** 2 for p in window) for _, window in windows]
    groups = [0] * len(windows)
    for k in sorted(range(len(windows)), key=lambda k: (-windows[k][0], -costs[k])):
        held, cost, group = heapq.heappop(heap)
        groups[k] = group
        heapq.heappush(heap, (held + windows[k][0], cost + costs[k], group))
    return groups


def tokenizer_for(definition: str) -> WordTokenizer:
    """This process's tokenizer of that definition; another one's is let go."""
    digest = hashlib.sha1(definition.encode()).hexdigest()
    if digest not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[digest] = WordTokenizer(definition)
    return _tokenizers[digest]


def _pack(definition, end_id: int, tiers: tuple[int, ...]):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_for(definition.value)
        end, longest = np.array([end_id], "<u4").tobytes(), tiers[-1]
        sequence = group_base = TaskContext.get().partitionId() << 36
        pieces, held = [], 0

        def flush() -> pd.DataFrame:
            nonlocal sequence, group_base
            windows = fill_windows(pieces, tiers)
            groups, rows = step_groups(windows, GROUP_TOKENS), []
            for (size, window), group in zip(windows, groups):
                offset = 0
                for doc, start, length, ids in window:
                    rows.append((doc, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4,
                                 sequence, offset, size, group_base + group))
                    offset += length
                sequence += 1
            group_base += max(groups, default=-1) + 1
            pieces.clear()
            return pd.DataFrame(rows, columns=["doc", "start", "length", "ids", "doc_tokens", "sequence_id",
                                               "offset", "window", "step_group"])

        for batch in batches:
            docs, texts = batch["doc"].tolist(), [t or "" for t in batch["text"].tolist()]
            for part in slices(texts):
                for doc, ids in zip(docs[part], tokenizer.encode(texts[part])):
                    ids += end
                    tokens = len(ids) // 4
                    pieces += [(doc, s, min(longest, tokens - s), ids) for s in range(0, tokens, longest)]
                    held += tokens
                    if held >= BUFFER_TOKENS:
                        yield flush()
                        held = 0
        if pieces:
            yield flush()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 2, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row per piece of a document: its id, ``start``, ``length``, ``ids`` (unsigned
    little-endian 32-bit), ``doc_tokens``, ``sequence_id``, ``offset``, ``window`` and ``step_group``.

    Every document ends with ``end_id``; null and empty texts are that id alone.
    Rows are packed one by one, so repeated and null ids need no care. ``tokenizer``
    is the path of a tokenizers JSON file on the driver, by default ``word_bpe_49k.json``
    in the folder TOKENIZER_DIR. ``tiers`` are powers of two in ascending order.

    Each input partition is packed where it is read, a bounded number of tokens at a
    time, so no token is shuffled; at most one window per buffer is not full.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInPandas(
        _pack(definition, end_id, tiers),
        f"doc {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
        "window int, step_group long").withColumnRenamed("doc", id_col)
