"""SentencePiece encoding and decoding by suffix array.

The new words of a batch are joined into one text. Its suffix array finds every
place where a piece of the vocabulary occurs, by binary search; those places
are edges of a graph over the text. Taken by position, each edge is relaxed: it
extends the encoding that ends where it starts if byte-pair merging would leave
that pair of pieces side by side. Exactly one edge into a position passes, so
the result is what merging gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from larder.llm.staging import read_documents

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
BREAK = 0x110000
#: Words remembered before a worker starts anew, characters of new words indexed
#: at once, and documents coded at a time. They bound memory, not the result.
MOST, INDEXED, ROWS = 500_000, 300_000, 500
#: Pairs of pieces remembered.
PLACES = 1 << 20


class PieceCoder:
    """Encodes and decodes with a SentencePiece byte-pair model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.names = {i: model.id_to_piece(i) for i in plain}
        self.ids = {name: i for i, name in self.names.items()}
        self.score = {name: model.get_score(i) for i, name in self.names.items()}
        self.raw = [self.names.get(i, "").replace(SPACE, " ").encode() for i in range(size)]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        if any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("pieces that go on after a word are not supported")
        longest = max(map(len, self.ids))
        self.order = np.array(sorted(self.names, key=lambda i: len(self.names[i])))
        self.lengths = np.array([len(self.names[i]) for i in self.order])
        self.chars = np.zeros((len(self.order), longest), np.int64)
        for row, i in zip(self.chars, self.order, strict=True):
            row[: len(self.names[i])] = [ord(c) for c in self.names[i]]
        self.known: dict[str, bytes] = {}
        self.pairs = np.full(PLACES, -1)
        self.merges: dict[int, tuple[list[float], list[str], list[str]]] = {}
        self.single = np.array(sorted(ord(name) for name in self.ids if len(name) == 1))
        self.byte_ids = np.array([self.bytes.get(b, 0) for b in range(256)], np.int32)

    def _history(self, piece: int) -> tuple[list[float], list[str], list[str]]:
        """How ``piece`` is merged from its characters, the best-scored pair first, the leftmost
        of equals: the score of every merge, and the first and the last part before each and at the end."""
        parts = [*self.names[piece]] if piece >= 0 else [""]
        scores, first, last = [], [parts[0]], [parts[-1]]
        while True:
            best = max(((self.score[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score), default=None)
            if best is None:
                break
            parts[-best[1] : 2 - best[1]] = ["".join(parts[-best[1] : 2 - best[1]])]
            scores.append(best[0])
            first.append(parts[0])
            last.append(parts[-1])
        # A piece that merging does not make has no last score, and no pair with it is good.
        return [*scores, -np.inf if len(parts) == 1 else np.nan], first, last

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves ``right`` whole after ``left``. Below 0 stands a
        word's begin or a character without a piece, which joins with nothing."""
        for piece in (left, right):
            if piece not in self.merges:
                self.merges[piece] = self._history(piece)
        (a, _, ends), (b, begins, _) = self.merges[left], self.merges[right]
        never, score = -np.inf, self.score
        if left < 0:
            return b[-1] == never
        if a[-1] != never or b[-1] != never:
            return False
        i = j = 0
        while True:
            own, across, other = a[i], score.get(ends[i] + begins[j], never), b[j]
            if own >= across and own >= other and own != never:
                i += 1
            elif across >= other and across != never:
                return False
            elif other != never:
                j += 1
            else:
                return True

    def _good(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_fits`` for many pairs. Each pair has a place in a table of the latest ones."""
        pair = (left + 1) * len(self.raw) + right
        place = (pair * 0x9E3779B1 >> 7) & (PLACES - 1)
        new = np.flatnonzero(self.pairs[place] >> 1 != pair)
        good = (self.pairs[place] & 1).astype(bool)
        if len(new):
            asked, at = np.unique(pair[new], return_inverse=True)
            found = np.array([self._fits(x // len(self.raw) - 1, x % len(self.raw)) for x in asked.tolist()])
            good[new] = found[at]
            self.pairs[place[new]] = pair[new] << 1 | good[new]
        return good

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and piece of every occurrence in ``codes``."""
        n, depth = len(codes), self.chars.shape[1]
        ahead = np.append(codes, [0, 0])
        # Three characters fit into one number; then ranks of twice the length, from pairs of ranks.
        rank, width = (ahead[:-2] << 42) | (ahead[1:-1] << 21) | ahead[2:], 3
        while width < depth:
            rank = np.unique(rank, return_inverse=True)[1]
            after = np.zeros(n, np.int64)
            after[:-width] = rank[width:] + 1
            rank, width = rank * (n + 1) + after, 2 * width
        suffixes = np.argsort(rank, kind="stable")
        padded = np.append(codes, np.full(depth, BREAK))
        low, high = np.zeros(len(self.order), np.int64), np.full(len(self.order), n)
        for at in range(depth):
            live = np.flatnonzero((self.lengths > at) & (low < high))
            wanted = self.chars[live, at]
            bounds = []
            for side in (0, 1):  # the first suffix not below, and the first above
                a, b = low[live], high[live]
                while (a < b).any():
                    middle = (a + b) // 2
                    value = padded[suffixes[np.minimum(middle, n - 1)] + at]
                    right = (a < b) & ((value <= wanted) if side else (value < wanted))
                    a, b = np.where(right, middle + 1, a), np.where(right | (a >= b), b, middle)
                bounds.append(a)
            low[live], high[live] = bounds
        count = np.maximum(high - low, 0)
        begin = suffixes[np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)]
        end, piece = begin + np.repeat(self.lengths, count), np.repeat(self.order, count)
        return begin, end, piece

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet, all at once."""
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes + 1) - sizes - 1
        codes = np.full(int((sizes + 1).sum()), BREAK, np.int64)
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes[np.arange(len(text)) + np.repeat(np.arange(len(words)), sizes)] = text
        # The piece that ends at each position, and where it begins. A word's begin and a
        # character without a piece have -1, positions not reached -2.
        last, before = np.full(len(codes) + 1, -2), np.zeros(len(codes) + 1, np.int64)
        last[starts] = -1
        strange = np.flatnonzero(~np.isin(codes, self.single) & (codes != BREAK))
        last[strange + 1], before[strange + 1] = -1, strange

        # Words do not depend on each other: edges that end equally far into their words are relaxed together.
        begin, end, piece = self._edges(codes)
        far = end - np.repeat(starts, sizes + 1)[end]
        by = np.argsort(far, kind="stable")
        begin, end, piece = begin[by], end[by], piece[by]
        cuts = np.flatnonzero(np.diff(far[by], prepend=0, append=len(codes) + 1))
        for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            left = last[begin[lo:hi]]
            live = lo + np.flatnonzero((left != -2) & (last[end[lo:hi]] == -2))
            live = live[self._good(last[begin[live]], piece[live])]
            last[end[live]], before[end[live]] = piece[live], begin[live]

        # Back from the end of each word, all words at once.
        used = np.zeros(len(codes) + 1, bool)
        at, start = starts + sizes, starts
        while len(at):
            used[at] = True
            at = before[at]
            more = at > start
            at, start = at[more], start[more]
        ends = np.flatnonzero(used)
        found, char = last[ends], codes[ends - 1]
        plain = found >= 0
        count = np.where(plain, 1, 1 + (char >= 0x80) + (char >= 0x800) + (char >= 0x10000))
        ids = np.repeat(found, count).astype(np.int32)
        raw = char[~plain].astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        ids[np.repeat(~plain, count)] = self.byte_ids[np.frombuffer(raw, np.uint8)]
        until = 4 * np.append(0, np.cumsum(count))[np.searchsorted(ends, starts + sizes, "right")]
        coded, low = ids.tobytes(), 0
        for word, high in zip(words, until.tolist(), strict=True):
            self.known[word] = coded[low:high]
            low = high

    @staticmethod
    def words(text: str) -> list[str]:
        """The text cut before every word, spaces going with the word after them."""
        return WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.words(t) for t in texts]
        if len(self.known) > MOST:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        cuts = np.flatnonzero(np.diff(np.cumsum([len(w) for w in new]) // INDEXED)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(new)], strict=True):
            if begin < end:
                self.learn(new[begin:end])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        raw = self.raw
        return b"".join([raw[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_coder(path: str) -> PieceCoder:
    """The coder of this worker process, so that tasks go on with known words."""
    return PieceCoder(path)


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, n_pieces, ids, round_trip)`` for every row of ``docs(doc_id, text)``:
    the piece ids of the whole text, and whether decoding them gives it back.
    A null or empty text has no pieces."""

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = piece_coder(path)
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for at in range(0, len(frame), ROWS):
                part = texts[at : at + ROWS]
                ids = coder.encode(part)
                same = [coder.decode(i) == t.replace(SPACE, " ") for i, t in zip(ids, part, strict=True)]
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[at : at + ROWS].to_numpy(), "n_pieces": [len(i) for i in ids], "ids": ids, "round_trip": same,
                })

    return docs.select("doc_id", "text").mapInPandas(code, "doc_id long, n_pieces long, ids array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, table_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_pieces(read_documents(spark, table_dir, "doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
