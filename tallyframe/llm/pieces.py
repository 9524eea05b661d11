"""SentencePiece BPE encoding and decoding by suffix matching.

The distinct words of a batch are laid end to end and their suffixes sorted.
Binary search then finds every occurrence of every vocabulary piece as a range
of suffixes. The occurrences are edges between text positions; taken in the
order of their ends within the words, an edge is kept if the piece before it
would not have merged across the border. That leaves one path, the one
byte-pair merging takes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from tallyframe.llm import corpus
from tallyframe.llm.hashing import slices

NORMAL, BYTE = 1, 6
# Words whose pieces a task remembers at once; it starts anew beyond that.
REMEMBERED = 1_000_000
# Bytes from the begin of a word up to which all words of a slice are encoded in step; at most 254.
TOGETHER = 200
_SEPARATOR = b"\xff"
# Words with the spaces before them; where no piece joins a letter and a full stop or comma, words end there too.
_WORD = rb" +[^ \n]*|[^ \n]+|\n"
_LETTER_AND_STOP = rb"[A-Za-z\x80-\xff][.,]"
_WORD_BEFORE_STOP = rb" *[^ \n.,]*[A-Za-z\x80-\xff](?=[.,])"


class Vocabulary:
    """Pieces of a model as bytes, in which a space stands for the word mark."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError(f"{path}: only byte-pair models that leave the text as it is are supported")
        self.bytes = [b""] * len(model.pieces)
        self.ids: dict[bytes, int] = {}
        self.byte_ids = [0] * 256
        self.score = [p.score for p in model.pieces]
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == NORMAL:
                self.bytes[i] = p.piece.replace("▁", " ").encode()
                self.ids[self.bytes[i]] = i
        inner = [p for p in self.ids if re.search(rb"[^ ] |.\n|\n.", p, re.S)]
        if inner:
            raise ValueError(f"{path}: pieces reach over the begin of a word")
        joined = any(re.search(_LETTER_AND_STOP, p) for p in self.ids)
        self.words = re.compile(_WORD if joined else _WORD_BEFORE_STOP + b"|" + _WORD).findall
        self.parts = {i: self._last_merge(p) for p, i in self.ids.items()}
        self._apart: dict[int, bool] = {}
        self._patterns()

    def merged(self, word: bytes, whole: bool = True) -> list[bytes]:
        """Merge the best pair, the leftmost of equals, again and again; ``whole`` allows the word itself."""
        symbols = [c.encode() for c in word.decode("utf-8", "surrogatepass")]
        while True:
            best = None
            for i, (a, b) in enumerate(zip(symbols, symbols[1:])):
                k = self.ids.get(a + b)
                if k is not None and (whole or len(symbols) > 2) and (best is None or self.score[k] > best[0]):
                    best = self.score[k], i
            if best is None:
                return symbols
            i = best[1]
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]

    def _last_merge(self, piece: bytes) -> tuple[int, int] | None:
        parts = self.merged(piece, whole=False)
        return tuple(self.ids.get(p, -1) for p in parts) if len(parts) == 2 else None

    def apart(self, a: int, b: int) -> bool:
        """Whether merging leaves the border between two neighbouring pieces alone.

        Undo the later merge of the two again and again: at each stage the
        parts at the border must not have had a better merge than those that
        took them into ``a`` and ``b``.
        """
        key = a * len(self.bytes) + b
        before_a = before_b = float("-inf")
        out = True
        while a >= 0 and b >= 0:
            joined = self.ids.get(self.bytes[a] + self.bytes[b])
            if joined is not None and self.score[joined] > before_a and self.score[joined] >= before_b:
                out = False
                break
            left, right = self.parts[a], self.parts[b]
            if left and (not right or self.score[a] < self.score[b]):
                before_a, a = self.score[a], left[1]
            elif right:
                before_b, b = self.score[b], right[0]
            else:
                break
        self._apart[key] = out
        return out

    def _patterns(self) -> None:
        """Bounds of the suffix keys of each piece, and what a longer piece has beyond them."""
        pieces = sorted(self.ids)
        self.pattern_ids = np.array([self.ids[p] for p in pieces])
        self.pattern_sizes = np.array([len(p) for p in pieces])
        words = -(-self.pattern_sizes.max() // 8)

        def packed(fill: bytes) -> np.ndarray:
            rows = b"".join(p.ljust(8 * words, fill) for p in pieces)
            return np.frombuffer(rows, ">u8").reshape(-1, words).astype(np.uint64)
        self.low, self.high = packed(b"\0"), packed(b"\xff")

    def edges(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and piece of every occurrence."""
        words = self.low.shape[1]
        raw = np.frombuffer(text + _SEPARATOR * (8 * words), np.uint8)
        keys = np.zeros(len(raw) - 7, np.uint64)
        for i in range(8):
            keys = (keys << np.uint64(8)) | raw[i:i + len(keys)]
        suffixes = np.argsort(keys[:len(text)], kind="stable")
        ordered = keys[suffixes]
        lo = np.searchsorted(ordered, self.low[:, 0], "left")
        n = np.searchsorted(ordered, self.high[:, 0], "right") - lo
        begin = suffixes[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())]
        piece = np.repeat(np.arange(len(n)), n)
        for w in range(1, words):
            rest = np.flatnonzero(self.pattern_sizes[piece] > 8 * w)
            key = keys[begin[rest] + 8 * w]
            wrong = (key < self.low[piece[rest], w]) | (key > self.high[piece[rest], w])
            keep = np.ones(len(piece), bool)
            keep[rest[wrong]] = False
            begin, piece = begin[keep], piece[keep]
        return begin, begin + self.pattern_sizes[piece], self.pattern_ids[piece]

    def _spelled(self, symbol: bytes) -> list[int]:
        k = self.ids.get(symbol)
        return [k] if k is not None else [self.byte_ids[b] for b in symbol]

    def _fits(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece can follow the one before it; each distinct pair is looked up once."""
        size, known = len(self.bytes), self._apart
        pairs, place = np.unique(before * size + piece, return_inverse=True)
        return np.array([known[k] if k in known else self.apart(*divmod(k, size)) for k in pairs.tolist()], bool)[place]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in a row, and how many each word has.

        The edges that end at the same distance from the begin of their words
        are taken together, up to ``TOGETHER`` bytes; the rest of longer words
        follows edge by edge.
        """
        text = _SEPARATOR.join(words) + _SEPARATOR
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes + 1) - sizes - 1
        last, since = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, np.int64)
        last[starts] = -2
        begin, end, piece = self.edges(text)
        distance = np.minimum(end - np.repeat(starts, sizes + 1)[begin], TOGETHER + 1)
        shortness = 255 - np.minimum(end - begin, 255)
        order = np.argsort((distance * 256 + shortness).astype(np.uint16), kind="stable")
        bounds = np.searchsorted(distance[order], np.arange(1, TOGETHER + 2))
        rest = order[bounds[-1]:]
        order[bounds[-1]:] = rest[np.argsort(end[rest] * 256 + shortness[rest])]
        begin, end, piece = begin[order], end[order], piece[order]
        for lo, hi in zip(bounds, bounds[1:]):
            before = last[begin[lo:hi]]
            fits = before == -2
            inner = np.flatnonzero(before >= 0)
            fits[inner] = self._fits(before[inner], piece[lo + inner])
            chosen = lo + np.flatnonzero(fits)[::-1]  # the longest of several is assigned last and stays
            last[end[chosen]], since[end[chosen]] = piece[chosen], begin[chosen]
        if bounds[-1] < len(end):
            last, since = last.tolist(), since.tolist()
            for b, e, k in zip(*(x[bounds[-1]:].tolist() for x in (begin, end, piece))):
                if last[e] == -1 and last[b] >= 0:
                    fits = self._apart.get(last[b] * len(self.bytes) + k)
                    if self.apart(last[b], k) if fits is None else fits:
                        last[e], since[e] = k, b
            last, since = np.array(last), np.array(since)

        # Characters outside the vocabulary and runs of equal scores are merged step by step.
        ends = starts + sizes
        odd = {i: [k for s in self.merged(words[i]) for k in self._spelled(s)] for i in np.flatnonzero(
            (last[ends] < 0) | np.array([w.startswith(b"  ") for w in words])).tolist()}
        on_path = np.zeros(len(text) + 1, bool)
        at = np.delete(ends, list(odd))
        while len(at):
            on_path[at] = True
            at = since[at]
            at = at[last[at] >= 0]
        counts = np.add.reduceat(on_path[:len(text)], starts, dtype=np.int64)
        ids = last[:len(text)][on_path[:len(text)]]
        if odd:
            places = np.cumsum(counts)[list(odd)]
            ids = np.insert(ids, np.repeat(places, [len(x) for x in odd.values()]), list(chain.from_iterable(odd.values())))
            counts[list(odd)] = [len(x) for x in odd.values()]
        return ids.astype(np.int32), counts

    def decode(self, ids) -> str:
        raw = b"".join([self.bytes[i] for i in ids])
        return raw[raw[:1] == b" ":].decode("utf-8", "replace")


def _encode(shared):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, known = shared.value, {}
        flat, counts = np.empty(0, np.int32), np.empty(0, np.int64)
        for batch in batches:
            for lo, hi in slices(batch["text"].str.len().tolist(), 2_000_000):
                texts = batch["text"].iloc[lo:hi]
                split = [vocabulary.words((" " + t.replace("▁", " ")).encode()) if t else [] for t in texts]
                if len(known) > REMEMBERED:
                    known, flat, counts = {}, flat[:0], counts[:0]
                new = list(set(chain.from_iterable(split)) - known.keys())
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    ids, n = vocabulary.encode_words(new)
                    flat, counts = np.concatenate([flat, ids]), np.concatenate([counts, n])
                word = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64)
                n = counts[word]
                ends = np.concatenate([[0], np.cumsum(n)])
                ids = flat[np.repeat((np.cumsum(counts) - counts)[word] - ends[:-1], n) + np.arange(ends[-1])]
                ids = np.split(ids, ends[np.cumsum([len(words) for words in split])][:-1])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[lo:hi].to_numpy(), "n_tokens": [len(x) for x in ids],
                                    "ids": ids, "decoded": [vocabulary.decode(x.tolist()) for x in ids]})
    return run


def encode(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_tokens, ids and decoded for each row: its piece ids, and the text that they give back.

    ``model`` is the path of a SentencePiece byte-pair model, which is read
    once and sent to the tasks. The ids equal the library's, without begin and end
    marks. An empty or null text has no ids. The text comes back unchanged,
    but for the word mark U+2581 in it, which turns into a space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model))
    return corpus.texts(docs).mapInPandas(_encode(shared), "doc_id long, n_tokens long, ids array<int>, decoded string")


def run_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of the stored documents for the 32k vocabulary, and their texts decoded again."""
    return encode(corpus.read(spark, tables_dir, "documents"), corpus.tokenizer_file("piece_bpe_32k.model"))
