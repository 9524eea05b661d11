"""Byte-level BPE encoding and decoding with segment trees.

A text is cut into words as the vocabulary's library cuts it, and each distinct
word is encoded once. The ranks of a word's neighbouring symbols are the leaves
of a segment tree whose nodes hold the least rank below them, with its place.
The root is thus always the next merge, the leftmost of the lowest rank; a merge
changes three leaves and the nodes above them. Words of like length are merged
in step, each in its own tree.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tallyframe.llm import corpus
from tallyframe.llm.hashing import slices

# Bytes of distinct words that a task remembers at once; it starts anew beyond that.
REMEMBERED = 30_000_000
# Fewer words of like length than this are merged one after the other.
TOGETHER = 24
# Nodes of the trees that are in memory at once, unless one word has more.
NODES = 4_000_000
NONE = 1 << 60

# The words of text in ASCII, Latin letters up to U+024F, dashes and quotation marks. Other text is cut where ASCII white
# space follows anything but white space, which always is the end of a word, and the units not plain go to the library.
_PLAIN = re.compile(r"[\0-\x7fÀ-ÖØ-öø-ɏ\u2010-\u2027]*").fullmatch
_PLAIN_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9À-ÖØ-öø-ɏ]+"
                          r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+").findall
_UNITS = re.compile(r"\s*\S+(?:[^\S\t-\r ]\s*\S*)*|\s+").findall


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merges:
    """Tokens, merge ranks and special strings of a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        model, cut = rules["model"], rules["pre_tokenizer"] or {}
        plain = not (rules["normalizer"] or model["dropout"] or model.get("ignore_merges")
                     or model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        if cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True) or not plain:
            raise ValueError(f"{path}: only plain byte-level BPE vocabularies are supported")
        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.none = 1 + max(*vocabulary.values(), *self.special.values())
        self.bytes = [b""] * self.none
        for token, i in vocabulary.items():
            self.bytes[i] = bytes([byte_of[c] for c in token])
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.byte_ids = np.array([vocabulary[letter] for letter in letters])
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        keys = np.array([self._key(vocabulary[a], vocabulary[b]) for a, b in pairs])
        self.rank_of = dict(zip(keys.tolist(), range(len(keys))))
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        found = "|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True))
        self.special_strings = re.compile(f"({found})") if found else None

    def _key(self, left, right):
        return left * (self.none + 1) + right

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of each pair in one number; ``NONE`` if the pair does not merge."""
        key = self._key(left, right)
        i = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[i] == key, self.ranks[i] * width + place, NONE)

    def merge_together(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has; every word is shorter than ``width``, a power of two.

        The last place of each row stays empty and stands for both ends of the word.
        """
        rows, sizes = len(words), np.array([len(w) for w in words])
        symbols = np.full((rows, width), self.none)
        symbols[np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        tree = np.full((rows, 2 * width), NONE)
        tree[:, width:-1] = self._leaves(symbols[:, :-1], symbols[:, 1:], np.arange(width - 1), width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        after = np.tile(np.append(np.arange(1, width), width - 1), (rows, 1))
        before = np.tile(np.append(width - 1, np.arange(width - 1)), (rows, 1))
        flat, tree, after, before = symbols.ravel(), tree.ravel(), after.ravel(), before.ravel()
        row = np.arange(rows)
        while len(row := row[tree[row * 2 * width + 1] < NONE]):
            rank, at = np.divmod(tree[row * 2 * width + 1], width)
            base = row * width
            gone = after[base + at]
            following, preceding = after[base + gone], before[base + at]
            flat[base + at], flat[base + gone] = self.merged[rank], self.none
            after[base + at], before[base + following] = following, at
            place = np.concatenate([preceding, at, gone])
            pair_end = np.concatenate([at, following, following])
            base, root = np.tile(base, 3), np.tile(row * 2 * width, 3)
            node = place + width
            tree[root + node] = self._leaves(flat[base + place], flat[base + pair_end], place, width)
            for _ in range(width.bit_length() - 1):
                node >>= 1
                below = root + 2 * node
                tree[root + node] = np.minimum(tree[below], tree[below + 1])
        kept = symbols != self.none
        return symbols[kept], kept.sum(1)

    def merge_alone(self, word: bytes) -> list[int]:
        """Ids of one word of any length."""
        symbols = self.byte_ids[np.frombuffer(word, np.uint8)]
        width = 1 << len(symbols).bit_length()
        leaves = np.full(width, NONE)
        leaves[:len(symbols) - 1] = self._leaves(symbols[:-1], symbols[1:], np.arange(len(symbols) - 1), width)
        levels = [leaves]
        while len(levels[0]) > 1:
            levels.insert(0, np.minimum(levels[0][::2], levels[0][1::2]))
        tree = [NONE, *np.concatenate(levels).tolist()]
        symbols = symbols.tolist() + [self.none] * (width - len(symbols))
        after, before = [*range(1, width), width - 1], [width - 1, *range(width - 1)]
        while tree[1] < NONE:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            following, preceding = after[gone], before[at]
            symbols[at], symbols[gone] = int(self.merged[rank]), self.none
            after[at], before[following] = following, at
            for place, end in ((gone, following), (at, following), (preceding, at)):
                rank = self.rank_of.get(self._key(symbols[place], symbols[end]))
                node = place + width
                tree[node] = NONE if rank is None else rank * width + place
                while node > 1:
                    node >>= 1
                    least = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == least:
                        break
                    tree[node] = least
        return [s for s in symbols if s != self.none]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has; the words come from short to long."""
        ids, counts = [], []
        widths = np.array([1 << len(w).bit_length() for w in words])
        for width in np.unique(widths).tolist():
            lo, hi = np.searchsorted(widths, width, "left"), np.searchsorted(widths, width, "right")
            if hi - lo < TOGETHER:
                alone = [self.merge_alone(w) for w in words[lo:hi]]
                ids.append(np.fromiter(chain.from_iterable(alone), np.int64))
                counts.append(np.array([len(a) for a in alone]))
                continue
            step = max(1, NODES // width)
            for at in range(lo, hi, step):
                some, n = self.merge_together(words[at:min(hi, at + step)], width)
                ids.append(some)
                counts.append(n)
        return np.concatenate(ids).astype(np.int32), np.concatenate(counts)

    def words(self, text: str, split) -> list[str | int]:
        """The words of a text in order, and the ids of special strings in it."""
        if self.special_strings and self.special_strings.search(text):
            parts = self.special_strings.split(text)
            return [w for i, p in enumerate(parts) for w in ([self.special[p]] if i % 2 else self._words(p, split))]
        return self._words(text, split)

    @staticmethod
    def _words(text: str, split) -> list[str]:
        if _PLAIN(text):
            return _PLAIN_WORDS(text)
        out = []
        for unit in _UNITS(text):
            out += _PLAIN_WORDS(unit) if _PLAIN(unit) else [unit[a:b] for _, (a, b) in split(unit)]
        return out


def _encode(shared):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merges = shared.value
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        token = merges.bytes.__getitem__

        def anew():
            special = list(merges.special.values())
            return ({i: n for n, i in enumerate(special)}, np.array(special, np.int32), np.ones(len(special), np.int64), 0)
        known, flat, counts, size = anew()
        for batch in batches:
            for lo, hi in slices(batch["text"].str.len().tolist(), 2_000_000):
                texts = [merges.words(t, split) for t in batch["text"].iloc[lo:hi]]
                if size > REMEMBERED:
                    known, flat, counts, size = anew()
                new = sorted(set(chain.from_iterable(texts)) - known.keys(), key=lambda w: len(w.encode()))
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    raw = [w.encode() for w in new]
                    ids, n = merges.encode_words(raw)
                    flat, counts, size = np.concatenate([flat, ids]), np.concatenate([counts, n]), size + sum(map(len, raw))
                word = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64)
                n = counts[word]
                ends = np.concatenate([[0], np.cumsum(n)])
                ids = flat[np.repeat((np.cumsum(counts) - counts)[word] - ends[:-1], n) + np.arange(ends[-1])]
                ids = np.split(ids, ends[np.cumsum([len(t) for t in texts])][:-1])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[lo:hi].to_numpy(), "n_tokens": [len(x) for x in ids], "ids": ids,
                    "decoded": [b"".join(map(token, x.tolist())).decode("utf-8", "replace") for x in ids]})
    return run


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, ids and decoded for each row: its token ids, and the text that they give back.

    ``vocabulary`` is the path of a byte-level BPE file of the tokenizers
    library, which is read once and sent to the tasks. The ids equal the
    library's without added begin and end tokens; the string of a special token
    inside a text becomes that token. An empty or null text has no ids.
    Repeated rows each get their own result; other columns are not used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Merges(vocabulary))
    return corpus.texts(docs).mapInPandas(_encode(shared), "doc_id long, n_tokens long, ids array<int>, decoded string")


def run_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the stored documents for the 50k byte-level vocabulary, and digests of their ids and decoded texts."""
    encoded = encode(corpus.read(spark, tables_dir, "documents"), corpus.tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", "n_tokens",
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
