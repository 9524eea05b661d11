"""How the tokens of two vocabularies lie against each other, in single texts and over a corpus.

Both libraries encode the same text. The bytes of a side's tokens, joined, must
be those of the text, so their sizes tell where each token ends. Neither vocabulary has a token that reaches
over the space before a word, so each distinct word is aligned once in a task
and texts are put together from their words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from tallyframe.llm import corpus
from tallyframe.llm.byte_pairs import byte_letters
from tallyframe.llm.hashing import slices

# Bytes of distinct words that a task remembers at once; it starts anew beyond that.
REMEMBERED = 3_000_000
# Characters whose words are in memory at once, unless one text is longer.
CHARACTERS = 500_000
# Documents whose texts or links go through Python at once; a document has thousands of links.
ROWS = 500
# Characters of new words that the libraries encode in one call.
TOGETHER = 10_000
# Token pairs whose counts every task gets; the counts of all others are joined.
COMMON = 1_000_000

BYTE_PIECE = 6
# Words with the white space before them; a word ends before a space that follows anything but white space.
_WORDS = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*(?:\s+\Z)?|\s+").findall


class Pair(NamedTuple):
    """The contents of a byte-level BPE file and of a SentencePiece model."""

    a: str
    b: bytes


class Words:
    """Alignments of many distinct words: numbers by word, token pairs with their word, and groups as text."""

    def __init__(self, n_a=(), n_b=(), n_groups=(), sound=(), link=(), link_word=(), groups=()):
        # A word has fewer than 2**31 tokens, and a task remembers fewer than 2**31 words.
        self.n_a, self.n_b, self.n_groups, self.link_word = (np.asarray(x, np.int32) for x in (n_a, n_b, n_groups, link_word))
        self.sound = np.asarray(sound, bool)
        self.link = np.asarray(link, np.int64)
        self.groups = pa.array(groups, pa.string())

    def joined(self, new: Words) -> Words:
        return Words(*(np.concatenate([getattr(self, k), getattr(new, k)]) for k in ("n_a", "n_b", "n_groups", "sound", "link")),
                     np.concatenate([self.link_word, new.link_word + np.int32(len(self.n_a))]),
                     pa.concat_arrays([self.groups, new.groups]))


class Aligner:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, files: Pair):
        self.a = Tokenizer.from_str(files.a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=files.b)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        a = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(a.values()) + 1)
        for token, i in a.items():
            self.a_bytes[i] = bytes([byte_of[c] for c in token])
        model = sentencepiece_model_pb2.ModelProto.FromString(files.b)
        self.b_bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE_PIECE else p.piece.replace("▁", " ").encode()
                        for p in model.pieces]
        if not model.normalizer_spec.add_dummy_prefix or any(re.search(r"\S ", t.decode("utf-8", "replace"))
                                                             for t in self.a_bytes + self.b_bytes):
            raise ValueError("tokens that reach over the begin of a word are not supported")
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))

    def _cut(self, text: str):
        """Ids and ends of the tokens of both sides, or None if their bytes are not those of the text."""
        raw, out = text.encode(), []
        for ids, tokens, sizes in ((self.a.encode(text, add_special_tokens=False).ids, self.a_bytes, self.a_sizes),
                                   (self.b.encode(text[1:]), self.b_bytes, self.b_sizes)):
            if b"".join(map(tokens.__getitem__, ids)) != raw:
                return None
            ids = np.array(ids)
            out += [ids, np.cumsum(sizes[ids])]
        return out

    def align(self, words: list[str]) -> Words:
        """Alignments of distinct words, each with the space before it."""
        found, at = [], 0
        sizes = np.array([len(w.encode()) for w in words])
        sound = np.ones(len(words), bool)
        begins = np.cumsum(sizes) - sizes

        def take(lo: int, hi: int) -> None:
            # Not recursive: a function that refers to itself would keep all arrays until the next garbage collection.
            left = [(lo, hi)]
            while left:
                lo, hi = left.pop()
                cut = self._cut("".join(words[lo:hi]))
                if cut:
                    found.append((cut[0], cut[1] + begins[lo], cut[2], cut[3] + begins[lo]))
                elif hi - lo == 1:
                    sound[lo] = False
                else:
                    left += [((lo + hi) // 2, hi), (lo, (lo + hi) // 2)]
        length = 0
        for i, w in enumerate(words):
            length += len(w)
            if length > TOGETHER or w[-1].isspace() or i + 1 == len(words):
                take(at, i + 1)
                at, length = i + 1, 0
        if not found:
            zero = np.zeros(len(words), np.int64)
            return Words(zero, zero, zero, sound, groups=[""] * len(words))
        a, a_end, b, b_end = map(np.concatenate, zip(*found))
        ends = begins + sizes
        a_size, b_size = self.a_sizes[a], self.b_sizes[b]
        first = np.searchsorted(b_end, a_end - a_size, "right")
        n = np.searchsorted(b_end - b_size, a_end, "left") - first
        other = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        a_word = np.searchsorted(ends, a_end, "left")
        common = np.intersect1d(a_end, b_end, assume_unique=True)
        common_word = np.searchsorted(ends, common, "left")

        def per_word(x):
            return np.bincount(x, minlength=len(words))
        return Words(per_word(a_word), per_word(np.searchsorted(ends, b_end, "left")), per_word(common_word), sound,
                     np.repeat(a, n) * len(self.b_bytes) + b[other], np.repeat(a_word, n),
                     self._groups(a, a_end, b, b_end, common, common_word, sound))

    @staticmethod
    def _groups(a, a_end, b, b_end, common, common_word, sound) -> list[str]:
        """The groups of each word: ids of one side, a bar, ids of the other; a semicolon between groups."""
        side = np.concatenate([2 * np.searchsorted(common, a_end), 2 * np.searchsorted(common, b_end) + 1])
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate([a, b])[order]
        last = np.diff(side, append=-1) != 0
        ends_word = np.diff(common_word, append=-1) != 0
        mark = np.where(~last, 0, np.where(side % 2 == 0, 1, np.where(ends_word[side // 2], 3, 2)))
        marks = np.array([",", "|", ";", "\n"], object)[mark].tolist()
        texts = iter("".join(chain.from_iterable(zip(map(str, ids.tolist()), marks))).split("\n"))
        return [next(texts) if s else "" for s in sound.tolist()]


def _align(shared):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, known, table, size = Aligner(shared.value), {}, Words(), 0
        for batch in batches:
            for lo, hi in slices(batch["text"].str.len().tolist(), CHARACTERS):
                texts = [_WORDS(" " + t) if t else [] for t in batch["text"].iloc[lo:hi]]
                if size > REMEMBERED:
                    known, table, size = {}, Words(), 0
                new = list(set(chain.from_iterable(texts)).difference(known))
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    table, size = table.joined(aligner.align(new)), size + sum(map(len, new))
                word = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64)
                n = np.array([len(t) for t in texts])
                text = np.repeat(np.arange(len(n)), n)
                spoilt = np.zeros(len(n), bool)
                spoilt[text[~table.sound[word]]] = True
                word, n = word[~spoilt[text]], np.where(spoilt, 0, n)
                ends = np.concatenate([[0], np.cumsum(n)])

                def total(per_word):
                    up_to = np.concatenate([[0], np.cumsum(per_word[word])])
                    return up_to[ends[1:]] - up_to[ends[:-1]]

                def lists(sizes, values):
                    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)
                links = np.bincount(table.link_word, minlength=len(table.n_a))
                first, many = (np.cumsum(links) - links)[word], links[word]
                link = table.link[np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())]
                groups = pc.binary_join(lists(n, table.groups.take(pa.array(word))), ";")
                n_links = total(links)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[lo:hi].to_numpy(), "n_a": total(table.n_a), "n_b": total(table.n_b),
                    "n_groups": total(table.n_groups), "n_links": n_links,
                    "groups": pd.arrays.ArrowExtensionArray(groups),
                    "links": pd.arrays.ArrowExtensionArray(lists(n_links, pa.array(link)))})
    return run


def _align_batches(shared):
    """As ``_align``, for Arrow batches: texts become Python strings some rows at a time, and lists never do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(at, ROWS).to_pandas() for batch in batches for at in range(0, batch.num_rows, ROWS))
        for aligned in _align(shared)(rows):
            yield from pa.Table.from_pandas(aligned, preserve_index=False).to_batches()
    return run


def align(docs: DataFrame, files: Pair) -> DataFrame:
    """Alignment of each text, one row a document: doc_id, n_a, n_b, n_groups, n_links, groups, links.

    Side a encodes a space and the text, side b the text, to which it adds the
    space itself. ``groups`` has the token ids between neighbouring places where
    both sides end a token, as ``a1,a2|b1;a3|b2,b3``. ``links`` are the pairs of
    tokens that share a byte: the id of a times the number of b's tokens, plus
    the id of b. Null and empty texts, and texts that a side does not give back
    byte by byte, have zeros and no groups. Repeated rows each get their own
    result; other columns are not used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)
    return corpus.texts(docs).mapInArrow(_align_batches(shared), "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                                                 "groups string, links array<long>")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        link, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(link, pa.int64()), pa.array(n, pa.int64())], ["link", "n"])


def link_counts(aligned: DataFrame, files: Pair) -> DataFrame:
    """link, n and best: how often each pair of tokens is linked in all texts, and whether no pair with the same b is more often."""
    size = len(sentencepiece_model_pb2.ModelProto.FromString(files.b).pieces)
    counts = (aligned.select("links").mapInArrow(_count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
              .withColumn("b", F.col("link") % size))
    with corpus.rows_at_once(aligned.sparkSession, ROWS):
        counts = corpus.stored(counts, "links")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    return corpus.stored(counts.join(highest, "b").select("link", "n", (F.col("n") == F.col("highest")).alias("best")), "links")


def _add_common(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = shared.value
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            link, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy()
            place = np.minimum(np.searchsorted(links, link), len(links) - 1)
            known = links[place] == link if len(links) else np.zeros(len(link), bool)
            ends = np.concatenate([[0], np.cumsum(sizes)])

            def total(values):
                up_to = np.concatenate([[0], np.cumsum(values)])[ends]
                return pa.array(np.diff(up_to), pa.int64())
            rare_ends = np.concatenate([[0], np.cumsum(~known)])[ends]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1], total(np.where(known, best[place], 0) if len(links) else known),
                total(np.where(known, counts[place], 0) if len(links) else known),
                pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(link[~known], pa.int64()))],
                [*batch.schema.names[:-1], "n_best", "count_sum", "_rare"])
    return run


def with_link_counts(aligned: DataFrame, counts: DataFrame, common: int = COMMON) -> DataFrame:
    """Add n_best and count_sum in place of links: how many are the most frequent of their b, and the sum of their counts.

    The ``common`` most frequent pairs of ``counts`` are sent to all tasks; only the links of rarer pairs are joined.
    """
    top = counts.orderBy(F.desc("n"), "link").limit(common).toPandas().sort_values("link")
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy(np.int64) for c in ("link", "n", "best")))
    rows = aligned.select(*[c for c in aligned.columns if c != "links"], "links")
    schema = rows.drop("links").schema.add("n_best", "long").add("count_sum", "long").add("_rare", ArrayType(LongType()))
    with corpus.rows_at_once(aligned.sparkSession, ROWS):
        rows = corpus.stored(
            rows.mapInArrow(_add_common(shared), schema).withColumn("_row", F.monotonically_increasing_id()), "counted")
    rare = (rows.select("_row", F.explode("_rare").alias("link")).join(counts, "link").groupBy("_row")
            .agg(F.sum("n").alias("_sum"), F.count_if("best").alias("_best")))
    return (rows.join(rare, "_row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("_sum", F.lit(0))).drop("_row", "_rare", "_best", "_sum"))


def read_pair(byte_level: str, sentencepiece: str) -> Pair:
    """Both vocabulary files, read once to be sent to the tasks."""
    with open(byte_level, encoding="utf-8") as a, open(sentencepiece, "rb") as b:
        return Pair(json.dumps(json.load(a)), b.read())


def run_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment figures of the stored documents between the 50k byte-level and the 32k SentencePiece vocabulary."""
    docs = corpus.read(spark, tables_dir, "documents")
    files = read_pair(corpus.tokenizer_file("byte_bpe_50k.json"), corpus.tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    with corpus.rows_at_once(spark, ROWS):
        aligned = corpus.stored(align(docs, files).withColumn("groups_sha256", digest).drop("groups"), "alignment")
    return with_link_counts(aligned, link_counts(aligned, files)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
