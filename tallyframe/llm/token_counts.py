"""Token counts of whole documents, without making token ids."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm import corpus

# Pre-tokens whose piece counts a task remembers at once; it starts anew beyond that.
REMEMBERED = 500_000


def _counts(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        split, pieces_of = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        drops_spaces = not split(" ")
        pieces: dict[str, int] = {}

        def units(text: str) -> list[str]:
            """Parts that are tokenized alone: words where white space is dropped, else the pre-tokens."""
            if drops_spaces:
                return text.replace("\n", " ").replace("\t", " ").split(" ")
            return [word for word, _ in split(normalize(text))]

        def count_pieces(unit: str) -> int:
            if drops_spaces:
                return sum(len(pieces_of(word)) for word, _ in split(normalize(unit)))
            return len(pieces_of(unit))

        def count(text: str) -> int:
            if any(s in text for s in special):
                return len(tokenizer.encode(text, add_special_tokens=False))
            frequency = Counter(units(text))
            if len(pieces) > REMEMBERED:
                pieces.clear()
            for unit in frequency:
                if unit not in pieces:
                    pieces[unit] = count_pieces(unit)
            return sum(n * pieces[unit] for unit, n in frequency.items())

        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [count(t) for t in batch["text"]]})
    return run


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for each row.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Each document is reduced to the frequencies of its pre-tokens; the pieces
    of a pre-token are counted once in a task and joined to the frequencies
    there, so nothing is shuffled. Strings of special tokens inside a text
    count as the tokenizer itself takes them. A null or empty text has 0
    tokens; repeated rows each get their own result.
    """
    texts = corpus.texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = texts.mapInPandas(_counts(tokenizer), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the stored documents for the 49k word-level BPE vocabulary."""
    return token_counts(corpus.read(spark, tables_dir, "documents"), corpus.tokenizer_file("word_bpe_49k.json"))
