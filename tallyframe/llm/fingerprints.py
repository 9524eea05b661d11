"""Document fingerprints that follow edit distance: Order MinHash.

The runs of ``RUN`` words of a text are numbered by occurrence, so that repeats
count, and hashed. In each of ``SLOTS`` hash ranges the ``PICKED`` smallest are
selected and put back into text order; the hash of that tuple is one part of
the fingerprint. Moving words about changes the order, and so the tuples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import corpus

RUN, SLOTS, PICKED = 2, 32, 2
PLACE_BITS = 30
DIGITS = 8


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _packed(hashed: Column, place: Column) -> Column:
    """A hash in the upper bits and a place in the text in the lower ones."""
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("long"))


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _numbered(runs: Column) -> Column:
    """Hashes of (run, occurrence) with their places, from sorted hashes of the runs.

    Equal runs stand side by side after sorting, so the occurrence is the
    distance from the first of them.
    """
    first = F.filter(F.sequence(F.lit(0), F.size(runs) - 1),
                     lambda i: (i == 0) | (_hash(F.get(runs, i)) != _hash(F.get(runs, i - 1))))

    def group(starts: Column) -> Column:
        def one(start: Column, k: Column) -> Column:
            size = F.coalesce(F.get(starts, k + 1), F.size(runs)) - start
            return F.transform(F.slice(runs, start + 1, size), lambda x, n: _packed(
                F.xxhash64(_hash(x), n), x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))))
        return F.flatten(F.transform(starts, one))
    return _let(first, group)


def _tuples(numbered: Column) -> Column:
    """From sorted hashes, one hash for each slot: that of its smallest hashes in text order."""
    slot = lambda x: F.shiftrightunsigned(x, 64 - SLOTS.bit_length() + 1)
    picked = F.filter(numbered, lambda x, i: (i < PICKED) | (slot(x) != slot(F.get(numbered, i - PICKED))))

    def each(few: Column) -> Column:
        def one(s: Column) -> Column:
            own = F.filter(few, lambda x: slot(x) == s)
            ordered = F.array_sort(F.transform(own, lambda x: F.struct(
                x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("place"), _hash(x).alias("hash"))))
            return F.when(F.size(own) > 0, F.xxhash64(F.transform(ordered, lambda x: x["hash"])))
        return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(SLOTS - 1).cast("long")), one)
    return _let(picked, each)


def fingerprint(text: Column) -> Column:
    """The fingerprint as text: ``DIGITS`` hexadecimal digits for each slot, or dashes for an empty one.

    Words are parted by white space. A text with fewer than ``RUN`` words is
    one run, and one without words has dashes only.
    """
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")

    def runs(w: Column) -> Column:
        last = F.greatest(F.size(w) - RUN, F.lit(0))
        return F.when(F.size(w) > 0, F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: _packed(
            F.xxhash64(*[F.get(w, i + k) for k in range(RUN)]), i))))
    tuples = _let(_let(_let(words, runs), lambda r: F.sort_array(_numbered(r))), _tuples)
    digits = F.transform(tuples, lambda h: F.coalesce(F.right(F.lpad(F.hex(h), 16, "0"), F.lit(DIGITS)), F.lit("-" * DIGITS)))
    return F.coalesce(F.array_join(digits, ""), F.lit("-" * DIGITS * SLOTS))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal slots among those that either fingerprint fills; 1 for equal fingerprints."""
    part = lambda f, i: F.substring(f, i * DIGITS + 1, DIGITS)
    empty = "-" * DIGITS
    same = sum(((part(a, i) == part(b, i)) & (part(a, i) != empty)).cast("int") for i in range(SLOTS))
    filled = sum(((part(a, i) != empty) | (part(b, i) != empty)).cast("int") for i in range(SLOTS))
    return F.when(a == b, 1.0).otherwise(same / filled)


def with_next(texts: DataFrame, columns: list[str], block_rows: int = 500) -> DataFrame:
    """``columns`` of the next row by doc_id (after the last: the first) as next_*, for each row.

    Ids are cut into ranges at approximate quantiles. The first rows of a
    range also go to the range before it, so every row finds its successor in
    its own range and no task sorts more than a few ranges.
    """
    rows, least = texts.agg(F.count(F.lit(1)), F.min(F.struct("doc_id"))).first()
    if not rows:
        return texts.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    n = min(max(rows // block_rows, 1), 10_000)
    cuts = texts.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 10 * n)).first()[0] or []
    cuts = [least["doc_id"], *sorted(set(cuts) - {least["doc_id"]})] if n > 1 else [least["doc_id"]]
    group = max(int(len(cuts) ** 0.5), 1)
    bounds = F.lit([c for c in cuts if c is not None]) if cuts[-1] is not None else F.array().cast("array<bigint>")
    coarse = F.size(F.filter(F.lit([c for c in cuts[::group] if c is not None]), lambda c: c <= F.col("doc_id"))) \
        if cuts[-1] is not None else F.lit(0)
    at = F.greatest(coarse - 1, F.lit(0)) * group
    fine = F.size(F.filter(F.slice(bounds, at + 1, F.lit(group)), lambda c: c <= F.col("doc_id")))
    block = F.when(F.col("doc_id").isNull(), 0).otherwise(at + fine)
    first = F.col("doc_id").isin([c for c in cuts if c is not None]) | F.lit(cuts[0] is None) & F.col("doc_id").isNull()
    placed = texts.withColumn("block", block.cast("int"))
    low = 0 if cuts[0] is None else 1
    before = F.when(F.col("block") == low, F.lit(len([c for c in cuts if c is not None]))).otherwise(F.col("block") - 1)
    copies = F.when(first, F.array(F.struct(F.col("block"), F.lit(0).alias("copy")),
                                   F.struct(before.cast("int").alias("block"), F.lit(1).alias("copy")))).otherwise(
        F.array(F.struct(F.col("block"), F.lit(0).alias("copy"))))
    spread = placed.withColumn("to", F.explode(copies)).select(*texts.columns, "to.block", "to.copy")
    order = Window.partitionBy("block").orderBy("copy", "doc_id", *columns)
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return spread.select(*texts.columns, "copy", *following).where("copy = 0").drop("copy")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each row's text and of an edited version of it.

    The edited text has its last half (rounded down, in code points) replaced
    by as many code points from the begin of the next document by doc_id, or
    all of them if it is shorter. near_edited and near_next are the likeness
    to the edited text's fingerprint and to the next document's. A null text
    counts as empty; rows with equal ids follow each other by fingerprint.
    """
    texts = corpus.texts(docs).withColumn("fingerprint", fingerprint(F.col("text")))
    joined = with_next(texts, ["fingerprint", "text"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = joined.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
                         F.transform(F.array(edited), lambda t: F.struct(
                             F.sha2(t, 256).alias("sha256"), fingerprint(t).alias("fingerprint")))[0].alias("edited"))
    return rows.select("doc_id", "n_chars", F.col("edited.sha256").alias("edited_sha256"), "fingerprint",
                       F.col("edited.fingerprint").alias("edited_fingerprint"),
                       likeness(F.col("fingerprint"), F.col("edited.fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the stored documents."""
    return fingerprints(corpus.read(spark, tables_dir, "documents"))
