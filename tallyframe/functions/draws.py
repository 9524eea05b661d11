"""Repeatable pseudo-random draws computed from a hash of stable columns.

A draw depends only on the seed, a tag and the row's own key columns, so the
same rows come out whatever the partition count or task order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def hash_bits(seed: int, tag: str, *keys: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(tag), *keys)


def uniform01(seed: int, tag: str, *keys: Column) -> Column:
    """A double in [0, 1) from the top 53 bits of the hash."""
    return F.shiftrightunsigned(hash_bits(seed, tag, *keys), 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, tag: str, low: int, high: int, *keys: Column) -> Column:
    """An integer in low..high, both ends included."""
    return (F.lit(low) + F.pmod(hash_bits(seed, tag, *keys), F.lit(high - low + 1))).cast("int")


def uniform_float(seed: int, tag: str, low: float, high: float, *keys: Column) -> Column:
    return (F.lit(low) + F.lit(high - low) * uniform01(seed, tag, *keys)).cast("float")


# The 62 characters of generated names and descriptions.
ALPHANUMERIC = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def random_string(seed: int, tag: str, min_len: int, max_len: int, key: Column) -> Column:
    """An alphanumeric string with a length drawn from min_len..max_len."""
    length = uniform_int(seed, tag + ":len", min_len, max_len, key)
    chars = F.array(*[F.lit(ch) for ch in ALPHANUMERIC])
    picks = F.transform(
        F.sequence(F.lit(1), length),
        lambda pos: F.element_at(chars, (F.pmod(hash_bits(seed, tag, key, pos), F.lit(62)) + 1).cast("int")))
    return F.array_join(picks, "")


def random_choice(seed: int, tag: str, values: list[str], key: Column) -> Column:
    options = F.array(*[F.lit(v) for v in values])
    return F.element_at(options, (F.pmod(hash_bits(seed, tag, key), F.lit(len(values))) + 1).cast("int"))
