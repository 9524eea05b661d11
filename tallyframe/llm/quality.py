"""Document quality from its lines: a linear-chain conditional random field.

Every line is good or bad. A line's score comes from its own features and
those of the lines before and after it, and neighbouring lines tend to agree.
The probability of each line, from the forward-backward recursions, is
averaged by length; a logistic curve turns that into the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import corpus
from tallyframe.llm.hashing import slices

# Bound of the labelled sample; each label has half of it at most.
SAMPLE_ROWS = 4_000
CHAIN_LINES = 100
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_KEEP_NOT = (_LETTERS, bytes(range(65, 91)), bytes(range(48, 58)), b" \t\r.,;:'\"-()", b"|", b"!?*#$%&@~^<>={}[]\\/_+")
FEATURES = len(_KEEP_NOT) + 6


def _line(line: str) -> list[float]:
    raw = line.encode("utf-8", "replace")
    size, words = max(len(raw), 1), line.split()
    n = max(len(words), 1)
    rates = [1 - len(raw.translate(None, kind)) / size for kind in _KEEP_NOT]
    repeated = sum(map(str.__eq__, words, words[1:])) / n
    return rates + [np.log1p(size), min(len(raw) / n, 40.0), len(set(words)) / n, repeated,
                    float(line.rstrip()[-1:] in {".", "!", "?"}), float(line[:1].isupper())]


def _observed(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with their neighbours', the lines' lengths, and each text's number of lines."""
    lines = [t.split("\n") for t in texts]
    counts = np.array([len(x) for x in lines])
    own = np.array([_line(x) for text in lines for x in text])
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = own[first]
    after[first + counts - 1] = own[first + counts - 1]
    lengths = np.array([len(x) + 1.0 for text in lines for x in text])
    return np.hstack([own, before, after, np.ones((len(own), 1))]), lengths, counts


def _marginals(scores: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of each line and the expected transitions, all texts in step.

    ``scores`` are the lines' log odds, ``moves`` the 2 x 2 log weights of one
    line's state after another's. Texts are taken from the longest to the
    shortest, so that those with a line at a step are always the first ones.
    """
    order = np.argsort(-counts, kind="stable")
    first, sorted_counts = (np.cumsum(counts) - counts)[order], counts[order]
    p = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    emit, t = np.stack([1 - p, p], axis=1), np.exp(moves)
    ahead, expected = np.empty_like(emit), np.zeros((2, 2))
    steps = counts.max()
    live = np.searchsorted(-sorted_counts, -np.arange(steps), side="left")
    for i in range(steps):
        at = first[:live[i]] + i
        a = emit[at] * (ahead[at - 1] @ t if i else 0.5)
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    out, back = np.empty(len(scores)), np.ones((len(counts), 2))
    for i in range(steps - 1, -1, -1):
        at = first[:live[i]] + i
        b = back[:live[i]]
        both = ahead[at] * b
        out[at] = both[:, 1] / both.sum(axis=1)
        if i:
            right = emit[at] * b
            pair = ahead[at - 1][:, :, None] * t * right[:, None, :]
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            b = right @ t.T
            back[:live[i]] = b / b.sum(axis=1, keepdims=True)
    return out, expected


def _by_text(marginals: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    first = np.cumsum(counts) - counts
    return np.add.reduceat(marginals * lengths, first) / np.add.reduceat(lengths, first)


def _fit(x: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 150) -> dict:
    """Maximum likelihood by Adam, where each line has its text's label at first.

    A low-quality text can have good lines, so half-way the lines of such
    texts that the model then takes for good are relabelled. A long text is
    learned from as several chains of ``CHAIN_LINES`` lines.
    """
    chains = [[CHAIN_LINES] * (n // CHAIN_LINES) + [n % CHAIN_LINES] * (n % CHAIN_LINES > 0)
              for n in counts.tolist()]
    labels, counts = np.repeat(labels, [len(c) for c in chains]), np.concatenate(chains)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    mean[-1], spread[-1] = 0, 1
    z, y = (x - mean) / spread, np.repeat(labels, counts).astype(float)
    inner = np.ones(len(y), bool)
    inner[np.cumsum(counts) - counts] = False
    theta, m, v = np.zeros((3, z.shape[1] + 4))
    for step in range(1, steps + 1):
        p, expected = _marginals(z @ theta[:-4], theta[-4:].reshape(2, 2), counts)
        if step == steps // 2:
            y = np.maximum(y, p > 0.9)
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:-1].astype(int)[inner[1:]], y[1:].astype(int)[inner[1:]]), 1)
        g = np.append(z.T @ (p - y), (expected - seen).ravel()) / len(y) + 1e-3 * theta
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        theta -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return {"weights": theta[:-4] / spread, "shift": -float(theta[:-4] @ (mean / spread)),
            "moves": theta[-4:].reshape(2, 2)}


def _mean_quality(x: np.ndarray, lengths: np.ndarray, counts: np.ndarray, model: dict) -> np.ndarray:
    p, _ = _marginals(x @ model["weights"] + model["shift"], model["moves"], counts)
    return np.clip(_by_text(p, lengths, counts), 1e-4, 1 - 1e-4)


def _curve(quality: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope and intercept of a logistic curve over the log odds, by Newton steps."""
    x = np.stack([np.log(quality / (1 - quality)), np.ones(len(quality))], axis=1)
    beta = np.array([0.5, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        h = (x * (weights * p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1
        beta = beta + np.clip(np.linalg.solve(h, x.T @ (weights * (labels - p)) - 0.1 * (beta - [0.5, 0.0])), -1, 1)
    return np.array([max(beta[0], 0.01), beta[1]])


def fit(docs: DataFrame, labels: DataFrame) -> dict:
    """Learn from about ``SAMPLE_ROWS`` of the documents that ``labels`` (doc_id, quality) covers."""
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return {"always": float(next(iter(counts), 1))}
    share = {k: min(1.0, SAMPLE_ROWS / 2 / n) for k, n in counts.items()}
    wanted = F.when(F.col("quality") == 1, share[1]).otherwise(share[0])
    known = known.where((wanted == 1) | corpus.drawn("quality", wanted))

    def observed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo, hi in slices(batch["text"].str.len().tolist(), 2_000_000):
                x, lengths, n = _observed(batch["text"].iloc[lo:hi].tolist())
                ends = np.cumsum(n)[:-1]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[lo:hi].to_numpy(), "quality": batch["quality"].iloc[lo:hi].to_numpy(),
                    "x": [a.astype(np.float32).tobytes() for a in np.split(x[:, :FEATURES], ends)],
                    "lengths": [a.tobytes() for a in np.split(lengths, ends)]})

    rows = corpus.texts(docs).join(F.broadcast(known), "doc_id").mapInPandas(
        observed, "doc_id long, quality int, x binary, lengths binary").collect()
    if len({r["quality"] for r in rows}) < 2:
        return {"always": float(rows[0]["quality"] if rows else 1)}
    rows.sort(key=lambda r: (r["doc_id"], r["x"]))

    def joined(chosen: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        own = [np.frombuffer(r["x"], np.float32).reshape(-1, FEATURES).astype(float) for r in chosen]
        x = [np.hstack([a, a[[0, *range(len(a) - 1)]], a[[*range(1, len(a)), -1]], np.ones((len(a), 1))]) for a in own]
        return (np.vstack(x), np.concatenate([np.frombuffer(r["lengths"]) for r in chosen]),
                np.array([len(a) for a in own]), np.array([r["quality"] for r in chosen]))

    x, lengths, n, y = joined([r for i, r in enumerate(rows) if i % 4] or rows)
    model = _fit(x, n, y)
    x, lengths, n, y = joined(rows[::4] if len(rows) >= 80 else rows)
    weights = np.where(y == 1, 1 / share[1], 1 / share[0])
    return model | {"curve": _curve(_mean_quality(x, lengths, n, model), y, weights / weights.mean())}


def quality(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from a score of 0.3 on) for each row.

    An empty or null text is one empty line. If the labelled documents were all
    alike, every score is that label (1 without any).
    """
    texts = corpus.texts(docs)
    if "always" in model:
        scored = texts.select("doc_id", F.lit(model["always"]).alias("score"))
    else:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            slope, shift = model["curve"]
            for batch in batches:
                for lo, hi in slices(batch["text"].str.len().tolist(), 2_000_000):
                    q = _mean_quality(*_observed(batch["text"].iloc[lo:hi].tolist()), model)
                    yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[lo:hi].to_numpy(),
                                        "score": 1 / (1 + np.exp(-slope * np.log(q / (1 - q)) - shift))})
        scored = texts.mapInPandas(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each stored document; a fixed fifth of them is held out from learning."""
    docs = corpus.read(spark, tables_dir, "documents")
    labels = corpus.read(spark, tables_dir, "labels").where(corpus.id_remainder(5) != 0)
    held_out = F.coalesce(corpus.id_remainder(5) == 0, F.lit(False))
    return quality(docs, fit(docs, labels)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
