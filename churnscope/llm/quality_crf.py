"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  What speaks for either is what the line looks like (shares of
kinds of characters, repeated words, repeated lines), what its neighbours look like, and
whether the neighbours are good.  The forward-backward algorithm gives each line's probability
of being good given the whole document; their mean, weighted by length, is the document's
share of good text.  A logistic curve fitted on the same labelled documents turns that
share into the probability that the document would be labelled good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Labelled documents of either label that are fitted on at most, and most lines of one of them.
SAMPLE_DOCUMENTS, SAMPLE_LINES = 1500, 400

#: Kinds of bytes whose share of a line is a feature.
_KINDS = np.zeros((256, 5), np.float32)
_KINDS[65:91, 0] = 1  # capitals
_KINDS[48:58, 1] = 1  # digits
_KINDS[[ord(c) for c in "#*$%&<>@^~=_{}[]\\|"], 2] = 1  # symbols
_KINDS[[ord(c) for c in ".,;:!?'\"()-/"], 3] = 1  # punctuation
_KINDS[ord("!"), 4] = 1
N_FEATURES = 11


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features (lines x N_FEATURES) and lengths in bytes of all lines that hold a word.

    A text without words counts as one empty line.
    """
    lines = [line for line in text.encode().split(b"\n") if line and not line.isspace()] or [b" "]
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    data = np.frombuffer(b"".join(lines), np.uint8)
    starts = np.cumsum(lengths) - lengths
    words = [line.split() for line in lines]
    counts = np.array([len(w) for w in words], np.float32)
    distinct = np.array([len(set(w)) for w in words], np.float32)
    pairs = np.array([len(set(zip(w, w[1:]))) for w in words], np.float32)
    seen: set[bytes] = set()
    again = np.array([line in seen or seen.add(line) or False for line in lines], np.float32)
    features = np.empty((len(lines), N_FEATURES), np.float32)
    for k in range(5):
        features[:, k] = np.add.reduceat(_KINDS[:, k][data], starts) / np.maximum(counts, 1)
    features[:, :5] = np.minimum(features[:, :5], 8)
    features[:, 5] = 1 - (distinct + 1) / (counts + 1)
    features[:, 6] = 1 - (pairs + 1) / np.maximum(counts, 1)
    features[:, 7] = again
    features[:, 8] = np.minimum(lengths / np.maximum(counts, 1) / 10, 4)
    features[:, 9] = np.log1p(counts) / 5
    features[:, 10] = 1
    return features, lengths


def with_neighbours(features: np.ndarray) -> np.ndarray:
    """Each line's features with those of the line before and after; none at the ends."""
    wide = np.zeros((len(features), 3 * N_FEATURES), np.float32)
    wide[:, :N_FEATURES] = features
    wide[1:, N_FEATURES:2 * N_FEATURES] = features[:-1]
    wide[:-1, 2 * N_FEATURES:] = features[1:]
    return wide


def _forward_backward(scores: np.ndarray, lengths: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for every line, and the expected number of kept labels, for a batch of chains.

    ``scores`` (chains x lines) is the log odds of good from features; ``stay`` is added
    where neighbours have equal labels.  Chains are padded at their end.  The passes carry log
    odds, from which two labels need no normalising.
    """
    n, most = scores.shape
    ahead, back = np.zeros((n, most + 1)), np.zeros((n, most + 1))
    passed = lambda odds: np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)
    for i in range(most):
        ahead[:, i + 1] = passed(ahead[:, i] + scores[:, i]) if i + 1 < most else 0
    for i in range(most - 2, -1, -1):
        inside = i + 1 < lengths
        back[:, i] = np.where(inside, passed(back[:, i + 1] + scores[:, i + 1]), 0)
    odds = ahead[:, :most] + scores + back[:, :most]
    good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    left, right = ahead[:, :most - 1] + scores[:, :-1], back[:, 1:most] + scores[:, 1:]
    same = np.logaddexp(left + right, 0) + stay
    differ = np.logaddexp(left, right)
    kept = np.where(np.arange(1, most) < lengths[:, None], 1 / (1 + np.exp(np.clip(differ - same, -50, 50))), 0)
    return good, kept.sum(1)


@dataclass
class LineModel:
    """Weights of the features, of equal neighbours, and of the curve from share of good text to probability."""

    weights: np.ndarray
    stay: float
    slope: float = 1.0
    middle: float = 0.0

    def share(self, text: str) -> float:
        features, lengths = line_features(text)
        good, _ = _forward_backward((with_neighbours(features) @ self.weights)[None], np.array([len(lengths)]), self.stay)
        return float(good[0] @ lengths / lengths.sum())

    def score(self, text: str) -> float:
        share = np.clip(self.share(text), 1e-4, 1 - 1e-4)
        return float(1 / (1 + np.exp(-np.clip(self.slope * np.log(share / (1 - share)) + self.middle, -50, 50))))


def fit(documents: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Fits to (features, line lengths, label) of documents, every line bearing its document's label.

    Both labels weigh the same, as do long and short documents.  Without documents of both
    labels the model scores everything as the one it knows, or 0.5.
    """
    labels = np.array([label for _, _, label in documents], float)
    if not 0 < labels.sum() < len(labels):
        known = 0.0 if not len(labels) else (3.0 if labels[0] else -3.0)
        return LineModel(np.zeros(3 * N_FEATURES), 0.0, 0.0, known)
    documents = sorted(documents, key=lambda d: len(d[0]))
    labels = np.array([label for _, _, label in documents], float)
    balance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    groups = []
    for chosen in np.array_split(np.arange(len(documents)), max(1, len(documents) // 200)):
        lengths = np.array([len(documents[i][0]) for i in chosen])
        wide = np.zeros((len(chosen), lengths.max(), 3 * N_FEATURES), np.float32)
        for row, i in enumerate(chosen):
            wide[row, :lengths[row]] = with_neighbours(documents[i][0])
        groups.append((wide, lengths, labels[chosen], balance[chosen] / lengths))
    theta = np.zeros(3 * N_FEATURES + 1)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        gradient = -decay * theta
        for wide, lengths, label, weight in groups:
            good, kept = _forward_backward(wide @ theta[:-1], lengths, theta[-1])
            wrong = np.where(np.arange(good.shape[1]) < lengths[:, None], label[:, None] - good, 0) * weight[:, None]
            gradient[:-1] += np.einsum("ij,ijk->k", wrong, wide)
            gradient[-1] += ((lengths - 1 - kept) * weight).sum()
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    model = LineModel(theta[:-1], float(theta[-1]))
    shares = np.empty(len(documents))
    for i, (features, sizes, _) in enumerate(documents):
        good, _ = _forward_backward((with_neighbours(features) @ model.weights)[None], np.array([len(sizes)]), model.stay)
        shares[i] = good[0] @ sizes / sizes.sum()
    odds = np.log(np.clip(shares, 1e-4, 1 - 1e-4) / (1 - np.clip(shares, 1e-4, 1 - 1e-4)))
    curve = np.array([1.0, 0.0])
    for _ in range(500):
        p = 1 / (1 + np.exp(-np.clip(curve[0] * odds + curve[1], -50, 50)))
        curve += 0.5 * np.array([((labels - p) * balance * odds).sum(), ((labels - p) * balance).sum()]) - 1e-4 * curve
    return LineModel(model.weights, model.stay, max(float(curve[0]), 0.0), float(curve[1]))


def _labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, most: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Features of the labelled documents with the smallest hashes, at most ``most`` of either label."""
    known = labels.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col("label").cast("int").alias("_label"))
    pick = lambda label: known.where(F.col("_label") == label).orderBy(F.xxhash64("_key"), "_key").limit(most)
    chosen = docs.join(F.broadcast(pick(0).union(pick(1))), F.col(key) == F.col("_key")).select("_key", "_label", F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row["_key"], row["_label"], *line_features(row["_text"])) for row in batch.to_pylist()
                    if (row["_text"] or "").count("\n") < SAMPLE_LINES and row["_text"]]
            yield pa.record_batch([pa.array([r[0] for r in rows], batch["_key"].type), pa.array([r[1] for r in rows], pa.int32()),
                                   pa.array([r[2].tobytes() for r in rows], pa.binary()),
                                   pa.array([r[3].tobytes() for r in rows], pa.binary())], ["k", "label", "features", "lengths"])

    found = chosen.mapInArrow(run, f"k {dict(chosen.dtypes)['_key']}, label int, features binary, lengths binary").collect()
    return [(np.frombuffer(r.features, np.float32).reshape(-1, N_FEATURES), np.frombuffer(r.lengths, np.int64), r.label)
            for r in sorted(found, key=lambda r: (r.k, r.label, r.features))]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", most: int = SAMPLE_DOCUMENTS) -> LineModel:
    """Fits a model to documents that ``labels`` (key, ``label`` 1 for good or 0) marks.

    At most ``most`` documents of either label are used, chosen by a hash of their key, and
    none of ``SAMPLE_LINES`` lines or more; this bounds what the fit holds in memory.
    """
    return fit(_labelled_sample(docs, labels, key, text, most))


def quality_score(model: LineModel, text: str | Column = "text") -> Column:
    """Probability (0 to 1) that a whole text is good; null and empty texts are scored as one empty line."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(value.as_py() or "") for value in batch], pa.float64())

    # A filter on the score must not move below and score everything twice.
    return run.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
