"""A convolutional text classifier for toxicity.

Words are hashed into a table of embeddings; a word that the training texts don't have takes that of its
first bytes, which inflected forms share. Filters of several widths slide over a text; the highest
response of each filter anywhere in the text feeds a logistic output. The network is trained with NumPy
on a bounded sample of labelled texts and then scores all texts where they lie. Thresholds for a
decision are set for each language on all labelled texts that the network was not fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypulse.llm.words import PLAIN, hash_spans, slices, words

TRAINING_TEXTS = 8000  # at most, of both labels together
TRAINING_WORDS = 20_000  # longer labelled texts are left out of the fit
SLOTS = 1 << 17
WIDTHS = (1, 2, 3)
FILTERS = 12
SIZE = 8
EPOCHS = 8
BATCH = 32
BEGINNING = 5  # bytes
BINS = 100  # of scores, for each unit of log-odds


@dataclass
class Network:
    """Slot 0 holds the embedding that all unknown words share. A word owns its slot if `owners` has its hash."""

    owners: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: places x SIZE x FILTERS
    biases: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each word; `hashes` has a row for each, of the word and of its beginning."""
        at = _home(hashes)
        at[self.owners[at] != hashes] = 0
        return np.where(at[:, 0] > 0, at[:, 0], at[:, 1])


def _home(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS - 1)).astype(np.int64) + 1


def _padded(slots: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another with unknown words between them, so that each filter fits in each text."""
    gap = max(WIDTHS) - 1
    first = np.cumsum(sizes + gap) - sizes - gap
    out = np.zeros(int((sizes + gap).sum()) + gap, np.int64)
    out[np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(slots))] = slots
    return out, first


def pooled(net: Network, slots: np.ndarray, sizes: np.ndarray, places: bool = False) -> tuple[np.ndarray, ...]:
    """The highest response of each filter in each text; with `places`, also where it is."""
    tokens, first = _padded(slots, sizes)
    used, back = np.unique(tokens, return_inverse=True)
    tops, at = [], []
    n = len(tokens) - max(WIDTHS) + 1
    for width, kernel in zip(WIDTHS, net.filters):
        response = (net.embeddings[used] @ kernel[0])[back[:n]]
        for k in range(1, width):
            response += (net.embeddings[used] @ kernel[k])[back[k:n + k]]
        top = np.maximum.reduceat(response, first, axis=0)
        tops.append(top)
        if places:
            ends = np.append(first[1:], n)
            at.append(np.stack([a + response[a:b].argmax(0) for a, b in zip(first, ends)]))
    return (np.concatenate(tops, axis=1) + net.biases, *([tokens, at] if places else []))


def logits(net: Network, slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.maximum(pooled(net, slots, sizes)[0], 0) @ net.output + net.offset


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 11) -> Network:
    """Train on word hashes of texts by Adagrad; only the words that a filter responds to most are moved."""
    rng = np.random.default_rng(seed)
    found, in_texts = np.unique(np.concatenate([np.unique(t) for t in texts] + [np.zeros(0, np.uint64)]), return_counts=True)
    owners = np.zeros(SLOTS, np.uint64)
    order = np.argsort(in_texts, kind="stable")
    order = order[in_texts[order] >= 3]
    owners[_home(found[order])] = found[order]  # the commonest stays
    n_out = FILTERS * len(WIDTHS)
    net = Network(owners, rng.normal(0, 0.1, (SLOTS, SIZE)).astype(np.float32),
                  [rng.normal(0, 0.5 / w**0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(n_out, np.float32), rng.normal(0, 0.3, n_out).astype(np.float32), 0.0)
    net.embeddings[0] = 0
    slots = [net.slots(t) for t in texts]
    past = {k: np.full_like(v, 1e-3) for k, v in (("e", net.embeddings), ("b", net.biases), ("o", net.output))}
    past_kernels, past_offset, rate = [np.full_like(k, 1e-3) for k in net.filters], 1e-3, 0.05

    for _ in range(EPOCHS if len(texts) else 0):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            part = order[i:i + BATCH]
            raw, tokens, places = pooled(net, np.concatenate([slots[k] for k in part]), np.array([len(slots[k]) for k in part]), True)
            hidden = np.maximum(raw, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ net.output + net.offset, -30, 30))) - labels[part]) / len(part)
            to_hidden = error[:, None] * net.output * (raw > 0)
            grad = hidden.T @ error + 1e-4 * net.output
            past["o"] += grad**2
            net.output -= rate * grad / np.sqrt(past["o"])
            past_offset += error.sum() ** 2
            net.offset -= rate * error.sum() / past_offset**0.5
            past["b"] += to_hidden.sum(0) ** 2
            net.biases -= rate * to_hidden.sum(0) / np.sqrt(past["b"])
            moved, steps = [], []
            for w, kernel in enumerate(net.filters):
                pull = to_hidden[:, w * FILTERS:(w + 1) * FILTERS]
                change = np.zeros_like(kernel)
                for k in range(len(kernel)):
                    at = tokens[places[w] + k]  # texts x filters
                    change[k] = np.einsum("tfs,tf->sf", net.embeddings[at], pull)
                    moved.append(at.ravel())
                    steps.append((pull[:, :, None] * kernel[k].T).reshape(-1, SIZE))
                past_kernels[w] += change**2
                kernel -= rate * change / np.sqrt(past_kernels[w])
            used, back = np.unique(np.concatenate(moved), return_inverse=True)
            change = np.zeros((len(used), SIZE), np.float32)
            np.add.at(change, back, np.concatenate(steps))
            change[used == 0] = 0
            past["e"][used] += change**2
            net.embeddings[used] -= rate * change / np.sqrt(past["e"][used])
    return net


def best_threshold(bins: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The threshold with the highest F1, half-way between two bins of log-odds that hold these many texts."""
    used, back = np.unique(-bins, return_inverse=True)
    hits, wrong = (np.cumsum(np.bincount(back, n, len(used))) for n in (toxic, clean))
    k = int(np.argmax(2 * hits / (hits + wrong + hits[-1])))
    edge = -(used[k] + (used[k + 1] if k + 1 < len(used) else used[k] + 1)) / 2
    return float(1 / (1 + np.exp(-edge / BINS)))


def set_thresholds(net: Network, texts: DataFrame, labels: DataFrame, fitted: DataFrame) -> None:
    """Set the thresholds from all labelled texts but those that `fitted(order)` names.

    `texts` has id, text and lang, `labels` has id, label and order. The fit takes a larger share of the
    rarer label, so the other texts stand for all of their language and label by weight.
    """
    scored = texts.where("text is not null").select("id", "lang", toxicity_score(texts, net, F.col("text")).alias("score"))
    p = F.least("score", F.lit(1 - 1e-15))
    told = scored.join(labels, "id").join(F.broadcast(fitted.withColumn("fitted", F.lit(True))), "order", "left")
    counts = told.groupBy("lang", "label", F.col("fitted").isNotNull().alias("fitted"), F.round(F.log(p / (1 - p)) * BINS).alias("bin")).count().toPandas()

    def threshold(part: pd.DataFrame, least: int) -> float | None:
        left = part[~part.fitted]
        if left[left.label == 1]["count"].sum() < least or not (left.label == 0).any():
            return None
        weights = left["count"] * left.label.map(part.groupby("label")["count"].sum() / left.groupby("label")["count"].sum())
        return best_threshold(left.bin.to_numpy(), weights.where(left.label == 1, 0), weights.where(left.label == 0, 0))

    found = {None: threshold(counts, 1)} | {lang: threshold(part, 30) for lang, part in counts.groupby("lang")}
    net.thresholds.update({lang: value for lang, value in found.items() if value is not None})


def _hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for i, j in slices(column, 1 << 20):
        found = words(column.slice(i, j - i), PLAIN)
        begin = hash_spans(found.data, found.starts, np.minimum(found.ends, found.starts + BEGINNING))
        yield np.stack([found.hashes, begin + np.uint64(1)], axis=1), np.diff(found.first)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          lang_col: str | None = None, training_texts: int = TRAINING_TEXTS, thresholds: bool = True) -> Network:
    """Fit a network to the texts of at most `training_texts` labels, half of them toxic if there are so many.

    Labels are taken by the hash of their id, before any text is read; null labels, null texts and texts
    of over TRAINING_WORDS words are left out, and so is one text in five. The output is moved to the share
    of toxic rows among all labels. All labelled texts outside the fit set the `thresholds`, if wanted.
    Without labelled texts all scores are 0.5 or near it, and there are no thresholds.
    """
    def encode(column: pa.Array) -> pa.Array:
        parts = [h[a:b].tobytes() for h, sizes in _hashes(column) for a, b in zip(np.cumsum(sizes) - sizes, np.cumsum(sizes))]
        return pa.array([p if len(p) <= 16 * TRAINING_WORDS else None for p in parts], pa.binary())

    rows = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("order"))
    totals = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    chosen = None
    for label in (0, 1):
        # The sample's size sets the share of hashes to sort, not the table's.
        share = min(1.0, training_texts / max(1, totals.get(label, 0)))
        some = rows.where((F.col("label") == label) & (F.col("order") / 2.0**64 + 0.5 <= share)).orderBy("order").limit(training_texts // 2)
        chosen = some if chosen is None else chosen.union(some)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), (F.col(lang_col) if lang_col else F.lit(None)).cast("string").alias("lang"))
    taken = texts.where("text is not null").join(F.broadcast(chosen), "id")  # at most training_texts rows
    encoded = taken.select("label", "order", F.arrow_udf(encode, "binary")(F.col("text").cast("binary")).alias("words"))
    # Spark would move a filter on the encoded words before the join, and so encode every text.
    sample = encoded.toPandas().dropna(subset="words")
    sample = sample.assign(fold=sample.order % 5).query("fold != 0").sort_values(["label", "fold", "words"])
    fit_labels = sample.label.to_numpy(dtype=np.float32)
    net = fit([np.frombuffer(w, np.uint64).reshape(-1, 2) for w in sample.words], fit_labels)
    if not len(sample):
        return net
    if 0 < fit_labels.mean() < 1:
        odds = lambda p: np.log(p / (1 - p))
        net.offset += float(odds(totals[1] / (totals[0] + totals[1])) - odds(fit_labels.mean()))
    if thresholds:
        set_thresholds(net, texts, rows, docs.sparkSession.createDataFrame([(int(k),) for k in sample.order.unique()], "order long"))
    return net


def toxicity_score(docs: DataFrame, net: Network, text: Column) -> Column:
    """The probability that a text is toxic; null and empty texts have that of a text without known words."""
    sent = docs.sparkSession.sparkContext.broadcast(net)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = [logits(sent.value, sent.value.slots(h), sizes) for h, sizes in _hashes(column)]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out).astype(float), -50, 50))))

    return F.arrow_udf(score, "double").asNondeterministic()(text.cast("binary"))


def remove_toxic(docs: DataFrame, net: Network, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows whose score lies below the threshold of their language, or the common one; all rows if there is none."""
    if None not in net.thresholds:
        return docs
    limit = F.lit(net.thresholds[None])
    for lang, value in net.thresholds.items():
        if lang is not None:
            limit = F.when(F.col(lang_col) == lang, F.lit(value)).otherwise(limit)
    return docs.withColumn("_toxicity", toxicity_score(docs, net, F.col(text_col))).where(F.col("_toxicity") < limit).drop("_toxicity")
