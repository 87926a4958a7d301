"""A hidden Markov language model over words, trained by Baum-Welch across partitions.

Latent states emit symbols: each frequent word is a symbol, and the others share one for each ending
of two bytes. Within an ending, a word has its share of the training counts, so the model gives every
word, seen or not, a probability. Each iteration gathers the expected counts of all training texts;
scoring runs the scaled forward recursion over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypulse.llm.storage import stored
from skypulse.llm.words import LOWER, SPACED, lookup, mix, slices, words

STATES = 8
ITERATIONS = 5
OWN_SYMBOL_WORDS = 32_000
ENDINGS = 1024
HEAD_WORDS = 1 << 18
SEGMENT = 64
PRIOR_TOKENS = 5000  # of the overall distribution, added to the counts of each state
END = 1  # the code of the token that ends each text

ENCODED_TYPE = ("struct<n_tokens:bigint,n_known:bigint,log_counts:double,log_inside:double,"
                "symbols:binary,rare:array<struct<code:bigint,n:int>>>")


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, endings and first positions of the tokens of each text: its words, then an end."""
    found = words(column, SPACED)
    last = LOWER[found.data[found.ends - 1]].astype(np.uint64)
    before = np.where(found.ends - found.starts > 1, LOWER[found.data[found.ends - 2]], 0).astype(np.uint64)
    endings = (mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int32)
    at = found.first[1:]
    first = found.first + np.arange(len(found.first))
    return np.insert(found.hashes, at, np.uint64(END)).view(np.int64), np.insert(endings, at, 0), first


def _sum_by_code(parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, endings, counts = (np.concatenate(x) for x in zip(*parts))
    found, at, back = np.unique(codes, return_index=True, return_inverse=True)
    return found, endings[at], np.bincount(back, weights=counts).astype(np.int64)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each distinct token's `code` (a 64-bit hash), `ending` and count `n` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i, j in slices(batch.column(0)):
                codes, endings, _ = _tokens(batch.column(0).slice(i, j - i))
                held.append((codes, endings, np.ones(len(codes))))
                size += len(codes)
                if size > 1 << 22:
                    yield _batch(*_sum_by_code(held))
                    held, size = [], 0
        if held:
            yield _batch(*_sum_by_code(held))

    def _batch(codes, endings, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(endings), pa.array(counts)], ["code", "ending", "n"])

    parts = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "code bigint, ending int, n bigint")
    return parts.groupBy("code").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What tasks need to encode texts: the frequent words, and the totals of each ending."""

    codes: np.ndarray  # sorted
    counts: np.ndarray
    symbols: np.ndarray
    ending_totals: np.ndarray  # over words that have no symbol of their own, unseen ones included
    symbol_counts: np.ndarray
    least_count: int  # words with fewer are looked up in the table of counts
    n_tokens: int
    n_distinct: int


def build_vocabulary(counts: DataFrame, head_words: int = HEAD_WORDS) -> Vocabulary:
    """Totals over all counted tokens, and the words whose count puts them among the `head_words` first.

    The cut lies between two counts, so that equal words are treated alike.
    """
    step = F.floor(F.log2("n") * 16)
    bins = counts.groupBy(step.alias("bin")).agg(F.count("*").alias("words"), F.min("n").alias("least"), F.sum("n").alias("n")).collect()
    bins.sort(key=lambda b: -b.bin)
    held, least = 0, 1 << 62
    for b in bins:
        held += b.words
        if held > head_words:
            break
        least = b.least
    head = counts.where((F.col("n") >= least) | (F.col("code") == END)).toPandas()
    head = head.sort_values(["n", "code"], ascending=[False, True])
    head = pd.concat([head[head.code == END], head[head.code != END]])
    own = head[:OWN_SYMBOL_WORDS]
    by_ending = np.zeros((ENDINGS, 2))
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        by_ending[r.ending] = r.n, r.words
    np.subtract.at(by_ending, own.ending.to_numpy(dtype=int), np.stack([own.n, np.ones(len(own))], axis=1))
    symbols = np.where(np.arange(len(head)) < OWN_SYMBOL_WORDS, np.arange(len(head)), OWN_SYMBOL_WORDS + head.ending.to_numpy(dtype=int))
    symbol_counts = np.concatenate([np.pad(own.n.to_numpy(dtype=float), (0, OWN_SYMBOL_WORDS - len(own))), by_ending[:, 0] + 0.5])
    codes = head.code.to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(codes)
    return Vocabulary(codes[order], head.n.to_numpy(dtype=float)[order], symbols[order].astype(np.uint16),
                      by_ending[:, 0] + 0.5 * by_ending[:, 1] + 0.5, symbol_counts, int(least),
                      int(sum(b.n for b in bins)), int(sum(b.words for b in bins)))


def _encoder(vocabulary) -> Column:
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary.value
        log_counts, log_totals = np.log10(known.counts + 0.5), np.log10(known.ending_totals)
        for column in columns:
            parts = []
            for i, j in slices(column):
                codes, endings, first = _tokens(column.slice(i, j - i))
                at = lookup(known.codes, codes.view(np.uint64))
                in_head = at >= 0
                symbols = np.where(in_head, known.symbols[at] if len(known.codes) else 0, OWN_SYMBOL_WORDS + endings).astype(np.uint16)
                said = np.where(in_head, log_counts[at] if len(known.codes) else 0.0, 0.0)
                shared = symbols >= OWN_SYMBOL_WORDS
                inside = np.where(shared, said - log_totals[endings], 0.0)
                add = lambda x: np.add.reduceat(x, first[:-1])
                row = np.repeat(np.arange(j - i), np.diff(first))[~in_head]
                rare = codes[~in_head]
                order = np.lexsort((rare, row))
                row, rare = row[order], rare[order]
                new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (rare[1:] != rare[:-1])])) if len(row) else np.zeros(0, int)
                times = np.diff(np.append(new, len(row))).astype(np.int32)
                rare_list = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row[new], np.arange(j - i + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(rare[new]), pa.array(times)], ["code", "n"]))
                raw = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer((first * 2).astype(np.int32)), pa.py_buffer(symbols)])
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(first)), pa.array(add(in_head.astype(np.int64))), pa.array(add(said)), pa.array(add(inside)),
                     raw, rare_list],
                    ["n_tokens", "n_known", "log_counts", "log_inside", "symbols", "rare"]))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(encode, ENCODED_TYPE)


@dataclass
class Model:
    starts: np.ndarray  # of a text, and of a later segment in training
    moves: np.ndarray
    emits: np.ndarray  # symbols x states


def first_model(vocabulary: Vocabulary, states: int = STATES, seed: int = 7) -> Model:
    """States that differ at random and tend to last, which lets the first iteration tell texts apart."""
    noise = np.random.default_rng(seed).lognormal(0, 1, (len(vocabulary.symbol_counts), states))
    emits = (vocabulary.symbol_counts[:, None] + 1e-9) * noise
    moves = np.full((states, states), 0.05 / max(1, states - 1))
    np.fill_diagonal(moves, 0.95)
    return Model(np.full((2, states), 1 / states), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def forward(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """The exact log10 probability of each sequence of symbols, by the scaled forward recursion."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    out, sizes = np.zeros(len(texts)), sizes[order]
    flat = np.concatenate([texts[i] for i in order]) if len(texts) else np.zeros(0, np.uint16)
    begin = np.cumsum(sizes) - sizes
    alpha = None
    for t in range(int(sizes[0]) if len(sizes) else 0):
        n = int(np.searchsorted(-sizes, -t, side="left"))
        alpha = (np.tile(model.starts[0], (n, 1)) if t == 0 else alpha[:n] @ model.moves) * model.emits[flat[begin[:n] + t]]
        scale = alpha.sum(1)
        alpha /= scale[:, None]
        out[:n] += np.log10(scale)
    back = np.empty(len(texts))
    back[order] = out
    return back


def expected_counts(model: Model, symbols: np.ndarray, sizes: np.ndarray, later: np.ndarray) -> tuple[np.ndarray, ...]:
    """Baum-Welch counts of segments (columns of `symbols`, longest first): starts, moves, emissions, log10 likelihood."""
    steps, states = int(sizes[0]), len(model.moves)
    width = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(steps)]
    emits = model.emits.astype(np.float32)[symbols[:steps]]
    alpha, scales, total = np.zeros(emits.shape, np.float32), np.ones(emits.shape[:2], np.float32), 0.0
    for t, n in enumerate(width):
        a = (model.starts[later] if t == 0 else alpha[t - 1, :n] @ model.moves.astype(np.float32)) * emits[t, :n]
        scales[t, :n] = a.sum(1)
        alpha[t, :n] = a / scales[t, :n, None]
    total = float(np.log10(scales).sum())
    moves, beta = np.zeros((states, states)), np.ones(emits.shape[1:], np.float32)
    for t in range(steps - 1, 0, -1):
        n = width[t]
        ahead = beta[:n] * emits[t, :n] / scales[t, :n, None]
        moves += alpha[t - 1, :n].T @ ahead
        alpha[t, :n] *= beta[:n]
        beta[:n] = ahead @ model.moves.T.astype(np.float32)
    alpha[0] *= beta
    starts = np.stack([alpha[0][later == k].sum(0) for k in (0, 1)])
    flat = symbols[:steps].ravel()
    emitted = np.stack([np.bincount(flat, alpha[..., k].ravel(), len(model.emits)) for k in range(states)], axis=1)
    return starts, moves * model.moves, emitted, total


def _segments(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts cut into segments, longest first, as columns of a padded matrix, in groups of bounded size."""
    cut = [(t[i:i + SEGMENT], int(i > 0)) for t in texts for i in range(0, len(t), SEGMENT)]
    cut.sort(key=lambda s: -len(s[0]))
    for i in range(0, len(cut), 2048):
        part = cut[i:i + 2048]
        sizes = np.array([len(s) for s, _ in part])
        out = np.zeros((len(part), SEGMENT), np.uint16)
        out[np.arange(SEGMENT) < sizes[:, None]] = np.concatenate([s for s, _ in part])
        yield np.ascontiguousarray(out.T), sizes, np.array([k for _, k in part])


def improve(encoded: DataFrame, model: Model, vocabulary: Vocabulary) -> tuple[Model, float]:
    """One Baum-Welch iteration over all encoded texts; also the log10 likelihood before it.

    Each partition sends its expected counts by symbol; what reaches the driver has the size of the
    model. States keep a little of the overall distribution, so that no symbol becomes impossible.
    """
    states, sent = len(model.moves), encoded.sparkSession.sparkContext.broadcast(model)
    n_symbols = len(model.emits)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, moves, emitted, total = np.zeros((2, states)), np.zeros((states, states)), np.zeros((n_symbols, states)), 0.0
        for batch in batches:
            texts = [np.frombuffer(x, np.uint16) for x in batch.column(0).to_pylist()]
            for part in _segments(texts):
                a, b, c, d = expected_counts(sent.value, *part)
                starts, moves, emitted, total = starts + a, moves + b, emitted + c, total + d
        rest = np.vstack([starts, moves, np.full((1, states), total / states)])
        seen = np.flatnonzero(emitted.any(1))
        rows = np.vstack([emitted[seen], rest])
        names = np.concatenate([seen, -1 - np.arange(len(rest))])
        yield pa.RecordBatch.from_arrays([pa.array(names)] + [pa.array(np.ascontiguousarray(rows[:, k])) for k in range(states)],
                                         ["symbol"] + [f"s{k}" for k in range(states)])

    names = [f"s{k}" for k in range(states)]
    found = (encoded.select("symbols").mapInArrow(gather, "symbol bigint, " + ", ".join(f"{s} double" for s in names))
             .groupBy("symbol").agg(*[F.sum(s).alias(s) for s in names]).toPandas())
    if not len(found):
        return model, 0.0
    table = np.zeros((n_symbols + 3 + states, states))
    table[found.symbol.to_numpy()] = found[names].to_numpy()  # negative names count from the end
    emitted, total = table[:n_symbols], table[-3 - states].sum()
    moves, starts = table[-2 - states:-2][::-1], table[-2:][::-1]
    overall = vocabulary.symbol_counts / vocabulary.symbol_counts.sum()
    emits = emitted + PRIOR_TOKENS * overall[:, None]
    norm = lambda x: (x + 0.01) / (x + 0.01).sum(-1, keepdims=True)
    return Model(norm(starts), norm(moves), emits / emits.sum(0)), float(total)


def score_texts(docs: DataFrame, training: Column, text_col: str = "text", states: int = STATES,
                iterations: int = ITERATIONS) -> DataFrame:
    """Score every text with a model learnt from those that `training` selects.

    Tokens are runs without ASCII white space, A-Z lowered, and one end for each text. Added columns:
    n_tokens; n_known (tokens seen in training); train_tokens; base_score, the smoothed log10
    probability under word counts alone; and score, the log10 probability under the hidden Markov
    model. They replace columns of the same names; other columns stay, the text goes.

    Null and empty texts hold only their end. Repeated rows are scored, and counted, each. A null
    condition means no training. Without training texts every word is unknown.
    """
    training = F.coalesce(training, F.lit(False))
    counts = stored(count_words(docs.where(training), text_col), "word_counts")
    vocabulary = build_vocabulary(counts)
    sc = docs.sparkSession.sparkContext
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    encoded = stored(docs.select(kept.alias("row"), training.alias("training"), F.monotonically_increasing_id().alias("id"),
                                 _encoder(sc.broadcast(vocabulary))(text).alias("text")).select("row", "training", "id", "text.*"), "encoded_texts")
    model = first_model(vocabulary, states)
    for _ in range(iterations):
        model, _likelihood = improve(encoded.where("training"), model, vocabulary)
    sent = sc.broadcast(model)

    @F.arrow_udf("double")
    def likelihood(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(forward(sent.value, [np.frombuffer(x, np.uint16) for x in column.to_pylist()]))

    # Rare words take their counts from the table: none is frequent, so no key is hot.
    rare = encoded.select("id", F.explode("rare").alias("word")).select("id", "word.code", "word.n")
    less = counts.where((F.col("n") < vocabulary.least_count) & (F.col("code") != END)).select("code", F.col("n").alias("seen"))
    seen = F.coalesce("seen", F.lit(0))
    rare = rare.join(less, "code", "left").groupBy("id").agg(
        F.sum(F.when(seen > 0, F.col("n")).otherwise(0)).alias("rare_known"), F.sum(F.col("n") * F.log10(seen + 0.5)).alias("rare_log"))
    total = float(np.log10(vocabulary.n_tokens + 0.5 * (vocabulary.n_distinct + 1)))
    scored = encoded.drop("rare").withColumn("forward", likelihood("symbols")).drop("symbols").join(rare, "id", "left")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    added = {"n_tokens": F.col("n_tokens"), "n_known": F.col("n_known") + F.coalesce("rare_known", F.lit(0)),
             "train_tokens": F.lit(vocabulary.n_tokens).cast("bigint"),
             "base_score": F.col("log_counts") + rare_log - F.col("n_tokens") * total,
             "score": F.col("forward") + F.col("log_inside") + rare_log}
    return scored.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != text_col and c not in added],
                         *[v.alias(k) for k, v in added.items()])
