"""Tokenised documents packed into windows of one length by the sum-of-squares rule.

A document's full windows stand alone; what is left of it goes, whole, into a partially filled window.
Of all fill levels it fits, it takes the one that makes the sum of the squared counts of windows at
each level smallest. That keeps all levels in stock, so that later documents find a window they fill.
Every partition packs its own documents in one pass.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypulse.llm.words import SPACED, hash_spans, lookup, slices, word_spans

WINDOW = 2048
END_ID = 1
OPEN_WINDOWS = 4096
CACHED_PARTS = 500_000
WRITTEN_PIECES = 512  # at once, with their ids

# Kinds of bytes: white space, letters (with those of two bytes that start with 0xC3), digits, others.
_KIND = np.full(256, 3, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1
_KIND[48:58] = 2


def parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What the tokenizer encodes one by one, wherever it stands: the texts' bytes, each row's first part, the
    parts' starts and ends, and whether a part is plain.

    Plain parts are runs of letters, single digits and runs of other ASCII characters. Text between white
    space that holds an apostrophe or characters beyond Latin letters is one part.
    """
    data, first, starts, ends = word_spans(column, SPACED)
    kind = _KIND[data]
    after = np.append(data[1:], 0)
    lead = data == 0xC3
    letter = lead & (after != 0x97) & (after != 0xB7)
    odd = (data == 39) | (data >= 128) & ~letter & ~np.append(False, letter[:-1])
    before = np.append(0, np.cumsum(odd, dtype=np.int32))
    whole = before[ends] > before[starts]
    mark = np.zeros(len(data) + 1, np.int8)
    mark[starts[whole]] += 1
    mark[ends[whole]] -= 1
    together = np.cumsum(mark[:-1], dtype=np.int8).view(bool)
    kind[together] = 1
    previous = np.append(np.uint8(0), kind[:-1])
    breaks = (kind != previous) | (kind == 2)
    breaks[starts] = True  # also where a row ends within a word
    at = np.flatnonzero(breaks)
    stops, inside = np.append(at[1:], len(data)), kind[at] > 0
    at = at[inside]
    return data, np.searchsorted(at, np.append(starts, len(data))[first]), at, stops[inside], ~together[at]


class CachedTokenizer:
    """A word-level BPE tokenizer that encodes each frequent part of texts once.

    It fits tokenizers that drop white space, ignore case and mark the end of each word. Parts are known by
    their 64-bit hashes. When the cache is full, the half used least goes.
    """

    def __init__(self, path: str, most: int = CACHED_PARTS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.word_ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.most = most
        self.hashes, self.uses = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, texts: list[bytes], plain: np.ndarray) -> np.ndarray:
        """Add parts that the cache lacks, by their sorted hashes; returns where the others are now."""
        sizes, ids = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint32)] * len(texts)
        together = np.flatnonzero(plain)
        for i in range(0, len(together), 1000):  # each plain part is one word of the tokenizer
            some = together[i:i + 1000]
            found = self._encode([b" ".join([texts[k] for k in some]).decode()])[0]
            stops = np.flatnonzero(self.word_ends[found]) + 1
            sizes[some] = np.diff(stops, prepend=0)
            for k, a, b in zip(some.tolist(), [0, *stops.tolist()], stops.tolist()):
                ids[k] = found[a:b]
        alone = np.flatnonzero(~plain).tolist()
        for k, one in zip(alone, self._encode([texts[k].decode() for k in alone]) if alone else []):
            sizes[k], ids[k] = len(one), one
        at = np.searchsorted(self.hashes, hashes)
        offsets = np.append(0, np.cumsum(self.sizes))
        self.ids = np.insert(self.ids, np.repeat(offsets[at], sizes), np.concatenate(ids))
        self.hashes, self.sizes = np.insert(self.hashes, at, hashes), np.insert(self.sizes, at, sizes)
        self.uses = np.insert(self.uses, at, 0)
        places = np.arange(len(offsets) - 1)
        return places + np.searchsorted(at, places, "right")

    def _forget(self) -> None:
        kept = np.zeros(len(self.hashes), bool)
        kept[np.argsort(-self.uses, kind="stable")[:self.most // 2]] = True
        self.ids = self.ids[np.repeat(kept, self.sizes)]
        self.hashes, self.sizes, self.uses = self.hashes[kept], self.sizes[kept], self.uses[kept] // 2

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column of UTF-8 bytes; null texts have none."""
        for i, j in slices(column, 1 << 20):
            data, first, starts, ends, plain = parts(column.slice(i, j - i))
            hashes = hash_spans(data, starts, ends)
            found = lookup(self.hashes, hashes)
            new = np.flatnonzero(found < 0)
            if len(new):
                unknown, place = np.unique(hashes[new], return_index=True)
                at = new[place]
                moved = self._learn(unknown, [data[a:b].tobytes() for a, b in zip(starts[at].tolist(), ends[at].tolist())], plain[at])
                found = np.append(moved, 0)[found]
                found[new] = lookup(self.hashes, hashes[new])
            self.uses += np.bincount(found, minlength=len(self.uses))
            sizes = self.sizes[found]
            stops = np.append(0, np.cumsum(sizes))
            begin = (np.cumsum(self.sizes) - self.sizes)[found]
            ids = self.ids[np.arange(stops[-1]) + np.repeat(begin - stops[:-1], sizes)]
            if len(self.hashes) > self.most:
                self._forget()
            for a, b in zip(stops[first[:-1]].tolist(), stops[first[1:]].tolist()):
                yield ids[a:b]


class Packer:
    """Sum-of-squares packing. A piece is (document, start, ids); windows come out as lists of pieces."""

    def __init__(self, window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> None:
        self.window, self.most = window, open_windows
        self.counts = np.zeros(window + 1, np.int64)  # windows at each fill level
        self.open: list[list[list]] = [[] for _ in range(window)]
        self.n_open = 0

    def level_for(self, size: int) -> int:
        """The fill level, 0 for a new window, after which the sum of squared counts is smallest."""
        n = self.window - size + 1
        change = 2 * self.counts[size:] + 1  # of the level that a window reaches
        change[-1] = 0  # full windows leave
        change[1:] -= 2 * self.counts[1:n] - 1  # of the level that it leaves
        change[1:][self.counts[1:n] == 0] = 1 << 60
        return n - 1 - int(np.argmin(change[::-1]))  # the fullest of equals

    def add(self, doc, ids: np.ndarray) -> Iterator[list]:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield [(doc, start, ids[start:start + self.window])]
        if whole == len(ids):
            return
        piece = (doc, whole, ids[whole:])
        level = self.level_for(len(piece[2]))
        pieces = self.open[level].pop() if level else []
        pieces.append(piece)
        if level:
            self.counts[level] -= 1
            self.n_open -= 1
        if (level := level + len(piece[2])) == self.window:
            yield pieces
            return
        self.open[level].append(pieces)
        self.counts[level] += 1
        self.n_open += 1
        if self.n_open > self.most:
            yield from self.close(last=False)

    def close(self, last: bool = True) -> Iterator[list]:
        """Fill the fullest open windows with pieces, cut to fit, of the emptiest.

        At most one is left over. It stays open, or, at the end, is cut into windows whose lengths are
        powers of two, which need no padding.
        """
        rest = [pieces for level in reversed(self.open) for pieces in level]
        self.__init__(self.window, self.most)
        fill = lambda pieces: sum(len(p[2]) for p in pieces)
        i, j = 0, len(rest) - 1
        while i < j:
            room = self.window - fill(rest[i])
            while room and i < j:
                doc, start, ids = rest[j].pop()
                rest[i].append((doc, start, ids[:room]))
                if len(ids) > room:
                    rest[j].append((doc, start + room, ids[room:]))
                room -= min(room, len(ids))
                j -= not rest[j]
            if not room:
                yield rest[i]
                i += 1
        if i <= j and i < len(rest):
            pieces, size = rest[i], fill(rest[i])
            if size == self.window:
                yield pieces
            elif last:
                yield from self._cut(pieces, size)
            else:
                self.open[size].append(pieces)
                self.counts[size], self.n_open = 1, 1

    @staticmethod
    def _cut(pieces: list, size: int) -> Iterator[list]:
        pieces = pieces[::-1]
        while size:
            room = 1 << size.bit_length() - 1
            size -= room
            out = []
            while room:
                doc, start, ids = pieces.pop()
                out.append((doc, start, ids[:room]))
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:]))
                room -= min(room, len(ids))
            yield out


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document: where it starts in the document, and where in which sequence.

    `tokenizer` is the path of a tokenizer file, by default word_bpe_49k.json in the folder that
    TOKENIZER_DIR names. A document's tokens are those of its text and END_ID. Sequences have `window`
    tokens, and each partition's last ones a power of two. `with_ids` adds the piece's token ids.

    Null and empty texts hold END_ID only. Repeated rows are packed each, and null ids stay null. Other
    columns are not read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens = CachedTokenizer(_local_copy(path, sent.value))  # for this task only: workers live on
        packer, kind = Packer(window), None
        sequence, rows = TaskContext.get().partitionId() << 36, []

        def write(windows: Iterator[list]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for (doc, total), start, ids in pieces:
                    rows.append((doc, start, len(ids), zlib.crc32(ids), total, sequence, offset, *([ids] if with_ids else [])))
                    offset += len(ids)
                sequence += 1
                if len(rows) >= WRITTEN_PIECES:
                    yield batch()

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * (len(names) + 1 + with_ids)
            arrays = [pa.array(columns[0], kind)] + [pa.array(c, pa.int64()) for c in columns[1:7]]
            if with_ids:
                arrays.append(pa.array([x.astype(np.int32) for x in columns[7]], pa.list_(pa.int32())))
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, [id_col, *names, *(["ids"] if with_ids else [])])

        for part in batches:
            kind = part.column(0).type
            for doc, found in zip(part.column(0).to_pylist(), tokens.encode(part.column(1))):
                ids = np.append(found, np.uint32(END_ID)).astype("<u4")
                yield from write(packer.add((doc, len(ids)), ids))
        if kind is not None:
            yield from write(packer.close())
            yield batch()

    kind = f"`{id_col}` {id_type}, " + ", ".join(f"{n} bigint" for n in names) + (", ids array<int>" if with_ids else "")
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(pack, kind)


def _local_copy(path: str, content: bytes) -> str:
    """The tokenizer's path where the file is at hand, else that of a copy in the worker's own folder."""
    if os.path.exists(path):
        return path
    import tempfile

    copy = os.path.join(tempfile.gettempdir(), f"tokenizer-{zlib.crc32(content)}-{os.getpid()}.json")
    if not os.path.exists(copy):
        with open(copy, "wb") as file:
            file.write(content)
    return copy
