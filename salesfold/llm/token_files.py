"""Token ids in compact binary files: Simple-8b words in blocks, with an index of documents.

A file holds, all little-endian and but for the marks in 64-bit numbers:

* the mark ``IDS-S8B1``;
* the ids as words of 64 bits.  A word's upper four bits select how many ids its other 60 hold, and in how
  many bits each.  Selector 0 is an escape: its word holds the place of one longer id among the escaped ones;
* the first word of each block of ``BLOCK`` ids, so that any id is found without reading those before it;
* the escaped ids, the documents' ids, and the place after each document's last id;
* the numbers of words, blocks, escaped ids, documents, and documents without an id (they lead), and the mark again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesfold.llm.warc import filesystem
from salesfold.sources.store import materialize

MARK = b"IDS-S8B1"
BLOCK = 1024
BATCH_IDS = 1 << 20
PIECES_KNOWN = 1_000_000

#: By selector: the number of ids in a word, and the bits of each.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.uint64)
LIMITS = np.uint64(1) << WIDTHS[1:]


def encode(ids: np.ndarray, escaped: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``ids``, the first word of each block, and the ids that need an escape.

    Each word takes as many of the next ids as fit, in all blocks at once.  ``escaped``
    counts the escaped ids that the file holds already.
    """
    blocks = -(-len(ids) // BLOCK)
    room = np.zeros((blocks, BLOCK + COUNTS.max()), dtype=np.uint64)
    whole = len(ids) // BLOCK
    room[:whole, :BLOCK] = ids[:whole * BLOCK].reshape(whole, BLOCK)
    if whole < blocks:
        room[whole, :len(ids) - whole * BLOCK] = ids[whole * BLOCK:]
    flat = room.ravel()
    need = np.searchsorted(LIMITS, flat, side="right").astype(np.uint8) + np.uint8(1)  # 16: an escape
    # The widest need among the next 1, 2, 4 ... ids gives that among any number of them.
    widest, most = {1: need}, need
    choice = np.where(need > 15, 0, 15).astype(np.uint8)
    for span in (2, 4, 8, 16, 32, 64):
        half = span // 2
        most = most.copy()
        np.maximum(most[:-half], widest[half][half:], out=most[:-half])
        widest[span] = most
    for selector in range(14, 0, -1):
        n = int(COUNTS[selector])
        span = 1 << (n.bit_length() - 1)
        fits = np.zeros(len(flat), dtype=bool)
        fits[:len(flat) - n + 1] = np.maximum(widest[span][:len(flat) - n + 1],
                                              widest[span][n - span:len(flat) - span + 1]) <= selector
        choice[fits] = selector
    sizes = np.full(blocks, BLOCK)
    sizes[whole:] = len(ids) - whole * BLOCK
    first, at, steps = np.arange(blocks) * room.shape[1], np.zeros(blocks, dtype=np.int64), []
    while (at < sizes).any():
        steps.append(np.where(at < sizes, first + at, -1))
        at = np.where(at < sizes, at + COUNTS[choice[np.minimum(first + at, len(flat) - 1)]], at)
    starts = np.array(steps, dtype=np.int64).reshape(len(steps), blocks).T
    used = starts >= 0
    starts, per_block = starts[used], used.sum(axis=1)
    selectors = choice[starts].astype(np.uint64)
    words = selectors << np.uint64(60)
    for selector in range(1, 16):
        mine = np.flatnonzero(selectors == selector)
        for k in range(COUNTS[selector] if WIDTHS[selector] else 0):
            words[mine] |= flat[starts[mine] + k] << (np.uint64(k) * WIDTHS[selector])
    long = selectors == 0
    words[long] = np.arange(escaped, escaped + long.sum(), dtype=np.uint64)
    return words, np.cumsum(per_block) - per_block, flat[starts[long]]


def decode(words: np.ndarray, firsts: np.ndarray, n: int, escapes: np.ndarray) -> np.ndarray:
    """The ``n`` ids of whole blocks: their ``words``, and each block's first word."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    if len(words):
        # A block's last word may have room to spare.
        sizes = np.full(len(firsts), BLOCK)
        sizes[-1] = n - BLOCK * (len(firsts) - 1)
        counts[np.append(firsts[1:], len(words)) - 1] -= np.add.reduceat(counts, firsts) - sizes
    widths = np.repeat(WIDTHS[selectors], counts)
    nth = np.arange(n) - np.repeat(np.cumsum(counts) - counts, counts)
    ids = np.repeat(words, counts) >> (nth.astype(np.uint64) * widths) & ((np.uint64(1) << widths) - np.uint64(1))
    long = np.repeat(selectors == 0, counts)
    if long.any():
        ids[long] = escapes[ids[long]]
    return ids


class TokenFileWriter:
    """Writes documents' ids to an open stream, a batch of blocks at a time."""

    def __init__(self, out):
        self.out, self.waiting, self.held = out, [], 0
        self.words = self.ids = self.escaped = self.unnamed = 0
        self.firsts, self.escapes, self.docs, self.ends = [], [], [], []
        out.write(MARK)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Documents without an id come before all others."""
        self.unnamed += doc_id is None
        self.docs.append(doc_id or 0)
        self.ids += len(ids)
        self.ends.append(self.ids)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BATCH_IDS:
            self._flush(self.held // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, dtype=np.uint32)
        self.waiting, self.held = [ids[n:]], len(ids) - n
        for at in range(0, n, BATCH_IDS):
            words, firsts, escapes = encode(ids[at:min(n, at + BATCH_IDS)], self.escaped)
            self.out.write(words.astype("<u8").tobytes())
            self.firsts.append(firsts + self.words)
            self.escapes.append(escapes)
            self.words += len(words)
            self.escaped += len(escapes)

    def close(self) -> None:
        self._flush(self.held)
        firsts = np.concatenate([np.zeros(0, dtype=np.int64), *self.firsts])
        escapes = np.concatenate([np.zeros(0, dtype=np.uint64), *self.escapes])
        for part in (firsts, escapes, np.array(self.docs), np.array(self.ends),
                     np.array([self.words, len(firsts), self.escaped, len(self.docs), self.unnamed])):
            self.out.write(part.astype("<u8" if part is escapes else "<i8").tobytes())
        self.out.write(MARK)


def read_file(source) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of an open file: its id, the number of ids before it, and its own ids."""
    source.seek(0)
    marks = [source.read(8)]
    source.seek(-48, 2)
    tail = source.read(48)
    if [*marks, tail[-8:]] != [MARK, MARK]:
        raise ValueError("no complete file of token ids")
    n_words, blocks, escaped, n_docs, unnamed = np.frombuffer(tail, dtype="<i8", count=5)
    source.seek(8 + 8 * n_words)
    firsts = np.frombuffer(source.read(8 * blocks), dtype="<i8")
    escapes = np.frombuffer(source.read(8 * escaped), dtype="<u8")
    docs = np.frombuffer(source.read(8 * n_docs), dtype="<i8")
    ends = np.frombuffer(source.read(8 * n_docs), dtype="<i8")
    starts = np.append(0, ends)
    at = 0
    while at < n_docs:
        # As many documents as a batch holds, but one at least.
        after = max(at + 1, int(np.searchsorted(ends, starts[at] + BATCH_IDS, side="right")))
        low, high = starts[at] // BLOCK, -(-ends[after - 1] // BLOCK)
        begin = firsts[low] if low < blocks else n_words
        end = firsts[high] if high < blocks else n_words
        source.seek(8 + 8 * begin)
        words = np.frombuffer(source.read(8 * (end - begin)), dtype="<u8")
        ids = decode(words, firsts[low:high] - begin, min(high * BLOCK, ends[-1]) - low * BLOCK, escapes)
        for i in range(at, after):
            yield (int(docs[i]) if i >= unnamed else None, int(starts[i]),
                   ids[starts[i] - low * BLOCK:ends[i] - low * BLOCK])
        at = after


#: The character by which byte-level vocabularies write each byte: its own if printable, else the next from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = iter(range(256, 512))
BYTE_NAMES = {b: b if b in _PRINTABLE else next(_OTHERS) for b in range(256)}


class WordEncoder(dict):
    """Token ids of whole texts for byte-level vocabularies whose tokens never span white space and ignore case.

    The library encodes each piece between white space once, and this dictionary holds its ids.  Such
    vocabularies part punctuation from the letters before it, so a piece is put together from known
    parts.  A text that holds one of the vocabulary's marks, such as an end-of-text mark, is encoded as a whole.
    """

    BREAK = re.compile(r"(?<=[^\W\d_])(?=[!-/:-@\[-`{-~])")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __call__(self, text: str) -> np.ndarray:
        if any(m in text for m in self.marks):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        if len(self) > PIECES_KNOWN:
            self.clear()
        pieces = text.encode().lower().split()  # bytes: only A-Z change, only ASCII space splits
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), dtype="<u4")

    def __missing__(self, key: bytes) -> bytes:
        ids = self[key] = self._encode(key.decode())
        return ids

    def _encode(self, piece: str) -> bytes:
        parts = self.BREAK.sub(" ", piece).split(" ")
        if len(parts) > 1:
            return b"".join([self[p.encode()] for p in parts])
        if piece.isalpha() and max(piece) < "\u0250" and piece.islower():
            # A word in small Latin letters is as the vocabulary's merges take it.
            name = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_NAMES)
            ids = [t.id for t in self.merge(name)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python process, which so share the pieces they know."""
    return WordEncoder(path)


def write_documents(docs: DataFrame, tokenizer: str, folder: str, end_id: int, file_ids: int = 1 << 26) -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text) into files under ``folder``, in the order of doc_id.

    ``tokenizer`` is a vocabulary file of the ``tokenizers`` library for :class:`WordEncoder`.  Each document's
    ids end with ``end_id``; a null text is empty.  Documents without an id lead, and rows that
    repeat one follow each other in the order of their text's hash.  A file takes whole documents until it has
    ``file_ids`` ids.  Returns ``path, n_docs, n_ids`` and ``start``, the number of ids in the files before it.

    ``folder`` must be reachable from every executor.  A file appears under its name only when it is
    complete, so a task can be run again.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = filesystem(folder)
        files.create_dir(root, recursive=True)
        encoder, task, number = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        rows = ((None if i is pd.NA else int(i), t) for b in batches
                for i, t in zip(b["doc_id"].astype("Int64"), b["text"]))
        row = next(rows, None)
        while row is not None:
            name = f"ids-{task:06d}-{number:04d}.s8b"
            part = f"{root}/.{name}.{uuid.uuid4().hex}"
            with files.open_output_stream(part) as out:
                writer = TokenFileWriter(out)
                while row is not None and writer.ids < file_ids:
                    writer.add(row[0], np.append(encoder(row[1] or ""), np.uint32(end_id)))
                    row = next(rows, None)
                writer.close()
            files.move(part, f"{root}/{name}")
            yield pd.DataFrame({"task": [task], "number": [number], "path": [f"{folder}/{name}"],
                                "n_docs": [len(writer.docs)], "n_ids": [writer.ids]})
            number += 1

    order = ["doc_id", F.xxhash64("text")]
    ranged = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    written = materialize(ranged.mapInPandas(write, "task int, number int, path string, n_docs bigint, n_ids bigint"),
                          "token-files")
    before = Window.orderBy("task", "number")  # one row per file
    return written.select("path", "n_docs", "n_ids", (F.sum("n_ids").over(before) - F.col("n_ids")).alias("start"))


def read_documents(files: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document in ``files`` (path, start), as :func:`write_documents` returns them.

    ``start`` counts the ids of all documents before it; ``ids`` are its own as little-endian unsigned
    32-bit numbers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["start"]):
                store, name = filesystem(path)
                with store.open_input_file(name) as source:
                    rows, held = [], 0
                    for doc_id, start, ids in read_file(source):
                        rows.append((doc_id, before + start, ids.astype("<u4").tobytes()))
                        held += len(ids)
                        if held > BATCH_IDS:
                            yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})

    spread = files.select("path", "start").repartitionByRange(max(1, files.count()), "start")
    return spread.mapInPandas(read, "doc_id bigint, start bigint, ids binary")
