"""Packing token ids into rows of equal length for training.

Documents longer than a row are cut into pieces without loss. Best-fit decreasing puts each piece
into the fullest row that still has room for it; a segment tree over the free room finds that row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.byte_bpe import MAX_STRETCHES, SPLIT, Encoder, parse_ranks, read_ranks
from hourwise.llm.words import gathered

ROW_TOKENS = 2048
# Text whose documents are packed together; bounds the memory of a task.
CHUNK_BYTES = 16_000_000


class _LibraryEncoder(Encoder):
    """Remembers stretches like its parent, and leaves new ones to the tiktoken library."""

    def __init__(self, rank_data: bytes):
        self.known, self.older, self.max_stretches = {}, {}, MAX_STRETCHES
        ranks = parse_ranks(rank_data)
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, text: str) -> bytes:
        return np.array(self.library.encode_ordinary(text), "<u4").tobytes()


class _Room:
    """Open rows by free room: a segment tree of counts over 0 to ``size`` free places."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, free: int, change: int) -> None:
        at = free + self.leaves
        while at:
            self.count[at] += change
            at >>= 1

    def put(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._add(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The row with the least room that is enough, and that room."""
        at, count = need + self.leaves, self.count
        if not count[at]:
            while at > 1 and (at & 1 or not count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if count[2 * at] else 2 * at + 1
        free = at - self.leaves
        self._add(free, -1)
        return self.rows[free].pop(), free


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each at most ``size``) per packed row."""
    room, rows = _Room(size), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        row, free = room.take(need) or (len(rows), size)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if free > need:
            room.put(row, free - need)
    return rows


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_tokens: int = ROW_TOKENS,
    end_token: int = 50256,
    rank_path: str | None = None,
) -> DataFrame:
    """Packed rows: (token_ids, segment_ends, position_resets, doc_ids, doc_starts).

    ``token_ids`` is the binary of ``row_tokens`` unsigned 32-bit integers, filled up with
    ``end_token``, which also ends every document. ``segment_ends`` are the cumulative lengths from 0,
    and positions restart at ``position_resets``. Segment i holds the tokens of document
    ``doc_ids[i]`` from its token ``doc_starts[i]`` on. Null and empty texts are just an end token.
    Documents are packed with others of the same task, so no text is shuffled; ids of documents
    may be null or repeated.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    end = np.array([end_token], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _LibraryEncoder(ranks.value)
        for table in gathered(batches, "text", CHUNK_BYTES):
            ids = table.column("id").to_pylist()
            tokens = [encoder.encode(text or "") + end for text in table.column("text").to_pylist()]
            pieces = [(doc, at) for doc, data in enumerate(tokens) for at in range(0, len(data) // 4, row_tokens)]
            lengths = np.array([min(row_tokens, len(tokens[doc]) // 4 - at) for doc, at in pieces])
            rows = best_fit(lengths, row_tokens)
            for first in range(0, len(rows), 500):
                out: dict[str, list] = {name: [] for name in ("token_ids", "segment_ends", "position_resets", "doc_ids", "doc_starts")}
                for row in rows[first : first + 500]:
                    held = [pieces[i] for i in row]
                    ends = [0, *np.cumsum(lengths[row]).tolist()]
                    data = b"".join(tokens[doc][4 * at : 4 * (at + row_tokens)] for doc, at in held)
                    out["token_ids"].append(data + end * (row_tokens - ends[-1]))
                    out["segment_ends"].append(ends)
                    out["position_resets"].append(ends[:-1])
                    out["doc_ids"].append([ids[doc] for doc, _ in held])
                    out["doc_starts"].append([at for _, at in held])
                kinds = (pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], list(out))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "token_ids binary, segment_ends array<int>, position_resets array<int>, doc_ids array<long>, doc_starts array<long>")
