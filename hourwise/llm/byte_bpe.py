"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

A token sequence is the BPE encoding of its bytes exactly if every two neighbours are the encoding
of theirs. The transducer follows all token sequences that can still satisfy this while it reads a
piece byte by byte, and emits what they have in common. Guesses end with the longest token they
could still become, so the lookahead is bounded. Its subset states are built when first met.
"""

from __future__ import annotations

import base64
import codecs
import functools
import gc
import marshal
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.words import give_back, slabs

# The published split pattern of the rank files: contractions, letters, digits, other signs, space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

# What one process remembers; beyond this it forgets the states that it learnt last, with the same results.
MAX_STATES = 400_000
MAX_PAIRS = 1_000_000
MAX_STRETCHES = 200_000
# The same where other work needs the memory as well.
FEW_STATES = 70_000
FEW_STRETCHES = 100_000
REMEMBERED_CHARS = 48


class Transducer:
    """Encodes pieces of text by the ranks of a byte-level BPE vocabulary.

    A state is the set of token sequences still possible: (tokens not yet emitted, last whole token,
    bytes since) each. States are numbered from 0, the start. They are read only for moves that are
    new and at the end of a piece, and so are kept packed.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.max_states = max_states
        self.first_states = max_states * 3 // 5  # those of common words, which are never forgotten
        self.token = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token[rank] = token
        # Every beginning of a token, with the rank of the token that it is itself, if any.
        self.beginnings: dict[bytes, int | None] = {}
        for token in ranks:
            for k in range(1, len(token) + 1):
                self.beginnings[token[:k]] = None
        self.beginnings |= ranks
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.numbers: dict[bytes, int] = {}
        self.states: list[bytes] = []
        # From state * 256 + byte to the next state; below 0 it is the complement of the next state,
        # and the move emits tokens.
        self.moves: dict[int, int] = {}
        self.emitted: dict[int, tuple[int, ...]] = {}
        self.pairs: dict[int, bool] = {}
        self._state((((), -1, b""),))
        self.kept = (1, 0, 0)

    def _forget(self) -> None:
        """Drop the states and moves learnt last. No older move leads to one of these states."""
        gc.unfreeze()
        for learnt, kept in zip((self.numbers, self.moves, self.emitted), self.kept):
            while len(learnt) > kept:
                learnt.popitem()
        del self.states[len(self.numbers) :]
        self.pairs.clear()

    def _state(self, guesses: tuple) -> int:
        packed = marshal.dumps(guesses, 2)  # version 2 gives equal values equal bytes
        number = self.numbers.get(packed)
        if number is None:
            if len(self.states) == self.first_states:
                self.kept = (self.first_states, len(self.moves), len(self.emitted))
            number = self.numbers[packed] = len(self.states)
            self.states.append(packed)
        return number

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge, the last one, makes ``token``; None for single bytes."""
        if token not in self.halves:
            data, ranks = self.token[token], self.ranks
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 2:
                _, at = min((ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def follows(self, last: int, token: int) -> bool:
        """Whether ``token`` can stand right after ``last`` in an encoding; -1 is the start.

        Takes the merges inside the two tokens back, latest first. The border stands unless the
        parts that face each other would have been merged before the merge just taken back.
        """
        if last < 0:
            return True
        key = last << 32 | token
        if (known := self.pairs.get(key)) is not None:
            return known
        left, right, stands = last, token, True
        before = 1 << 60  # merges of a lower rank than this came earlier
        while True:
            if self.ranks.get(self.token[left] + self.token[right], 1 << 60) < before:
                stands = False
                break
            a, b = self._halves(left), self._halves(right)
            if a is None and b is None:
                break
            # Of equal merges the left one comes first, so it is the later one to take back.
            if b is None or (a is not None and left > right):
                before, left = left, a[1]
            else:
                before, right = right + 1, b[0]
        self.pairs[key] = stands
        return stands

    def _move(self, state: int, byte: int) -> int:
        new, whole = [], None  # the longest beginning first, so that equal states look alike
        sign, beginnings = bytes((byte,)), self.beginnings
        for held, last, since in marshal.loads(self.states[state]):
            since += sign
            if since in beginnings:
                new.append((held, last, since))
                token = beginnings[since]
                if whole is None and token is not None and self.follows(last, token):
                    whole = ((*held, token), token, b"")
        new.append(whole)  # one token sequence always ends here: the encoding of what was read
        common = os.path.commonprefix([held for held, _, _ in new])
        if cut := len(common):
            new = [(held[cut:], last, since) for held, last, since in new]
        move = self._state(tuple(new))
        if common:
            move = ~move
            self.emitted[state << 8 | byte] = common
        self.moves[state << 8 | byte] = move
        return move

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of one piece, in time proportional to its length."""
        if len(self.states) > self.max_states or len(self.pairs) > MAX_PAIRS:
            self._forget()
        state, out, moves = 0, [], self.moves
        for byte in piece:
            move = moves.get(state << 8 | byte)
            if move is None:
                move = self._move(state, byte)
            if move < 0:
                out += self.emitted[state << 8 | byte]
                move = ~move
            state = move
        return out + list(marshal.loads(self.states[state])[-1][0])


# A space before another white space or the end belongs to what precedes it.
_OPEN_SPACE = re.compile(r" (?:\s|$)")


class Encoder:
    """Encodes whole texts; remembers the short stretches between spaces that it has met."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES, max_stretches: int = MAX_STRETCHES):
        self.transducer = Transducer(ranks, max_states)
        self.max_stretches = max_stretches
        self.pieces = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(text):
            data = piece.encode()
            whole = self.transducer.ranks.get(data)
            ids += self.transducer.encode(data) if whole is None else (whole,)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _stretch(self, stretch: str) -> bytes:
        packed = self.older.get(stretch) or self._encode(" " + stretch)
        if len(stretch) <= REMEMBERED_CHARS:
            if len(self.known) >= self.max_stretches:  # those not met again are forgotten next time
                self.older, self.known = self.known, {}
            self.known[stretch] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers.

        No piece of the split pattern crosses the place before a space that another sign follows,
        so the text can be cut there first.
        """
        if _OPEN_SPACE.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        known = self.known
        return self._encode(first) + b"".join([known.get(stretch) or self._stretch(stretch) for stretch in rest])


def decoded(tokens: Iterable[np.ndarray], token_bytes: Callable[[int], bytes]) -> Iterator[str]:
    """Decode a stream of id blocks to text as it arrives.

    An incremental UTF-8 state machine holds back a character whose bytes are split between
    tokens or blocks. Bytes that are no UTF-8 become U+FFFD.
    """
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for block in tokens:
        yield utf8.decode(b"".join(map(token_bytes, block.tolist())))
    yield utf8.decode(b"", final=True)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@functools.lru_cache(maxsize=2)
def token_table(rank_data: bytes) -> list[bytes]:
    """The bytes of each token id."""
    ranks = parse_ranks(rank_data)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


@functools.lru_cache(maxsize=2)
def encoder_of(rank_data: bytes, small: bool = False) -> Encoder:
    """One encoder per process and vocabulary, so that tasks share what it has learnt."""
    return Encoder(parse_ranks(rank_data), *((FEW_STATES, FEW_STRETCHES) if small else ()))


def _encoding(rank_data, release: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text) to (id, n_tokens, ids)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(rank_data.value, release)
        for batch in batches:
            for row, stop in slabs(batch.column(1)):
                part = batch.slice(row, stop - row)
                ids = [encoder.encode(text.as_py() or "") for text in part.column(1)]
                gc.freeze()  # what the encoder remembers need not be searched for garbage
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), counts, pa.array(ids, pa.binary())], ["id", "n_tokens", "ids"])
                del part, ids, counts
                pa.default_memory_pool().release_unused()  # what was written needs no room beside the states
            del batch  # before the next one is read
        if release:
            del encoder
            encoder_of.cache_clear()
            gc.unfreeze()
            gc.collect()
            give_back()

    return run


def _decoding(rank_data, ids_col: str, text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the text of ``ids_col`` as the last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = token_table(rank_data.value).__getitem__
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col))
            texts = [
                "".join(decoded((block[i : i + 65_536] for i in range(0, len(block), 65_536)), token_bytes))
                for block in (np.frombuffer(x.as_buffer() or b"", "<u4") for x in ids)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return run


def encode(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rank_path: str | None = None,
    with_text: bool = False,
    release: bool = False,
) -> DataFrame:
    """(id_col, n_tokens, ids) for every row of ``docs``; ids is the binary of 32-bit token ids.

    Each match of the split pattern is encoded separately, without special tokens. Null texts are
    empty and have no tokens. Ids of documents are passed on as they are, nulls and repeats included.
    ``with_text`` adds the column text, decoded again from the ids in the same pass.
    ``release`` is for applications whose workers do other work as well: the encoder remembers less, and
    its memory is freed after each task, so that each learns its states anew.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    encoding, decoding = _encoding(ranks, release), _decoding(ranks, "ids", "text")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, ids binary"
    if with_text:
        found = texts.mapInArrow(lambda batches: decoding(encoding(batches)), f"{schema}, text string")
    else:
        found = texts.mapInArrow(encoding, schema)
    return found.withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, ids_col: str = "ids", text_col: str = "text", rank_path: str | None = None) -> DataFrame:
    """``tokens`` with ``text_col`` added (or replaced): the text of the token ids in ``ids_col``.

    Null ids give an empty text.
    """
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    kept = tokens.select(*(c for c in tokens.columns if c != text_col))
    return kept.mapInArrow(_decoding(ranks, ids_col, text_col), kept.withColumn(text_col, F.lit("")).schema)
