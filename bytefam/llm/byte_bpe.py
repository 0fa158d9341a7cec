"""Byte-level BPE whose text splitting is an automaton run over numpy arrays.

Splitting needs no regular expression. Every code point becomes a symbol (letter, digit, other,
white space before more or before something else, contraction), every symbol is a function from
the automaton's state before it to the state after it, and functions compose associatively. So the
states at all positions come from a scan that composes neighbours, then neighbours of neighbours,
and ends as soon as no composed function depends on the state it starts from, which takes a few
steps whatever the length of the text. Symbols compose to few functions in all, so each has a number
and a table names the composition of any two.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bytefam.llm.blocks import blocks, long_column

# Symbols. SPACE, BREAK: the last white space before a visible character, a blank or another one.
# GAP: any other white space. TAKE1, TAKE2: an apostrophe before one or two letters of a contraction.
# HELD: one of these letters. BEGIN stands before the first code point of a text.
LETTER, DIGIT, OTHER, SPACE, BREAK, GAP, TAKE1, TAKE2, HELD, BEGIN = range(10)
# States: which kind of token the last code point belongs to; AFTER: a contraction has just ended.
IN_LETTERS, IN_DIGITS, IN_OTHER, IN_SPACE, IN_BREAK, IN_GAP, ONE_LEFT, TWO_LEFT, AFTER = range(9)

CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """For each symbol and state before it: the state after it, and whether a token starts at it."""
    after, starts = np.zeros((10, 9), np.uint8), np.ones((10, 9), bool)
    for symbol, state in ((LETTER, IN_LETTERS), (DIGIT, IN_DIGITS), (OTHER, IN_OTHER), (SPACE, IN_SPACE), (BREAK, IN_BREAK), (GAP, IN_GAP), (TAKE1, ONE_LEFT), (TAKE2, TWO_LEFT), (HELD, IN_LETTERS), (BEGIN, AFTER)):
        after[symbol] = state
    after[HELD, ONE_LEFT], after[HELD, TWO_LEFT] = AFTER, ONE_LEFT
    for letter in (LETTER, HELD):
        starts[letter, [IN_LETTERS, IN_SPACE, ONE_LEFT, TWO_LEFT]] = False
    starts[DIGIT, [IN_DIGITS, IN_SPACE]] = False
    for apostrophe in (OTHER, TAKE1, TAKE2):
        starts[apostrophe, [IN_OTHER, IN_SPACE]] = False
        after[apostrophe, [IN_OTHER, IN_SPACE]] = IN_OTHER
    starts[GAP, IN_GAP] = False
    return after, starts


def _compositions(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All functions that those of the symbols compose to, and the number of each pair's composition.

    The symbols' own functions come first, so a symbol is the number of its function.
    """
    functions = [tuple(f) for f in symbols.tolist()]
    for f in functions:  # grows until no composition is new
        for g in functions[: len(symbols)]:
            both = tuple(g[state] for state in f)
            if both not in functions:
                functions.append(both)
    number = {f: k for k, f in enumerate(functions)}
    then = [[number[tuple(g[state] for state in f)] for g in functions] for f in functions]
    return np.array(functions, np.uint8), np.array(then, np.uint8)


STATE_AFTER, TOKEN_STARTS = _automaton()
FUNCTIONS, THEN = _compositions(STATE_AFTER)
#: Whether a function gives different states for different states before it.
DEPENDS = (FUNCTIONS != FUNCTIONS[:, :1]).any(axis=1)


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """LETTER, DIGIT, GAP or OTHER for every code point, from its Unicode category."""
    kinds = {"L": LETTER, "N": DIGIT, "Z": GAP}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    classes[[*range(9, 14), 0x85]] = GAP
    return classes


def token_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions in ``points`` (code points of several texts) where a token starts.

    ``first`` holds the positions at which a text starts.
    """
    n = len(points)
    symbols = code_point_classes()[points]
    last = np.zeros(n + 1, bool)
    last[first] = last[n] = True
    last = last[1:]
    gap = symbols == GAP
    before_visible = gap & np.append(~gap[1:], False) & ~last
    symbols[before_visible] = BREAK
    symbols[before_visible & (points == 32)] = SPACE
    quotes = np.flatnonzero(points == 39)
    ends = np.append(first, n)[np.searchsorted(first, quotes, "right")]
    for letters in CONTRACTIONS:
        size = len(letters)
        fits = quotes + size < ends
        at = quotes[fits]
        match = np.ones(len(at), bool)
        for k, letter in enumerate(letters, 1):
            match &= points[at + k] == ord(letter)
        symbols[at[match]] = TAKE1 if size == 1 else TAKE2
        for k in range(1, size + 1):
            symbols[at[match] + k] = HELD
    # Only contractions depend on the state before them. All other symbols give one state, so the scan
    # goes on just where a function still has several.
    functions = symbols.copy()
    functions[first] = THEN[BEGIN, symbols[first]]
    width = 1
    open_at = np.flatnonzero(DEPENDS[functions])
    while len(open_at):
        functions[open_at] = THEN[functions[open_at - width], functions[open_at]]
        width *= 2
        open_at = open_at[DEPENDS[functions[open_at]]]
    state = np.empty(n, np.uint8)
    state[1:] = FUNCTIONS[functions[:-1], 0]
    state[first] = AFTER
    return np.flatnonzero(TOKEN_STARTS[symbols, state])


class PairMerges(dict):
    """Token ids of text slices, merged once and kept until ``limit`` slices are held."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 400_000) -> None:
        import tiktoken

        super().__init__()
        # Its pattern takes a slice whole, so it merges pairs and splits nothing.
        self.merge = tiktoken.Encoding("pairs", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.limit = limit

    def __missing__(self, piece: bytes) -> list[int]:
        if len(self) >= self.limit:
            self.clear()
        self[piece] = ids = self.merge(piece.decode())
        return ids


@lru_cache(maxsize=2)
def load_ranks(path: str) -> tuple[PairMerges, list[bytes]]:
    """The merge cache and the bytes of each id for a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return PairMerges(ranks), tokens


def split_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions in ``data`` (UTF-8 texts at ``offsets``) where tokens start, and its end."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts = token_starts(points, np.searchsorted(lead, filled)) if len(points) else np.empty(0, np.intp)
    return np.append(lead[starts], len(data))


def encode_slices(data: np.ndarray, offsets: np.ndarray, merges: PairMerges) -> Iterator[tuple[list[int], list[list[int]]]]:
    """For each text: where its slices start in ``data``, and the token ids of each slice."""
    cuts = split_texts(data, offsets)
    raw, at = data.tobytes(), np.searchsorted(cuts, offsets).tolist()
    cuts = cuts.tolist()
    for a, b in zip(at, at[1:], strict=False):
        yield cuts[a:b], [merges[raw[s:e]] for s, e in zip(cuts[a:b], cuts[a + 1 : b + 1], strict=True)]


def encode_texts(data: np.ndarray, offsets: np.ndarray, merges: PairMerges) -> Iterator[list[int]]:
    """Token ids of each text."""
    for _, pieces in encode_slices(data, offsets, merges):
        yield list(chain.from_iterable(pieces))


def decode_ids(ids: list[int], tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


def decode_span(ids: list[int], starts: list[int], firsts: list[int], tokens: list[bytes], start: int, end: int | None) -> bytes:
    """Bytes ``start`` to ``end`` of a text; only the slices that hold them are decoded."""
    if not starts:
        return b""
    end = None if end is None else max(start, end)
    first = bisect_right(starts, start) - 1
    last = len(starts) if end is None else bisect_left(starts, end)
    held = decode_ids(ids[firsts[first] : firsts[last] if last < len(starts) else None], tokens)
    return held[start - starts[first] : None if end is None else end - starts[first]]


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every whole text: doc_id, ids, starts, firsts. A null or empty text has no ids.

    ``starts`` holds the byte at which each slice of the text starts, ``firsts`` the place of its
    first id in ``ids``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, _ = load_ranks(os.fspath(ranks))
        for rows, data, offsets in blocks(batches):
            out: tuple[list, ...] = ([], [], [])
            for begin, (starts, pieces) in zip(offsets.tolist(), encode_slices(data, offsets, merges), strict=False):
                out[0].append(list(chain.from_iterable(pieces)))
                out[1].append([s - begin for s in starts])
                out[2].append(list(accumulate(map(len, pieces), initial=0))[:-1])
            yield pa.record_batch([long_column(rows, "doc_id"), *(pa.array(x, pa.list_(pa.int32())) for x in out)], names=["doc_id", "ids", "starts", "firsts"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, starts array<int>, firsts array<int>")


def decode_documents(encoded: DataFrame, ranks: str, start: int = 0, end: int | None = None) -> DataFrame:
    """The bytes of each encoded text from ``start`` (0 or more) to ``end``: doc_id, ids, decoded."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, tokens = load_ranks(os.fspath(ranks))
        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True)
            texts = [decode_span(ids, starts, firsts, tokens, start, end) for ids, starts, firsts in rows]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids", "starts", "firsts").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def round_trip_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The ids are hashed as decimal numbers joined by commas.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, tokens = load_ranks(os.fspath(ranks))
        for rows, data, offsets in blocks(batches):
            out: tuple[list, ...] = ([], [], [])
            for ids in encode_texts(data, offsets, merges):
                out[0].append(len(ids))
                out[1].append(sha256(",".join(map(str, ids)).encode()).hexdigest())
                out[2].append(sha256(decode_ids(ids, tokens)).hexdigest())
            yield pa.record_batch([long_column(rows, "doc_id"), pa.array(out[0], pa.int64()), *map(pa.array, out[1:])], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
