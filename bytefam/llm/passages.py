"""Passages that repeat across documents with small changes, found by collinear chaining.

Five-word shingles that several documents share are seeds. Each seed of a text is matched with the
smallest document that has it and with the one next before the text's own. So a passage in very many
documents gives two matches for each copy and no pairs among copies, and a phrase that stands in some
other document too does not hide where the passage around it comes from. The matches of two texts are
chained in order with a cost for gaps, each chain is aligned word by word where its matches leave
gaps, and its parts that are alike enough by themselves are the passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bytefam.llm.blocks import LOWER, blocks, mix, sorted_groups, word_hashes, words
from bytefam.llm.text_groups import BLOCK, SENT_BITS, SENT_BYTES, by_part, deal, key_parts, known_keys, pack, shared_keys, table_of, unpack, write_groups

SHINGLE = 5
#: Words beyond a chain that may still belong to its passage.
MARGIN = 50
#: Cost of a word between two matches, in either text, where a match counts one.
GAP_COST = 0.05
#: Score of a part that is no passage.
NEVER = -(1 << 62)
#: Places of one seed that a group of texts sends to be matched elsewhere; later ones are matched in the group.
SENT_PLACES = 8

PLACE = {"groups": "i4", "rows": "i8", "at": "i4"}
SEED = PLACE | {"docs": "i8", "keys": "u4"}
MATCH = PLACE | {"other_groups": "i4", "other_rows": "i8", "apart": "i4"}
PASSAGE = "text_group int, row_id long, doc_id long, first_word int, last_word int, source_doc_id long, source_first_word int, matched_words int, similarity double"


def seeds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of several texts: text number, key and first word (counted within the text)."""
    plain = LOWER[data]
    starts, ends = words(plain, offsets)
    if len(starts) < SHINGLE:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    text = np.searchsorted(offsets, starts, "right") - 1
    word = word_hashes(plain, starts, ends)
    key = np.zeros(len(word) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        key = key * np.uint64(0x9E3779B97F4A7C15) + word[k : len(word) - SHINGLE + 1 + k]
    key = mix(key)
    # A shingle that runs into the next text is no seed.
    at = np.flatnonzero(text[: len(key)] == text[SHINGLE - 1 :])
    return text[at], key[at], at - np.searchsorted(text, text[at])


def earlier_places(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of places with the same key: each place, and an earlier document's first one.

    ``found`` is sorted by key, document, row and place. A place is paired with the smallest document
    that has the key and with the one next before its own.
    """
    keys, docs = found["keys"], found["docs"]
    new_key = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    new_doc = new_key | np.append(True, docs[1:] != docs[:-1])[: len(keys)]
    every = np.arange(len(keys))
    lead = np.maximum.accumulate(np.where(new_key, every, 0))
    own = np.maximum.accumulate(np.where(new_doc, every, 0))
    # Where the document before one's own begins.
    starts = np.flatnonzero(new_doc)
    before = np.append(0, starts[:-1])[np.cumsum(new_doc) - 1] if len(starts) else starts
    copy, second = own > lead, (own > lead) & (before > lead)
    return np.append(every[copy], every[second]), np.append(lead[copy], before[second])


def join_runs(found: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Join matches of the same two texts that follow each other at the same distance.

    Returns the first match of each run by text, other text and place, and how many matches it has.
    """
    order = np.lexsort((found["at"], found["apart"], found["other_rows"], found["rows"]))
    found = {c: v[order] for c, v in found.items()}
    follows = found["at"][1:] - found["at"][:-1] <= 1
    for c in ("rows", "other_rows", "apart"):
        follows &= found[c][1:] == found[c][:-1]
    first = np.flatnonzero(np.append(True, ~follows))
    sizes = found["at"][np.append(first[1:], len(order)) - 1] - found["at"][first] + 1
    found = {c: v[first] for c, v in found.items()}
    order = np.lexsort((found["apart"], found["at"], found["other_rows"], found["rows"]))
    return {c: v[order] for c, v in found.items()}, sizes[order]


class BestBefore:
    """A Fenwick tree: the highest value put at any place up to a given one."""

    def __init__(self, size: int) -> None:
        self.best: list[tuple[float, int]] = [(float("-inf"), -1)] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            if self.best[place] < value:
                self.best[place] = value
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found = self.best[0]
        while place > 0:
            found = max(found, self.best[place])
            place &= place - 1
        return found


def chain(at: np.ndarray, other: np.ndarray, sizes: np.ndarray, longest_gap: int = 50) -> list[list[int]]:
    """Link runs of matches of two texts into chains that rise in both.

    Run ``i`` has ``sizes[i]`` matches, the first at words ``at[i]`` and ``other[i]``; runs come by
    ``at``. The score of a run is its matches plus the best score of a run before it in both texts,
    less the cost of all words between them. Runs may overlap by less than a shingle, as they do
    around a repeated word. Finished chains are cut at gaps over ``longest_gap`` words, so what lies
    far apart is judged by itself.
    """
    if len(at) == 1:
        return [[0]]
    xs, ys, ns = at.tolist(), other.tolist(), sizes.tolist()
    ends = other + sizes - SHINGLE
    places = np.unique(ends)
    rank, reach = np.searchsorted(places, ends).tolist(), np.searchsorted(places, other, "right").tolist()
    waiting = np.argsort(at + sizes, kind="stable").tolist()
    tree, score, before, ready = BestBefore(len(places)), [0.0] * len(xs), [-1] * len(xs), 0
    for i, (x, y, n) in enumerate(zip(xs, ys, ns, strict=True)):
        # Runs that end before this one begins and were scored already.
        while ready < len(waiting) and waiting[ready] < i and xs[waiting[ready]] + ns[waiting[ready]] - SHINGLE <= x:
            k = waiting[ready]
            tree.put(rank[k], (score[k] + GAP_COST * (xs[k] + ys[k] + 2 * ns[k]), k))
            ready += 1
        best, k = tree.up_to(reach[i])
        gain = best - GAP_COST * (x + y)
        score[i], before[i] = (n + gain, k) if gain > 0 and xs[k] < x and ys[k] < y else (float(n), -1)
    used, chains = [False] * len(xs), []
    for i in sorted(range(len(xs)), key=score.__getitem__, reverse=True):
        links: list[int] = []
        while i >= 0 and not used[i]:
            used[i] = True
            if links and max(xs[links[-1]] - xs[i], ys[links[-1]] - ys[i]) - ns[i] > longest_gap:
                chains.append(links[::-1])
                links = []
            links.append(i)
            i = before[i]
        if links:
            chains.append(links[::-1])
    return chains


def word_runs(at: np.ndarray, other: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The words that the runs of a chain cover, as rows (first word in both texts, words), without overlaps."""
    runs: list[tuple[int, int, int]] = []
    for x, y, n in zip(at.tolist(), other.tolist(), (sizes + SHINGLE - 1).tolist(), strict=True):
        over = max(runs[-1][0] + runs[-1][2] - x, runs[-1][1] + runs[-1][2] - y, 0) if runs else 0
        if n > over:
            runs.append((x + over, y + over, n - over))
    return np.array(runs, np.int32)


def diagonal_runs(a: np.ndarray, b: np.ndarray, i: int = 0, j: int = 0) -> list[tuple[int, int, int]]:
    """Runs of words that are equal at the same places: first word in both (from ``i`` and ``j``) and length."""
    n = min(len(a), len(b))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], a[:n] == b[:n], [False]]))).tolist()
    return [(i + x, j + x, y - x) for x, y in zip(edges[::2], edges[1::2], strict=True)]


def aligned_runs(a: np.ndarray, b: np.ndarray, i: int = 0, j: int = 0, context: int = SHINGLE, step: int = 64) -> list[tuple[int, int, int]]:
    """Runs of equal words of two chained stretches, aligned piece by piece.

    Equal words are skipped at once. Where the stretches part, they go on from the nearest place
    within ``step`` words where ``context`` words in a row agree again; what lies before it is
    aligned by two words in a row.
    """
    x = y = 0
    runs = []
    while x < len(a) and y < len(b):
        n, run = min(len(a) - x, len(b) - y), 0
        while run < n:
            unlike = np.flatnonzero(a[x + run : x + min(n, run + 1024)] != b[y + run : y + min(n, run + 1024)])
            if len(unlike):
                run += int(unlike[0])
                break
            run = min(n, run + 1024)
        if run:
            runs.append((i + x, j + y, run))
            x, y = x + run, y + run
        mine, other = a[x : x + step], b[y : y + step]
        if not len(mine) or not len(other):
            break
        agree = mine[:, None] == other
        for _ in range(context - 1):
            agree = agree[:-1, :-1] & agree[1:, 1:]
        rows, columns = np.nonzero(agree)
        nearest = int((rows + columns).argmin()) if len(rows) else -1
        right, down = (int(rows[nearest]), int(columns[nearest])) if len(rows) else (len(mine), len(other))
        if context > 2:
            runs += aligned_runs(mine[:right], other[:down], i + x, j + y, 2, step)
        else:
            runs += diagonal_runs(mine[:right], other[:down], i + x, j + y)
        x, y = x + right, y + down
    return runs


def align(a: np.ndarray, b: np.ndarray, head: tuple[int, int], tail: tuple[int, int]) -> np.ndarray:
    """Align two word lists from ``head`` to ``tail``, and what lies before and after.

    Returns the runs of equal words: first word in both and length.
    """
    before = aligned_runs(a[: head[0]][::-1], b[: head[1]][::-1])
    runs = [(head[0] - i - n, head[1] - j - n, n) for i, j, n in reversed(before)]
    runs += aligned_runs(a[head[0] : tail[0]], b[head[1] : tail[1]], *head)
    return np.array(runs + aligned_runs(a[tail[0] :], b[tail[1] :], *tail), np.int64).reshape(-1, 3)


def alike_parts(runs: np.ndarray, least_words: int, similarity: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Parts of an alignment that are long and alike enough by themselves.

    Of all such parts the one with the most equal words, less the others in it, comes first; the
    rest on both sides is searched again. Yields the first word and the end in both, and how many
    words match.
    """
    waiting = [runs]
    while waiting:
        runs = waiting.pop()
        if not len(runs) or runs[-1, 0] + runs[-1, 2] - runs[0, 0] < least_words:
            continue
        first, second, length = runs.T
        total = np.append(0, np.cumsum(length))
        best = (NEVER, 0, 0)
        rows = max(1, (1 << 20) // len(runs))
        for start in range(0, len(runs), rows):
            own = slice(start, start + rows)
            wide = first + length - first[own, None]
            size = np.maximum(wide, second + length - second[own, None])
            matched = total[1:] - total[:-1][own, None]
            score = np.where((wide >= least_words) & (matched >= similarity * size), 2 * matched - size, NEVER)
            at = int(score.argmax())
            best = max(best, (int(score.flat[at]), start + at // len(runs), at % len(runs)))
        score, i, j = best
        if score > NEVER:
            yield int(first[i]), int(first[j] + length[j]), int(second[i]), int(second[j] + length[j]), int(total[j + 1] - total[i])
            waiting += [runs[:i], runs[j + 1 :]]


def between(starts: np.ndarray, sizes: np.ndarray, margin: int, count: int) -> tuple[np.ndarray, int]:
    """Numbers of the words of a text that a chain's runs leave out, with a margin on both sides, and the size of the first."""
    begins = np.append(max(0, int(starts[0]) - margin), starts + sizes)
    ends = np.append(starts, min(count, int(starts[-1] + sizes[-1]) + margin))
    return np.concatenate([np.arange(a, b) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]), int(ends[0] - begins[0])


def fill_runs(gaps: np.ndarray, head: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A chain's stretch of text: the words between its runs, and for each run numbers that no word has.

    Both texts get the same numbers, so the runs are equal without their words having been sent.
    """
    total = np.cumsum(sizes)
    at = head + np.append(0, np.cumsum(starts[1:] - starts[:-1] - sizes[:-1]))
    return np.insert(gaps.astype(np.uint64), np.repeat(at, sizes), np.arange(int(total[-1]), dtype=np.uint64) + np.uint64(1 << 32))


def binary(columns: dict[str, str]) -> str:
    return ", ".join(f"{c} binary" for c in columns)


def find_passages(texts: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``least_words`` words that a smaller document holds too.

    ``texts`` comes from :func:`write_groups`. Two passages count when at least ``similarity`` of
    the longer one's words align. Returns one row per copy and source: text_group and row_id (of the
    copy), doc_id, first_word, last_word (its end), source_doc_id, source_first_word, matched_words
    and similarity. Words are runs of anything but ASCII white space, with A-Z in lower case. Texts
    without words and empty tables give no rows; rows with one doc_id are not compared.
    """
    parts = key_parts(texts)
    columns = SEED | MATCH
    sent = pa.schema([("part", pa.int32()), ("n", pa.int32()), *((c, pa.binary()) for c in columns)])
    fields = f"part int, n int, {binary(columns)}"

    def packed(part: int, found: dict[str, np.ndarray], x: np.ndarray, kinds: dict[str, str]) -> tuple:
        return part, len(x), *(pack(found[c][x], kinds[c]) if c in kinds else None for c in columns)

    def pairs_of(found: dict[str, np.ndarray], mine: np.ndarray, other: np.ndarray) -> dict[str, np.ndarray]:
        pairs = {c: found[c][mine] for c in PLACE} | {f"other_{c}": found[c][other] for c in ("groups", "rows")}
        return pairs | {"apart": (found["at"][other].astype(np.int64) - found["at"][mine]).astype(np.int32)}

    def deal_pairs(pairs: dict[str, np.ndarray]) -> Iterator[tuple]:
        """Matches dealt out by the two texts they belong to."""
        order = np.lexsort((pairs["at"], pairs["other_rows"], pairs["rows"]))
        pairs = {c: v[order] for c, v in pairs.items()}
        both = mix(pairs["rows"].astype(np.uint64) * np.uint64(3) + mix(pairs["other_rows"].astype(np.uint64)))
        return (packed(part, pairs, x, MATCH) for part, x in deal(both, parts))

    def in_order(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        order = np.lexsort((found["at"], found["rows"], found["docs"], found["keys"]))
        return {c: v[order] for c, v in found.items()}

    def cut_seeds(group: pa.Table, shared: pa.Table) -> pa.Table:
        known, out, held, size = known_keys(shared, parts), [], [], 0

        def send() -> None:
            found = in_order({c: np.concatenate([h[c] for h in held]) for c in held[0]})
            every = np.arange(len(found["keys"]))
            new = np.append(True, found["keys"][1:] != found["keys"][:-1])
            late = every - np.maximum.accumulate(np.where(new, every, 0)) >= SENT_PLACES
            mine, other = earlier_places(found)
            out.extend(deal_pairs(pairs_of(found, mine[late[mine]], other[late[mine]])))
            early = np.flatnonzero(~late)
            early = early[np.lexsort((found["at"][early], found["rows"][early]))]
            keys = found["keys"][early]
            short = found | {"keys": (found["keys"] & np.uint64((1 << SENT_BITS) - 1)).astype(np.uint32)}
            out.extend(packed(part, short, early[x], SEED) for part, x in deal(keys, parts))
            held.clear()

        for rows, data, offsets in blocks(group.to_batches(), size=BLOCK) if shared.num_rows else ():
            text, keys, at = seeds(data, offsets)
            chosen = known(keys)[0]
            if chosen.any():
                text = text[chosen]
                held.append({"groups": rows.column("text_group").to_numpy()[text], "rows": rows.column("row_id").to_numpy()[text], "docs": rows.column("rank").to_numpy()[text], "at": at[chosen], "keys": keys[chosen]})
            size += len(data)
            if size > SENT_BYTES and held:
                send()
                size = 0
        if held:
            send()
        return table_of(out, sent)

    def match_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Match the seeds of each part; matches found before pass through. Those of several parts are sent together."""
        held: list[dict[str, np.ndarray]] = []

        def send() -> list[pa.RecordBatch]:
            pairs = {c: np.concatenate([h[c] for h in held]) for c in held[0]}
            held.clear()
            return table_of(list(deal_pairs(pairs)), sent).to_batches()

        for table in sorted_groups(batches, ["part"]):
            done = pc.is_null(table["keys"])
            yield from table.filter(done).to_batches()
            found = in_order(unpack(SEED, table.filter(pc.invert(done))))
            held.append(pairs_of(found, *earlier_places(found)))
            if sum(len(h["at"]) for h in held) > SENT_BYTES // 16:
                yield from send()
        if held:
            yield from send()

    asked = pa.schema([("text_group", pa.int32()), ("side", pa.int32()), ("mine", pa.int64()), ("other", pa.int64()), ("margin", pa.int32()), ("runs", pa.binary())])

    def chain_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ask both texts of each long enough chain for the words between its runs."""
        for table in sorted_groups(batches, ["part"]):
            found, sizes = join_runs(unpack(MATCH, table))
            new = (found["rows"][1:] != found["rows"][:-1]) | (found["other_rows"][1:] != found["other_rows"][:-1])
            cuts = np.flatnonzero(np.concatenate([[True], new, [True]]))
            at, out = found["at"].astype(np.int64), []
            other = at + found["apart"]
            # A passage of full length holds at least two seeds, some way apart.
            wide = (np.add.reduceat(sizes, cuts[:-1]) > 1) & (np.maximum.reduceat(at + sizes, cuts[:-1]) - at[cuts[:-1]] > least_words // 4)
            for a, b in zip(cuts[:-1][wide].tolist(), cuts[1:][wide].tolist(), strict=True):
                for links in chain(at[a:b], other[a:b], sizes[a:b]):
                    runs = word_runs(*(v[a:b][links] for v in (at, other, sizes)))
                    if runs[-1, 0] + runs[-1, 2] - runs[0, 0] - SHINGLE + 1 > least_words // 4:
                        # A single run of full length is a passage as it is.
                        margin = 0 if len(runs) == 1 and runs[0, 2] >= least_words else MARGIN
                        texts = int(found["rows"][a]), int(found["other_rows"][a])
                        out += [(int(found[c][a]), side, *texts, margin, runs.tobytes()) for side, c in enumerate(("groups", "other_groups"))]
            yield from table_of(out, asked).to_batches()

    answers = pa.schema([("side", pa.int32()), ("mine", pa.int64()), ("other", pa.int64()), ("runs", pa.binary()), ("text_group", pa.int32()), ("doc_id", pa.int64()), ("head", pa.int32()), ("words", pa.binary())])

    def answer(group: pa.Table, asks: pa.Table) -> pa.Table:
        """The words that chains ask for, as hashes."""
        row = pc.if_else(pc.equal(asks["side"], 0), asks["mine"], asks["other"]).to_numpy()
        order, out = np.argsort(row, kind="stable"), []
        row = row[order]
        asks = asks.take(pa.array(order)).to_pylist()
        for rows, data, offsets in blocks(group.to_batches(), size=BLOCK) if asks else ():
            ids, docs = rows.column("row_id").to_numpy(), rows.column("doc_id").cast(pa.int64()).to_pylist()
            low, high = np.searchsorted(row, ids), np.searchsorted(row, ids, "right")
            if (high == low).all():
                continue
            plain = LOWER[data]
            starts, ends = words(plain, offsets)
            word, begin = word_hashes(plain, starts, ends).astype(np.uint32), np.searchsorted(starts, offsets)
            for text in np.flatnonzero(high > low).tolist():
                own = word[begin[text] : begin[text + 1]]
                for ask in asks[low[text] : high[text]]:
                    runs = np.frombuffer(ask["runs"], np.int32).reshape(-1, 3)
                    left, head = between(runs[:, ask["side"]], runs[:, 2], ask["margin"], len(own))
                    out.append((ask["side"], ask["mine"], ask["other"], ask["runs"], ask["text_group"], docs[text], head, own[left].tobytes()))
        return table_of(out, answers)

    passage = pa.schema([("text_group", pa.int32()), ("row_id", pa.int64()), ("doc_id", pa.int64()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("source_doc_id", pa.int64()), ("source_first_word", pa.int32()), ("matched_words", pa.int32()), ("similarity", pa.float64())])

    def align_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row_id, packed_runs, *sides in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs = np.frombuffer(packed_runs, np.int32).reshape(-1, 3).astype(np.int64)
                a, b = (fill_runs(np.frombuffer(s["words"], np.uint32), s["head"], runs[:, k], runs[:, 2]) for k, s in enumerate(sides))
                mine, source = sides
                heads = mine["head"], source["head"]
                tails = tuple(head + int(runs[-1, k] + runs[-1, 2] - runs[0, k]) for k, head in enumerate(heads))
                start, other_start = (int(runs[0, k]) - head for k, head in enumerate(heads))
                for a0, a1, b0, b1, matched in alike_parts(align(a, b, heads, tails), least_words, similarity):
                    out.append((mine["text_group"], row_id, mine["doc_id"], start + a0, start + a1, source["doc_id"], other_start + b0, matched, matched / max(a1 - a0, b1 - b0)))
            yield from table_of(out, passage).to_batches()

    by_group = texts.select("text_group", "row_id", "doc_id", "rank", "text").groupBy("text_group")
    shared = shared_keys(texts, lambda data, offsets: seeds(data, offsets)[:2], parts)
    found = by_group.cogroup(shared.groupBy("text_group")).applyInArrow(cut_seeds, fields)
    matched = by_part(found, parts).mapInArrow(match_seeds, fields)
    asks = by_part(matched, parts).mapInArrow(chain_pairs, "text_group int, side int, mine long, other long, margin int, runs binary")
    sides = by_group.cogroup(asks.groupBy("text_group")).applyInArrow(answer, "side int, mine long, other long, runs binary, text_group int, doc_id long, head int, words binary")
    side = F.struct("text_group", "doc_id", "head", "words")
    both = [F.max(F.when(F.col("side") == k, side)).alias(f"side_{k}") for k in (0, 1)]
    return sides.groupBy("mine", "other", "runs").agg(*both).select("mine", "runs", "side_0", "side_1").mapInArrow(align_chains, PASSAGE)


def cut_words(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, owners: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The texts of ``rows`` without the words from ``first`` to ``last`` of the rows ``owners`` (sorted)."""
    ids = rows.column("row_id").to_numpy()
    low, high = np.searchsorted(owners, ids), np.searchsorted(owners, ids, "right")
    counts = high - low
    mine = np.concatenate([np.arange(a, b) for a, b in zip(low.tolist(), high.tolist(), strict=True)]).astype(np.int64)
    starts, ends = words(data, offsets)
    base = np.repeat(np.searchsorted(starts, offsets[:-1]), counts)
    begins = np.maximum(np.append(0, ends)[base + first[mine]], np.repeat(offsets[:-1], counts))
    change = np.bincount(begins, minlength=len(data) + 1)
    if len(mine):
        change = change - np.bincount(ends[base + last[mine] - 1], minlength=len(data) + 1)
    left = np.cumsum(change[:-1]) == 0
    kept = np.append(0, np.cumsum(left))[offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(rows.num_rows, pa.py_buffer(kept), pa.py_buffer(data[left])).cast(pa.string())


def cut_passages(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """``texts`` without the words of ``passages``; white space before a cut word goes with it.

    Only the passages' places travel to the groups of texts. All other text and columns stay.
    """
    schema = T.StructType([f for f in texts.schema if f.name not in ("text_group", "row_id", "rank")])

    def cut(group: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("row_id")
        spans = [found[c].to_numpy() for c in ("row_id", "first_word", "last_word")]
        out = []
        for rows, data, offsets in blocks(group.to_batches()):
            text = cut_words(rows, data, offsets, *spans)
            out.append(pa.record_batch([text if name == "text" else rows.column(name) for name in schema.names], names=schema.names))
        return pa.Table.from_batches(out)

    places = passages.select("text_group", "row_id", "first_word", "last_word")
    return texts.groupBy("text_group").cogroup(places.groupBy("text_group")).applyInArrow(cut, schema)


def remove_passages(docs: DataFrame, folder: str, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """All rows and columns of ``docs``, their texts without the passages that a smaller document holds.

    ``folder`` is new, on shared storage. A null text becomes empty. Columns may have any names.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*others) if others else F.lit(None).cast("int")
    texts = write_groups(docs.select("doc_id", "text", rest.alias("rest")), folder)
    cut = cut_passages(texts, find_passages(texts, least_words, similarity))
    return cut.select(*(c if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in docs.columns))
