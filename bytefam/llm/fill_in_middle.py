"""Fill-in-the-middle training texts: documents cut in three at line ends and put in another order.

All steps are Arrow kernels over whole batches. Texts are split into lists of lines, the lists are
flattened with the number of the text each line comes from, lines are filtered by the part they
belong to, and each part's lines are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bytefam.llm.blocks import blocks, long_column

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
#: The parts of a text in the order in which each form writes them.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_FORMED = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.large_string())])


def draws(doc_ids: pa.Array, seed: int) -> np.ndarray:
    """Four random 32-bit numbers for each document, the same wherever and whenever it is read."""
    names = [f"{seed}:{'' if i is None else i}".encode() for i in doc_ids.to_pylist()]
    return np.frombuffer(b"".join(sha256(n).digest()[:16] for n in names), ">u4").reshape(-1, 4).astype(np.int64)


def lines_of(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lines of all texts with their line ends, the text each belongs to and how many each text has."""
    split = pc.split_pattern(texts, "\n")
    values, parents = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    last = np.append(parents[1:] != parents[:-1], True)[: len(parents)]
    ended = pc.binary_join_element_wise(values, pc.if_else(pa.array(last), "", "\n").cast(pa.large_string()), pa.scalar("", pa.large_string()))
    # What follows the last line end is a line only if it holds anything.
    real = pc.greater(pc.binary_length(ended), 0)
    parents = parents[real.to_numpy(zero_copy_only=False)]
    return ended.filter(real), parents, np.bincount(parents, minlength=len(texts))


def join_lines(lines: pa.Array, parents: np.ndarray, chosen: np.ndarray, texts: int) -> pa.Array:
    """The chosen lines of each text as one string."""
    offsets = np.append(0, np.cumsum(np.bincount(parents[chosen], minlength=texts))).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), lines.filter(pa.array(chosen))), pa.scalar("", pa.large_string()))


def concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*(pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in parts), pa.scalar("", pa.large_string()))


def form_batch(doc_ids: pa.Array, texts: pa.LargeStringArray, seed: int, changed: int, suffix_first: int) -> pa.RecordBatch:
    lines, parents, counts = lines_of(texts)
    h = draws(doc_ids, seed)
    first, second = np.sort(h[:, :2] % (counts[:, None] + 1), axis=1).T
    ordinal = np.arange(len(parents)) - (np.cumsum(counts) - counts)[parents]
    role = (ordinal >= first[parents]).astype(np.int8) + (ordinal >= second[parents])
    prefix, middle, suffix = (join_lines(lines, parents, role == r, len(texts)) for r in range(3))
    parts = {PREFIX: prefix, SUFFIX: suffix, MIDDLE: middle}
    marked = pc.match_substring_regex(texts, "|".join(MARKS)).to_numpy(zero_copy_only=False)
    plain = pa.array((counts == 0) | marked | (h[:, 2] % 100 >= changed))
    form = pc.if_else(plain, "plain", pc.if_else(pa.array(h[:, 3] % 100 < suffix_first), "spm", "psm"))
    written = {name: concat(*(x for mark in order for x in (mark, parts[mark]))) for name, order in ORDERS.items()}
    output = pc.if_else(plain, texts, pc.if_else(pc.equal(form, "spm"), written["spm"], written["psm"]))
    nothing = pa.scalar(None, pa.int64())
    sizes = [pc.if_else(plain, nothing, pc.utf8_length(x).cast(pa.int64())) for x in (prefix, middle)]
    return pa.RecordBatch.from_arrays([doc_ids, pa.array(counts), form, *sizes, output], schema=_FORMED)


def fill_in_middle(docs: DataFrame, seed: int = 7, changed: int = 100, suffix_first: int = 50) -> DataFrame:
    """Each document with its middle lines moved to the end, behind marks.

    Two cuts between lines, drawn from the doc_id and ``seed``, make a prefix, a middle and a suffix;
    any of them may be empty. ``changed`` percent of the documents are rewritten, ``suffix_first``
    percent of these with the suffix in front (form spm), the others as psm. A text that is empty or
    null, or that holds one of the marks, stays as it is (form plain), so each output leads back to
    one text. Returns one row per input row: doc_id, n (lines), form, prefix_chars, middle_chars
    (code points; null if plain) and output. A null doc_id draws like an empty one, and repeated
    rows give equal results.
    """

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            texts = pa.LargeStringArray.from_buffers(rows.num_rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
            yield form_batch(long_column(rows, "doc_id"), texts, seed, changed, suffix_first)

    return docs.select("doc_id", "text").mapInArrow(form, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_batch(forms: pa.Array, outputs: pa.Array) -> pa.Array:
    """The texts behind outputs of the given forms."""
    outputs = outputs.cast(pa.large_string())
    texts = outputs
    for name, order in ORDERS.items():
        mine = pc.equal(forms, name)
        if not pc.any(mine).as_py():
            continue
        # An output of this form begins with a mark, so it splits into nothing and its three parts.
        pieces = pc.list_flatten(pc.split_pattern_regex(outputs.filter(mine), "|".join(MARKS)))
        parts = {mark: pieces.take(pa.array(np.arange(k, len(pieces), 4))) for k, mark in enumerate(order, 1)}
        texts = pc.replace_with_mask(texts, mine, concat(parts[PREFIX], parts[MIDDLE], parts[SUFFIX]))
    return texts


def restore_texts(formed: DataFrame) -> DataFrame:
    """Add ``text``, rebuilt from output and form alone, to the rows of :func:`fill_in_middle`."""
    columns = [c for c in formed.columns if c != "text"]

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in blocks(batches, "output"):
            text = restore_batch(rows.column(rows.schema.get_field_index("form")), rows.column(rows.schema.get_field_index("output")))
            yield pa.RecordBatch.from_arrays([*rows.columns, text], names=[*rows.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in formed.select(*columns).schema)
    return formed.select(*columns).mapInArrow(restore, f"{fields}, text string")
