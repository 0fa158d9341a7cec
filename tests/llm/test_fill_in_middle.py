"""Fill-in-the-middle outputs against the same steps on single Python strings, and back to the texts."""

import hashlib
import re

import pytest

from bytefam.llm import fill_in_middle as fim

TEXTS = ["a\nb\nc\n", "a\nb\nc", "one line", "\n", "\n\n\n", "é\r\nü\n\n漢字\n", None, "", "holds <S> itself\nx\n", "x" * 9 + "\n" * 50, "line\n" * 30_000, "<P", " \n "]


@pytest.fixture(scope="module")
def rows():
    out = [(i * 11, text, "f", 7) for i, text in enumerate(TEXTS * 3)]
    return [*out, out[0], (None, "no\nid\n", None, None)]


def rewritten(doc_id, text, seed=7, changed=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= changed:
        return doc_id, len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("options", [{}, {"seed": 3, "changed": 60, "suffix_first": 20}])
def test_outputs_equal_those_of_single_strings(spark, rows, options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long")
    found = fim.fill_in_middle(docs, **options)
    expected = [rewritten(doc_id, text, **options) for doc_id, text, *_ in rows]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert {form for _, _, form, *_ in expected} == {"plain", "psm", "spm"}
    texts = sorted((str(r.doc_id), r.text) for r in fim.restore_texts(found).collect())
    assert texts == sorted((str(doc_id), text or "") for doc_id, text, *_ in rows)


def test_an_empty_table_gives_no_rows(spark):
    assert fim.restore_texts(fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
