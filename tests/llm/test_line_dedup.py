"""Removal of shared lines against a brute-force version."""

from __future__ import annotations

import string

import pytest

from quarry.llm.line_dedup import without_repeated_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
MENU = "Home | About | Contact us"
TEXTS = [
    None, "", "\n", "\n\n \n", MENU, f"  {MENU.upper()}\t\r\nown line of the fourth document", f"{MENU}\n{MENU}\nend\n",
    "short", "short\nshort", f"É{MENU}\nfirst", f"é{MENU}\nsecond", f"é{MENU}", f" {MENU}",
    "\n".join(f"line number {n} of a very long text" for n in range(3000)),
    "\n".join(f"Line number {n} of a very long text" for n in range(0, 3000, 2)),
    "\n".join(f"line number {n} of a very long text " for n in range(0, 3000, 3)), f"é{MENU}\nlast\n{MENU}"]


def expected(rows: list[tuple[int, str | None]], min_docs: int, min_chars: int) -> dict:
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders: dict[str, set[int]] = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    result = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or len(holders[key(line)]) < min_docs
                or doc_id == max(holders[key(line)])]
        result[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return result


@pytest.mark.parametrize(("min_docs", "min_chars"), [(3, 20), (2, 1), (2, 26)])
def test_repeated_lines_stay_in_their_last_document_only(spark, min_docs, min_chars):
    rows = [(n * 7 % 17, text) for n, text in enumerate(TEXTS)]
    # Columns of these names must not disturb the operator.
    docs = spark.createDataFrame([(*r, 1, "x", -1) for r in rows], "doc_id long, text string, a int, b string, at int")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in without_repeated_lines(docs, min_docs, min_chars).collect()}
    assert got == expected(rows, min_docs, min_chars)


def test_no_documents(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
