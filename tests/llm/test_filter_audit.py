"""Filter orders against running the filters one after the other, on texts made up for the test."""

import itertools
import re

from fleetlake.llm.filter_audit import failed_filters, filter_orders

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(rows, labels):
    """Each order run step by step over sets of documents."""
    smallest = {}
    for i, text, _ in rows:
        smallest[text or ""] = min(smallest.get(text or "", (i is None, i or 0)), (i is None, i or 0))
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    judged = []
    for i, text, part in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(set(text) & set("#$%&*|")), "E": smallest[text] < (i is None, i or 0),
        }
        judged.append((part or "", {k for k, v in fails.items() if v}, i in good, i in toxic))
    out, sums = {}, {}
    for part in {j[0] for j in judged}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [j for j in judged if j[0] == part]
            everyone = left
            for step, letter in enumerate(order, 1):
                gone = [j for j in left if letter in j[1]]
                left = [j for j in left if letter not in j[1]]
                failing = [j for j in everyone if letter in j[1]]
                out[part, order, step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(j[1] == {letter} for j in everyone), sum(j[2] for j in gone), sum(j[3] for j in gone),
                )
                sums[part, letter] = sums.get((part, letter), 0) + len(gone)
    return {k: (*v, sums[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def _check(spark, rows, labels):
    # the last two columns clash with inner names
    docs = spark.createDataFrame([(i, t, p, "x", 7) for i, t, p in rows], "doc_id long, text string, source string, digest string, mask int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_orders(failed_filters(docs, marks), "ABCDE").collect()}
    assert found == _expected(rows, labels)


def test_every_order_equals_running_the_filters(spark):
    plain = " ".join(f"word{k}" for k in range(60))
    long = " ".join(f"w{k}" for k in range(200_000))
    texts = [plain, plain, plain.upper(), plain + " #", "a " * 80, None, "", "\n\t ", "A", long, "é ß " * 60, plain + " 50 %", "two\x0bwords"]
    rows = [(i, t, ("web", "books", None)[i % 3]) for i, t in enumerate(texts)]
    rows += [(3, plain, "web"), (1, plain, "web"), (1, plain, "web"), (None, plain, "books"), (None, "alone", "books"), (40, plain, "")]
    labels = [(i, i % 2, i % 3 == 0) for i in range(12)] + [(1, 0, 1), (None, 1, 1), (4, None, None)]
    _check(spark, rows, [(i, q, None if t is None else int(t)) for i, q, t in labels])


def test_a_part_of_clean_documents_has_rows_of_zeros(spark):
    _check(spark, [(1, " ".join(f"word{k}" for k in range(60)), "clean")], [])


def test_no_documents_give_no_rows(spark):
    _check(spark, [], [])


def test_two_filters(spark):
    judged = spark.createDataFrame([("p", 0, None, None), ("p", 1, True, None), ("p", 3, None, True)], "part string, mask int, good boolean, toxic boolean")
    rows = sorted(map(tuple, filter_orders(judged, "XY").collect()))
    assert rows == [
        ("p", "XY", 1, 1, 2, 0, 1, 1, 1, 3), ("p", "XY", 2, 1, 0, 1, 0, 0, 0, 1),
        ("p", "YX", 1, 2, 1, 0, 0, 0, 1, 1), ("p", "YX", 2, 1, 1, 1, 1, 1, 0, 3),
    ]
