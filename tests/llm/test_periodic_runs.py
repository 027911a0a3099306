"""Periodic runs against a search of every period; all texts are made up."""

import random

import pytest

from stallsight.llm.periodic_runs import collapse_runs


def runs_by_period(words, least, repeats):
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for k in range(period, len(words) + 1):
            if k < len(words) and words[k] == words[k - period]:
                continue
            part = words[start:k]
            if len(part) >= max(least, repeats * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                found.append((start, len(part), period))
            start = k - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts():
    draw = random.Random(3)
    rows = [None, "", " \t\n ", "one", "a a a a a", "a a a a a a", "x " + "a b c " * 9 + "a y", "é f " * 12, "a b a b a b a b b b b b b b",
            "to be or " * 4000, " ".join(draw.choices("abc", k=5000))]
    for _ in range(60):
        words = draw.choices("abcdefgh"[:draw.randint(1, 8)], k=draw.randint(1, 70))
        at, period = draw.randrange(len(words)), draw.randint(1, 9)
        rows.append("  ".join(words[:at] + [words[at + (i - at) % period] if at + (i - at) % period < len(words) else "z"
                                            for i in range(at, len(words))]))
    return rows + rows[5:7]


@pytest.mark.parametrize("least, repeats", [(6, 4), (2, 2), (15, 3)])
def test_runs_and_collapsed_text(spark, least, repeats):
    docs = spark.createDataFrame([(i, t, "old", 7) for i, t in enumerate(texts())], "doc_id long, text string, runs string, made int")
    got = {r["doc_id"]: r for r in collapse_runs(docs.repartition(3), least, repeats).collect()}
    assert len(got) == len(texts())
    for i, text in enumerate(texts()):
        words = [w.decode() for w in (text or "").encode().split()]
        if len(words) <= 5000:
            expected = runs_by_period(words, least, repeats)
        else:
            expected = [(0, len(words), 3)]
        again = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == expected
        assert (got[i]["n_words"], got[i]["made"]) == (len(words), 7)
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in again)


def test_no_documents_and_too_few_repeats(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_runs(docs).columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    assert collapse_runs(docs).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(docs, repeats=1)
