"""Licence names and notices in made-up texts."""

import re

from stallsight.llm.license_scan import NAMES, NOTICES, find_licenses, words_of

PLAIN = {label: notice.replace("[", "").replace("]", "") for label, notice in NOTICES.items()}


def rows():
    long = "lorem by license " * 5000
    return [None, "", "...", "The MIT License, the MIT\nLICENSE; mit-license", "CC BY-SA, cc by by cc", "gnu general public licenses", "éapache license",
            "apache apache license", long + "Apache License " + long, "the " * 30 + "mit", "mit license", "mit license"]


def test_every_name_is_found_where_it_stands(spark):
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(rows())], "doc_id long, text string, licenses string, made int")
    for r in find_licenses(docs.repartition(3)).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        expected = sorted((k, label) for name, label in NAMES.items() for k in range(len(words)) if words[k:k + name.count(" ") + 1] == name.split())
        assert (r["n_words"], r["made"]) == (len(words), 1)
        assert sorted((x["start"], x["label"]) for x in r["licenses"] if x["is_name"]) == expected


def test_notices_are_found_with_words_added_or_left_out(spark):
    changed = PLAIN["mit"].replace("this software and", "this software as it is and").replace("hereby ", "")
    broken = PLAIN["bsd"].replace("binary forms", "binary")
    texts = [*(f"begin {p} end" for p in PLAIN.values()), changed, broken]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: {x["label"]: x["share"] for x in r["licenses"] if not x["is_name"]} for r in find_licenses(docs).collect()}
    for i, label in enumerate(PLAIN):
        assert got[i][label] == 1
    assert 0.8 < got[len(PLAIN)]["mit"] < 1
    assert "bsd" not in got[len(PLAIN) + 1]


def test_words_of_every_kind_of_character():
    text = "".join(map(chr, range(700))) + "aB1_c-d\x7f9"
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert [w.decode() for w in words_of(text)] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_no_documents(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
