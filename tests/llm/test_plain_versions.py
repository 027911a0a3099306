"""Secrets, fingerprints and the whole pipeline against plain Python versions.

All texts, labels and credentials here are made up for the tests.
"""

import os
import random
import re
import struct

import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from stallsight.llm import secret_scan, term_fingerprints

WORDS = [f"{a}{b}" for a in "ka lo mi nu po ra si tu".split() for b in "ben dor fal gim hus jat kel".split()]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_secrets_against_plain_search(spark):
    draw = random.Random(17)
    pieces = ["Api_Key", "apikey", "PASSWD", "password", "secret", "token", "'", '"', " ", "  ", "\n", ":", "=", ": ", "abc-12", "x/y+z.w=", "é", "𝄞",
              "AKIA", "AKIAAKIA", "Z9" * 8, "Q" * 20, "0af" * 8, "deadbeef", "g", "_", "text"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(40))) for _ in range(1500)] + [None, "", "token=" * 5000, "0" * 100_000]
    rules = [("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 1, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 0, 20), ("hex", "[0-9a-f]+", 0, 0, 24)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = 0
    for r in secret_scan.find_secrets(docs, secret_scan.RULES[:3]).collect():
        expected = sorted((m.start(), k, kind, m.end()) for k, (kind, pattern, flags, group, least) in enumerate(rules)
                          for m in re.finditer(pattern, texts[r["doc_id"]] or "", flags) if len(m[group]) >= least)
        assert [tuple(s) for s in r["secrets"]] == expected
        found += len(expected)
    assert found > 500


def plain_fingerprint(text, known):
    """Hashes of the lexicon terms of each subset, worked out set by set."""
    mine = sorted(xxhash.xxh64(t.encode(), seed=42).intdigest() for t in set(re.split(r"[\s!-/:-@\[-`{-~]+", (text or "").lower())) & known)
    signed = sorted(h - (1 << 64) if h >> 63 else h for h in mine)
    if not signed:
        return f"={xxhash.xxh64((text or '').encode(), seed=42).intdigest():X}"
    out = []
    for level in range(term_fingerprints.LEVELS):
        for subset in range(term_fingerprints.SUBSETS):
            part = [h for h in signed if h % (1 << level) == 0 and (h >> (8 + 4 * level)) % 16 == subset]
            digest = 42
            for h in part:
                digest = xxhash.xxh64(struct.pack("<q", h), seed=digest).intdigest()
            out.append(f"{digest:X}"[-6:] if part else "")
    return ".".join(out)


def test_fingerprints_against_subsets_worked_out_one_by_one(spark):
    draw = random.Random(23)
    names = [f"w{k}x" for k in range(400)]
    texts = [" ".join(draw.choices(names, k=draw.randrange(1, 80))) + draw.choice([".", " The end", ""]) for _ in range(200)]
    texts += [None, "", "only, unknown; words", texts[0], texts[0].upper(), "the " * 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    split = [set(re.split(r"[\s!-/:-@\[-`{-~]+", (t or "").lower())) - {""} for t in texts]
    known = {w for w in set().union(*split) if max(2, 0.01 * len(texts)) <= sum(w in s for s in split) <= 0.1 * len(texts)}
    lexicon = term_fingerprints.lexicon(docs, (0.01, 0.1))
    assert {r["term"] for r in lexicon.collect()} == known
    got = {r["doc_id"]: r["fingerprint"] for r in term_fingerprints.fingerprint(docs, lexicon, ["doc_id"]).collect()}
    assert got == {i: plain_fingerprint(t, known) for i, t in enumerate(texts)}


def test_pipeline_from_raw_documents_to_tokens(spark, tmp_path):
    # "grobian" marks toxic documents, "zzz" those of low quality; only the first 200 have labels.
    marked = lambda i: prose(i, 60) + " grobian" * (i % 4 == 0) + " zzz" * (i % 5 == 0)
    texts = {i: marked(i) for i in range(1, 260)}
    passage = prose(900, 12)
    texts |= {300: f"{texts[1]} end", 301: texts[2], 302: f"{prose(302, 30)} {passage} {prose(303, 30)}", 303: f"{prose(304, 40)} password = hunter2222 {prose(305, 9)}",
              304: None, 305: "", 306: "yes", 307: prose(307, 20_000)}
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 != 0), int(i % 4 == 0)) for i in range(1, 200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, "yes"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {i: t for i, t in texts.items() if (i >= 260 or i % 4) and i not in (300, 301, 302)}
    kept[303] = kept[303].replace("password = hunter2222", "[assign]")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(kept)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in kept.items():
        assert library.decode(got[i]["token_ids"], skip_special_tokens=False) == (text or "")
        assert got[i]["n_tokens"] == len(got[i]["token_ids"]) and got[i]["n_chars"] == (None if text is None else len(text))
