"""Credentials in texts, found by regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean trigram query: the strings
that any match must contain, as an OR of ANDs of their trigrams.  An inverted
index over all documents holds the trigrams that some query needs; the queries
are answered from its postings, and only the candidates' texts are matched.
A rule whose matches need not contain any trigram scans every text.

A null text counts as empty and has no matches.  Columns of the documents that
have an output's name are replaced.  Every row has the result of its
own text, also if it shares its key or has none.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallsight.llm.columns import let, row_id

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """What to look for.  A match counts if ``group`` (0: all of it) has ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: A key with its first and last line.  Where the last line is missing, the base64 text that follows goes with the first:
#: after headers if there are any, runs of 16 characters or more, then a shorter one that ends in = or ends its line.
_BREAK = r"(?:[\s>\"'+]|\\[nrt])*+"
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
               rf"|(?:{_BREAK}[A-Z][A-Za-z-]+: ?[^\s\\]++)*+(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+=*+)++"
               rf"(?:{_BREAK}[A-Za-z0-9+/]++(?:=++|(?=[\r\n\\\"']|$)))?+)?+")

#: Rules in the order in which matches that start together are listed.
RULES = (
    Rule("assign", r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
                   r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)


def required_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; a match contains a string of every set, whatever its letters' case."""
    found: list[set[str]] = []

    def strings(tree) -> set[str] | None:
        """All that a sequence can match, if these are few; else adds what its parts require."""
        run: set[str] = {""}
        exact = True
        for op, value in tree:
            part: set[str] | None = None
            if op is ops.LITERAL:
                part = {chr(value).lower()}
            elif op is ops.IN and all(o is ops.LITERAL for o, _ in value):
                part = {chr(v).lower() for _, v in value}
            elif op is ops.SUBPATTERN:
                part = strings(value[-1])
            elif op is ops.BRANCH:
                before = len(found)
                parts = [strings(b) for b in value[1]]
                del found[before:]  # what one branch requires, the others don't
                part = None if None in parts else set().union(*parts)
            elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
                before = len(found)
                one = strings(value[2])
                del found[before:]
                part = None if one is None else one | {""}
            if part is not None and len(run) * len(part) <= MOST_STRINGS:
                run = {a + b for a in run for b in part}
            else:
                found.append(run)
                run, exact = (part or {""}), False
        if not exact:
            found.append(run)
            return None
        return run

    if (whole := strings(_parser.parse(pattern))) is not None:
        found.append(whole)
    return [f for f in found if all(len(s) >= 3 for s in f)]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """An OR of ANDs of trigrams that holds for every text with a match; empty if nothing is required."""
    options = []
    for group in required_strings(pattern):
        grams = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in group}
        options.append([g for g in grams if not any(o < g for o in grams)])
    return sorted(min(options, key=lambda o: (len(o), -min(map(len, o)))), key=sorted) if options else []


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, doc) for each of the given trigrams in each text."""
    held = let(F.lower("text"), lambda t: F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(t, g)))
    return docs.select("doc", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each document that some rule's trigram query holds for, the kinds of those rules."""
    clauses = [(r.kind, k, g) for r in rules for k, gs in enumerate(trigram_query(r.pattern)) for g in sorted(gs)]
    of_gram: dict[str, list[tuple[str, int]]] = {}
    for kind, k, gram in clauses:
        of_gram.setdefault(gram, []).append((kind, k))
    needs = {(kind, k): sum(c[:2] == (kind, k) for c in clauses) for kind, k, _ in clauses}
    grams = sorted(of_gram)
    has = F.collect_set("trigram")
    lists = postings(docs, grams).groupBy("doc").agg(has.alias("held"))
    tests = {}
    for kind, k in needs:
        wanted = F.array(*(F.lit(g) for g in grams if (kind, k) in of_gram[g]))
        tests.setdefault(kind, []).append(F.size(F.array_intersect("held", wanted)) == needs[kind, k])
    kinds = F.array_compact(F.array(*(F.when(F.expr("false") if not t else any_of(t), F.lit(kind)) for kind, t in tests.items())))
    return lists.select("doc", kinds.alias("kinds")).where(F.size("kinds") > 0)


def any_of(tests: list[Column]) -> Column:
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans (start, order, kind, end), in code points, of a rule's leftmost matches that don't overlap.

    The pieces between matches and the matches themselves take turns, so their
    lengths add up to the places of all matches.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    part = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), part.alias("part"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["whole"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.when(x["whole"].isNull(), state).otherwise(F.struct(
            end.alias("at"),
            F.when(x["part"] >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found")))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), add)["found"]
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with column ``secrets``: sorted spans (start, order, kind, end) of all rules' matches."""
    known = docs.select(row_id(key, text).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    rest = docs.select(F.struct("*").alias("row"), row_id(key, text).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    if indexed:
        rest = rest.join(candidates(known, indexed), "doc", "left")
    else:
        rest = rest.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    spans = [F.when(F.array_contains("kinds", r.kind) if r in indexed else F.lit(True), matches(F.col("text"), r, k)).otherwise(none)
             for k, r in enumerate(rules)]
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c != "secrets"]
    return rest.select(*kept, F.array_sort(F.concat(*spans)).alias("secrets"))


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents with every secret in ``text`` replaced by ``[<kind>]``; other columns stay."""
    def cut(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        piece = F.concat(state["out"], F.substring("text", state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(fresh, piece).otherwise(state["out"]).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    end = let(F.aggregate("secrets", first, cut), lambda e: F.concat(e["out"], F.substring("text", e["at"] + 1, F.length("text"))))
    clean = F.when(F.size("secrets") > 0, end).otherwise(F.col("text"))
    return find_secrets(docs, rules).select(*(clean.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the first three rules, and the places of all matches."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["order"] < 3)), 256).alias("base_sha256"), listed("secrets").alias("spans"))
