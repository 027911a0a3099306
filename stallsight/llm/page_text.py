"""Main text of web pages: a recurrent network labels every block of a page.

A page is cut into leaf blocks.  Each block is described by its tag path (tag
names, class and id words, hashed), by its hashed words, and by its length,
link share and place.  A bidirectional LSTM in numpy reads the blocks of a
page in order, so that the whole page takes part in each decision, and keeps
or drops every block.

The network learns from outlines of pages that are made up from common layouts
(``outline``): real pages carry no labels, and layouts name their parts in
much the same words everywhere.  Fitting takes ``FIT_STEPS`` batches of
``FIT_PAGES`` outlines, whatever the size of the table, and is repeatable.

A null page counts as empty and gives an empty text.  Other columns are kept;
one that has the output's name is replaced.
"""

from __future__ import annotations

import functools
import html
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATH_SIZE, WORD_SIZE, HIDDEN = 160, 32, 24
INPUTS = PATH_SIZE + WORD_SIZE + 4
FIT_STEPS, FIT_PAGES = 400, 32
#: Blocks that are labelled together, and pages read at a time.
PADDED_BLOCKS, PAGES_AT_ONCE = 60_000, 500

BLOCK_TAGS = frozenset("""address article aside blockquote body button dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section select summary table tbody td
tfoot th thead tr ul""".split())
#: Elements that a sibling of the same kind closes, with the containers that shield them.
CLOSED_BY_SIBLING = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"},
                     "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|noscript|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S | re.I)
#: A comment or an element with its content that doesn't end.
OPEN_ENDED = re.compile(r"<!--(?!.*-->\Z)|<(script|style|title|template|noscript|textarea|svg|iframe)\b(?!.*</\1\s*>\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """Leaf blocks of a page in order: path names, text, share of the text in links."""
    found: list[tuple[tuple[str, ...], str, float]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links = linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((tuple(n for _, names in stack for n in names), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close(tag: str, shields: set[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == tag:
                del stack[i:]
                return
            if stack[i][0] in shields:
                return

    # Nothing after the last ">" can be a tag; looking there from every "<" would take time in the square of the length.
    end = page.rfind(">") + 1
    for m in MARKUP.finditer(page, 0, end):
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        if at == end and OPEN_ENDED.match(m[0]):
            at = len(page)
        tag = (m[3] or m[6] or "").lower()
        ends = bool(m[2] or m[5])
        if tag == "a":
            links = 0 if ends else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            end_block()
            links = 0
            if ends:
                close(tag)
                continue
            close("p", {"td", "th", "li", "button"})
            if tag in CLOSED_BY_SIBLING:
                close(tag, CLOSED_BY_SIBLING[tag])
            if tag != "hr":
                words = " ".join(x for g in NAMES.findall(m[4] or m[7] or "") for x in g)
                stack.append((tag, (f"<{tag}>", *re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", words).lower()))))
    parts.append(page[at:].partition("<!--")[0])
    end_block()
    return found


@functools.lru_cache(maxsize=50_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    for name in set(path):
        h = zlib.crc32(name.encode())
        for part in (h & 0xFFFF, h >> 16):
            out[(part >> 1) % PATH_SIZE] += 1.0 if part & 1 else -1.0
    return out


def features(pages: list[list[tuple[tuple[str, ...], str, float]]]) -> np.ndarray:
    """A row for every block of the given pages."""
    flat = [b for p in pages for b in p]
    out = np.zeros((len(flat), INPUTS), np.float32)
    if not flat:
        return out
    out[:, :PATH_SIZE] = [path_vector(b[0]) for b in flat]
    words = [b[1].lower().encode().split() for b in flat]
    counts = np.array([len(w) for w in words])
    codes = np.fromiter((zlib.crc32(w) for ws in words for w in ws), np.int64, int(counts.sum()))
    cell = np.repeat(np.arange(len(flat)), counts) * WORD_SIZE + (codes >> 1) % WORD_SIZE
    bag = np.bincount(cell, np.where(codes & 1, 1.0, -1.0), len(flat) * WORD_SIZE).reshape(-1, WORD_SIZE)
    out[:, PATH_SIZE:-4] = bag / np.maximum(counts, 1)[:, None]
    out[:, -4] = np.log1p(counts) / 4
    out[:, -3] = [b[2] for b in flat]
    place = np.concatenate([np.arange(len(p)) / len(p) for p in pages if p])
    out[:, -2], out[:, -1] = place, 1 - place
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read_sequence(x: np.ndarray, wx: np.ndarray, wh: np.ndarray, keep: bool = False):
    """Hidden states of an LSTM over x (time, page, input); gates are input, forget, output, candidate."""
    drive = x @ wx[:-1] + wx[-1]
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, trace = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        z = drive[t] + h @ wh
        gates, new = sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = np.split(gates, 3, axis=1)
        before, last = c, h
        c = f * c + i * new
        h = o * np.tanh(c)
        states[t] = h
        if keep:
            trace.append((i, f, o, new, before, c, last))
    return states, trace


def sequence_gradient(x: np.ndarray, wh: np.ndarray, trace: list, up: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of both weight matrices, given that of the states."""
    dz = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    dwh = np.zeros_like(wh)
    dh = dc = np.zeros(up.shape[1:], np.float32)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, new, before, c, last = trace[t]
        squashed = np.tanh(c)
        dh = dh + up[t]
        dc = dc + dh * o * (1 - squashed**2)
        dz[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                                dc * i * (1 - new**2)], axis=1)
        dwh += last.T @ dz[t]
        dh, dc = dz[t] @ wh.T, dc * f
    flat = dz.reshape(-1, 4 * HIDDEN)
    return np.concatenate([x.reshape(-1, x.shape[2]).T @ flat, flat.sum(0)[None]]), dwh


def padded(rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks as (time, page, input) for reading forwards, and with each page reversed."""
    ends = np.cumsum(lengths)
    forward = np.zeros((int(lengths.max()), len(lengths), rows.shape[1]), np.float32)
    backward = np.zeros_like(forward)
    for k, (n, end) in enumerate(zip(lengths, ends, strict=True)):
        forward[:n, k] = rows[end - n:end]
        backward[:n, k] = rows[end - n:end][::-1]
    return forward, backward


def turned(states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each page's states in the opposite order, padding left in place."""
    at = np.arange(len(states))[:, None]
    return states[np.where(at < lengths, lengths - 1 - at, at), np.arange(len(lengths))]


def scores(weights: dict[str, np.ndarray], rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log-odds, (time, page), that each block belongs to the main text."""
    forward, backward = padded(rows, lengths)
    a = read_sequence(forward, weights["fx"], weights["fh"])[0]
    b = turned(read_sequence(backward, weights["bx"], weights["bh"])[0], lengths)
    return np.concatenate([a, b], axis=2) @ weights["out"][:-1] + weights["out"][-1]


#: How layouts name the parts of a page: tags, class words, and words often found there.
PARTS = {
    "menu": ("nav ul div", "nav navigation menu navbar breadcrumb breadcrumbs links topbar tabs", "home about contact news"),
    "header": ("header div", "header masthead banner branding logo top hero site", "welcome to the site"),
    "notice": ("div section aside p", "notice cookie cookies consent alert banner popup modal gdpr warning message overlay",
               "we use cookies accept this site"),
    "advert": ("div aside section", "ad ads advert advertisement sponsor sponsored promo promotion banner", "buy now offer"),
    "sidebar": ("aside div section", "sidebar aside widget related recommended popular trending secondary more rail", "read more"),
    "form": ("form div fieldset", "form newsletter subscribe signup login search contact", "your email subscribe send"),
    "comments": ("section div ol", "comments comment discussion replies responses reply disqus respond thread",
                 "great post thanks reply"),
    "share": ("div ul", "share social sharing tags meta byline pagination pager toolbar", "share tweet print"),
    "footer": ("footer div", "footer copyright legal colophon bottom credits", "© all rights reserved ·"),
}
MAIN_PATHS = """article | main | main article | div.content | div.post article | article div.body | div.article div.text |
section.story | div.entry div.content | main div | div.main | article.post | article section | div.page main.content |
div.container div.content | div.wrapper article | article | main section | div.post""".replace("\n", " ").split("|")


#: Stand-ins for the words of any language, of one to four syllables.
MADE_UP_WORDS = ["".join(random.Random(k).choices("an en or ti sh he qu ou la de st er ung ión eau vi ch".split(), k=1 + k % 4))
                 for k in range(5000)]


def outline(rng: random.Random) -> tuple[list[tuple[tuple[str, ...], str, float]], list[int]]:
    """Blocks of a made-up page and whether each belongs to the main text.

    Some pages have class words that say nothing, and some are laid out as a table.
    """
    pick, upto = rng.choice, rng.randint
    lexicon = MADE_UP_WORDS
    words = lambda n: " ".join(rng.choices(lexicon, k=n))
    names = lambda path: tuple(n for step in path.split() for n in (f"<{step.split('.')[0]}>", *step.split(".")[1:]))
    top, main = ("<html>", "<body>"), names(pick(MAIN_PATHS))
    nameless, table = rng.random() < 0.2, rng.random() < 0.15
    if nameless:
        main = tuple(n for _ in range(upto(0, 3)) for n in ("<div>", *rng.sample(lexicon, upto(0, 2))))
    if table:
        top, main = (*top, "<table>", "<tr>", "<td>"), ()
    found: list[tuple[tuple[str, ...], str, float]] = []
    labels: list[int] = []

    def part(kind: str, within: tuple[str, ...]) -> None:
        tags, classes, phrases = (x.split() for x in PARTS[kind])
        tag = pick(tags)
        plain = tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.6
        path = (*within, f"<{tag}>", *([] if plain else {pick(classes) for _ in range(upto(1, 2))}))
        if (nameless or table) and kind in ("menu", "footer"):  # told by their links, words and place alone
            path = within if table else (*within, "<div>", *rng.sample(lexicon, upto(0, 2)))
        inner = pick([("<ul>", "<li>"), ("<p>",), ("<div>",), (), ("<div>", "<p>"), ("<h3>",), ("<ol>", "<li>", "<p>"), ("<button>",)])
        link = float(rng.random() < (0.9 if kind == "menu" else 0.3) or (kind == "menu" and (nameless or table)))
        for _ in range(upto(1, 7 if kind in ("menu", "comments", "sidebar") else 2)):
            text = words(upto(1, 3) if link else upto(2, 59))
            found.append(((*path, *inner), f"{pick(phrases)} {text}" if rng.random() < 0.5 or path == within else text, link))
            labels.append(0)

    for kind in ("header", "menu", "notice", "advert"):
        if rng.random() < 0.5:
            part(kind, top)
    for k in range(upto(1, 13)):
        tag = pick(["<h1>", "<h1>", "<p>"]) if not k else pick(["<p>"] * 8 + ["<h2>", "<h3>", "<li>", "<blockquote>", "<pre>", "<td>"])
        tail = {"<li>": ("<ul>", tag), "<td>": ("<table>", "<tr>", tag)}.get(tag, (tag,))
        size = upto(1, 11 if tag in ("<h1>", "<h2>", "<h3>") else pick([4, 119, 119, 119]))
        found.append(((*top, *main, *tail), words(size), float(rng.random() < 0.05)))
        labels.append(1)
        if rng.random() < 0.08:
            part(pick(["advert", "form", "share", "sidebar", "notice"]), (*top, *main))
    for kind in ("share", "form", "comments", "sidebar", "advert", "notice", "footer"):
        if rng.random() < 0.4:
            part(kind, (*top, *main) if rng.random() < 0.4 and kind != "footer" else top)
    return found, labels


@functools.lru_cache(maxsize=2)
def fitted(seed: int = 7) -> dict[str, np.ndarray]:
    """Weights of the block labeller, fitted with Adam on made-up outlines."""
    rng, draw = np.random.default_rng(seed), random.Random(seed)
    shapes = {"fx": (INPUTS + 1, 4 * HIDDEN), "fh": (HIDDEN, 4 * HIDDEN), "bx": (INPUTS + 1, 4 * HIDDEN),
              "bh": (HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN + 1,)}
    w = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in shapes.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, FIT_STEPS + 1):
        made = [outline(draw) for _ in range(FIT_PAGES)]
        lengths = np.array([len(p) for p, _ in made])
        forward, backward = padded(features([p for p, _ in made]), lengths)
        a, trace_a = read_sequence(forward, w["fx"], w["fh"], keep=True)
        b, trace_b = read_sequence(backward, w["bx"], w["bh"], keep=True)
        both = np.concatenate([a, turned(b, lengths)], axis=2)
        real = np.arange(len(both))[:, None] < lengths
        truth = np.zeros(real.shape, np.float32)
        truth.T[real.T] = np.concatenate([y for _, y in made])
        error = (sigmoid(both @ w["out"][:-1] + w["out"][-1]) - truth) * real / real.sum()
        up = error[..., None] * w["out"][:-1]
        grads = {"out": np.append(np.einsum("tb,tbh->h", error, both), error.sum())}
        grads["fx"], grads["fh"] = sequence_gradient(forward, w["fh"], trace_a, up[..., :HIDDEN])
        grads["bx"], grads["bh"] = sequence_gradient(backward, w["bh"], trace_b, turned(up[..., HIDDEN:], lengths))
        rate = 0.02 * (1 - step / (FIT_STEPS + 1))
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w[k] = (w[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w


def main_texts(weights: dict[str, np.ndarray], pages: list[str]) -> list[str]:
    """Main text of each page, its kept blocks joined by line ends."""
    cut = [blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, b in enumerate(cut) if b), key=lambda i: len(cut[i]))
    while order:
        longest, group = len(cut[order[-1]]), []
        while order and (len(group) + 1) * longest <= max(PADDED_BLOCKS, longest):
            group.append(order.pop())
        lengths = np.array([len(cut[i]) for i in group])
        odds = scores(weights, features([cut[i] for i in group]), lengths)
        for k, i in enumerate(group):
            out[i] = "\n".join(b[1] for b, s in zip(cut[i], odds[:, k], strict=False) if s > 0)
    return out


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of column ``html`` as column ``text``."""
    weights = fitted()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = (batch[i:i + PAGES_AT_ONCE].to_pylist() for i in range(0, len(batch), PAGES_AT_ONCE))
            yield pa.array([t for part in parts for t in main_texts(weights, [p or "" for p in part])], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return pages.withColumn(text, F.arrow_udf(run, "string")(F.col(html)))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
