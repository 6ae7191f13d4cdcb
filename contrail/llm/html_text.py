"""Main text of web pages, by a recurrent network that labels blocks in page order.

A page is cut into its leaf blocks of text. Whether one belongs to the article
depends on more than itself: a short line may be a menu entry or a heading,
and what tells them apart is what stands around it. A bidirectional LSTM reads
each block's tag path and hashed words and decides on every block with the
whole page in view.

No page comes labelled. Training pages are real ones and the same text in
other layouts, labelled by the names of their containers (``article``,
``footer``, ``comments``); those names are then hidden on many pages, so that
the network also learns pages which don't say what their parts are.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.corpus import in_sample, refuse_empty, table

SAMPLE_PAGES = 400
PATH, WORDS, HIDDEN = 64, 32, 16
PAGES_AT_ONCE = 128

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea)(?![\w-]).*?(?:</\1\s*>|\Z)"
                 r"|<(/?)([a-z][a-z0-9-]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
# Elements whose content is no text of the page; left open, they hide nothing.
SKIPPED = frozenset("noscript select svg template".split())
SKIPPED_TAG = re.compile(rf"<(/?)({'|'.join(sorted(SKIPPED))})(?![\w-])([^>]*)(?:>|\Z)", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that run inside a line of text; every other one starts a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
CLOSED_BY_SAME = frozenset("p li tr td th dt dd option".split())

# What containers are called that hold an article, and the parts of a page around it.
ARTICLE = frozenset("article main content post story entry".split())
AROUND = frozenset("nav menu navbar breadcrumb header masthead footer aside sidebar widget ad ads advert sponsored promo banner notice "
                   "cookie consent newsletter subscribe form login search comments comment respond related share social".split())


class Block(NamedTuple):
    """A leaf block: its text, the names of the elements around it, and the share of its text in links."""

    text: str
    path: tuple[str, ...]
    linked: float


def _hidden(page: str) -> dict[int, int]:
    """Start and end of every hidden element that is closed; a self-closed svg has no content."""
    opened, ends = {name: [] for name in SKIPPED}, {}
    for tag in SKIPPED_TAG.finditer(page):
        name = tag[2].lower()
        if not tag[1]:
            if name != "svg" or not tag[3].endswith("/"):
                opened[name].append(tag.start())
        elif opened[name]:
            ends[opened[name].pop()] = tag.end()
    return ends


def blocks(page: str) -> list[Block]:
    """Leaf blocks of a page in order, references decoded and white space joined; broken markup is taken as it comes."""
    found, stack, parts, linked, in_link, at = [], [], [], 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, tuple(n for _, names in stack for n in names), min(linked / len(text), 1.0)))
        parts.clear()
        linked = 0

    hidden = _hidden(page)
    while tag := TAG.search(page, at):
        text = page[at:tag.start()]
        at = hidden.get(tag.start(), tag.end())
        parts.append(text)
        linked += in_link * len(text)
        name = (tag[3] or "").lower()
        if name in INLINE:
            in_link = not tag[2] if name == "a" else in_link
            parts.append(" " if name == "br" else "")
        elif name and name not in SKIPPED:
            close()
            if tag[2]:
                open_at = max((i for i, (n, _) in enumerate(stack) if n == name), default=None)
                del stack[len(stack) if open_at is None else open_at:]
            elif name not in EMPTY:
                if stack and (stack[-1][0] == "p" or stack[-1][0] == name and name in CLOSED_BY_SAME):
                    stack.pop()
                given = " ".join("".join(m.groups("")) for m in NAMES.finditer(tag[4]))
                stack.append((name, (name, *re.findall("[a-z]+", given.lower()))))
    parts.append(page[at:])
    close()
    return found


def vectors(page: list[Block], named: bool = True) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, length, links and whether it ends a sentence."""
    rows = np.zeros((len(page), PATH + WORDS + 4), np.float32)
    for row, block in zip(rows, page):
        for name in block.path:
            if named or name not in ARTICLE and name not in AROUND:
                row[crc32(name.encode()) % PATH] = 1
        words = block.text.lower().split()
        row[PATH:PATH + WORDS] = np.bincount([crc32(w.encode()) % WORDS for w in words], minlength=WORDS) / len(words)
        row[-4:] = np.log1p(len(words)) / 5, block.linked, block.text[-1] in ".!?…\"”»", 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(rows: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """LSTM outputs for rows (step, page, feature), with what the backward pass needs."""
    inputs, h = rows @ w, np.zeros((rows.shape[1], HIDDEN), np.float32)
    c, out, kept = h, [], []
    for step in inputs:
        z = step + h @ u
        gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = np.split(gates, 3, axis=1)
        before, c = (h, c), f * c + i * new
        h = o * np.tanh(c)
        kept.append((*before, i, f, o, new, c))
        out.append(h)
    return np.array(out), kept


def _slopes(rows: np.ndarray, u: np.ndarray, kept: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights, given those of the outputs."""
    dz_all, du = np.empty((*rows.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(u)
    dh = dc = np.zeros_like(wanted[0])
    for t in range(len(rows) - 1, -1, -1):
        h0, c0, i, f, o, new, c = kept[t]
        dh, squashed = dh + wanted[t], np.tanh(c)
        dc = dc + dh * o * (1 - squashed ** 2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], axis=1)
        dz_all[t], du = dz, du + h0.T @ dz
        dh, dc = dz @ u.T, dc * f
    return np.einsum("tpf,tpz->fz", rows, dz_all, optimize=True), du


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array (step, page, feature), and per page the order of steps that reads it backwards."""
    lengths = np.array([len(p) for p in pages])
    rows = np.zeros((lengths.max(), len(pages), PATH + WORDS + 4), np.float32)
    for i, page in enumerate(pages):
        rows[:len(page), i] = page
    steps = np.arange(len(rows))[:, None]
    return rows, np.where(steps < lengths, lengths - 1 - steps, steps)


@dataclass(frozen=True)
class Labeller:
    """Weights of the forward and backward LSTM and of the decision on their outputs."""

    weights: tuple[np.ndarray, ...]

    def __call__(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Per page, the probability of each block to be article text."""
        chances = [np.zeros(0)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        for at in range(0, len(order), PAGES_AT_ONCE):
            some = order[at:at + PAGES_AT_ONCE]
            for i, column in zip(some, self._decide(*_padded([pages[i] for i in some]))[0].T):
                chances[i] = column[:len(pages[i])]
        return chances

    def _decide(self, rows: np.ndarray, back: np.ndarray) -> tuple:
        w1, u1, w2, u2, out = self.weights
        turned = np.take_along_axis(rows, back[..., None], axis=0)
        (ahead, kept1), (behind, kept2) = _run(rows, w1, u1), _run(turned, w2, u2)
        both = np.concatenate([ahead, np.take_along_axis(behind, back[..., None], axis=0), np.ones((*rows.shape[:2], 1), np.float32)], axis=2)
        return _sigmoid(both @ out), both, turned, kept1, kept2

    def slopes(self, pages: list[np.ndarray], truth: list[np.ndarray]) -> list[np.ndarray]:
        """Gradients of the mean logistic loss over all blocks of the pages."""
        rows, back = _padded(pages)
        chance, both, turned, kept1, kept2 = self._decide(rows, back)
        error = np.zeros_like(chance)
        for i, labels in enumerate(truth):
            error[:len(labels), i] = chance[:len(labels), i] - labels
        error /= sum(map(len, truth))
        wanted = error[..., None] * self.weights[4]
        behind = np.take_along_axis(wanted[..., HIDDEN:2 * HIDDEN], back[..., None], axis=0)
        return [*_slopes(rows, self.weights[1], kept1, wanted[..., :HIDDEN]), *_slopes(turned, self.weights[3], kept2, behind),
                np.einsum("tpf,tp->f", both, error)]


def other_layout(texts: list[str], rng: np.random.Generator) -> str:
    """A page made up from real blocks of text, in a layout drawn at random."""
    pick = lambda options: options[int(rng.integers(len(options)))]
    line = lambda: html.escape(pick(texts)[:int(rng.integers(8, 200))])
    put = lambda name, inner: f'<{name}>{inner}</{name}>' if name in ("nav", "header", "footer", "aside", "article", "main", "form") \
        else f'<{pick(["div", "section"])} {pick(["class", "id"])}="{name}">{inner}</div></section>'
    links = lambda: "<ul>" + "".join(f'<li><a href="#">{line()[:20]}</a></li>' for _ in range(rng.integers(2, 9))) + "</ul>"
    lines = lambda n: "".join(f"<p>{line()}</p>" for _ in range(n))
    around = lambda names, inner: put(pick(names), inner) if rng.random() < 0.6 else ""
    body = [f"<h1>{line()}</h1>", *(f"<{t}>{html.escape(pick(texts))}</{t}>" for t in rng.choice(["p", "p", "p", "p", "h2", "blockquote", "li"], rng.integers(1, 12)))]
    if rng.random() < 0.3:
        body.insert(int(rng.integers(1, len(body) + 1)), put(pick(["ad", "advert", "promo", "related", "share", "newsletter"]), lines(1)))
    comments = around(["comments", "respond"], "".join(put("comment", lines(1)) for _ in range(rng.integers(1, 6))))
    inside = rng.random() < 0.3
    return "".join(["<body>", around(["header", "masthead", "banner"], lines(1)), around(["nav", "menu", "navbar", "breadcrumb"], links()),
                    around(["notice", "cookie", "consent", "ad", "sponsored"], lines(1)), around(["aside", "sidebar", "widget"], links() + lines(1)),
                    put(pick(["article", "main", "content", "post", "story", "entry"]), "".join(body) + comments * inside), comments * (not inside),
                    around(["related", "share", "social"], links()), around(["form", "login", "search", "subscribe"], lines(1)),
                    around(["aside", "sidebar"], links() + lines(2)), around(["footer"], lines(1) + links() * int(rng.integers(0, 2))), "</body>"])


def fit(pages: list[str], made_up: int = 400, rounds: int = 12, rate: float = 0.01, seed: int = 7) -> Labeller:
    """Train on pages with a named article and on as many other layouts of their text."""
    rng = np.random.default_rng(seed)
    real = [found for found in map(blocks, pages) if any(ARTICLE & {*b.path} for b in found)]
    texts = [b.text for page in real for b in page] or ["Some text.", "A longer line of text, to stand for a paragraph."]
    cut = real + [blocks(other_layout(texts, rng)) for _ in range(made_up)]
    truth = [np.array([bool(ARTICLE & {*b.path}) and not AROUND & {*b.path} for b in page], np.float32) for page in cut]
    seen, hidden = [vectors(page) for page in cut], [vectors(page, named=False) for page in cut]
    width = PATH + WORDS + 4
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    weights = [draw(width, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN), draw(width, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN), draw(2 * HIDDEN + 1)]
    speed, power, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(rounds):
        order = sorted(rng.permutation(len(cut)), key=lambda i: len(cut[i]) // 8)
        for some in rng.permutation(np.arange(0, len(order), 32)):
            batch, step = order[some:some + 32], step + 1
            rows = [(hidden if rng.random() < 0.25 else seen)[i] for i in batch]
            for i, slope in enumerate(Labeller(tuple(weights)).slopes(rows, [truth[i] for i in batch])):
                speed[i] += 0.1 * (slope - speed[i])
                power[i] += 0.01 * (slope * slope - power[i])
                weights[i] = weights[i] - rate * speed[i] / (1 - 0.9 ** step) / (np.sqrt(power[i] / (1 - 0.99 ** step)) + 1e-7)
    return Labeller(tuple(w.astype(np.float32) for w in weights))


def train(pages: DataFrame) -> Labeller:
    """A labeller trained on about ``SAMPLE_PAGES`` pages, whatever the size of the table."""
    filled = pages.where("html is not null")
    count = filled.count()
    sample = filled.where(in_sample(F.xxhash64("page_id", "url"), SAMPLE_PAGES, count)).select("page_id", "html")
    chosen = [row.html for row in sample.orderBy("page_id", "html").limit(2 * SAMPLE_PAGES).collect()]
    refuse_empty(chosen, SAMPLE_PAGES, count, "pages")
    return fit(chosen)


def extract(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """(page_id, url, text) per row of ``pages``: the article's blocks, one per line; empty if there are none.

    Null html counts as empty. Repeated rows stay repeated; only page_id, url
    and html are read.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4 * PAGES_AT_ONCE):
                part = batch.slice(at, 4 * PAGES_AT_ONCE)
                found = [blocks(page.as_py() or "") for page in part["html"]]
                chances = labeller([vectors(page) for page in found])
                texts = ["\n".join(b.text for b, chance in zip(page, some) if chance >= 0.5) for page, some in zip(found, chances)]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
            .mapInArrow(extracted, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = table(spark, tables_dir, "pages")
    return extract(pages, train(pages)).select("*", F.length("text").cast("long").alias("n_chars"))
