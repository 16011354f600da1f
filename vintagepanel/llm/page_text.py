"""Main text of web pages, chosen block by block by a recurrent labeller.

A page is cut into its blocks of text. Each block is described by the tags,
classes and ids around it, by its hashed words and by a few measures. A small
bidirectional LSTM reads the whole sequence and decides for every block whether
it belongs to the article, so a block without telling names is judged by what
stands before and after it. The network is written in numpy and trained in
seconds on pages that are put together here with known labels.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagepanel.llm.hashed_words import word_hashes
from vintagepanel.llm.tables import send_package

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|template|noscript|textarea|svg|iframe)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[/!?a-z][^>]*+(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i img input ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Buckets of hashed tag names and of hashed words, and further measures.
PATH_SIZE, WORD_SIZE, MEASURES = 512, 16, 5


@dataclass
class Block:
    """Text between two block-level tags."""

    text: str
    path: tuple[int, ...]
    linked: int


def _hashed(name: str) -> int:
    value = 5381
    for character in name:
        value = (value * 33 ^ ord(character)) & 0xFFFFFFFF
    return (value ^ value >> 13) % PATH_SIZE


_KNOWN_NAMES: dict[str, tuple[int, ...]] = {}


def _element_names(tag: str, attributes: str) -> tuple[int, ...]:
    """Hashed names of an element: its tag, and the words of its class, id and role."""
    key = f"{tag} {attributes}" if len(attributes) < 80 else ""
    names = _KNOWN_NAMES.get(key)
    if names is None:
        words = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
        names = (_hashed(tag), *{_hashed("." + w) for w in re.findall(r"[a-z]+", words)})
        if key and len(_KNOWN_NAMES) < 20_000:
            _KNOWN_NAMES[key] = names
    return names


def page_blocks(page: str) -> list[Block]:
    """The visible blocks of text of a page, in order, with references decoded."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple[int, ...]]] = []
    open_names: Counter[str] = Counter()
    around: Counter[int] = Counter()  # names of all elements around, each with how many have it
    pieces: list[str] = []
    linked = in_link = 0

    def leave() -> str:
        tag, names = open_tags.pop()
        open_names[tag] -= 1
        for n in names:
            around[n] -= 1
            if not around[n]:
                del around[n]
        return tag

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, tuple(around), linked))
        pieces.clear()
        linked = 0

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            piece = page[at : m.start()]
            pieces.append(html.unescape(piece) if "&" in piece else piece)
            linked += len(piece) if in_link else 0
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        elif tag not in _INLINE:
            finish()
        if tag == "a":
            in_link = not m["close"]
        if tag in _VOID:
            continue
        if m["close"]:
            while open_names[tag] and leave() != tag:
                pass
        else:
            if open_tags and tag in ("p", "li") and open_tags[-1][0] == tag:
                leave()
            names = _element_names(tag, m["attributes"] or "")
            open_tags.append((tag, names))
            open_names[tag] += 1
            around.update(names)
    if at < len(page):
        pieces.append(html.unescape(page[at:]))
    finish()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row of numbers for each block, of one page or of many in a row."""
    x = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + MEASURES), dtype=np.float32)
    if not blocks:
        return x
    rows = np.arange(len(blocks))
    x[np.repeat(rows, [len(b.path) for b in blocks]), np.concatenate([b.path for b in blocks]).astype(int)] = 1
    # A block's words have single spaces between them, so one pass can hash the words of all.
    words = np.array([b.text.count(" ") + 1 for b in blocks])
    buckets = (word_hashes(" ".join(b.text for b in blocks), b" ") % np.uint64(WORD_SIZE)).astype(int)
    counts = np.bincount(np.repeat(rows, words) * WORD_SIZE + buckets, minlength=len(blocks) * WORD_SIZE)
    x[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = counts.reshape(-1, WORD_SIZE) / words[:, None]
    x[:, -5] = np.log1p(words) / 5
    x[:, -4] = [min(1.0, b.linked / len(b.text)) for b in blocks]
    x[:, -3] = [min(1.0, (b.text.count(". ") + b.text.endswith((".", "!", "?"))) / 3) for b in blocks]
    x[:, -2] = words > 20
    x[:, -1] = ["©" in b.text or "·" in b.text for b in blocks]
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray):
    """An LSTM over (time, page, feature); returns its outputs and what learning needs."""
    size = u.shape[0]
    z = x @ w + b
    h = c = np.zeros((x.shape[1], size), dtype=np.float32)
    outputs, states = [], []
    for t in range(len(x)):
        gates = z[t] + h @ u
        i, f, o = (_sigmoid(gates[:, k * size : (k + 1) * size]) for k in range(3))
        g = np.tanh(gates[:, 3 * size :])
        states.append((i, f, o, g, c, h))
        c = f * c + i * g
        h = o * np.tanh(c)
        outputs.append(h)
    return np.stack(outputs), states


def _learn(x: np.ndarray, u: np.ndarray, states: list, error: np.ndarray):
    """Gradients of an LSTM's weights from the error at its outputs."""
    size = u.shape[0]
    dz = np.empty((*x.shape[:2], 4 * size), dtype=np.float32)
    du = np.zeros_like(u)
    dh = dc = np.zeros((x.shape[1], size), dtype=np.float32)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, before, h = states[t]
        c = np.tanh(f * before + i * g)
        dh = dh + error[t]
        dc = dc + dh * o * (1 - c * c)
        dz[t] = np.concatenate((dc * g * i * (1 - i), dc * before * f * (1 - f), dh * c * o * (1 - o), dc * i * (1 - g * g)), axis=1)
        du += h.T @ dz[t]
        dh, dc = dz[t] @ u.T, dc * f
    return np.tensordot(x, dz, ((0, 1), (0, 1))), du, dz.sum(axis=(0, 1))


def _turned(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each page's sequence back to front, padding left at its end."""
    t = np.arange(len(x))[:, None]
    return x[np.where(t < sizes, sizes - 1 - t, t), np.arange(x.shape[1])]


@dataclass(frozen=True)
class BlockLabeller:
    """Weights of both reading directions and of the decision."""

    weights: tuple[np.ndarray, ...]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text; pages of similar length are read together."""
        result: list[np.ndarray] = [np.empty(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        start = 0
        while start < len(order):
            limit, end = len(pages[order[start]]) * 1.2 + 2, start
            while end < len(order) and len(pages[order[end]]) <= limit and (end - start) * limit < 20_000:
                end += 1
            x, sizes = _together([pages[k] for k in order[start:end]])
            chance = _forward(self.weights, x, sizes)[0]
            for column, k in enumerate(order[start:end]):
                result[k] = chance[: sizes[column], column] >= 0.5
            start = end
        return result


def _together(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((sizes.max(), len(pages), pages[0].shape[1]), dtype=np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k] = page
    return x, sizes


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray, sizes: np.ndarray):
    wf, uf, bf, wb, ub, bb, out, bias = weights
    back_x = _turned(x, sizes)
    ahead, ahead_states = _read(x, wf, uf, bf)
    back, back_states = _read(back_x, wb, ub, bb)
    both = np.concatenate((ahead, _turned(back, sizes)), axis=2)
    return _sigmoid(both @ out + bias), both, ahead_states, back_x, back_states


def fit_labeller(pages: int = 700, hidden: int = 12, passes: int = 14, seed: int = 7) -> BlockLabeller:
    """Train on pages made by :func:`example_page`."""
    maker, rng = random.Random(seed), np.random.default_rng(seed)
    examples = []
    for _ in range(pages):
        blocks = page_blocks(example_page(maker))
        labels = np.array(["\x02" in b.text for b in blocks], dtype=np.float32)
        for block in blocks:
            block.text = block.text.replace("\x02", "")
        examples.append((block_features(blocks), labels))
    size = examples[0][0].shape[1]
    start = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
    weights = []
    for _ in range(2):
        b = np.zeros(4 * hidden, dtype=np.float32)
        b[hidden : 2 * hidden] = 1
        weights += [start(size, 4 * hidden), start(hidden, 4 * hidden), b]
    weights += [start(2 * hidden), np.zeros((), dtype=np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(examples))
        for k in range(0, len(order), 50):
            part = [examples[i] for i in order[k : k + 50]]
            x, sizes = _together([p for p, _ in part])
            # Some names are hidden so that position and wording are learned too.
            x[:, :, :PATH_SIZE] *= rng.random((1, len(part), PATH_SIZE)) > 0.15
            y, _ = _together([labels[:, None] for _, labels in part])
            chance, both, ahead_states, back_x, back_states = _forward(tuple(weights), x, sizes)
            inside = np.arange(len(x))[:, None] < sizes
            error = (chance - y[:, :, 0]) * inside / inside.sum()
            d = error[:, :, None] * weights[6]
            ahead = _learn(x, weights[1], ahead_states, d[:, :, :hidden])
            back = _learn(back_x, weights[4], back_states, _turned(d[:, :, hidden:], sizes))
            gradients = [*ahead, *back, np.tensordot(error, both, ((0, 1), (0, 1))), error.sum()]
            step += 1
            for n, g in enumerate(gradients):
                first[n] = 0.9 * first[n] + 0.1 * g
                second[n] = 0.99 * second[n] + 0.01 * g * g
                weights[n] = (weights[n] - 0.02 * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return BlockLabeller(tuple(weights))


_MAIN = ("<article>", '<main><article class="post">', "<main>", '<div class="content">', '<div id="main-content">', '<section class="article-body">', '<div class="entry-content">', '<div class="post-text">', "<div>")
_LINKS = ("<nav>", '<div class="menu">', '<ul class="nav-menu">', '<div id="navigation">', '<div class="breadcrumb">', '<header class="site-header">', '<div class="tags">', '<div class="related links">', '<aside class="sidebar">')
_SIDE = (
    '<div class="ad">', '<div class="advert banner">', '<div class="ads sponsored">', '<div class="promo">', '<aside>', '<aside class="sidebar">',
    '<div id="sidebar">', '<div class="cookie notice">', '<div class="consent-banner">', '<div role="alert" class="notice">', '<div class="newsletter signup">',
    '<form>', '<form class="search">', '<div class="share social">', "<header>", '<div id="header">', '<div class="subscribe popup">',
)
_COMMENTS = ('<section class="comments">', '<div id="comments">', '<ol class="comment-list">', '<div class="comment reply">', '<div class="discussion responses">')
_FOOT = ("<footer>", '<div id="footer">', '<div class="footer copyright">')


def example_page(maker: random.Random) -> str:
    """A made-up page whose main text is marked.

    Words are invented syllables, so only structure and measures can tell.
    Main text carries the character U+0002, which the trainer takes out.
    """

    def words(low: int, high: int) -> str:
        made = ["".join(maker.choice(("ba", "ke", "lo", "mi", "tu", "ran", "sel", "dor", "vi", "ga")) for _ in range(maker.randint(1, 4))) for _ in range(maker.randint(low, high))]
        return " ".join(made)

    def sentences(count: int) -> str:
        manner = maker.random()
        if manner < 0.08:
            return maker.choice((" | ", ", ", " - ")).join(words(1, 2) for _ in range(count * 6))
        if manner < 0.14:
            return words(1, 12 * count).upper() + maker.choice(("", "!!", "."))
        if manner < 0.18:
            return " ".join([words(1, 1)] * 6 * count)
        return " ".join(words(3, 18).capitalize() + "." for _ in range(count))

    def closing(opening: str) -> str:
        return "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opening)))

    def wrapped(opening: str, inner: str) -> str:
        return opening + inner + closing(opening)

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(maker.randint(2, 8))) + "</ul>"

    def side() -> str:
        text = sentences(maker.randint(1, 3))
        return wrapped(maker.choice(_SIDE), maker.choice((text, f"<p>{text}</p>", f"<h3>{words(1, 4)}</h3><p>{text}</p>", f"<label>{words(1, 3)}</label><button>{words(1, 2)}</button>")))

    def main_part() -> str:
        kind = maker.random()
        if kind < 0.75:
            return f"<p>\x02{sentences(maker.randint(1, 6))}</p>"
        if kind < 0.83:
            return f"<h2>\x02{words(1, 6)}</h2>"
        if kind < 0.9:
            return "<ul>" + "".join(f"<li>\x02{words(2, 12)}</li>" for _ in range(maker.randint(2, 5))) + "</ul>"
        return maker.choice((f"<blockquote>\x02{sentences(2)}</blockquote>", f"<pre>\x02{words(3, 20)}</pre>", f"<table><tr><td>\x02{words(1, 4)}</td><td>\x02{words(1, 4)}</td></tr></table>"))

    pieces = ["<html><body>"]
    pieces += [wrapped(maker.choice(_LINKS), links()) for _ in range(maker.randint(0, 2))]
    pieces += [side() for _ in range(maker.randint(0, 2))]
    opening = maker.choice(_MAIN)
    pieces.append(opening)
    if maker.random() < 0.85:
        pieces.append(f"<h1>\x02{sentences(maker.randint(1, 2))}</h1>")
    if maker.random() < 0.3:
        pieces.append(f"<p><b>\x02{sentences(maker.randint(1, 3))}<br>")
    for _ in range(maker.choice((0, 1, 2, 3, 5, 8))):
        pieces.append(main_part())
        if maker.random() < 0.08:
            pieces.append(side())
    pieces.append(closing(opening))
    if maker.random() < 0.4:
        comments = "".join(f"<p>{sentences(maker.randint(1, 3))}</p>" for _ in range(maker.randint(1, 4)))
        pieces.append(wrapped(maker.choice(_COMMENTS), comments))
    pieces += [side() for _ in range(maker.randint(0, 1))]
    if maker.random() < 0.9:
        rights = f"&copy; {words(1, 3)} &middot; {sentences(maker.randint(1, 2))}"
        pieces.append(wrapped(maker.choice(_FOOT), maker.choice((rights, f"<p>{words(2, 9)}</p>", links()))))
    return "".join(pieces)


def main_texts(pages: list[str], labeller: BlockLabeller) -> list[str]:
    """The main text of each page, its blocks joined by a space."""
    blocks = [page_blocks(p) for p in pages]
    features = block_features([b for page in blocks for b in page])
    chosen = labeller.label(np.split(features, np.cumsum([len(page) for page in blocks])[:-1]))
    return [" ".join(b.text for b, main in zip(page, labels) if main) for page, labels in zip(blocks, chosen)]


def extract_text(pages: DataFrame, page: str = "html", into: str = "text", labeller: BlockLabeller | None = None) -> DataFrame:
    """Add the main text of every whole page as column ``into``.

    NULL and empty pages, and pages without main text, give an empty string.
    """
    send_package(pages.sparkSession)
    sent = pages.sparkSession.sparkContext.broadcast(labeller or fit_labeller())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            texts: list[str] = []
            for k in range(0, len(series), 200):
                texts += main_texts([p or "" for p in series.iloc[k : k + 200]], sent.value)
            yield pd.Series(texts, dtype=object)

    return pages.withColumn(into, extract(F.col(page)))
