"""Main text of web pages: a recurrent network labels every block of a page.

A page becomes its sequence of text blocks. The network reads, for each one,
hashed vectors of the tags and classes it lies in and of its words, runs over
the page in both directions, and decides with the whole page in view which
blocks are article text.

It is trained on pages of known make-up: texts of real pages are set into
layouts drawn at random from the usual names of page parts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import for_tasks

#: Slots of the hashed vectors for tags and words, their sizes, and the network's state in each direction.
PATH_SLOTS, WORD_SLOTS = 2048, 4096
PATH_SIZE, WORD_SIZE, STATE = 16, 4, 16
#: Real pages whose texts are used for training, and training steps of 16 pages each.
TRAINING_PAGES = 200
STEPS = 300
PAGES_AT_ONCE = 256

#: Elements nested deeper count as their parent's siblings, as browsers have it.
DEEPEST = 512
#: Places (blocks of the longest page, times pages) that the network runs over at once.
PLACES_AT_ONCE = 20_000

#: Start of a comment, of an element without text of its own, of a tag, or of a declaration.
MARKUP = re.compile(r"<(?:(?P<comment>!--)|(?P<raw>script|style|template|noscript|title|svg|textarea|iframe)\b"
                    r"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)|[!?])", re.I)
#: What a tag goes on to: its end, or a quoted value.
IN_TAG = re.compile(r""">|=\s*(["'])""")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that run on inside a block, that hold nothing, and that end an open one of their kind.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES = {"li": "li", "p": "p", "td": "td th", "th": "td th", "tr": "tr", "dt": "dt dd", "dd": "dt dd", "option": "option"}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

#: Usual names of page parts, for the layouts to train on.
NEUTRAL = "wrapper container page site row col layout grid inner block box group section outer root".split()
ARTICLE = "article content post entry story main text body article-body post-content entry-content story-body main-content".split()
AROUND = {
    "nav": "menu nav navbar navigation breadcrumb breadcrumbs topnav toc pagination tabs".split(),
    "header": "header masthead topbar site-header branding logo".split(),
    "footer": "footer site-footer copyright legal colophon bottom".split(),
    "aside": "sidebar aside widget related recommended popular trending more-stories newsletter tags share social author-box".split(),
    "div": "ad ads advert advertisement banner promo sponsored sponsor cookie cookies consent notice alert gdpr popup modal".split(),
    "form": "form search login signup subscribe contact poll".split(),
    "section": "comments comment comment-list reply replies discussion responses reader-comments disqus".split(),
}


@dataclass
class Block:
    """Text of a block, the hashed tags and names around it, and the share of its characters in links."""

    text: str
    path: tuple[int, ...]
    links: float


def markup_of(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Comments, tags and elements without text: start, stop, tag (or nothing), whether it ends one, and attributes.

    The page is read once, whatever is left open: a quote or tag that nothing closes is not looked for again.
    """
    at, unclosed = 0, set()
    while m := MARKUP.search(page, at):
        at = m.end()
        if m["comment"]:
            stop = page.find("-->", at)
            at = stop + 3 if stop >= 0 else len(page)
        elif m["raw"]:
            stop = re.compile(rf"</{m['raw']}\s*>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
        elif ">" in unclosed:
            continue
        else:
            while (found := IN_TAG.search(page, at)) and (quote := found[1]):
                stop = -1 if quote in unclosed else page.find(quote, found.end())
                if stop < 0:
                    unclosed.add(quote)
                at = max(stop + 1, found.end())
            if not found:
                unclosed.add(">")
                at = m.end()
                continue
            at = found.end()
        yield m.start(), at, (m["tag"] or "").lower(), bool(m["end"]), page[m.end():at - 1] if m["tag"] else ""


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order: character references decoded, white space turned into single spaces."""
    found, parts, linked, at = [], [], 0, 0
    open_: list[tuple[str, frozenset[int]]] = [("", frozenset())]

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, tuple(open_[-1][1]), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if open_[-1][0] == "a":
            linked += len(text.strip())

    def close(names: list[str] | frozenset[str], stops: tuple[str, ...]) -> None:
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth][0] in names:
                del open_[depth:]
                return
            if open_[depth][0] in stops:
                return

    for start, stop, tag, ends, attributes in markup_of(page):
        if start > at:
            add(page[at:start])
        at = stop
        if not tag:
            continue
        if tag not in INLINE:
            finish()
        if ends:
            close([tag], () if tag not in INLINE else ("p", "div", "li", "td", "article", "section"))
            continue
        if tag in CLOSES:
            close(CLOSES[tag].split(), ("ul", "ol", "table", "dl", "select", "div", "article", "section"))
        if tag in ENDS_PARAGRAPH:
            close(["p"], ("div", "article", "section", "li", "td"))
        if tag not in EMPTY and not attributes.endswith("/") and len(open_) < DEEPEST:
            names = " ".join("".join(n) for n in NAMED.findall(attributes)).lower()
            words = [tag] + ["." + w for w in re.findall(r"[a-z]+", names)]
            slots = {crc32(w.encode()) % PATH_SLOTS for w in words}
            # Most elements add nothing new to what is around them.
            open_.append((tag, open_[-1][1] if slots <= open_[-1][1] else open_[-1][1] | slots))
    add(page[at:])
    finish()
    return found


@dataclass
class Batch:
    """Blocks of several pages: bags of slots with their starts, other features, and each block's page and place."""

    path: np.ndarray
    path_at: np.ndarray
    words: np.ndarray
    words_at: np.ndarray
    shape: np.ndarray
    page: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, pages: list[list[Block]]) -> Batch:
        blocks = [b for page in pages for b in page]
        words = [[crc32(w.encode("utf-8", "surrogatepass")) % WORD_SLOTS for w in b.text.split()] for b in blocks]
        path = [b.path or (0,) for b in blocks]
        starts = lambda bags: np.cumsum([0] + [len(b) for b in bags])[:-1]
        return cls(np.array([s for b in path for s in b]), starts(path), np.array([s for b in words for s in b]), starts(words),
                   np.array([(np.log1p(len(w)) / 4, b.links, b.text[-1] in ".!?") for b, w in zip(blocks, words, strict=True)], np.float64),
                   np.repeat(np.arange(len(pages)), [len(p) for p in pages]), np.concatenate([np.arange(len(p)) for p in pages]))


class BlockLabeller:
    """Bidirectional LSTM over the blocks of a page."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + 3
        self.weights = {"path": draw.normal(0, 0.3, (PATH_SLOTS, PATH_SIZE)), "words": draw.normal(0, 0.1, (WORD_SLOTS, WORD_SIZE)),
                        "out": draw.normal(0, 0.2, 2 * STATE + size), "bias": np.zeros(1)}
        for way in "fb":
            self.weights[way] = draw.normal(0, 0.2, (size + STATE + 1, 4 * STATE))

    def inputs(self, b: Batch) -> np.ndarray:
        """Features of each block: mean word vector, summed path vectors and its shape."""
        many = np.diff(np.append(b.words_at, len(b.words)))[:, None]
        return np.hstack([np.add.reduceat(self.weights["path"][b.path], b.path_at),
                          np.add.reduceat(self.weights["words"][b.words], b.words_at) / many, b.shape])

    def forward(self, b: Batch, learning: bool = False) -> tuple[np.ndarray, tuple]:
        """Probability of article text for each block, and what ``learning`` needs."""
        x = self.inputs(b)
        grid = np.zeros((b.place.max() + 1, b.page.max() + 1, x.shape[1]))
        real = np.zeros((*grid.shape[:2], 1))
        grid[b.place, b.page], real[b.place, b.page] = x, 1
        runs = {"f": self.run("f", grid, real, learning), "b": self.run("b", grid[::-1], real[::-1], learning)}
        states = [runs["f"][0][b.place, b.page], runs["b"][0][::-1][b.place, b.page]]
        joined = np.hstack([*states, x])
        return 1 / (1 + np.exp(-joined @ self.weights["out"] - self.weights["bias"])), (joined, grid.shape, real, runs)

    def run(self, way: str, grid: np.ndarray, real: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
        """States of one direction; pages shorter than the longest keep theirs while it goes on."""
        h = c = np.zeros((grid.shape[1], STATE))
        states, steps = [], []
        for x, on in zip(grid, real, strict=True):
            z = np.hstack([x, h, np.ones((len(x), 1))])
            gates = z @ self.weights[way]
            i, f, o = np.split(1 / (1 + np.exp(-gates[:, :3 * STATE])), 3, axis=1)
            g = np.tanh(gates[:, 3 * STATE:])
            new = f * c + i * g
            if learning:
                steps.append((z, i, f, o, g, c, np.tanh(new), on))
            h, c = on * o * np.tanh(new) + (1 - on) * h, on * new + (1 - on) * c
            states.append(h)
        return np.array(states), steps

    def gradients(self, b: Batch, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, back through both directions."""
        found, (joined, shape, real, runs) = self.forward(b, learning=True)
        error = (found - wanted) / len(wanted)
        out = {"out": joined.T @ error, "bias": error.sum(keepdims=True)}
        back = error[:, None] * self.weights["out"]
        to_x = back[:, 2 * STATE:]
        for way, part in (("f", back[:, :STATE]), ("b", back[:, STATE:2 * STATE])):
            grid = np.zeros((*shape[:2], STATE))
            grid[b.place, b.page] = part
            steps, grid = runs[way][1], grid if way == "f" else grid[::-1]
            out[way], dx = np.zeros_like(self.weights[way]), np.zeros(shape)
            dh = dc = np.zeros((shape[1], STATE))
            for t in range(shape[0] - 1, -1, -1):
                z, i, f, o, g, c, squashed, on = steps[t]
                dh = dh + grid[t]
                d_new = on * (dc + dh * o * (1 - squashed ** 2))
                d_gates = np.hstack([d_new * g * i * (1 - i), d_new * c * f * (1 - f), on * dh * squashed * o * (1 - o), d_new * i * (1 - g ** 2)])
                out[way] += z.T @ d_gates
                dz = d_gates @ self.weights[way].T
                dx[t] = dz[:, :shape[2]]
                dh, dc = (1 - on) * dh + dz[:, shape[2]:-1], (1 - on) * dc + d_new * f
            to_x = to_x + (dx if way == "f" else dx[::-1])[b.place, b.page]
        out["path"], out["words"] = np.zeros_like(self.weights["path"]), np.zeros_like(self.weights["words"])
        deep = np.diff(np.append(b.path_at, len(b.path)))
        many = np.diff(np.append(b.words_at, len(b.words)))
        np.add.at(out["path"], b.path, np.repeat(to_x[:, :PATH_SIZE], deep, axis=0))
        np.add.at(out["words"], b.words, np.repeat(to_x[:, PATH_SIZE:PATH_SIZE + WORD_SIZE] / many[:, None], many, axis=0))
        return out

    def learn(self, batches: Iterator[tuple[Batch, np.ndarray]], rate: float = 0.01) -> BlockLabeller:
        """Adam, with a rate that falls to nothing."""
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step, (batch, wanted) in enumerate(batches, 1):
            for k, gradient in self.gradients(batch, wanted).items():
                mean[k] = 0.9 * mean[k] + 0.1 * gradient
                square[k] = 0.99 * square[k] + 0.01 * gradient ** 2
                self.weights[k] -= rate * max(0.05, 1 - step / STEPS) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        return self

    def main_text(self, pages: list[list[Block]]) -> list[str]:
        """The article blocks of each page, one to a line."""
        texts: list[list[str]] = [[] for _ in pages]
        # Pages of like length run together, the longest alone.
        left = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        while left:
            many = max(1, PLACES_AT_ONCE // len(pages[left[-1]]))
            together, left = left[-many:], left[:-many]
            batch = Batch.of([pages[i] for i in together])
            blocks = [b for i in together for b in pages[i]]
            for i in np.flatnonzero(self.forward(batch)[0] > 0.5):
                texts[together[batch.page[i]]].append(blocks[i].text)
        return ["\n".join(t) for t in texts]


def made_up_page(draw: np.random.Generator, texts: list[str]) -> tuple[list[Block], list[int]]:
    """A page in a random layout, and whether each of its blocks is article text."""
    pick = lambda options: options[draw.integers(len(options))]
    named = lambda name: f' {pick(["class", "class", "id"])}="{name}{pick(["", "", " " + pick(NEUTRAL)])}"'

    def words() -> str:
        text = pick(texts).split()
        return html.escape(" ".join(text[:draw.integers(1, 6)] if draw.random() < 0.3 else text))

    def around() -> str:
        tag = pick(list(AROUND))
        name = named(pick(AROUND[tag])) if tag in ("div", "section") or draw.random() < 0.6 else ""
        tag = "div" if name and draw.random() < 0.4 else tag
        inner = [pick([f'<li><a href="#">{words()}</a></li>', f"<p>{words()}</p>", f"<h3>{words()}</h3><p>{words()}</p>", words(),
                       f'<a href="#">{words()}</a>', f"<label>{words()}</label><button>{words()}</button>"]) for _ in range(draw.integers(1, 5))]
        return f"<{tag}{name}>{''.join(inner)}</{tag}>"

    tag = pick(["article", "article", "main", "div", "div", "section"])
    name = named(pick(ARTICLE)) if tag in ("div", "section") or draw.random() < 0.4 else ""
    parts = [(around(), 0) for _ in range(draw.integers(0, 5))] + [(f"<{tag}{name}>", 0)]
    if draw.random() < 0.7:
        parts.append((f"<h1>{words()}</h1>", 1))
    for _ in range(draw.integers(1, 14)):
        parts.append((around(), 0) if draw.random() < 0.08 else (pick(
            ["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>"]).format(words()), 1))
    parts += [(around(), 0)] * (draw.random() < 0.2) + [(f"</{tag}>", 0)] + [(around(), 0) for _ in range(draw.integers(0, 5))]
    outer = [f"<div{named(pick(NEUTRAL))}>" for _ in range(draw.integers(0, 3))]
    labels = [label for part, label in parts for _ in blocks_of(part)]
    return blocks_of("<html><body>" + "".join(outer) + "".join(p for p, _ in parts) + "</div>" * len(outer)), labels


def train_labeller(texts: list[str], seed: int = 0) -> BlockLabeller:
    """Labeller trained on ``STEPS`` batches of made-up pages that carry ``texts``."""
    draw = np.random.default_rng(seed)

    def batches() -> Iterator[tuple[Batch, np.ndarray]]:
        for _ in range(STEPS):
            pages, labels = zip(*(made_up_page(draw, texts) for _ in range(16)), strict=True)
            yield Batch.of(list(pages)), np.concatenate(labels).astype(float)

    return BlockLabeller(seed).learn(batches())


def sample_texts(pages: DataFrame) -> list[str]:
    """Texts of up to ``TRAINING_PAGES`` pages, those whose hash comes first."""
    rows = pages.where("html IS NOT NULL").select("html", F.xxhash64("html").alias("draw")).orderBy("draw").limit(TRAINING_PAGES)
    return [b.text[:600] for row in rows.toLocalIterator() for b in blocks_of(row.html)] or ["Text."]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``: the article text of its whole ``html``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks follow each other in page order, one to a line. ``text`` is
    empty for pages without an article, empty pages and NULL. Repeated rows stay;
    other columns are ignored.
    """
    shared = for_tasks(pages.sparkSession, labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = shared()
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                texts = labeller.main_text([blocks_of(h or "") for h in part.column(2).to_pylist()])
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    return rows.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
