"""Main text of web pages by a bidirectional LSTM over the page's blocks.

A page is read as the sequence of its leaf blocks, each with the words of its
tag path and its own words as hashed features. The network reads the sequence
both ways and decides for each block, knowing the whole page, whether it
belongs to the article. It learns from pages whose markup says so; while it
learns, path words are hidden at random, so that it also relies on the rest.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.shipping import ship_by_value, slices
from vidlake.llm.textarrays import SLICE_BYTES, WordHasher
from vidlake.sources.tables import read_table

PATH_FEATURES, WORD_FEATURES, SHAPE_FEATURES = 256, 32, 6
INPUTS = PATH_FEATURES + WORD_FEATURES + SHAPE_FEATURES
HIDDEN = 16
PAGES_AT_ONCE = 128

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements that stand within a line of text; any other tag starts a new block.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small "
                   "span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
# An opening tag that ends an open element of the same kind.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())

# Words of tag names, classes and ids by which markup tells the article from the rest.
ARTICLE = frozenset("article main post entry content story".split())
OTHER = frozenset("head title nav menu header footer aside sidebar form button ad ads advert advertisement "
                  "banner promo sponsored cookie consent notice newsletter subscribe share social related "
                  "comment comments reply breadcrumb breadcrumbs pagination".split())


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links


def page_blocks(html: str | None) -> list[Block]:
    """The leaf blocks with text, in page order, character references decoded and space collapsed."""
    html = html or ""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    at = linked = links = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(tuple(word for _, words in stack for word in words), text, linked))
        parts.clear()
        linked = 0

    for tag in MARKUP.finditer(html):
        parts.append(html[at:tag.start()])
        linked += (tag.start() - at) * (links > 0)
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in INLINE:
            links = max(0, links + (-1 if tag[2] else 1)) if name == "a" else links
            if name in ("br", "img"):
                parts.append(" ")
        elif name:
            close()
            links = 0
            if tag[2]:
                if any(open_name == name for open_name, _ in stack):
                    while stack.pop()[0] != name:
                        pass
            elif name not in VOID and not tag[4].endswith("/"):
                if stack and stack[-1][0] == name and name in CLOSES_ITSELF:
                    stack.pop()
                named = " ".join(value for found in NAMED.findall(tag[4]) for value in found)
                stack.append((name, (name, *re.findall(r"[a-z]+", named.lower()))))
        elif tag[1]:
            parts.append(" ")
    parts.append(html[at:])
    close()
    return blocks


def with_side_parts(pages: list[list[Block]], random: np.random.Generator) -> list[list[Block]]:
    """The pages with made side parts of every kind, so that all are learned whatever the pages have.

    A part stands before, after or inside the article. Its words come from any
    page, so that only its place and path tell it from the article.
    """
    texts = [block for page in pages for block in page]
    kinds = sorted(OTHER)
    made = []
    for page in pages:
        page = list(page)
        for kind in random.choice(kinds, random.integers(0, 5)):
            inside = [i for i, block in enumerate(page) if markup_label(block)]
            ends = [0, len(page), *((inside[0], inside[-1] + 1) if inside else ())]
            at = int(random.choice([*ends, *(inside if random.random() < 0.2 else ())]))
            around = page[at].path if at < len(page) and at in inside[1:] else ("html", "body")
            path = (*around, str(random.choice(["div", "section", "aside", "ul", "p"])), str(kind))
            part = [texts[i] for i in random.integers(0, len(texts), random.integers(1, 5))]
            page[at:at] = [Block((*path, str(random.choice(["p", "div", "label", "li", "span"]))), block.text, block.linked)
                           for block in part]
        made.append(page)
    return made


def markup_label(block: Block) -> int:
    """1 if the tag path places the block in an article and in none of its side parts."""
    words = set(block.path)
    return int(bool(words & ARTICLE) and not words & OTHER)


def _features(pages: list[list[Block]]) -> list[np.ndarray]:
    """One row of features for each block of each page."""
    blocks = [block for page in pages for block in page]
    if not blocks:
        return [np.zeros((0, INPUTS), np.float32) for _ in pages]
    paths: dict[tuple[str, ...], int] = {}
    kinds = [paths.setdefault(block.path, len(paths)) for block in blocks]
    path_rows = np.zeros((len(paths), PATH_FEATURES), np.float32)
    for path, row in paths.items():
        path_rows[row, [zlib.crc32(word.encode()) % PATH_FEATURES for word in path]] = 1
    hasher, words, counts = WordHasher(), [], []
    encoded = [block.text.encode("utf-8", "replace") for block in blocks]
    for start, end in slices([len(text) for text in encoded], SLICE_BYTES):
        hashes, bounds = hasher.words(encoded[start:end])
        words.append((hashes % np.uint64(WORD_FEATURES)).astype(np.int64))
        counts.append(np.diff(bounds))
    n_words = np.concatenate(counts)
    place = np.repeat(np.arange(len(blocks)), n_words) * WORD_FEATURES + np.concatenate(words)
    bags = np.bincount(place, minlength=len(blocks) * WORD_FEATURES).reshape(len(blocks), WORD_FEATURES)
    size = np.array([len(block.text) for block in blocks])
    linked = np.array([block.linked for block in blocks])
    shape = np.stack([np.log1p(size) / 8, np.minimum(1, linked / size),
                      np.concatenate([np.arange(len(page)) / len(page) for page in pages if page]),
                      [block.text[-1] in ".!?" for block in blocks], np.log1p(n_words) / 6,
                      np.ones(len(blocks))], axis=1)
    rows = np.hstack([path_rows[kinds], bags / np.maximum(1, n_words)[:, None], shape]).astype(np.float32)
    return np.split(rows, np.cumsum([len(page) for page in pages])[:-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output for each block, in numpy."""

    def __init__(self, seed: int = 0) -> None:
        random = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {f"{name}{way}": value for way in (0, 1) for name, value in (
            ("in", normal(INPUTS, 4 * HIDDEN)), ("state", normal(HIDDEN, 4 * HIDDEN)),
            ("bias", np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)))}
        self.weights |= {"out": normal(2 * HIDDEN, 1), "out_bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States after each step; ``x`` is step x page x feature."""
        w = self.weights
        drive = x @ w[f"in{way}"] + w[f"bias{way}"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, trace = np.zeros((len(x), x.shape[1], HIDDEN), np.float32), []
        for t in (range(len(x)) if way == 0 else reversed(range(len(x)))):
            gates = drive[t] + h @ w[f"state{way}"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            fresh = f * c + i * g
            bounded = np.tanh(fresh)
            on = mask[t][:, None]
            trace.append((t, h, c, i, f, o, g, bounded, on))
            h, c = on * o * bounded + (1 - on) * h, on * fresh + (1 - on) * c
            states[t] = h
        return states, trace

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The chance of each block (step x page) to belong to the article."""
        states = np.concatenate([self._read(x, mask, way)[0] for way in (0, 1)], axis=2)
        return _sigmoid(states @ self.weights["out"] + self.weights["out_bias"])[:, :, 0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy by back-propagation through both directions."""
        w, read = self.weights, [self._read(x, mask, way) for way in (0, 1)]
        states = np.concatenate([r[0] for r in read], axis=2)
        error = (_sigmoid(states @ w["out"] + w["out_bias"])[:, :, 0] - labels) * mask / mask.sum()
        slopes = {"out": np.einsum("tph,tp->h", states, error)[:, None], "out_bias": error.sum(keepdims=True)[0]}
        for way in (0, 1):
            from_out = error[:, :, None] * w["out"][way * HIDDEN:(way + 1) * HIDDEN, 0]
            gates = np.zeros((*mask.shape, 4 * HIDDEN), np.float32)
            state_slope = np.zeros_like(w[f"state{way}"])
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, g, bounded, on in reversed(read[way][1]):
                dh = dh + from_out[t]
                inner = on * dh * o * (1 - bounded ** 2) + on * dc
                gates[t] = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f),
                                           on * dh * bounded * o * (1 - o), inner * i * (1 - g ** 2)], axis=1)
                state_slope += h.T @ gates[t]
                dh = (1 - on) * dh + gates[t] @ w[f"state{way}"].T
                dc = (1 - on) * dc + inner * f
            slopes |= {f"in{way}": np.tensordot(x, gates, ([0, 1], [0, 1])), f"state{way}": state_slope,
                       f"bias{way}": gates.sum(axis=(0, 1))}
        return slopes

    def train(self, pages: list[list[Block]], steps: int = 400, rate: float = 0.01, seed: int = 1) -> None:
        """``steps`` of Adam over batches of pages, labelled by their markup; a third of the path words is hidden."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        pages = [page for page in pages if page]
        if not pages:
            return
        # Half of the examples are the pages as they are.
        pages = pages + with_side_parts(pages, random)
        features = [(rows, [markup_label(block) for block in page]) for rows, page in zip(_features(pages), pages)]
        features.sort(key=lambda page: len(page[1]))
        batches = [_padded(features[at:at + 32]) for at in range(0, len(features), 32)]
        order: list[int] = []
        for step in range(1, steps + 1):
            order = order or random.permutation(len(batches)).tolist()
            x, mask, labels = batches[order.pop()]
            x = x.copy()
            x[:, :, :PATH_FEATURES] *= random.random(x[:, :, :PATH_FEATURES].shape) > 0.33
            slowing = rate * min(1, 2 - 2 * (step - 1) / steps)
            for name, slope in self.gradients(x, mask, labels).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope ** 2
                scaled = (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)
                self.weights[name] = (self.weights[name] - slowing * scaled).astype(np.float32)

    def article(self, pages: list[list[Block]]) -> list[str]:
        """The text of each page's article blocks, joined by single spaces."""
        texts = [""] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        features = _features(pages)
        for at in range(0, len(order), PAGES_AT_ONCE):
            part = order[at:at + PAGES_AT_ONCE]
            x, mask, _ = _padded([(features[i], [0] * len(pages[i])) for i in part])
            for column, i in zip(self.chances(x, mask).T, part):
                texts[i] = " ".join(block.text for block, chance in zip(pages[i], column) if chance >= 0.5)
        return texts


def _padded(pages: list[tuple[np.ndarray, list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    steps = max(len(labels) for _, labels in pages)
    x = np.zeros((steps, len(pages), INPUTS), np.float32)
    mask, targets = np.zeros((2, steps, len(pages)), np.float32)
    for i, (features, labels) in enumerate(pages):
        x[:len(labels), i], mask[:len(labels), i], targets[:len(labels), i] = features, 1, labels
    return x, mask, targets


def fit_labeller(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = 600,
                 longest: int = 100_000) -> BlockLabeller:
    """Train on ``sample`` pages of up to ``longest`` characters, picked by a hash of their id."""
    fitting = pages.where(F.length(html_col) <= longest).select(F.col(id_col).alias("id"))
    picked = fitting.distinct().orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = (pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
            .where(F.length("html") <= longest).join(F.broadcast(picked), "id")
            .orderBy("id", "html").limit(sample).collect())
    labeller = BlockLabeller()
    labeller.train([page_blocks(row.html) for row in rows])
    return labeller


def extract_articles(pages: DataFrame, labeller: BlockLabeller, id_col: str = "page_id",
                     url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)`` for every row, from the whole page.

    Blocks keep their order and all their text. A null or empty page, or one
    without an article block, gives an empty text.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 4 * PAGES_AT_ONCE):
                part = frame.iloc[start:start + 4 * PAGES_AT_ONCE]
                texts = labeller.article([page_blocks(html) for html in part["html"]])
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts})

    id_type = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInPandas(extract, f"page_id {id_type}, url string, text string")


def extract_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages")
    return extract_articles(pages, fit_labeller(pages)).withColumn("n_chars", F.length("text").cast("long"))


ship_by_value(__name__)
