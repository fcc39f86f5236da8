"""Main text of web pages, found by a recurrent block labeller.

A page becomes its sequence of text blocks.  Each block is described by its tag
path (element names, classes and ids), hashed words and size, and a
bidirectional LSTM written in numpy labels every block as article or not with
the whole page in view.  It is trained on layouts put together here: containers
with customary names hold blocks whose word vectors come from the given pages.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm.grouping import in_small_batches
from stratum.llm.hashing import mix, word_hashes
from stratum.session import read_source

PATH_SIZE, WORD_SIZE, HIDDEN = 64, 8, 20
INPUT = PATH_SIZE + WORD_SIZE + 2
TRAINING_PAGES = 300
TRAINING_BLOCKS = 6000
TRAINING_LAYOUTS = 2000
BATCH = 256
STEP_BLOCKS = 32_768  # blocks labelled at once, padding included, unless one page has more

# Elements that do not start a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never text of the page.
HIDDEN_ELEMENTS = "script|style|template|noscript|svg|textarea|select|iframe|title"
# Customary containers of articles: semantic elements, and words in the classes or ids of general ones.
ARTICLE_ELEMENTS = ("article", "main")
ARTICLE_NAMES = ("content", "article", "article body", "post", "post content", "entry content", "story",
                 "text", "main", "main content", "page content", "body")
# The same for everything around an article.
OTHER_ELEMENTS = ("nav", "header", "footer", "aside", "form", "button", "dialog", "menu")
OTHER_NAMES = ("nav", "navigation", "menu", "header", "top", "footer", "bottom", "copyright", "sidebar", "aside",
               "ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie",
               "cookies", "notice", "alert", "consent", "privacy", "popup", "modal", "overlay", "form", "search",
               "newsletter", "subscribe", "signup", "login", "comment", "comments", "comment list", "reply",
               "replies", "discussion", "related", "recommended", "share", "social", "breadcrumb",
               "breadcrumbs", "pagination", "widget", "tags", "toolbar")
GENERAL_ELEMENTS = ("div", "div", "div", "section", "ul", "ol", "aside")

# All up to the end of a tag; a > inside a quoted value does not end it.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN_ELEMENTS})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s>/]*)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The non-empty text blocks of a page in order, each with its tag path.

    Character references are decoded and white space becomes single spaces.
    Unclosed elements, and tags or comments cut off by the end, are accepted.
    """
    blocks, stack, parts, at = [], [], [], 0

    def close() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((tuple(entry for _, entry in stack), text))
        parts.clear()

    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(html.unescape(page[at:tag.start()]))
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        if not name:
            continue
        close()
        if tag[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in VOID:
            if name in ("p", "li") and stack and stack[-1][0] == name:
                stack.pop()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(tag[4])) if tag[4] else ""
            stack.append((name, f"{name} {names}".strip()))
    if at < len(page):
        parts.append(html.unescape(page[at:]))
    close()
    return blocks


def _signs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A fixed vector of +1 and -1 for each hash."""
    bits = hashes[:, None] >> np.arange(size, dtype=np.uint64)[None, :] & np.uint64(1)
    return bits.astype(np.float32) * 2 - 1


def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Sum of the vectors of a path's names, inner ones weighing more."""
    total, weight = np.zeros(PATH_SIZE, np.float32), 1.0
    for entry in reversed(path):
        element, _, names = entry.partition(" ")
        words = [element, *_WORDS.findall(names.lower())]
        hashes = mix(np.array([zlib.crc32(word.encode()) + 1 for word in words], np.uint64))
        total += weight * _signs(hashes, PATH_SIZE).sum(axis=0)
        weight *= 0.9
    return total / 4


def text_vectors(texts: list[str]) -> np.ndarray:
    """Mean hashed-word vector, log length and share of letters for each block."""
    out = np.zeros((len(texts), WORD_SIZE + 2), np.float32)
    words, offsets = word_hashes(pa.array(texts, pa.large_string()))
    if len(words):
        signs = np.concatenate([np.zeros((1, WORD_SIZE)), np.cumsum(_signs(words, WORD_SIZE), axis=0, dtype=float)])
        count = np.diff(offsets)
        out[:, :WORD_SIZE] = (signs[offsets[1:]] - signs[offsets[:-1]]) / np.maximum(count, 1)[:, None]
        out[:, WORD_SIZE] = np.log1p(count) / 4
        out[:, WORD_SIZE + 1] = [text[-1] in ".!?…:\"" for text in texts]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one logistic output per block."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        size = INPUT + HIDDEN
        self.cells = [rng.normal(0, size ** -0.5, (size + 1, 4 * HIDDEN)).astype(np.float32) for _ in "fb"]
        for cell in self.cells:
            cell[-1, HIDDEN:2 * HIDDEN] = 1
        self.out = rng.normal(0, HIDDEN ** -0.5, 2 * HIDDEN + 1).astype(np.float32)

    def _run(self, cell: np.ndarray, x: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        steps, pages, _ = x.shape
        h = c = np.zeros((pages, HIDDEN), np.float32)
        given = x @ cell[:INPUT] + cell[-1]
        states = np.zeros((steps, pages, HIDDEN), np.float32)
        for t in range(steps):
            gates = given[t] + h @ cell[INPUT:-1]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            if keep is not None:
                keep.append((h, c, i, f, o, g))
            c = (f * c + i * g) * mask[t]
            h = o * np.tanh(c) * mask[t]
            states[t] = h
        return states

    def label(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability of being article text for each (block, page)."""
        ahead = self._run(self.cells[0], x, mask, None)
        back = self._run(self.cells[1], x[::-1], mask[::-1], None)[::-1]
        return _sigmoid(ahead @ self.out[:HIDDEN] + back @ self.out[HIDDEN:-1] + self.out[-1])

    def gradients(self, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy for both cells and the output, by backpropagation."""
        kept, inputs, masks = ([], []), (x, x[::-1]), (mask, mask[::-1])
        ahead = self._run(self.cells[0], x, mask, kept[0])
        back = self._run(self.cells[1], inputs[1], masks[1], kept[1])[::-1]
        states = np.concatenate([ahead, back, np.ones_like(ahead[:, :, :1])], axis=2)
        error = (_sigmoid(states @ self.out) - wanted) * mask[:, :, 0] / mask.sum()
        result = []
        for side, cell in enumerate(self.cells):
            given = (error if side == 0 else error[::-1])[:, :, None] * self.out[side * HIDDEN:(side + 1) * HIDDEN]
            slope, dh, dc = np.zeros_like(cell), 0, 0
            for t in range(len(x) - 1, -1, -1):
                h, c, i, f, o, g = kept[side][t]
                squashed = np.tanh((f * c + i * g) * masks[side][t])
                total = (given[t] + dh) * masks[side][t]
                dc = (dc + total * o * (1 - squashed ** 2)) * masks[side][t]
                gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f),
                                        total * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
                slope[:INPUT] += inputs[side][t].T @ gates
                slope[INPUT:-1] += h.T @ gates
                slope[-1] += gates.sum(axis=0)
                dh, dc = gates @ cell[INPUT:-1].T, dc * f
            result.append(slope)
        return [*result, np.einsum("tp,tph->h", error, states)]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUT), np.float32)
    mask = np.zeros((*x.shape[:2], 1), np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i], mask[:len(page), i] = page, 1
    return x, mask


def _layout(rng: np.random.Generator, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One made-up page: block vectors and whether each block belongs to the article."""
    paths, wanted = [], []
    pick = lambda options: options[rng.integers(len(options))]
    root = ("html", "body") + ((pick(("div", "div wrapper", "div container", "div page")),)
                               if rng.random() < 0.5 else ())

    def box(elements: tuple[str, ...], names: tuple[str, ...]) -> str:
        if rng.random() < 0.3:
            return pick(elements)
        if rng.random() < 0.2:
            return f"{pick(elements)} {pick(names)}"
        return f"{pick(GENERAL_ELEMENTS)} {pick(names)}"

    def other(inside: tuple[str, ...], elements: tuple[str, ...] = OTHER_ELEMENTS) -> None:
        outer = (*inside, box(elements, OTHER_NAMES))
        for _ in range(rng.integers(1, 7)):
            paths.append((*outer, *pick(((), (), ("p",), ("ul", "li"), ("li",), ("div", "p"), ("h3",), ("label",)))))
            wanted.append(0)

    for _ in range(rng.integers(0, 4)):
        other(root)
    article = (*root, box(ARTICLE_ELEMENTS, ARTICLE_NAMES)) if rng.random() < 0.9 else root
    for k in range(rng.integers(1, 12)):
        if k == 0 and rng.random() < 0.7:
            inner = pick((("h1",), ("h1",), ("header", "h1"), ("h2",)))
        else:
            inner = pick((("p",), ("p",), ("p",), (), ("h2",), ("ul", "li"), ("blockquote", "p"), ("div", "p"),
                          ("section", "p"), ("pre",), ("table", "tr", "td")))
        paths.append((*article, *inner))
        wanted.append(1)
        if rng.random() < 0.12:
            other(article, OTHER_ELEMENTS[2:])
    for _ in range(rng.integers(0, 4)):
        other(root)
    chosen = texts[rng.integers(len(texts), size=len(paths))]
    return np.concatenate([np.stack([path_vector(p) for p in paths]), chosen], axis=1), np.array(wanted)


def train_labeller(texts: np.ndarray, layouts: int = TRAINING_LAYOUTS, epochs: int = 6) -> BlockLabeller:
    """Fit the labeller by Adam on made-up layouts filled with the given block vectors."""
    rng, model = np.random.default_rng(11), BlockLabeller()
    if not len(texts):
        texts = np.zeros((1, WORD_SIZE + 2), np.float32)
    pages = [_layout(rng, texts) for _ in range(layouts)]
    weights = [*model.cells, model.out]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(pages))
        for at in range(0, len(order), 64):
            chosen = [pages[i] for i in order[at:at + 64]]
            x, mask = _padded([page for page, _ in chosen])
            wanted = np.zeros(x.shape[:2], np.float32)
            for i, (_, labels) in enumerate(chosen):
                wanted[:len(labels), i] = labels
            step += 1
            for w, m, v, g in zip(weights, first, second, model.gradients(x, mask, wanted)):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.015 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def label_pages(model: BlockLabeller, pages: list[str]) -> list[str]:
    """The article text of each page, one line per block."""
    parsed = [page_blocks(page) for page in pages]
    vectors = text_vectors([text for blocks in parsed for _, text in blocks])
    known: dict[tuple[str, ...], np.ndarray] = {}
    features, at = [], 0
    for blocks in parsed:
        for path, _ in blocks:
            if path not in known:
                known[path] = path_vector(path)
        own = np.stack([known[path] for path, _ in blocks]) if blocks else np.zeros((0, PATH_SIZE))
        features.append(np.concatenate([own, vectors[at:at + len(blocks)]], axis=1))
        at += len(blocks)
    texts = [""] * len(pages)
    order = [i for i in sorted(range(len(pages)), key=lambda i: len(parsed[i])) if parsed[i]]
    while order:
        size = min(BATCH, len(order))
        while size > 1 and size * len(parsed[order[size - 1]]) > STEP_BLOCKS:
            size -= 1
        chosen, order = order[:size], order[size:]
        article = model.label(*_padded([features[i] for i in chosen])) >= 0.5
        for column, i in enumerate(chosen):
            texts[i] = "\n".join(text for (_, text), keep in zip(parsed[i], article[:, column]) if keep)
    return texts


def _block_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.column("html").to_pylist():
            texts = [text for _, text in page_blocks(page or "")]
            yield pa.RecordBatch.from_pydict({"x": list(text_vectors(texts).astype(float))},
                                             pa.schema([("x", pa.list_(pa.float64()))]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Article text of every page: (page_id, url, text, n_chars).

    The labeller is trained on word vectors of at most ``TRAINING_BLOCKS``
    blocks from ``TRAINING_PAGES`` pages; every page is then labelled whole.
    Null and empty pages, and pages without an article, give an empty text.
    """
    chosen = in_small_batches(pages).select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)
    sample = pages.select("page_id", "html").join(F.broadcast(chosen.distinct()), "page_id")
    texts = (sample.select("html").mapInArrow(_block_vectors, "x array<double>")
             .orderBy(F.xxhash64("x")).limit(TRAINING_BLOCKS).toPandas()["x"])
    model = train_labeller(np.array(texts.tolist(), np.float32).reshape(-1, WORD_SIZE + 2))

    @F.arrow_udf("string")
    def main_text(column: pa.Array) -> pa.Array:
        texts = []
        for at in range(0, len(column), BATCH):
            texts += label_pages(model, [page or "" for page in column.slice(at, BATCH).to_pylist()])
        return pa.array(texts, pa.string())

    return (pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_main_text(read_source(spark, folder, "pages"))
