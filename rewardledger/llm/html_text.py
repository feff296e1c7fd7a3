"""The main text of web pages, by a recurrent labeller of their text blocks.

A page becomes a sequence of blocks, each with the path of tags above it and its words. A
bidirectional LSTM reads the whole sequence, so a block's label depends on all of
the page. The network is small and runs on numpy arrays. It is trained on a bounded sample of the pages, whose
elements say what is an article and what isn't, and on the same blocks set in other layouts.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.common import free_name
from rewardledger.llm.shingles import WordHasher

#: Comments and declarations, elements without markup inside, tags, and text.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that don't start a new block.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open one of the same kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
#: Names of elements or classes that hold the article, and of those that don't belong to it.
ARTICLE = ("article", "main", "div.content", "div.article-body", "div.post", "section.entry-content", "div.story")
OTHER = ("nav", "header", "footer", "aside", "form", "div.ad", "div.advert", "div.banner", "div.sidebar", "div.menu", "div.cookie-notice",
         "div.comments", "section.comments", "div.share", "div.related", "div.newsletter", "ul.breadcrumb", "div.promo", "div.popup")
#: Elements that a page's head may hold.
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
PATHS, WORDS, HIDDEN = 128, 32, 16
INPUTS = PATHS + WORDS + 3


def blocks(page: str) -> list[tuple[str, tuple[str, ...]]]:
    """Text and path of each block that has text, in page order.

    Character references are decoded and white space becomes one space. The head is left out.
    """
    found, stack, text = [], [], []

    def end() -> None:
        if text:
            whole = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if whole:
                found.append((whole, tuple(x for _, names in stack for x in names)))

    for token in TOKEN.finditer(page):
        tag = token[3]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                text.append(token[0])
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        end()
        if token[2]:
            at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if at is not None:
                del stack[at:]
            continue
        if tag not in HEAD and (at := next((k for k, (t, _) in enumerate(stack) if t == "head"), None)) is not None:
            # The end of the head may be left out.
            del stack[at:]
        if tag in EMPTY:
            continue
        if tag in SIBLINGS and stack and stack[-1][0] == tag:
            stack.pop()
        named = [x.lower() for m in NAMES.finditer(token[4]) for x in (m[1] or m[2] or m[3] or "").split()] if token[4] else []
        stack.append((tag, (tag, *(f".{x}" for x in named))))
    end()
    return [(t, p) for t, p in found if "head" not in p and "title" not in p]


def name_parts(name: str) -> set[str]:
    """A name of a path, and for a class or id also its words without a plural: ``comment-list`` has one in common with ``comments``."""
    if not name.startswith("."):
        return {name}
    return {name, *(f".{w.removesuffix('s')}" for w in re.split(r"[-_]+", name[1:]) if w)}


class Features:
    """Turns blocks into vectors: hashed path, hashed words, length, and share of capitals."""

    def __init__(self):
        self.hasher, self.bins = WordHasher(lower=True), {}

    def __call__(self, some: list[tuple[str, tuple[str, ...]]]) -> np.ndarray:
        out = np.zeros((len(some), INPUTS), np.float32)
        for k, (_, path) in enumerate(some):
            if path not in self.bins:
                if len(self.bins) > 10_000:
                    self.bins.clear()
                self.bins[path] = [zlib.crc32(part.encode()) % PATHS for x in path for part in name_parts(x)]
            out[k, self.bins[path]] = 1
        words = list(self.hasher(t.encode("utf-8", "replace") for t, _ in some))
        sizes = np.array([len(w) for w in words], np.int64)
        if len(some):
            at = np.repeat(np.arange(len(some)), sizes) * WORDS + (np.concatenate(words) % np.uint64(WORDS)).astype(np.int64)
            out[:, PATHS : PATHS + WORDS] = np.bincount(at, minlength=len(some) * WORDS).reshape(-1, WORDS) / np.maximum(sizes, 1)[:, None]
            # A word that fills a whole block must not drown the rest.
            np.minimum(out[:, PATHS : PATHS + WORDS], 0.15, out=out[:, PATHS : PATHS + WORDS])
        out[:, -3], out[:, -2], out[:, -1] = np.log1p(sizes) / 5, sizes < 4, 1
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed).normal
        self.weights = {f"{side}{part}": draw(0, 0.15, shape).astype(np.float32) for side in "fb"
                        for part, shape in (("x", (INPUTS, 4 * HIDDEN)), ("h", (HIDDEN, 4 * HIDDEN)), ("o", (HIDDEN, 1)))}
        self.weights["bias"] = np.zeros(1, np.float32)

    def one_way(self, x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States of pages (``x``: steps, pages, inputs) in the order of the steps."""
        gates = x @ self.weights[f"{side}x"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            z = gates[t] + h @ self.weights[f"{side}h"]
            s, g = sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = s[:, :HIDDEN], s[:, HIDDEN : 2 * HIDDEN], s[:, 2 * HIDDEN :]
            before, last = c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            states[t] = h
            if keep is not None:
                keep.append((i, f, o, g, before, c, last))
        return states

    @staticmethod
    def turned(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each page's steps in reverse; the padding stays at the end."""
        steps = np.arange(len(x))[:, None]
        return x[np.where(steps < lengths, lengths - 1 - steps, steps), np.arange(x.shape[1])]

    def scores(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Above 0 where a block belongs to the article."""
        back = self.turned(self.one_way(self.turned(x, lengths), "b"), lengths)
        return (self.one_way(x, "f") @ self.weights["fo"] + back @ self.weights["bo"])[..., 0] + self.weights["bias"]

    def gradients(self, x: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy, by going back through all steps."""
        sides = {"f": (x, []), "b": (self.turned(x, lengths), [])}
        states = {s: self.one_way(steps, s, keep) for s, (steps, keep) in sides.items()}
        scores = (states["f"] @ self.weights["fo"] + self.turned(states["b"], lengths) @ self.weights["bo"])[..., 0] + self.weights["bias"]
        real = np.arange(len(x))[:, None] < lengths
        error = ((sigmoid(scores) - wanted) * real / real.sum())[..., None].astype(np.float32)
        out = {"bias": error.sum((0, 1))}
        for s, (steps, kept) in sides.items():
            e = error if s == "f" else self.turned(error, lengths)
            out[f"{s}o"] = np.einsum("tnh,tno->ho", states[s], e)
            up, recurrent = e @ self.weights[f"{s}o"].T, self.weights[f"{s}h"]
            dz, dh, dc = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32), 0, 0
            out[f"{s}h"] = np.zeros_like(recurrent)
            for t in range(len(x) - 1, -1, -1):
                i, f, o, g, before, c, last = kept[t]
                dh, tc = up[t] + dh, np.tanh(c)
                dc = dc + dh * o * (1 - tc * tc)
                dz[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)], 1)
                out[f"{s}h"] += last.T @ dz[t]
                dh, dc = dz[t] @ recurrent.T, dc * f
            out[f"{s}x"] = np.einsum("tni,tnz->iz", steps, dz, optimize=True)
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 10, batch: int = 32, rate: float = 0.02) -> None:
        """Learn from pages (vectors and 0/1 for each block) with Adam."""
        order, moments, step = np.random.default_rng(5), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}, 0
        for _ in range(epochs):
            shuffled = order.permutation(len(pages))
            for at in range(0, len(pages), batch):
                x, lengths = padded([pages[k][0] for k in shuffled[at : at + batch]])
                wanted, _ = padded([pages[k][1] for k in shuffled[at : at + batch]])
                step += 1
                for k, g in self.gradients(x, lengths, wanted).items():
                    m = moments[k]
                    m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
                    self.weights[k] = self.weights[k] - rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)

    def label(self, pages: list[np.ndarray], together: int = 128) -> list[np.ndarray]:
        """Whether each block of each page belongs to the article. Pages of similar length run together."""
        order, out = sorted(range(len(pages)), key=lambda k: len(pages[k])), [np.zeros(0, bool)] * len(pages)
        for at in range(0, len(order), together):
            some = order[at : at + together]
            x, lengths = padded([pages[k] for k in some])
            for k, row, n in zip(some, (self.scores(x, lengths) > 0).T, lengths, strict=True):
                out[k] = row[:n]
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    out = np.zeros((lengths.max(), len(pages), *pages[0].shape[1:]), np.float32)
    for k, p in enumerate(pages):
        out[: len(p), k] = p
    return out, lengths


def path_names(name: str) -> tuple[str, ...]:
    tag, dot, word = name.partition(".")
    return (tag, dot + word) if dot else (tag,)


def by_elements(path: tuple[str, ...]) -> bool:
    """Whether a page's own elements put a block in the article: the innermost of the known names decides."""
    for x in reversed(path):
        if x in ("article", "main"):
            return True
        if x in ("nav", "header", "footer", "aside", "form") or any(x == path_names(o)[-1] for o in OTHER):
            return False
    return False


def lessons(pages: list[str], layouts: int = 2, longest: int = 120, seed: int = 9) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training pages: the sampled ones, and their blocks in other layouts.

    Of a page with more than ``longest`` blocks, half as many from its start and from its end are learnt.
    """
    draw, features, out = np.random.default_rng(seed), Features(), []
    for page in pages:
        some = blocks(page)
        if len(some) > longest:
            some = some[: longest // 2] + some[-(longest // 2) :]
        if not some:
            continue
        wanted = np.array([by_elements(p) for _, p in some], np.float32)
        out.append((features(some), wanted))
        # Without the words, the network also learns to rely on paths where a text is unusual.
        out.append((out[-1][0] * np.where(np.arange(INPUTS) // PATHS == 1, 0, 1).astype(np.float32), wanted))
        for _ in range(layouts):
            body = str(draw.choice(ARTICLE))
            # The sample's article in another container, with blocks of other parts before, within and after it.
            made = [(t, ("html", "body", *path_names(body), str(draw.choice(["p", "p", "h2", "li"]))), 1.0) for (t, _), w in zip(some, wanted, strict=True) if w]
            rest = [t for (t, _), w in zip(some, wanted, strict=True) if not w] + [t for t, _ in some[:2]]
            for _ in range(int(draw.integers(2, 7))):
                part, at = path_names(str(draw.choice(OTHER))), int(draw.integers(0, len(made) + 1))
                inside = path_names(body) if draw.random() < 0.3 else ()
                tags = ("html", "body", *inside, *part, *draw.choice([("p",), ("ul", "li"), ("div",), ()][: 4 if len(part) else 3][int(draw.integers(3))], 1, False))
                made[at:at] = [(str(draw.choice(rest)), tuple(map(str, tags)), 0.0) for _ in range(int(draw.integers(1, 5)))]
            out.append((features([(t, p) for t, p, _ in made]), np.array([w for *_, w in made], np.float32)))
    return out


def train(pages: DataFrame, column: str = "html", sample: int = 320) -> BlockLabeller:
    """A labeller for ``pages``, from at most ``sample`` different ones (chosen by a hash, so reruns agree)."""
    hashed = pages.where(F.col(column).isNotNull()).select(F.xxhash64(column).alias("hash"), F.col(column).alias("page"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    picked = [(r["page"],) for r in hashed.where(F.col("hash") <= last).groupBy("hash").agg(F.first("page").alias("page")).orderBy("hash").collect()]
    labeller, known = BlockLabeller(), lessons([r[0] for r in picked])
    if known:
        labeller.fit(known)
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller, *, column: str = "html", text: str = "text") -> DataFrame:
    """``pages`` without ``column`` and with ``text``: the article's blocks in page order, a line each.

    The text is empty for null or empty pages and where no block belongs to an article. A column named as ``text`` is
    replaced.
    """
    keep = [c for c in pages.columns if c not in (column, text)]
    schema = pages.select(*keep).withColumn(text, F.lit("")).schema
    source = free_name(keep, "source")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                found = [blocks(x) if x else [] for x in part[source].to_pylist()]
                ends = np.cumsum([len(b) for b in found])
                vectors = np.split(features([b for some in found for b in some]), ends[:-1])
                full = [k for k, b in enumerate(found) if b]
                texts = [""] * len(found)
                for k, labels in zip(full, labeller.label([vectors[k] for k in full]), strict=True):
                    texts[k] = "\n".join(t for (t, _), article in zip(found[k], labels, strict=True) if article)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(texts, pa.string())], [*keep, text])

    return pages.select(*keep, F.col(column).alias(source)).mapInArrow(extract, schema)
