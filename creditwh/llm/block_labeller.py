"""A bidirectional LSTM in numpy that labels each block of a page as main text.

A block is read as the sum of the vectors of the names on its path, the mean vector
of its hashed words, its length and the share of it that is linked.  One LSTM reads
the blocks of a page from the top, one from the bottom, so a block is judged by
the whole page around it.

The model learns from made-up page layouts: containers that usually hold main
text or something else, filled with words of real pages, between up to 30 elements
that say nothing, plain or with common or random names.  A name counts once on a
path and adds its own vector, so such elements take no weight from the others.
"""

from __future__ import annotations

import functools
import random
import zlib

import numpy as np

from creditwh.llm.html_blocks import Block, page_blocks
from creditwh.llm.shingles import word_hashes

NAMES, WORDS = 4096, 512
_NAME_SIZE, _WORD_SIZE, _STATE = 24, 8, 16

#: Names of elements, classes and ids around main text.
MAIN_PARTS = """article main div.content div.post div.entry div.article-body div.story section div.text
    div.page-content div.post-content div.article div.body section.story div.main""".split()
#: Names around everything else.
OTHER_PARTS = """nav header footer aside div.ad div.ads div.advert div.advertisement div.sponsored div.promo
    div.banner div.cookie div.cookie-notice div.consent div.notice div.alert div.sidebar div.menu div.nav
    div.navbar div.footer div.header div.related div.share div.social div.comments section.comments
    div.comment div.comment-list ul.comments div.reply div.newsletter div.subscribe form form.search
    form.login div.login div.popup div.modal div.widget div.breadcrumb ul.breadcrumb div.pagination
    div.copyright div.legal div.tags ul.menu div.disqus div.respond div.toolbar ol.commentlist
    div.privacy div.gdpr div.teaser div.recommended div.outbrain aside.sidebar div.reviews""".split()
#: Names of elements that hold anything.
_ANY_PARTS = """div div div.wrapper div.container div.page div.row div.col section div.site div.inner div.outer
    div.grid div.layout div.block div.root div.app div.box span table.layout div.column div.region""".split()
_DEEPEST = 30
_OTHER_PHRASES = """accept all cookies|copyright © all rights reserved|subscribe to our newsletter|log in|
    sign up|share this|read more|privacy policy|home|contact|search|leave a reply|advertisement""".split("|")


def _element(name: str, inside: str) -> str:
    tag, _, mark = name.partition(".")
    return f'<{tag} class="{mark}">{inside}</{tag}>' if mark else f"<{tag}>{inside}</{tag}>"


class _Layouts:
    """Random pages; blocks of main text start with a mark."""

    MARK = "\ue000"

    def __init__(self, words: list[str], seed: int):
        self.words, self.rng = words or ["word"], random.Random(seed)
        self.pick = self.rng.choice

    def text(self, most: int) -> str:
        few = self.words if self.rng.random() < 0.9 else self.rng.choices(self.words, k=2)
        return " ".join(self.rng.choices(few, k=self.rng.randint(1, most)))

    def wrapped(self, inside: str) -> str:
        """`inside` within elements that say nothing about it: often none, at times many."""
        depth = self.pick([0] * 6 + [1, 2, self.rng.randint(0, _DEEPEST)])
        odd = "".join(filter(str.isalpha, self.pick(self.words))).lower() or "x"
        kinds = self.rng.choices([*_ANY_PARTS, f"div.{odd}"], k=3)
        for _ in range(depth):
            inside = _element(self.pick(kinds), inside)
        return inside

    def main_blocks(self) -> str:
        def leaf(tag: str, most: int) -> str:
            return _element(tag, self.MARK + self.text(most))

        out = [leaf("h1", 12)] if self.rng.random() < 0.7 else []
        if out and self.rng.random() < 0.2:
            out = [_element("header", out[0])]
        for _ in range(self.rng.randrange(1, 8)):
            kind = self.rng.random()
            if kind < 0.75:
                out.append(leaf("p", self.pick([1, 8, 60])))
            elif kind < 0.85:
                out.append(leaf(self.pick(["h2", "h3", "blockquote", "pre", "div"]), 20))
            elif kind < 0.93:
                out.append(_element("ul", "".join(leaf("li", 12) for _ in range(self.rng.randrange(1, 5)))))
            else:
                out.append(self.other_part())
        return "".join(out)

    def other_part(self) -> str:
        def leaf() -> str:
            text = self.pick(_OTHER_PHRASES) if self.rng.random() < 0.2 else self.text(self.pick([3, 25]))
            text = _element("a", text) if self.rng.random() < 0.5 else text
            return _element(self.pick(["li", "p", "div", "h3", "span", "p", "h2", "h1"]), text)

        leaves = "".join(leaf() for _ in range(self.rng.randrange(1, 7)))
        if self.rng.random() < 0.2:
            leaves = self.text(12)
        leaves = _element("ul", leaves) if self.rng.random() < 0.2 else leaves
        return self.wrapped(_element(self.pick(OTHER_PARTS), self.wrapped(leaves)))

    def page(self) -> tuple[list[Block], np.ndarray]:
        main = self.wrapped(self.main_blocks())
        if self.rng.random() < 0.85:
            main = self.wrapped(_element(self.pick(MAIN_PARTS), main))
        before, after = ("".join(self.other_part() for _ in range(self.rng.randrange(0, 4))) for _ in "ab")
        body = self.wrapped(before + main + after)
        if self.rng.random() < 0.9:
            body = f"<html><body>{body}</body></html>"
        blocks = page_blocks(body)
        return blocks, np.array([self.MARK in block.text for block in blocks], np.float32)


def _bags(of_blocks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Members of all bags, and the bag of each."""
    return np.concatenate(of_blocks), np.repeat(np.arange(len(of_blocks)), [len(x) for x in of_blocks])


@functools.lru_cache(maxsize=4096)
def _name_rows(path: tuple[str, ...]) -> np.ndarray:
    return np.array([zlib.crc32(name.encode()) % NAMES for name in path] or [0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """`fit` once, then `main_text` for any page; small enough to send to tasks."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        size = _NAME_SIZE + _WORD_SIZE + 2

        def some(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.seed = seed
        self.weights = {"names": some(NAMES, _NAME_SIZE, scale=0.05), "words": some(WORDS, _WORD_SIZE, scale=0.1)}
        for way in ("down", "up"):
            self.weights[way] = some(size + _STATE + 1, 4 * _STATE, scale=0.2)
            self.weights[way][-1, _STATE : 2 * _STATE] = 1  # remember at first
        self.weights["out"] = some(2 * _STATE + size + 1, scale=0.1)

    # -- reading ---------------------------------------------------------------
    @staticmethod
    def _read(blocks: list[Block]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        names = [_name_rows(b.path) for b in blocks]
        words = [(word_hashes(b.text) % np.uint64(WORDS)).astype(np.int64) for b in blocks]
        numbers = np.array([[np.log1p(len(w)) / 4, b.linked] for w, b in zip(words, blocks)], np.float32)
        return names, words, numbers.reshape(-1, 2)

    def _vectors(self, bags: dict[str, tuple[np.ndarray, np.ndarray]], numbers: np.ndarray) -> np.ndarray:
        parts = []
        for kind, (members, owner) in bags.items():
            counts = np.bincount(owner, minlength=len(numbers))[:, None]
            starts = np.cumsum(counts[:, 0]) - counts[:, 0]
            sums = np.add.reduceat(self.weights[kind][members], starts, axis=0)
            parts.append(sums if kind == "names" else sums / counts)
        return np.concatenate([*parts, numbers], axis=1, dtype=np.float32)

    def _states(self, way: str, x: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, page, state) of one direction, and the steps."""
        w = self.weights[way]
        h = c = np.zeros((x.shape[1], _STATE), np.float32)
        out, steps = np.zeros((*x.shape[:2], _STATE), np.float32), []
        given = x @ w[: x.shape[2]] + w[-1]
        for t in range(len(x)) if way == "down" else range(len(x) - 1, -1, -1):
            gates = given[t] + h @ w[x.shape[2] : -1]
            i, f, o = (_sigmoid(gates[:, n * _STATE : (n + 1) * _STATE]) for n in range(3))
            g = np.tanh(gates[:, 3 * _STATE :])
            on = present[t][:, None]
            new_c = np.where(on, f * c + i * g, c)
            new_h = np.where(on, o * np.tanh(new_c), h)
            steps.append((t, h, c, i, f, o, g, new_c))
            h, c = new_h, new_c
            out[t] = h
        return out, steps

    def _layout(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the blocks of pages that follow each other stand in (time, page)."""
        page = np.repeat(np.arange(len(sizes)), sizes)
        return np.arange(len(page)) - np.repeat(np.cumsum(sizes) - sizes, sizes), page

    def _forward(self, blocks: list[Block], sizes: np.ndarray) -> dict:
        names, words, numbers = self._read(blocks)
        bags = {"names": _bags(names), "words": _bags(words)}
        flat = self._vectors(bags, numbers)
        at = self._layout(sizes)
        x = np.zeros((sizes.max(), len(sizes), flat.shape[1]), np.float32)
        present = np.zeros(x.shape[:2], bool)
        x[at], present[at] = flat, True
        seen = {way: self._states(way, x, present) for way in ("down", "up")}
        features = np.concatenate([seen["down"][0][at], seen["up"][0][at], flat, np.ones((len(flat), 1))], axis=1)
        return {"bags": bags, "x": x, "present": present, "at": at, "seen": seen, "features": features,
                "chance": _sigmoid(features @ self.weights["out"])}

    def chances(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, the chance of each block to be main text."""
        out = [np.empty(0)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        while order:
            few = order[: max(1, 20_000 // len(pages[order[min(len(order), 256) - 1]]))][:256]
            order = order[len(few) :]
            sizes = np.array([len(pages[i]) for i in few])
            chance = self._forward([block for i in few for block in pages[i]], sizes)["chance"]
            for i, part in zip(few, np.split(chance, np.cumsum(sizes)[:-1])):
                out[i] = part
        return out

    # -- learning --------------------------------------------------------------
    def _gradients(self, blocks: list[Block], sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        run = self._forward(blocks, sizes)
        x, at = run["x"], run["at"]
        wrong = ((run["chance"] - labels) / len(labels)).astype(np.float32)
        found = {"out": wrong @ run["features"]}
        back = np.outer(wrong, self.weights["out"]).astype(np.float32)
        to_x = np.zeros_like(x)
        to_x[at] = back[:, 2 * _STATE : -1]
        for n, way in enumerate(("down", "up")):
            w = self.weights[way]
            to_out = np.zeros((*x.shape[:2], _STATE), np.float32)
            to_out[at] = back[:, n * _STATE : (n + 1) * _STATE]
            found[way] = np.zeros_like(w)
            dh = dc = np.zeros((x.shape[1], _STATE), np.float32)
            for t, h, c, i, f, o, g, new_c in reversed(run["seen"][way][1]):
                on = run["present"][t][:, None]
                dh = dh + to_out[t]
                shown = np.tanh(new_c)
                into = dc + dh * o * (1 - shown**2)
                gates = np.concatenate(
                    [into * g * i * (1 - i), into * c * f * (1 - f), dh * shown * o * (1 - o), into * i * (1 - g**2)],
                    axis=1,
                ) * on
                found[way][: x.shape[2]] += x[t].T @ gates
                found[way][x.shape[2] : -1] += h.T @ gates
                found[way][-1] += gates.sum(axis=0)
                to_x[t] += gates @ w[: x.shape[2]].T
                dh = np.where(on, gates @ w[x.shape[2] : -1].T, dh)
                dc = np.where(on, into * f, dc)
        flat, start = to_x[at], 0
        for kind, (members, owner) in run["bags"].items():
            part = flat[:, start : start + self.weights[kind].shape[1]]
            share = part if kind == "names" else part / np.bincount(owner, minlength=len(part))[:, None]
            found[kind] = np.zeros_like(self.weights[kind])
            np.add.at(found[kind], members, share[owner])
            start += part.shape[1]
        return found

    def fit(self, words: list[str], steps: int = 200, pages: int = 40, rate: float = 0.01) -> "BlockLabeller":
        """Learn from made-up layouts filled with `words`."""
        layouts = _Layouts(words, self.seed)
        means = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            made = [page for page in (layouts.page() for _ in range(pages)) if page[0]]
            found = self._gradients(
                [block for blocks, _ in made for block in blocks],
                np.array([len(blocks) for blocks, _ in made]),
                np.concatenate([labels for _, labels in made]),
            )
            for name, slope in found.items():
                mean, square = means[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
                self.weights[name] -= (rate * (1 - 0.9 * step / steps) * change).astype(np.float32)
        return self

    def main_text(self, pages: list[str | None]) -> list[str]:
        """The main text of each page: its blocks in order, joined by one space."""
        split = [page_blocks(page) for page in pages]
        return [
            " ".join(block.text for block, chance in zip(blocks, chances) if chance >= 0.5)
            for blocks, chances in zip(split, self.chances(split))
        ]
