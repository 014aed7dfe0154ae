"""Generate synthetic, labelled training pages for the block labeller.

Crawled pages are unlabelled, and those that can be labelled from their markup do not generalise to
those that cannot. Words from the crawl are therefore arranged in random layouts that use semantic
tags, descriptive class names, or plain divs that can only be classified by text and context.
"""

import random
from collections.abc import Callable, Sequence

from returnrisk.llm.html_blocks import REGIONS, Block, leaf_blocks

# A private-use character that marks article blocks and is stripped after parsing.
_LABEL_MARKER = "\ue000"
# Page-level wrapper elements, some of them deliberately misleading.
_WRAPPERS = ["", "", "", "<div>", "<div><div>", "<form>", '<div class="with-sidebar">']


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._chance = words, rng
        self._bare_share = rng.choice([0, 0, 0.3, 1, 1])

    def _pick(self, *options: str) -> str:
        return self._chance.choice(options)

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _maybe(self, probability: float, fragment: str | Callable[[], str]) -> str:
        if not self._happens(probability):
            return ""
        return fragment() if callable(fragment) else fragment

    def _some(self, min_count: int, max_count: int) -> range:
        """Return a range whose length is sampled log-uniformly between the inclusive bounds."""
        return range(
            int(min_count * ((max_count + 1) / min_count) ** self._chance.random())
        )

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._chance.choices(self._words, k=len(self._some(min_words, max_words)))
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._text(min_words, max_words) + self._maybe(0.8, ".")

    def _heading(self) -> str:
        return f"<h3>{self._text(1, 4)}</h3>"

    def _links(self, max_words: int = 8) -> str:
        links = [f"<a>{self._text(1, max_words)}</a>" for _ in self._some(2, 8)]
        link_list = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._pick(
            link_list, f"<div>{self._pick(' | ', '<br>').join(links)}</div>"
        )

    def _region(self, name: str, inner: str, allow_plain_div: bool = True) -> str:
        tags, classes = (names.split() for names in REGIONS[name])
        if allow_plain_div and self._happens(self._bare_share):
            return f"<div>{inner}</div>"
        if tags and (not classes or self._happens(0.5)):
            return f"<{tags[-1]}>{inner}</{tags[-1]}>"
        return f'<div class="{classes[0]}">{inner}</div>'

    def _interruption(self, allow_plain_div: bool = True) -> str:
        name = self._pick(
            "advert", "advert", "notice", "form", "sidebar", "menu", "hidden"
        )
        prose = self._prose(2, 60)
        inner = self._pick(prose, f"<p>{prose}</p>", f"<a>{prose}</a>", self._links())
        inner += self._maybe(0.2, f"<button>{self._text(1, 2)}</button>")
        if inner.startswith("<a>"):
            return self._region(name, inner)
        return self._region(
            name, self._maybe(0.2, self._heading) + inner, allow_plain_div
        )

    def _passage(self, paragraph_template: str) -> str:
        draw = self._chance.random()
        if draw < 0.08:
            return f"<h2>{_LABEL_MARKER}{self._text(1, 9)}</h2>"
        if draw < 0.14:
            outer, inner = ("ul", "<li>") if draw < 0.12 else ("table", "<td>")
            entries = "".join(
                inner + _LABEL_MARKER + self._prose(1, 40) for _ in self._some(1, 6)
            )
            return f"<{outer}>{'<tr>' * (outer == 'table')}{entries}</{outer}>"
        if draw < 0.19:
            tag = self._pick("blockquote", "figure")
            return f"<{tag}>{self._maybe(0.5, '<p>')}{_LABEL_MARKER}{self._prose(3, 60)}</{tag}>"
        link = self._maybe(0.15, f"<a>{self._text(1, 4)}</a> ")
        return paragraph_template.format(
            _LABEL_MARKER + link + self._prose(1 if draw < 0.4 else 15, 150)
        )

    def _article(self) -> str:
        paragraph_template = self._pick(*["<p>{}</p>"] * 5, "<div>{}</div>", "{}<br>")
        parts = [
            self._passage(paragraph_template)
            + self._maybe(0.07, lambda: self._interruption(False))
            for _ in self._some(1, 25)
        ]
        if self._happens(0.15):
            size = len(self._some(2, 6))
            groups = (
                parts[start : start + size] for start in range(0, len(parts), size)
            )
            parts = [f"<section>{''.join(group)}</section>" for group in groups]
        body = (
            self._region("main", "".join(parts))
            if self._happens(0.3)
            else "".join(parts)
        )

        title_tag = self._pick("h1", "h1", "h1", "h2")
        title = self._maybe(
            0.85, f"<{title_tag}>{_LABEL_MARKER}{self._prose(1, 14)}</{title_tag}>"
        )
        if not self._bare_share and self._happens(0.2):
            title = f"<header>{title}</header>"
        body += self._maybe(0.1, self._region("footer", self._prose(2, 15), False))
        body += self._maybe(0.1, lambda: self._comments(False))
        return self._region(self._pick("article", "article", "main"), title + body)

    def _comments(self, allow_plain_div: bool = True) -> str:
        tag = self._pick("div", "div", "li", "article")
        entry_template = self._pick(
            "<div>{}</div><p>{}</p>",
            "<a>{}</a><p>{}</p>",
            "<h4>{}</h4><div>{}</div><a>Reply</a>",
            "<p><a>{}</a> {}</p>",
            "<p>{} {}</p>",
            "{} {}",
        )
        entries = "".join(
            f"<{tag}>{entry_template.format(self._text(1, 4), self._prose(3, 90))}</{tag}>"
            for _ in self._some(1, 8)
        )
        return self._region(
            "comments", self._maybe(0.6, self._heading) + entries, allow_plain_div
        )

    def _top(self) -> str:
        menu = self._region("menu", self._links(3))
        tag = self._pick("h1", "div", "p")
        site_name = f"<{tag}>{self._text(1, 6)}</{tag}>"
        nested = self._region("header", site_name + menu)
        separate = self._region("header", site_name) + menu
        return self._pick(menu, nested, separate, "")

    def _sidebar(self) -> str:
        teasers = "".join(f"<p>{self._prose(5, 50)}</p>" for _ in self._some(1, 3))
        inner = self._pick(
            teasers, self._links(), self._links(), teasers + self._links()
        )
        return self._region("sidebar", self._maybe(0.7, self._heading) + inner)

    def _bottom(self) -> str:
        legal_text = self._pick("{}", "<p>{}</p>").format(self._prose(2, 30))
        return self._region("footer", self._maybe(0.4, self._links) + legal_text)

    def markup(self) -> str:
        columns = [self._article() + self._maybe(0.4, self._comments)]
        columns.insert(self._chance.randrange(2), self._maybe(0.5, self._sidebar))
        plain = "".join(columns)
        table = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        parts = [
            self._maybe(0.9, "<html><body>") + self._pick(*_WRAPPERS),
            self._maybe(0.15, self._interruption) + self._top(),
            self._maybe(0.35, self._interruption),
            self._pick(
                plain,
                plain,
                plain,
                self._region("main", plain),
                f"<div>{plain}</div>",
                table,
            ),
            self._maybe(0.35, self._interruption),
            self._maybe(0.9, self._bottom) + self._maybe(0.1, self._interruption),
        ]
        return "".join(parts)


def generate_synthetic_page(
    words: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[float]]:
    """Generate a random page from ``words``; return its blocks and labels (1 = article, else 0)."""
    blocks = leaf_blocks(_PageGenerator(words, rng).markup())
    labels = [float(block.text.startswith(_LABEL_MARKER)) for block in blocks]
    return [
        block._replace(text=block.text.removeprefix(_LABEL_MARKER)) for block in blocks
    ], labels
