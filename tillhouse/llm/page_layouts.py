"""Generate synthetic page layouts around a known article as training data for the block labeller.

Crawled pages only provide labels when their markup identifies the page sections. These layouts mark
sections with landmark elements, descriptive class names, misleading names or no meaningful names,
so that the labeller learns to rely on context.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from itertools import count, groupby
from random import Random

from tillhouse.llm.html_blocks import ASIDE_WORDS, BOILERPLATE_WORDS

MISLEADING_WORDS = sorted(ASIDE_WORDS | BOILERPLATE_WORDS)
WORDS_PER_CELL = 3

# Common boilerplate phrases found on web pages.
BOILERPLATE_NOTICES = (
    "We use cookies to improve your experience. By using this site you accept our privacy policy.",
    "Subscribe to our newsletter and get the latest news in your inbox.",
    "Copyright © 2020. All rights reserved.",
    "Advertisement",
    "Sign in or register to continue.",
)


class SyntheticLayout:
    """A randomised page template. ``filler`` supplies the words for non-article content."""

    def __init__(self, rng: Random, filler: Sequence[str]) -> None:
        self._random, self._filler = rng, filler
        self._named_share = rng.choice([0.0, 0.0, 0.6, 1.0])
        self._landmark_share = rng.choice([0.0, 0.5, 1.0])
        self._paragraph = rng.choice(["p", "p", "p", "div"])

    def page(self, article: Sequence[str]) -> str:
        """Return HTML whose main text is ``article``. A short first block becomes the headline."""
        if self._chance(0.05):
            return self._article(article)
        top = self._some([self._notice, self._header, self._menu, self._advert], 0.6)
        left, right = self._random.sample(["", self._some([self._sidebar], 0.7)], 2)
        below = self._some(
            [self._advert, self._related, self._comments, self._form], 0.45
        )
        containers = [("article", "post"), ("article", "story"), ("main", "content")]
        middle = (
            self._part(*self._random.choice(containers), self._article(article)) + below
        )
        if self._chance(0.5):
            middle = self._part("main", "content", middle)
        columns = [left, middle, right]
        if self._chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        elif self._chance(0.4):
            columns = [self._part("", "page", "".join(columns))]
        bottom = self._some([self._footer], 0.9) + self._some([self._notice], 0.2)
        title = escape(article[0][:100]) if self._chance(0.7) else self._words(2, 6)
        body = top + "".join(columns) + bottom
        if self._chance(0.15):
            body = f'<div class="{self._misleading_name()}">{body}</div>'
        return f"<html><title>{title}</title><body>{body}</body></html>"

    def with_short_blocks(self, article: Sequence[str]) -> list[str]:
        """Augment plain prose with short blocks: single ones for headings and runs for tables."""
        blocks = list(article)
        for _ in range(self._random.choice([0, 0, 1, 2, 3])):
            num_cells = self._random.choice([1, 1, 2, 4, 6])
            index = self._random.randint(1, max(len(blocks) - (num_cells == 1), 1))
            blocks[index:index] = (self._cell() for _ in range(num_cells))
        return blocks

    def _cell(self) -> str:
        words = self._random.choices(
            self._filler, k=self._random.randint(1, WORDS_PER_CELL)
        )
        return (
            str(self._random.randrange(999)) if self._chance(0.25) else " ".join(words)
        )

    def _nonsense(self, min_length: int) -> str:
        return "".join(
            self._random.choices(
                "bcdfghjklmnpqrstv", k=self._random.randint(min_length, 4)
            )
        )

    def _misleading_name(self) -> str:
        return f"{self._random.choice(MISLEADING_WORDS)}-{self._nonsense(2)}"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, builders: list, probability: float) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(build() for build in shuffled if self._chance(probability))

    def _words(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._filler))
        return escape(
            " ".join(
                self._filler[start : start + self._random.randint(min_words, max_words)]
            )
        )

    def _sentences(self, min_words: int, max_words: int) -> str:
        return f"<{self._paragraph}>{self._words(min_words, max_words)}.</{self._paragraph}>"

    def _part(self, landmark: str, class_name: str, content: str) -> str:
        if not self._chance(self._named_share):
            class_name = self._nonsense(0)
        elif landmark and self._chance(self._landmark_share):
            return f"<{landmark}>{content}</{landmark}>"
        elif self._chance(0.25):
            class_name += f"-{self._nonsense(2)}"
        return f'<div class="{class_name}">{content}</div>'

    def _links(self, max_words: int) -> str:
        num_links = self._random.randint(2, 6)
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>' for _ in range(num_links)
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _heading(self) -> str:
        tag = self._random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._words(1, 3)}</{tag}>" * self._chance(0.6)

    def _article(self, texts: Sequence[str]) -> str:
        blocks = [self._block(texts[0], first=True)]
        for is_short, run in groupby(
            texts[1:], lambda text: text.count(" ") < WORDS_PER_CELL
        ):
            run = list(run)
            blocks += (
                [self._table(run)] if is_short and run[1:] else map(self._block, run)
            )
        for _ in range(self._random.choice([0, 0, 1, 3]) if blocks[1:] else 0):
            start = self._random.randrange(1, len(blocks))
            span = slice(start, start + self._random.randint(1, 4))
            blocks[span] = [self._section("".join(blocks[span]))]
        for build_boilerplate in (self._advert, self._related, self._form):
            if self._chance(0.3 if self._named_share == 1 else 0.12):
                blocks.insert(self._random.randint(1, len(blocks)), build_boilerplate())
        if self._named_share == 1 and self._chance(0.2):
            blocks.append(self._comments())
        if self._chance(0.3):
            blocks = [blocks[0], "<div>", *blocks[1:], "</div>"]
        return "".join(blocks)

    def _table(self, texts: Sequence[str]) -> str:
        if self._chance(0.3):
            return f"<ul><li>{'<li>'.join(map(escape, texts))}</ul>"
        num_columns = self._random.randint(2, 3)
        header_tag = self._random.choice(["<td>", "<th>"])
        tags = (
            "<tr>" * (n % num_columns == 0)
            + (header_tag if n < num_columns else "<td>")
            for n in count()
        )
        rows = "".join(tag + escape(text) for tag, text in zip(tags, texts))
        return f"<table>{'<tbody>' * self._chance(0.5)}{rows}</table>"

    def _section(self, content: str) -> str:
        section_id = self._misleading_name() if self._chance(0.6) else self._nonsense(1)
        templates = [
            '<section id="{}">{}</section>',
            '<div class="section" id="{}">{}</div>',
        ]
        templates += ['<div id="{}">{}</div>'] * (len(content) > 300)
        return self._random.choice(templates).format(section_id, content)

    def _block(self, text: str, first: bool = False) -> str:
        words = escape(text).split(" ")
        tag = self._paragraph
        if len(words) < 16 and (
            first or self._chance(0.25 if words[WORDS_PER_CELL:] else 0.7)
        ):
            tag = self._random.choice(
                ["h1", "h1", "h1", "h2", tag] if first else ["h2", "h3"]
            )
        elif self._chance(0.2):
            index = self._random.randrange(len(words))
            words[index] = f'<a href="/">{words[index]}</a>'
        templates = [
            f"<{tag}>{{}}</{tag}>",
            "<ul><li>{}</ul>",
            "<blockquote><p>{}</blockquote>",
        ]
        templates += ["<table><tr><td>{}</table>", "<pre>{}</pre>"]
        template = self._random.choices(templates, [30, 2, 1, 1, 1])[0]
        return (templates[0] if first else template).format(" ".join(words))

    def _menu(self) -> str:
        return self._part("nav", "menu", self._links(2))

    def _header(self) -> str:
        tag = self._random.choice(["div", "p", "h1"])
        site_name = f"<{tag}>{self._words(1, 4)}</{tag}>"
        return self._part(
            "header", "masthead", site_name + self._some([self._menu], 0.5)
        )

    def _notice(self) -> str:
        text = (
            self._random.choice(BOILERPLATE_NOTICES)
            if self._chance(0.5)
            else self._sentences(6, 35)
        )
        return self._part("", "notice", text + self._links(2) * self._chance(0.2))

    def _advert(self) -> str:
        text = self._words(3, 20) + "." * self._chance(0.5)
        return self._part(
            "", "ad", f'<a href="/">{text}</a>' if self._chance(0.4) else text
        )

    def _related(self) -> str:
        as_prose = self._named_share == 1 and self._chance(0.3)
        teasers = self._sentences(10, 40) if as_prose else self._links(9)
        return self._part("aside", "related", self._heading() + teasers)

    def _sidebar(self) -> str:
        about = self._sentences(8, 50) * self._chance(0.5)
        parts = self._random.sample(
            [about, self._links(7), self._some([self._advert], 0.3)], 3
        )
        return self._part("aside", "sidebar", self._heading() + "".join(parts))

    def _comments(self) -> str:
        author_template = self._random.choice(
            ["", "", "<div>{}</div>", "<b>{}</b>", "<h4>{}</h4>"]
        )
        thread = self._heading()
        reply_link = '<a href="/">Reply</a>' * self._chance(0.3)
        for _ in range(self._random.randint(1, 6)):
            author = author_template.format(self._words(1, 4))
            thread += self._part(
                "", "comment", author + self._sentences(3, 80) + reply_link
            )
        return self._part("", "comments", thread)

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input>"
        form = f"<form>{self._sentences(4, 14) * self._chance(0.5)}{fields}</form>"
        return (
            self._part("", "signup", self._heading() + form)
            if self._chance(0.5)
            else form
        )

    def _footer(self) -> str:
        text = "© " * self._chance(0.6) + self._words(3, 25)
        parts = self._random.sample(
            [self._links(3) * self._chance(0.5), f"<p>{text}</p>"], 2
        )
        return self._part("footer", "footer", "".join(parts))
