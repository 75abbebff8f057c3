"""Training data for the default block classifier: synthetic pages labelled with their article text.

The classifier uses only word counts and markup, so the text is filler. The pages follow common news site and
blog layouts in four styles: HTML5 landmarks, divs with descriptive ids or classes, anonymous divs, and a flat
layout in which the article has no container element.
"""

from itertools import count
from random import Random

# Opening tag for each page component, as (landmark style, named div style).
_MARKUP = {
    "masthead": ("header", 'div id="header"'),
    "menu": ("nav", 'div class="menu"'),
    "notice": ('div role="dialog"', 'div class="cookie-notice"'),
    "advert": ('div class="ad"', 'div class="sponsored"'),
    "columns": ("main", 'div id="content"'),
    "article": ("article", 'div class="post"'),
    "heading": ("header", 'div class="post-header"'),
    "section": ("section", 'div class="entry-content"'),
    "sidebar": ("aside", 'div id="sidebar"'),
    "comments": ('section id="comments"', 'div class="comments"'),
    "footer": ("footer", 'div id="footer"'),
}
_STYLES = ("landmarks", "names", "anonymous", "flat")


def generate_example_pages(pages: int = 800, seed: int = 0) -> list[tuple[str, str]]:
    """Generate synthetic pages as ``(html, article_text)`` pairs."""
    random = Random(seed)
    return [
        _PageBuilder(_STYLES[i % len(_STYLES)], random).render() for i in range(pages)
    ]


class _PageBuilder:
    def __init__(self, style: str, random: Random) -> None:
        self._style = style
        self._random = random
        self._numbers = count()
        self._article = []

    def render(self) -> tuple[str, str]:
        has_semantic_markup = self._style in _STYLES[:2]
        site_name = self._words(1, 4) if has_semantic_markup else self._link()
        header = self._some(
            self._part("notice", f"<p>{self._words(8, 40)} {self._link()}</p>"),
            self._part(
                "masthead",
                self._some(
                    f"<h1>{site_name}</h1>", self._link(), f"<p>{self._words(2, 8)}</p>"
                ),
            ),
            self._part("menu", self._links()),
            self._advert(),
        )
        boilerplate = self._some(
            self._part(
                "sidebar",
                f"<h3>{self._words(1, 3)}</h3>{self._links()}<p>{self._words(5, 40)}</p>",
            ),
            self._comments(),
            self._advert(),
            f"<div><h3>{self._words(1, 3)}</h3>{self._links(longest=10)}</div>",
            f"<form><p>{self._words(4, 25)}</p><label>{self._words(1, 3)}</label><input></form>",
        )
        content = self._story(has_semantic_markup) + boilerplate
        content = (
            self._part("columns", content) if self._random.random() < 0.5 else content
        )
        footer = self._part(
            "footer",
            self._some(
                self._links(), f"<p>{self._words(3, 40)}</p>", self._words(3, 15)
            ),
        )
        return f"<html><body>{header}{content}{footer}</body></html>", "\n".join(
            self._article
        )

    def _story(self, has_semantic_markup: bool) -> str:
        """Render the headline and body. Only articles with semantic markup may be very short or contain ads."""
        headline = self._kept("h1", 1, 14)
        headline = (
            self._part("heading", headline) if self._random.random() < 0.3 else headline
        )
        sections = []
        for _ in range(self._random.choice([1, 1, 1, 3])):
            passages = [self._kept("p", 1 if has_semantic_markup else 40, 150)]
            passages += [self._passage() for _ in range(self._random.randint(0, 8))]
            if has_semantic_markup and self._random.random() < 0.3:
                passages.insert(self._random.randint(1, len(passages)), self._advert())
            sections.append("".join(passages))
        if len(sections) > 1 or self._random.random() < 0.3:
            sections = [self._part("section", section) for section in sections]
        related_links = self._links(longest=10) if self._random.random() < 0.3 else ""
        return self._part("article", headline + "".join(sections) + related_links)

    def _passage(self) -> str:
        kind = self._random.choice(
            ["long"] * 5
            + ["short", "short", "linked", "heading", "list", "quote", "bare"]
        )
        if kind == "linked":
            before = self._words(2, 30)
            link = self._words(1, 6)
            after = self._words(2, 30)
            self._article.append(f"{before} {link} {after}")
            return f'<p>{before} <a href="/">{link}</a> {after}</p>'
        if kind == "list":
            return f"<ul>{''.join(self._kept('li', 1, 15) for _ in range(3))}</ul>"
        block_specs = {
            "long": ("p", 15, 200),
            "short": ("p", 1, 12),
            "heading": ("h2", 1, 8),
            "quote": ("blockquote", 4, 60),
            "bare": ("div", 5, 120),
        }
        return self._kept(*block_specs[kind])

    def _comments(self) -> str:
        authors = (f"<div>{self._link()} {self._words(1, 4)}</div>" for _ in range(3))
        comments = (
            f"<div>{author}<p>{self._words(2, 70)}</p></div>" for author in authors
        )
        return self._part(
            "comments", f"<h3>{self._words(1, 3)}</h3>{''.join(comments)}"
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._random.choice([self._words(2, 30), f"<p>{self._words(2, 30)}</p>"]),
        )

    def _part(self, name: str, inner_html: str) -> str:
        if self._style == "flat" and name in (
            "columns",
            "article",
            "heading",
            "section",
        ):
            return inner_html
        opening_tag = dict(zip(_STYLES, _MARKUP[name])).get(self._style, "div")
        num_wrappers = self._random.choice([0, 0, 0, 1, 2])
        inner_html = "<div>" * num_wrappers + inner_html + "</div>" * num_wrappers
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    def _some(self, *parts: str) -> str:
        return "".join(part for part in parts if self._random.random() < 0.7)

    def _links(self, longest: int = 3) -> str:
        return f"<ul>{''.join(f'<li>{self._link(longest)}</li>' for _ in range(self._random.randint(2, 6)))}</ul>"

    def _link(self, longest: int = 3) -> str:
        return f'<a href="/">{self._words(1, longest)}</a>'

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        self._article.append(self._words(min_words, max_words))
        return f"<{tag}>{self._article[-1]}</{tag}>"

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate filler text whose first word is unique on the page, so article text can be mapped to its blocks."""
        return f"block{next(self._numbers)}" + " word" * self._random.randint(
            min_words - 1, max_words - 1
        )
