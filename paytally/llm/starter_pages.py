"""Generate synthetic labelled pages in common web layouts, to bootstrap an extractor without hand-labelled data.

Sites mark up regions with semantic elements, with descriptive class names, or not at all, and these pages mix the three
at random. Placeholder text is sufficient because the features use only a text's length, links and punctuation.
"""

from collections.abc import Callable
from random import Random

from paytally.llm.block_features import REGION_TAGS, REGION_KEYWORDS

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()
_SEMANTIC_TAGS = {
    REGION_TAGS[tag]: tag
    for tag in ("article", "aside", "footer", "form", "header", "nav")
}


def starter_page(number: int) -> tuple[str, str]:
    """Generate a page's HTML and main text deterministically, using `number` as the seed."""
    generator = _SyntheticPageGenerator(Random(number))
    return generator.page(), "\n".join(generator.main_blocks)


class _SyntheticPageGenerator:
    def __init__(self, rng: Random) -> None:
        self._random = rng
        # The probability that this site uses a region's semantic element and, failing that, a descriptive class name.
        self._semantic, self._telling = rng.choice(
            ((1, 1), (1, 0.5), (0.5, 0.9), (0, 1), (0, 0.8), (0, 0))
        )
        self.main_blocks: list[str] = []

    def page(self) -> str:
        return f"<html><body>{self._table_layout() if self._chance(0.08) else self._flowing_layout()}</body></html>"

    def _table_layout(self) -> str:
        cells = (
            self._links(1, 3),
            self._article_body(),
            self._some(0.4, self._sidebar, self._advert),
        )
        footer = self._some(
            0.6, lambda: f"&copy; {self._words(2, 8)}", lambda: self._links(1, 2)
        )
        return f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr><tr><td>{footer}</td></tr></table>"

    def _flowing_layout(self) -> str:
        top = self._some(
            0.5, self._notice, self._header, self._menu, self._advert, self._sidebar
        )
        article = self._article_body()
        article = (
            f"<main>{article}</main>"
            if self._chance(0.15)
            else self._region("content", article)
        )
        middle = self._some(0.15, self._menu, self._advert) + article
        middle += self._some(
            0.3, self._advert, self._sidebar, self._comments, self._form
        )
        if self._chance(0.4):
            middle = (
                f"<main>{middle}</main>"
                if self._chance(self._semantic)
                else self._box(middle)
            )
        side = self._some(0.25, self._comments, self._sidebar, self._form)
        bottom = self._some(0.85, self._footer) + self._some(0.2, self._notice)
        body = top + middle + side + bottom
        if self._chance(0.3):
            # A page-level wrapper's class is often named after a region that it only contains.
            body = f'<div class="{self._random.choice(("page", "wrap", "has-sidebar", "with-ads"))}">{body}</div>'
        return body

    def _article_body(self) -> str:
        headline = (
            self._main("h1" if self._chance(0.85) else "h2", self._words(2, 12))
            if self._chance(0.9)
            else ""
        )
        if headline and self._chance(0.15):
            headline = self._region("header", headline)
        paragraph_tag = self._random.choices(("p", "div", "br"), (8, 1, 1))[0]
        num_parts = self._random.choice((1, 1, 2, 3, 5, 8, 14))
        parts = self._main(
            paragraph_tag,
            self._prose(6) if self._chance(0.8) else self._words(1, 6) + ".",
        )
        parts += "".join(
            self._article_part(paragraph_tag) for _ in range(num_parts - 1)
        )
        if self._chance(0.3):
            parts = self._named("content", parts)
        return (
            headline
            + parts
            + self._some(0.1, self._sidebar, self._footer, self._comments, self._form)
        )

    def _article_part(self, paragraph_tag: str) -> str:
        kind = self._random.choices(
            (
                "paragraph",
                "short",
                "heading",
                "list",
                "table",
                "quote",
                "section",
                "advert",
                "insert",
            ),
            (20, 4, 3, 2, 0.5, 1.5, 1, 1.5, 1),
        )[0]
        match kind:
            case "short":
                return self._main(
                    paragraph_tag, self._words(1, 6) + self._random.choice(("", "."))
                )
            case "heading":
                return self._main(
                    self._random.choice(("h2", "h3", "h4")), self._words(1, 8)
                )
            case "list":
                return f"<ul>{self._several(lambda: self._main('li', self._words(1, 18)))}</ul>"
            case "table":
                return f"<table><tr>{self._several(lambda: self._main('td', self._words(1, 4)))}</tr></table>"
            case "quote":
                return self._main(
                    self._random.choice(("blockquote", "pre", "figcaption")),
                    self._prose(2),
                )
            case "section":
                return f"<section>{self._several(lambda: self._main(paragraph_tag, self._prose(6)))}</section>"
            case "advert":
                return self._advert()
            case "insert":
                return self._random.choice((self._sidebar, self._form, self._notice))()
        return self._main(paragraph_tag, self._prose(8))

    def _main(self, tag: str, text: str) -> str:
        text = f"© {text}" if self._chance(0.03) else text
        self.main_blocks.append(text)
        if self._chance(0.25):
            link_length = self._random.randint(1, 40)
            text = f"<a>{text[:link_length]}</a>{text[link_length:]}"
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _header(self) -> str:
        tag = self._random.choice(("h1", "h2", "div", "div", "p"))
        site_name = self._link(1, 3) if self._chance(0.7) else self._words(1, 4)
        tagline = f"<p>{self._words(3, 10)}</p>" if self._chance(0.4) else ""
        return self._region(
            "header",
            f"<{tag}>{site_name}</{tag}>{tagline}{self._some(0.4, self._menu, self._form)}",
        )

    def _menu(self) -> str:
        return self._region("menu", self._links(1, 2))

    def _advert(self) -> str:
        return self._region(
            "advert", self._link(3, 12) if self._chance(0.5) else self._loose_prose()
        )

    def _notice(self) -> str:
        return self._region(
            "notice", self._loose_prose() + self._some(0.5, self._button)
        )

    def _sidebar(self) -> str:
        body = self._some(0.8, lambda: self._links(2, 10)) + self._some(
            0.4, self._loose_prose
        )
        body += self._some(
            0.15,
            lambda: self._region(
                "content", f"<h3>{self._link(3, 9)}</h3>{self._loose_prose()}"
            ),
        )
        return self._region("sidebar", self._some(0.6, self._title) + body)

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 4)}</label><input>{self._button()}"
        return self._region(
            "form", self._some(0.4, self._title, self._loose_prose) + fields
        )

    def _comments(self) -> str:
        has_wrapper = self._chance(0.8)
        use_article_markup = self._chance(0.25)

        def generate_comment() -> str:
            author = self._some(
                0.7, lambda: self._box(self._link(1, 2) + " " + self._words(0, 3))
            )
            body = f"{author}<p>{self._prose(8)}</p>"
            if has_wrapper:
                return (
                    self._region("content", body)
                    if use_article_markup
                    else self._named("comments", body)
                )
            return body

        return self._named(
            "comments", self._some(0.7, self._title) + self._several(generate_comment)
        )

    def _footer(self) -> str:
        legal_text = (
            f"<p>&copy; {self._words(2, 12)}.</p>"
            if self._chance(0.7)
            else self._prose(2)
        )
        return self._region(
            "footer",
            self._some(0.4, lambda: self._links(1, 3), self._loose_prose) + legal_text,
        )

    def _region(self, region: str, body: str) -> str:
        if region in _SEMANTIC_TAGS and self._chance(self._semantic):
            return f"<{_SEMANTIC_TAGS[region]}>{body}</{_SEMANTIC_TAGS[region]}>"
        return self._named(region, body)

    def _named(self, region: str, body: str) -> str:
        if not self._chance(self._telling):
            return self._box(body)
        tag = self._random.choice(
            ("div", "div", "div", "section" if "<" in body else "p")
        )
        class_prefix = self._some(
            0.25,
            lambda: self._random.choice(("site", *REGION_KEYWORDS["content"].split()))
            + "-",
        )
        return f'<{tag} class="{class_prefix}{self._random.choice(REGION_KEYWORDS[region].split())}">{body}</{tag}>'

    def _box(self, body: str) -> str:
        return f"<div>{body}</div>"

    def _title(self) -> str:
        tag = self._random.choice(("h2", "h3", "h4"))
        return f"<{tag}>{self._words(1, 3)}</{tag}>"

    def _button(self) -> str:
        return f"<button>{self._words(1, 2)}</button>"

    def _links(self, min_words: int, max_words: int) -> str:
        if self._chance(0.7):
            return f"<ul>{self._several(lambda: f'<li>{self._link(min_words, max_words)}</li>')}</ul>"
        return self._several(lambda: self._link(min_words, max_words) + " | ")

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self._words(min_words, max_words)}</a>"

    def _loose_prose(self) -> str:
        return f"<p>{self._prose(3)}</p>" if self._chance(0.5) else self._prose(2)

    def _prose(self, max_sentences: int) -> str:
        return " ".join(
            self._words(3, 20) + "."
            for _ in range(self._random.randint(1, max_sentences))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                _FILLER_WORDS, k=self._random.randint(min_words, max_words)
            )
        )

    def _several(self, factory: Callable[[], str]) -> str:
        return "".join(factory() for _ in range(self._random.randint(2, 6)))

    def _some(self, probability: float, *factories: Callable[[], str]) -> str:
        return "".join(factory() for factory in factories if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
