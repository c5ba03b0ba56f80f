"""Synthetic labelled pages in common web layouts, used to train the default extractor.

Each page section gets a semantic tag, a descriptive class name or an uninformative one, so the
trees learn to use the markup where it helps and the text structure where it does not. The
features ignore word content, so a single placeholder word is enough.
"""

from random import Random

from tallyworks.llm.pages.dom import LABEL_ATTRIBUTE
from tallyworks.llm.pages.vocabulary import HINT_WORDS


def generate_labeled_pages(count: int, seed: int = 0) -> list[str]:
    """Generate ``count`` labelled HTML pages, deterministically for a given seed."""
    return [_PageGenerator(Random(f"{seed}/{index}")).page() for index in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._semantic = rng.choice([0, 0, 0.5, 1, 1])
        self._telling = 1 if self._semantic else rng.choice([0, 0.7, 1])
        self._paragraph_tag = "div" if self._chance(0.12) else "p"

    def page(self) -> str:
        if self._chance(0.05):
            cells = self._links(2), self._article(wrapped=False), self._small_print()
            return "<table><tr><td>{}<td>{}<tr><td>{}</table>".format(*cells)
        if self._chance(0.08):
            self._telling = 1
            menu_and_footer = self._some(0.5, self._menu), self._some(0.5, self._footer)
            return self._article(wrapped=False).join(menu_and_footer)
        body = (
            self._article()
            + self._some(0.4, self._comments)
            + self._some(0.3, self._related)
        )
        if self._chance(0.4):
            body = self._part("main", "content", self._some(0.3, self._menu) + body)
        sidebar = self._some(0.6, self._sidebar)
        body = sidebar + body if self._chance(0.4) else body + sidebar
        if self._chance(0.4):
            body = f'<div class="{self._random.choice(["row", "with-sidebar"])}">{body}</div>'
        top = [
            (0.3, self._notice),
            (0.6, self._header),
            (0.7, self._menu),
            (0.4, self._advert),
        ]
        bottom = [
            (0.2, self._advert),
            (0.2, self._form),
            (0.9, self._footer),
            (0.2, self._notice),
        ]
        before, after = (
            "".join(self._some(*spec) for spec in specs) for specs in (top, bottom)
        )
        page = before + body + after
        for tag in self._random.choices(
            ["div", "form", "section"], [8, 1, 1], k=self._count(0, 2)
        ):
            page = f"<{tag}>{page}</{tag}>"
        return page

    def _article(self, wrapped: bool = True) -> str:
        may_lack_hints = self._telling < 1
        blocks = [
            self._paragraph(self._random.choice([8, 40]) if may_lack_hints else 1)
        ]
        num_blocks = self._random.choice([0, 1, 2, 4, 8, 25]) + may_lack_hints
        blocks += [self._block() for _ in range(num_blocks)]
        if self._chance(0.2):
            size = self._count(1, 7)
            groups = [
                "".join(blocks[i : i + size]) for i in range(0, len(blocks), size)
            ]
            tag = (
                "section" if may_lack_hints else self._random.choice(["section", "div"])
            )
            blocks = [f"<{tag}>{group}</{tag}>" for group in groups]
        for factory in (
            self._advert,
            self._related,
            self._form,
            self._notice,
            self._sidebar,
        ):
            blocks.insert(self._count(1, len(blocks)), self._some(0.15, factory, True))
        body = "".join(blocks)
        if self._chance(0.35):
            body = self._part("div", "content", body)
        title = self._some(0.9, self._main, "h1" if self._chance(0.85) else "h2", 1, 14)
        if title and self._chance(0.2):
            title = self._part("header", "header", title)
        trailer = self._some(0.15, self._footer, True) + self._some(
            0.15, self._comments, True
        )
        tag = self._random.choice(["article"] * 3 + ["main"])
        inner = title + body + trailer
        return self._part(tag, "content", inner) if wrapped else inner

    def _block(self) -> str:
        tags = ["p", "h2", "ul", "blockquote", "figure", "div", "pre", "table"]
        (tag,) = self._random.choices(tags, [24, 4, 2, 1, 1, 1, 1, 1])
        if tag == "p":
            return self._paragraph(1)
        if tag == "ul":
            return f"<ul>{self._several(1, 6, self._main, 'li', 1, 30)}</ul>"
        if tag in ("blockquote", "figure", "div"):
            return f"<{tag}>{self._paragraph(1)}</{tag}>"
        if tag == "table":
            rows = [
                self._several(2, 4, self._main, "td", 1, 6)
                for _ in range(self._count(1, 4))
            ]
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        return self._main(tag, 1, 12)

    def _paragraph(self, min_words: int) -> str:
        text = self._words(
            min_words, min_words + self._random.choice([1, 3, 20, 60, 150, 400])
        )
        if self._chance(0.25):
            text += f" {self._link(1, 6)} {self._words(3, 20)}"
        elif min_words == 1 and self._chance(0.1):
            text = f"{self._link(1, 6)} {self._words(0, 2)}."
        return (
            f"<{self._paragraph_tag} {LABEL_ATTRIBUTE}>{text}</{self._paragraph_tag}>"
        )

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1"])
        is_link = self._chance(0.5) or tag == "h1" and self._telling < 1
        site_name = self._link(1, 3) if is_link else self._words(1, 4)
        inner = f"<{tag}>{site_name}</{tag}>"
        inner += self._some(0.5, self._blurb, 15) + self._some(0.5, self._menu)
        return self._part("header", "header", inner)

    def _menu(self) -> str:
        return self._part("nav", "navigation", self._links(2))

    def _related(self, force_hint: bool = False) -> str:
        inner = self._some(0.7, self._heading) + self._links(10)
        return self._part("aside", "extras", inner, force_hint and self._chance(0.7))

    def _sidebar(self, force_hint: bool = False) -> str:
        widgets = self._some(0.6, self._heading) + self._several(0, 2, self._blurb, 45)
        return self._part(
            "aside", "margin", widgets + self._some(0.8, self._links, 7), force_hint
        )

    def _advert(self, force_hint: bool = False) -> str:
        inner = self._random.choice(
            [self._words(1, 40), self._link(2, 12), self._blurb(40)]
        )
        return self._part("div", "advert", inner, force_hint)

    def _notice(self, force_hint: bool = False) -> str:
        tag = self._random.choice(["div", "div", "p"])
        inner = self._words(5, 45) + self._some(0.6, self._link, 1, 2)
        return self._part(tag, "notice", inner, force_hint)

    def _form(self, force_hint: bool = True) -> str:
        return self._part(
            "form",
            "notice",
            self._some(0.5, self._heading) + self._blurb(25),
            force_hint,
        )

    def _footer(self, force_hint: bool = False) -> str:
        return self._part("footer", "margin", self._small_print(), force_hint)

    def _small_print(self) -> str:
        inner = self._random.choice(
            [self._words(2, 30), self._several(1, 2, self._blurb, 30)]
        )
        return f"{inner} {self._some(0.5, self._links, 2)}"

    def _comments(self, force_hint: bool = False) -> str:
        tag = self._random.choice(["div", "li", "article"])
        max_words = self._random.choice([5, 20, 120])
        author_tag = self._random.choice(["div", "span"])

        def make_comment() -> str:
            author = self._link(1, 2) if self._chance(0.6) else self._words(1, 5)
            return f"<{tag}><{author_tag}>{author}</{author_tag}>{self._blurb(max_words)}</{tag}>"

        text_only = self._telling == 1 and self._chance(0.3)
        inner = (
            self._several(1, 7, self._blurb, max_words)
            if text_only
            else self._several(1, 7, make_comment)
        )
        inner = self._some(0.6, self._heading) + inner
        if not text_only and self._chance(0.25):
            return f"<div>{inner}</div>"
        return self._part("section", "comments", inner, force_hint)

    def _part(self, tag: str, hint: str, inner: str, force_hint: bool = False) -> str:
        """Wrap ``inner`` in this site's markup style.

        ``force_hint`` guarantees a semantic tag or a descriptive class name.
        """
        if not self._chance(self._semantic):
            tag = "div"
        is_semantic = tag not in ("div", "section", "p")
        use_hint = (
            self._chance(0.3)
            if is_semantic
            else force_hint or self._chance(self._telling)
        )
        class_name = self._random.choice(HINT_WORDS[hint].split()) if use_hint else "x"
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def _links(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in range(self._count(2, 7))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag} {LABEL_ATTRIBUTE}>{self._words(min_words, max_words)}</{tag}>"

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _blurb(self, max_words: int) -> str:
        return f"<p>{self._words(1, max_words)}</p>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(["x" * self._count(2, 7)] * self._count(min_words, max_words))

    def _several(self, min_count: int, max_count: int, factory, *args) -> str:
        return "".join(factory(*args) for _ in range(self._count(min_count, max_count)))

    def _some(self, probability: float, factory, *args) -> str:
        return factory(*args) if self._chance(probability) else ""

    def _count(self, min_count: int, max_count: int) -> int:
        return self._random.randint(min_count, max_count)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
