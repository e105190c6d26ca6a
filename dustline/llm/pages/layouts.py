"""Synthetic labelled pages in common layouts, filled with placeholder text.

Crawled pages are only labelled if they use semantic markup. These pages add training data for the other cases: plain
``div`` and table layouts, boilerplate inside the article, comments longer than it, and misleading wrapper class names.
"""

import random
from collections.abc import Callable

from dustline.llm.pages.dom import LABEL_ATTRIBUTE, TOKEN_CUES

HtmlFactory = Callable[[], str]

GENERIC_CLASS_NAMES = ("box", "column", "container", "inner", "row", "wrapper")


def generate_labelled_layouts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [_LayoutGenerator(rng).page() for _ in range(count)]


class _LayoutGenerator:
    """Generates HTML for a simulated site with its own rates of semantic tags and descriptive class names."""

    def __init__(self, rng: random.Random):
        self.chance = rng
        self.semantic, self.named = rng.choice(
            [(0.9, 0.9), (0.9, 0.3), (0.5, 0.7), (0, 1), (0, 0.8), (0, 0)]
        )
        self.is_marked = bool(self.semantic or self.named)

    def page(self) -> str:
        if self.often(0.06):
            text_blocks = self.several(
                lambda: _render_main_text_tag(
                    self.chance.choice(["div", "p", "p"]), self.words(1, 80)
                ),
                1,
            )
            return (
                _render_tag("html", _render_tag("body", *text_blocks))
                if self.often(0.5)
                else self.wrapped(*text_blocks)
            )
        sections = [
            self.article(),
            *self.some(self.comments, self.advert, self.form, self.links),
        ]
        if self.often(0.5):
            sections = [self.part("main", "named_content", *sections)]
        for sidebar in self.some(self.sidebar, self.sidebar):
            sections.insert(self.chance.choice([0, len(sections)]), sidebar)
        if not self.semantic and self.often(0.2):
            sections = [
                _render_tag(
                    "table",
                    _render_tag(
                        "tr", *(_render_tag("td", column) for column in sections)
                    ),
                )
            ]
        body = "".join(
            [
                *self.some(self.notice, self.header, self.menu, self.advert, odds=0.6),
                self.wrapped(*sections),
            ]
        )
        body += "".join(
            self.some(self.footer, odds=0.8) + self.some(self.notice, odds=0.2)
        )
        if self.often(0.05):
            body = _render_tag("form", body)
        if "<h1" in body and self.often(0.2):
            misleading_class = self.name(self.chance.choice(list(TOKEN_CUES)))
            body = _render_tag(f'div class="{misleading_class}"', body)
        return (
            _render_tag(
                "html", _render_tag("head"), _render_tag("body", self.wrapped(body))
            )
            if self.often(0.9)
            else body
        )

    def article(self) -> str:
        blocks = [
            self.content() for _ in range(self.chance.choice([1, 1, 2, 3, 5, 8, 14]))
        ]
        if not self.is_marked:
            blocks += [
                _render_main_text_tag("p", self.words(40, 150)) for _ in range(3)
            ]
        for factory in (
            self.advert,
            self.links,
            self.form,
            self.notice,
            self.sidebar,
            self.menu,
        ):
            if self.often(0.1):
                blocks.insert(self.chance.randint(0, len(blocks)), self.marked(factory))
        if self.often(0.2):
            blocks = [
                _render_tag("section", *blocks[i : i + 3])
                for i in range(0, len(blocks), 3)
            ]
        if self.often(0.3):
            blocks = [self.part("div", "named_content", *blocks)]
        if self.often(0.9):
            title = _render_main_text_tag(
                "h1" if self.often(0.85) else "h2", self.words(1, 12)
            )
            blocks.insert(
                0,
                (
                    self.part("header", "named_header", title)
                    if self.often(0.2)
                    else title
                ),
            )
        trailing_blocks = [
            self.marked(factory)
            for factory in (self.footer, self.comments)
            if self.often(0.15)
        ]
        return (
            self.part("article", "named_content", *blocks, *trailing_blocks)
            if self.often(0.95)
            else "".join(blocks)
        )

    def content(self) -> str:
        factory_weights = {
            lambda: _render_main_text_tag("p", self.words(15, 200)): 10,
            lambda: _render_main_text_tag("p", self.words(1, 14)): 3,
            lambda: _render_main_text_tag(
                "p", f"{self.words(2, 40)} {self.link()} {self.words(1, 40)}"
            ): 3,
            lambda: _render_main_text_tag("div", self.words(15, 120)): 1,
            lambda: _render_main_text_tag("h2", self.words(1, 7))
            + _render_main_text_tag("p", self.words(10, 90)): 2,
            lambda: _render_main_text_tag(
                "ul", *self.several(lambda: _render_tag("li", self.words(1, 18)))
            ): 1,
            lambda: _render_main_text_tag(
                "blockquote",
                _render_tag(self.chance.choice(["p", "i"]), self.words(3, 50)),
            ): 1,
            lambda: _render_main_text_tag(
                "table", self.cells("td"), self.cells("td")
            ): 0.5,
            lambda: _render_main_text_tag(
                "table",
                _render_tag("thead", self.cells("th")),
                _render_tag("tbody", self.cells("td")),
            ): 0.5,
            lambda: _render_main_text_tag(
                "figure", "<img>", _render_tag("figcaption", self.words(1, 20))
            ): 0.5,
            lambda: _render_main_text_tag(
                "pre", _render_tag("code", self.words(1, 40))
            ): 0.5,
        }
        if self.is_marked:
            factory_weights |= {
                lambda: _render_main_text_tag(
                    "h3", self.link() if self.often(0.4) else self.words(1, 7)
                ): 1,
                lambda: _render_main_text_tag("p", self.link(12)): 0.7,
                lambda: _render_main_text_tag(
                    "ol",
                    *self.several(
                        lambda: _render_tag("li", f"{self.link()} {self.words(1, 12)}")
                    ),
                ): 0.7,
            }
        return self.chance.choices(
            list(factory_weights), list(factory_weights.values())
        )[0]()

    def cells(self, tag: str) -> str:
        return _render_tag(
            "tr", *self.several(lambda: _render_tag(tag, self.words(1, 4)), 1)
        )

    def header(self) -> str:
        site_name = self.link() if self.often(0.6) else self.words(1, 4)
        brand = _render_tag(self.chance.choice(["div", "div", "p", "h1"]), site_name)
        return self.part(
            "header", "named_header", brand, *self.some(self.menu, self.form, self.line)
        )

    def menu(self) -> str:
        return self.part("nav", "named_menu", self.link_list())

    def links(self) -> str:
        return self.part(
            "aside",
            "named_sidebar",
            *self.some(self.caption, odds=0.7),
            self.link_list(9),
        )

    def sidebar(self) -> str:
        children = (
            *self.some(self.caption),
            self.line(70),
            *self.some(self.links, self.advert),
        )
        return self.part("aside", "named_sidebar", *children)

    def footer(self) -> str:
        return self.part(
            "footer", "named_footer", *self.some(self.link_list), self.line(40)
        )

    def notice(self) -> str:
        return self.part(
            "div",
            "named_notice",
            self.line(45),
            *self.some(self.link, lambda: _render_tag("button", "xx")),
        )

    def advert(self) -> str:
        tag = self.chance.choice(["div", "div", "aside", "span"])
        return self.part(tag, "named_advert", self.line(), *self.some(self.link))

    def form(self) -> str:
        fields = self.some(
            self.line, lambda: _render_tag("label", self.words(1, 4)), odds=0.7
        )
        return self.part(
            "form",
            "named_form",
            *fields,
            "<input>",
            _render_tag("button", self.words(1, 2)),
        )

    def comments(self) -> str:
        tag = self.chance.choice(["article", "div", "li"])

        def render_comment() -> str:
            children = [
                *self.some(lambda: _render_tag("div", self.link()), odds=0.7),
                self.line(150 if self.named else 30),
            ]
            return self.part(tag, "named_comment", *children)

        section_id = self.name("named_comment") if self.named else ""
        return _render_tag(
            f'section id="{section_id}"',
            *self.some(self.caption, odds=0.7),
            self.wrapped(*self.several(render_comment, 1)),
        )

    def marked(self, factory: HtmlFactory) -> str:
        """Render in-article boilerplate with descriptive class names enabled, since only its name identifies it."""
        original_named, self.named = self.named, 1
        boilerplate, self.named = factory(), original_named
        return boilerplate

    def part(self, tag: str, cue: str, *children: str) -> str:
        use_semantic_tag = self.often(self.semantic) and tag not in ("div", "span")
        use_cue_name = self.often(self.named / 2 if use_semantic_tag else self.named)
        class_name = (
            self.name(cue) if use_cue_name else self.chance.choice(GENERIC_CLASS_NAMES)
        )
        return _render_tag(
            f'{tag if use_semantic_tag or tag == "span" else "div"} class="{class_name}"',
            self.wrapped(*children),
        )

    def wrapped(self, *children: str) -> str:
        return (
            _render_tag("div", self.wrapped(*children))
            if self.often(0.15)
            else "".join(children)
        )

    def link_list(self, max_words: int = 2) -> str:
        links = self.several(lambda: self.link(max_words))
        return (
            _render_tag("ul", *(_render_tag("li", link) for link in links))
            if self.often(0.7)
            else " | ".join(links)
        )

    def link(self, max_words: int = 4) -> str:
        return _render_tag("a", self.words(1, max_words))

    def caption(self) -> str:
        return _render_tag("h3", self.words(1, 4))

    def line(self, max_words: int = 20) -> str:
        return _render_tag(
            self.chance.choice(["p", "p", "span", "div"]), self.words(2, max_words)
        )

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.chance.random())
        return " ".join(
            self.chance.choices(
                ["xx", "xxxx", "xxxxxxxx", "xxxxx,", "xxxxx."], [6, 6, 5, 1, 1], k=count
            )
        )

    def name(self, cue: str) -> str:
        name = self.chance.choice(TOKEN_CUES[cue].split())
        return f"{name}-{self.name('named_content')}" if self.often(0.15) else name

    def several(self, factory: HtmlFactory, min_count: int = 2) -> list[str]:
        return [factory() for _ in range(self.chance.randint(min_count, 6))]

    def some(self, *factories: HtmlFactory, odds: float = 0.35) -> list[str]:
        return [factory() for factory in factories if self.often(odds)]

    def often(self, odds: float) -> bool:
        return self.chance.random() < odds


def _render_tag(opening_tag: str, *children: str) -> str:
    return f"<{opening_tag}>{''.join(children)}</{opening_tag.split()[0]}>"


def _render_main_text_tag(tag: str, *children: str) -> str:
    return _render_tag(f"{tag} {LABEL_ATTRIBUTE}", *children)
