"""Generate labelled synthetic pages in common layouts to train an HTML extractor without annotated data.

The text is random filler, so a model can learn only from structure. Pages may use semantic tags, descriptive
class names or neither, and some wrap all content in misleading ones.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.llm.kernels.dom import CUES, LABEL_ATTRIBUTE
from shelfrank.session import create_local_df

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_WRAPPER_NAMES = (
    "page",
    "wrap",
    "container",
    "row",
    "site-content",
    "main",
    "has-sidebar",
) * 3 + ("sidebar-layout",)
_SIGNED_COMMENTS = (
    "<div>{link}</div><p>{text}</p>",
    "<header>{name}</header><p>{text}</p>",
    "<footer>{name}</footer><p>{text}</p>",
    "<b>{name}</b><p>{text}</p>{link}",
    "<b>{name}</b>: {text}",
)


def generate_pages(
    spark: SparkSession, n_pages: int = 3500, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame with ``n_pages`` labelled pages in an ``html`` column."""
    pages = [(generate_page(f"{seed}/{page_index}"),) for page_index in range(n_pages)]
    return create_local_df(spark, pages, StructType().add("html", "string"))


def generate_page(seed: str) -> str:
    """Generate one page with the label attribute set on its main-content elements."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: str):
        self.random = random.Random(seed)
        self.semantic, self.named = self.pick(
            (1, 1), (1, 1), (0.5, 1), (0, 1), (0, 1), (0.4, 0.6), (1, 0), (0, 0)
        )
        self.verbosity = (
            self.pick(12, 40, 80, 160)
            if 1 in (self.named, self.semantic)
            else self.pick(40, 80, 160)
        )

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, probability: float, render) -> str:
        return render() if self.chance(probability) else ""

    def several(self, render, min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, max_words: int) -> str:
        lengths = self.random.choices(range(2, 10), k=self.random.randint(1, max_words))
        return " ".join(
            string.ascii_lowercase[length : 2 * length] for length in lengths
        )

    def meaningless_name(self) -> str:
        return f"x{self.random.randrange(1000)}"

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.6):
            return f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 2, 8)}</ul>"
        return self.several(lambda: self.link(max_words) + self.pick(" ", " | "), 2, 8)

    def blurb(self, max_words: int) -> str:
        return self.pick("{}", "<p>{}</p>").format(
            f"{self.words(max_words)} {self.maybe(0.3, self.link)}"
        )

    def heading(self) -> str:
        return self.pick("", "<h2>{}</h2>", "<h3>{}</h3>").format(self.words(3))

    def box(self, role: str, inner_html: str, plain_ok: bool = True) -> str:
        """Render an element whose tag or class indicates its ``role``. With ``plain_ok``, it may have neither cue."""
        cue = self.pick(*CUES[role].split())
        class_name = self.pick(
            "{}", "{}", "site-{}", "{}-box", "post-{}", "{}-content"
        ).format(cue)
        if role in _SEMANTIC_TAGS and self.chance(self.semantic):
            tag = _SEMANTIC_TAGS[role]
            class_attr = self.pick("", "", f' class="{class_name}"')
        else:
            tag = self.pick("div", "div", "section")
            class_attr = (
                f' class="{class_name}"'
                if not plain_ok or self.chance(self.named)
                else ""
            )
            if (
                class_attr
                and "<p" not in inner_html
                and "<div" not in inner_html
                and self.chance(0.2)
            ):
                if inner_html.startswith("<ul>") and inner_html.endswith("</ul>"):
                    return f"<ul{class_attr}>{inner_html[4:]}"
                tag = tag if "<ul" in inner_html or "<h" in inner_html else "p"
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def wrapped(
        self,
        inner_html: str,
        probability: float,
        class_names: tuple[str, ...] = _WRAPPER_NAMES,
    ) -> str:
        while self.chance(probability):
            inner_html = f'<div class="{self.pick(*class_names) if self.chance(self.named) else ""}">{inner_html}</div>'
        return inner_html

    def menu(self) -> str:
        return self.box("menu", self.links())

    def header(self) -> str:
        site_name = self.pick("<h1>{}</h1>", "<div>{}</div>", "{}").format(
            self.pick(self.link(), self.words(4))
        )
        return self.box(
            "header",
            site_name
            + self.maybe(0.4, lambda: self.blurb(14))
            + self.maybe(0.6, self.menu),
        )

    def footer(self) -> str:
        return self.box(
            "footer",
            self.pick("&copy; ", "&copy; ", "")
            + self.blurb(30)
            + self.maybe(0.5, self.links),
        )

    def advert(self, plain_ok: bool = True) -> str:
        return self.box(
            "advert",
            self.blurb(self.pick(10, 30, 60 if self.named == 1 else 20)),
            plain_ok,
        )

    def notice(self, plain_ok: bool = True) -> str:
        return self.box(
            "notice", self.blurb(40) + self.pick("", "<button>OK</button>"), plain_ok
        )

    def form(self) -> str:
        return self.box(
            "form", f"{self.heading()}{self.blurb(20)}<input><button>Go</button>"
        )

    def related(self) -> str:
        return self.box("links", self.heading() + self.links(self.pick(1, 8)))

    def sidebar(self, plain_ok: bool = True) -> str:
        widgets = self.several(
            lambda: self.wrapped(
                self.heading() + self.pick(self.links(6), self.blurb(50)), 0.3
            ),
            1,
            3,
        )
        return self.box("sidebar", widgets, plain_ok)

    def hidden(self) -> str:
        return self.pick(
            "<div hidden>{}</div>", '<p style="display:none">{}</p>'
        ).format(self.words(40))

    def comments(self, plain_ok: bool = True) -> str:
        max_words = self.pick(20, 60, 120)
        has_author = self.named < 1 or self.chance(0.5)
        wrapper = self.pick(
            "<div>{}</div>",
            "<article>{}</article>",
            "<li>{}</li>",
            "<div>{}</div>" if has_author else "{}",
        )

        template = self.pick(*_SIGNED_COMMENTS) if has_author else "<p>{text}</p>"
        if self.chance(0.4):
            wrapper = wrapper.replace(">{}", f' class="{self.meaningless_name()}">{{}}')

        def render_comment() -> str:
            return template.format(
                link=self.link(2), name=self.words(2), text=self.words(max_words)
            )

        if self.chance(0.2):
            return self.wrapped(
                self.several(
                    lambda: self.box("comments", render_comment(), plain_ok), 1, 5
                ),
                0.4,
                ("",),
            )
        return self.box(
            "comments",
            self.heading()
            + self.several(lambda: wrapper.format(render_comment()), 1, 7),
            plain_ok,
        )

    def main(self, tag: str, max_words: int) -> str:
        """Render a text block labelled as main content. Long blocks may include a link."""
        text = self.words(max_words)
        if max_words > 10 and self.chance(0.2):
            text += f" {self.link(4)} {self.words(max_words // 2)}"
        return f"<{tag} {LABEL_ATTRIBUTE}>{text}{' &copy;' if self.chance(0.02) else ''}</{tag}>"

    def article_part(self, paragraph_tag: str) -> str:
        max_words = self.verbosity
        if self.chance(0.72):
            return self.main(
                paragraph_tag, self.pick(3, max_words, max_words, max_words)
            )
        return self.pick(
            lambda: self.main(self.pick("h2", "h3"), 8),
            lambda: self.main(self.pick("h2", "pre", "blockquote"), 30),
            lambda: f"<blockquote>{self.main('p', 40)}</blockquote>",
            lambda: f"<figure><img>{self.main('figcaption', 10)}</figure>",
            lambda: f"<ul>{self.several(lambda: self.main('li', self.pick(4, 20)), 1, 6)}</ul>",
            lambda: f"<table>{self.several(lambda: '<tr>' + self.main('td', 4) + self.main('td', 9), 1, 4)}</table>",
            lambda: f"<section>{self.main('h2', 6)}{self.several(lambda: self.main('p', max_words), 1, 3)}</section>",
            lambda: self.pick(self.advert, self.advert, self.notice, self.sidebar)(
                plain_ok=False
            ),
            lambda: self.pick(self.related, self.form, self.hidden, self.menu)(),
        )()

    def divided_body(self, title: str, paragraph_tag: str) -> str:
        """Render an article as sections, optionally separated by boilerplate. The first may contain the ``title``."""
        tag = self.pick("div", "div", "section")
        shared_class = self.pick(self.meaningless_name(), "text-block", "", None)

        def render_section(prefix: str = "") -> str:
            text = self.several(
                lambda: self.main(paragraph_tag, self.verbosity), 1, self.pick(1, 3, 8)
            )
            return f'<{tag} class="{self.meaningless_name() if shared_class is None else shared_class}">{prefix}{text}</{tag}>'

        def render_divider() -> str:
            return self.pick(
                "", "", self.advert(plain_ok=False), self.pick("", self.related())
            )

        first_section = (
            render_section(title) if self.chance(0.5) else title + render_section()
        )
        return first_section + self.several(
            lambda: render_divider() + render_section(), 1, self.pick(1, 3)
        )

    def article(self) -> str:
        paragraph_tag = self.pick("p", "p", "div")
        title = self.maybe(
            0.85, lambda: self.main(self.pick("h1", "h1", "h1", "h2"), 10)
        )
        if self.chance(0.08):
            body = self.main("div", 600)
        elif self.chance(0.2):
            title, body = "", self.divided_body(title, paragraph_tag)
        else:
            max_parts = (
                self.pick(0, 1, 3, 8, 20)
                if 1 in (self.named, self.semantic)
                else self.pick(2, 4, 8, 20)
            )
            body = self.main(paragraph_tag, self.verbosity)
            body += self.several(
                lambda: self.article_part(paragraph_tag), max_parts // 2, max_parts
            )
        is_title_outside = self.chance(0.1)
        if title and not is_title_outside and self.chance(0.2):
            title = self.box("header", title)
        inner_html = (
            ("" if is_title_outside else title)
            + self.wrapped(body, 0.25, ("entry-content", "text", "inner"))
            + self.maybe(
                0.1, lambda: self.box("footer", self.blurb(10), plain_ok=False)
            )
            + self.maybe(0.1, lambda: self.comments(plain_ok=False))
        )
        if self.chance(self.semantic):
            wrapper = self.pick(
                "<article>{}</article>", "<article>{}</article>", "<main>{}</main>"
            )
        else:
            wrapper = f'<div class="{self.pick(*CUES["content"].split()) if self.chance(self.named) else ""}">{{}}</div>'
        return (title if is_title_outside else "") + wrapper.format(inner_html)

    def layout_table(self, left: str, centre: str, right: str) -> str:
        """Render a three-column table layout. Side cells and extra rows may contain unwrapped links or text."""

        def render_filler() -> str:
            return self.pick("", self.links(), self.words(25))

        rows = [
            [render_filler()],
            [left or render_filler(), centre, right or render_filler()],
            [render_filler()],
        ]
        return f"<table>{''.join('<tr><td>' + '<td>'.join(cells) for cells in rows if any(cells))}</table>"

    def page(self) -> str:
        top_blocks = [
            self.maybe(0.6, self.header),
            self.maybe(0.7, self.menu),
            self.maybe(0.3, self.notice),
        ]
        trailing_blocks = [
            self.maybe(0.25, render)
            for render in (
                self.related,
                self.advert,
                self.form,
                self.comments,
                self.comments,
            )
        ]
        self.random.shuffle(top_blocks)
        self.random.shuffle(trailing_blocks)
        split_index = self.random.randint(0, len(trailing_blocks))
        centre = (
            self.maybe(0.2, self.menu)
            + self.maybe(0.94, self.article)
            + "".join(trailing_blocks[:split_index])
        )
        centre = (
            f"<main>{centre}</main>"
            if self.chance(0.3 * self.semantic)
            else self.wrapped(centre, 0.3)
        )
        columns = [self.maybe(0.2, self.sidebar), centre, self.maybe(0.4, self.sidebar)]
        if self.chance(0.08):
            columns = [self.layout_table(*columns)]
        middle = (
            self.maybe(0.4, self.advert)
            + self.wrapped("".join(columns), 0.3)
            + "".join(trailing_blocks[split_index:])
        )
        body = self.wrapped(
            "".join(top_blocks)
            + middle
            + self.maybe(0.9, self.footer)
            + self.maybe(0.15, self.notice),
            0.25,
        )
        body = f"<form>{body}</form>" if self.chance(0.03) else body
        class_attr = self.maybe(0.2, lambda: f' class="{self.pick(*_WRAPPER_NAMES)}"')
        return (
            body
            if self.chance(0.05)
            else f"<html><head><title>-</title></head><body{class_attr}>{body}</body></html>"
        )
