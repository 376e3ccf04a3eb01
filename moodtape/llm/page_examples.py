"""Synthetic labelled pages for training the content model when no annotated crawl is available.

Random text is rendered in common site layouts: with semantic tags, with descriptive class names, with neither, or in a
table. Boilerplate is added both around and inside the article.
"""

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodtape.sources.workspace import materialize

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]
_WORDS = _SYLLABLES * 20 + [
    first + second + "n" for first in _SYLLABLES for second in _SYLLABLES
]


def generate_example_pages(
    spark: SparkSession, count: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``html`` and ``blocks`` (the article's text blocks), deterministic for a ``seed``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites = [
                _SiteGenerator(random.Random(f"{seed}/{page_id}"))
                for page_id in batch["id"].to_pylist()
            ]
            pages = pa.array([site.page() for site in sites])
            yield pa.record_batch(
                {
                    "html": pages,
                    "blocks": pa.array(
                        [site.blocks for site in sites], pa.list_(pa.string())
                    ),
                }
            )

    return materialize(
        spark.range(count).mapInArrow(
            generate_batches, "html string, blocks array<string>"
        )
    )


class _SiteGenerator:
    def __init__(self, rng: random.Random):
        self.blocks: list[str] = []
        self._chance = rng
        self._tag_share, self._name_share = rng.choice(
            [(1, 0.2), (1, 0.9), (0.5, 0.7), (0, 1), (0, 0.7), (0, 0)]
        )
        self._paragraph = rng.choice(["p"] * 7 + ["div"])
        self._passage_frame = rng.choice(
            ["{}"] * 10 + ["<div>{}</div>", "<div><div>{}</div></div>"]
        )

    def page(self) -> str:
        if self._maybe(0.05):
            return (
                self._headline() + self._body()
                if self._maybe(0.7)
                else self._content(1, 80)
            )
        top = self._some(
            {self._notice: 0.3, self._masthead: 0.6, self._menu: 0.6, self._advert: 0.4}
        )
        after_article = self._some(
            {
                self._related: 0.3,
                self._advert: 0.2,
                self._comments: 0.45,
                self._form: 0.2,
            }
        )
        main = self._wrapped(
            (self._article() if self._maybe(0.96) else "") + after_article
        )
        columns = self._chance.sample([main, self._some({self._sidebar: 0.55})], 2)
        bottom = self._some({self._footer: 0.9, self._notice: 0.15})
        if self._maybe(0.1):
            rows = [
                top if self._maybe(0.4) else self._text(1, 14),
                "<td>".join(columns),
                bottom or self._text(2, 20),
            ]
            return self._wrapped(f"<table><tr><td>{'<tr><td>'.join(rows)}</table>")
        return self._wrapped(top + self._wrapped("".join(columns)) + bottom)

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _some(self, probabilities: dict[Callable[[], str], float]) -> str:
        return "".join(
            render()
            for render, probability in probabilities.items()
            if self._maybe(probability)
        )

    def _several(
        self, render: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            render() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._chance.random())
        return " ".join(self._chance.choices(_WORDS, k=n_words)) + "." * (
            max_words > 12 and self._maybe(0.85)
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a>'

    def _box(
        self, inner: str, tag: str, class_names: str, always_marked: bool = False
    ) -> str:
        """Wrap ``inner`` in a container randomly marked by a semantic tag, one of ``class_names``, both or neither."""
        tag = tag if self._maybe(self._tag_share) else "div"
        use_class = self._maybe(self._name_share) or (
            always_marked and tag in ("div", "section", "p")
        )
        class_name = self._chance.choice(
            class_names.split() if use_class else ["", f"x{self._chance.randrange(99)}"]
        )
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def _wrapped(self, inner: str) -> str:
        for _ in range(self._chance.choice([0, 0, 0, 1, 1, 2])):
            tag = self._chance.choices(
                ["div", "main", "section", "form"], [10, 6, 2, 1]
            )[0]
            inner = self._box(
                inner,
                tag,
                "wrap page container row layout col main content has-sidebar content-sidebar",
            )
        return inner

    def _content(self, min_words: int, max_words: int) -> str:
        """Generate an article text block and record it in ``blocks``. It may contain a link or a notice keyword."""
        self.blocks.append(
            "copyright " * self._maybe(0.05) + self._text(min_words, max_words)
        )
        words = self.blocks[-1].split()
        if max_words > 12 and self._maybe(0.2):
            start = self._chance.randrange(len(words))
            words[start : start + 3] = [
                f'<a href="/">{" ".join(words[start : start + 3])}</a>'
            ]
        return " ".join(words)

    def _headline(self) -> str:
        tag = self._chance.choices(["h1", "h2", ""], [7, 2, 1])[0]
        headline = f"<{tag}>{self._content(1, 13)}</{tag}>" if tag else ""
        headline += (
            f'<p class="byline">{self._content(2, 6)}</p>' if self._maybe(0.15) else ""
        )
        return (
            self._box(headline, "header", "entry-header title headline")
            if self._maybe(0.2)
            else headline
        )

    def _passage(self) -> str:
        renderers = {
            lambda: f"<{self._paragraph}>{self._content(12, 150)}</{self._paragraph}>": 24,
            lambda: f"<{self._paragraph}>{self._content(1, 13)}</{self._paragraph}>": 5,
            lambda: f"<h2>{self._content(1, 8)}</h2><p>{self._content(10, 100)}</p>": 3,
            lambda: f"<ul>{self._several(lambda: f'<li>{self._content(1, 25)}', 2, 6)}</ul>": 2,
            lambda: f"<blockquote><p>{self._content(5, 60)}</p></blockquote>": 1,
            lambda: f"<pre>{self._content(2, 60)}</pre>": 1,
            lambda: f"<figure><img><figcaption>{self._content(3, 20)}</figcaption></figure>": 1,
            lambda: f"<table>{self._several(self._table_row, 1, 5)}</table>": 1,
            lambda: f"{self._content(3, 100)}<hr>": 1,
        }
        return self._chance.choices(list(renderers), renderers.values())[0]()

    def _table_row(self) -> str:
        return f"<tr><td>{self._content(1, 4)}<td>{self._content(1, 14)}"

    def _body(self) -> str:
        def render_passage() -> str:
            return self._passage_frame.format(self._passage()) + (
                self._insert() if self._maybe(0.08) else ""
            )

        def render_section() -> str:
            return self._box(
                f"<h2>{self._content(1, 8)}</h2>{self._several(render_passage, 1, 4)}",
                "section",
                "part text",
            )

        if self._maybe(0.12):
            return self._several(render_section, 2, 4)
        return self._several(render_passage, 1, self._chance.choice([2, 6, 14]))

    def _insert(self) -> str:
        def render_hidden() -> str:
            return f"<{self._paragraph} hidden>{self._text(2, 60)}</{self._paragraph}>"

        marked_renderers = [
            lambda: self._advert(True),
            lambda: self._notice(True),
            lambda: self._sidebar(True),
        ]
        return self._chance.choices(
            [*marked_renderers, self._related, self._form, render_hidden],
            [4, 1, 1, 2, 1, 1],
        )[0]()

    def _article(self) -> str:
        headline = self._headline()
        body_renderers = {
            self._body: 84,
            lambda: f"<p>{self._content(1, 13)}</p>": 8,
            lambda: self._content(30, 400): 6,
            str: 2,
        }
        body = self._chance.choices(list(body_renderers), body_renderers.values())[0]()
        body = (
            self._box(body, "div", "entry-content article-body text")
            if self._maybe(0.3)
            else body
        )
        if self._maybe(0.15):
            body += self._box(
                self._text(1, 9) + self._several(self._link, 0, 4),
                "footer",
                "tags share post-footer",
                True,
            )
        body += self._comments(True) if self._maybe(0.1) else ""
        detach_headline = headline.startswith("<h1") and self._maybe(0.15)
        outside, inside = (headline, body) if detach_headline else ("", headline + body)
        if self._maybe(0.1):
            return headline + body
        tag = self._chance.choice(["article"] * 4 + ["main"])
        return outside + self._box(inside, tag, "post story content entry main")

    def _links(self, max_words: int) -> str:
        template = self._chance.choice(["<li>{}</li>"] * 4 + ["{} | ", "<div>{}</div>"])
        links = self._several(lambda: template.format(self._link(max_words)), 2, 8)
        return (
            f"<ul>{links}</ul>"
            if template.startswith("<li>") and self._maybe(0.85)
            else links
        )

    def _heading(self) -> str:
        return (
            f"<h3>{self._text(1, self._chance.choice([3, 13]))}</h3>"
            if self._maybe(0.6)
            else ""
        )

    def _blurb(self, min_words: int, max_words: int, prefix: str = "") -> str:
        text = (
            prefix
            + self._text(min_words, max_words)
            + (f" {self._link()}" if self._maybe(0.25) else "")
        )
        return f"<p>{text}</p>" if self._maybe(0.6) else text

    def _menu(self) -> str:
        return self._box(self._links(3), "nav", "menu nav navbar breadcrumbs main-menu")

    def _masthead(self) -> str:
        tag = self._chance.choice(["h1", "div"])
        site_name = self._chance.choice([self._link(), self._text(1, 10)])
        inner = f"<{tag}>{site_name}</{tag}>"
        inner += self._some(
            {lambda: self._blurb(3, 16): 0.4, self._menu: 0.6, self._form: 0.2}
        )
        return self._box(inner, "header", "header site-header masthead topbar")

    def _notice(self, marked: bool = False) -> str:
        inner = self._blurb(8, 60, self._chance.choice(["", "cookies "]))
        inner += f"<button>{self._text(1, 2)}</button>" if self._maybe(0.5) else ""
        return self._box(
            inner,
            "div",
            "cookie-notice consent alert modal",
            marked or self._maybe(0.5),
        )

    def _advert(self, marked: bool = False) -> str:
        if self._maybe(0.15):
            return self._box(self._text(2, 40), "p", "ad sponsored notice", True)
        inner = self._link(12) if self._maybe(0.3) else self._blurb(2, 40)
        return self._box(
            inner,
            self._chance.choice(["div", "div", "aside"]),
            "ad advert promo",
            marked or self._maybe(0.5),
        )

    def _related(self) -> str:
        return self._box(
            self._heading() + self._links(10),
            "aside",
            "related share more related-posts post-tags",
        )

    def _form(self) -> str:
        controls = f"<label>{self._text(1, 3)}</label><input><button>{self._text(1, 2)}</button>"
        return f"<form>{self._heading()}{self._some({lambda: self._blurb(4, 30): 0.5})}{controls}</form>"

    def _sidebar(self, marked: bool = False) -> str:
        def render_widget() -> str:
            renderers = [
                lambda: self._links(8),
                lambda: self._blurb(8, 90),
                lambda: f"<h4>{self._link(9)}</h4>{self._blurb(8, 40)}",
            ]
            inner = self._heading() + self._chance.choice(renderers)()
            return self._box(inner, "div", "widget box") if self._maybe(0.5) else inner

        return self._box(
            self._several(render_widget, 1, 4), "aside", "sidebar side rail", marked
        )

    def _comments(self, marked: bool = False) -> str:
        comment_template = self._box(
            "{}",
            self._chance.choice(["div", "div", "li", "article"]),
            "comment comment item",
        )
        body_template = self._chance.choice(["{}", '<div class="text">{}</div>'])
        render_author = self._chance.choice([self._link, lambda: self._text(1, 5), str])
        render_reply = self._chance.choice([self._link, str])

        def render_comment() -> str:
            body = body_template.format(
                self._several(lambda: f"<p>{self._text(4, 130)}</p>", 1, 2)
            )
            return comment_template.format(
                f"<div>{render_author()}</div>{body}{render_reply()}"
            )

        inner = (
            self._heading()
            + self._several(render_comment, 1, 7)
            + self._some({self._form: 0.3})
        )
        return self._box(
            inner,
            "section",
            "comments discussion responses",
            marked or (render_author is str and self._tag_share < 1),
        )

    def _footer(self) -> str:
        notice = self._blurb(3, 50, self._chance.choice(["", "© ", "© "]))
        return self._box(
            self._some({lambda: self._links(3): 0.4}) + notice,
            "footer",
            "footer site-footer legal",
        )
