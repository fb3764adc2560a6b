"""Generate synthetic labelled pages in common web layouts, as training data for crawls with few labelled pages.

The content model does not use word features, so the pages are filled with random words.
"""

import random
import string

# Boilerplate sections around an article, each mapped to its HTML tag and commonly used class names.
_PAGE_SECTIONS = {
    "masthead": ("header", "header site-header masthead top-bar banner"),
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "notice": ("div", "cookie-notice consent alert popup notice"),
    "advert": ("div", "ad ads advert promo sponsored"),
    "sidebar": ("aside", "sidebar widget side rail"),
    "related": ("aside", "related related-posts share social tags"),
    "form": ("form", "newsletter search signup login"),
    "comments": ("section", "comments comment-list responses discussion"),
    "footer": ("footer", "footer site-footer legal copyright"),
}


class PageGenerator:
    """Generates one page, marked up with semantic HTML tags, descriptive class names, both or neither."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._has_elements, self._is_telling, self._is_bare = (
            self._chance(0.4),
            self._chance(0.5),
            self._chance(0.4),
        )
        self._words = [self._word() for _ in range(300)]
        self._content: list[str] = []

    def make(self) -> tuple[str, list[str]]:
        """Return the page's HTML and the text blocks of its main content."""
        top_sections = self._some(0.6, "notice", "masthead", "menu", "advert")
        main_column = (self._article()) + self._some(0.4, "related", "comments", "form")
        main_column = (
            self._box("main", "main content", main_column)
            if self._chance(0.5)
            else main_column
        )
        columns = [main_column, self._some(0.6, "sidebar")]
        self._random.shuffle(columns)
        layout = (
            "<table><tr><td>{}</td><td>{}</td></tr></table>"
            if self._chance(0.1)
            else "{}{}"
        )
        page = (
            top_sections
            + layout.format(*columns)
            + self._some(0.2, "advert", "notice")
            + self._some(0.8, "footer")
        )
        if self._chance(0.15):
            self._content.clear()
            page = self._random.choice(
                [self._passage, self._passage, self._paragraph, self._without_article]
            )()
        for _ in range(self._random.choice([0, 0, 1, 2])):
            page = self._box("div", "page wrapper container has-sidebar", page)
        return page, self._content

    def _without_article(self) -> str:
        return self._some(0.5, *_PAGE_SECTIONS) if self._is_telling else self._links()

    def _article(self) -> str:
        headline = (
            self._block("h1" if self._chance(0.8) else "h2", 2, 12, "")
            if self._chance(0.85)
            else ""
        )
        passages = [self._passage() for _ in range(self._random.choice([1, 1, 2, 3]))]
        if self._chance(0.2):
            section_template = self._random.choice(
                ["<section>{}</section>", f'<div class="{self._word()}">{{}}</div>']
            )
            passages = map(section_template.format, passages)
        embedded_sections = (
            ("related", "form", "advert", "notice")
            if self._is_telling
            else ("related", "form")
        )
        body = "".join(
            passage + self._some(0.1, *embedded_sections) for passage in passages
        )
        if self._chance(0.25):
            body = self._box("div", "entry-content article-body text", body)
        trailing_sections = (
            self._some(0.15, "comments", "footer") if self._is_telling else ""
        )
        if self._chance(0.1):
            return headline + self._box(
                "article", "post story content", body + trailing_sections
            )
        if headline and self._chance(0.2):
            headline = self._box("header", "entry-header title", headline)
        return self._box(
            "article", "post story content", headline + body + trailing_sections
        )

    def _passage(self) -> str:
        block_factories = [
            self._paragraph,
            lambda: self._block("h2", 1, 8, ""),
            lambda: self._block(self._random.choice(["blockquote", "pre"]), 4, 40),
            lambda: f"<ul>{''.join(self._block('li', 1, 15, '') for _ in range(3))}</ul>",
            lambda: f"<table><tr>{''.join(self._block('td', 1, 4, '') for _ in range(3))}</tr></table>",
        ]
        if self._chance(0.06):
            self._content.append(self._sentence(2, 150))
            return self._content[-1] + "<p></p>"
        if self._chance(0.06):
            return "".join(
                self._block("div", 10, 90) for _ in range(self._random.randint(2, 5))
            )
        sampled_factories = self._random.choices(
            block_factories, [12, 2, 1, 1, 1], k=self._random.randint(0, 5)
        )
        return self._paragraph() + "".join(factory() for factory in sampled_factories)

    def _paragraph(self) -> str:
        return self._block("p", 1, self._random.choice([4, 30, 120, 120]))

    def _block(
        self, tag: str, min_words: int, max_words: int, terminator: str = "."
    ) -> str:
        text = inner_html = self._sentence(
            min_words, max_words, terminator if self._chance(0.85) else ""
        )
        if self._chance(0.15):
            link_text = self._sentence(1, 3, "")
            text, inner_html = (
                f"{link_text} {text}",
                f'<a href="/">{link_text}</a> {text}',
            )
        self._content.append(text)
        return f"<{tag}>{inner_html}</{tag}>"

    def _some(self, prob: float, *sections: str) -> str:
        return "".join(
            self._box(*_PAGE_SECTIONS[name], self._inside(name))
            for name in sections
            if self._chance(prob)
        )

    def _inside(self, section: str) -> str:
        title = f"<h3>{self._sentence(1, 3, '')}</h3>" * self._chance(0.6)
        body = self._random.choice(["<p>{}</p>", "{}"]).format(
            self._sentence(2, self._random.choice([12, 50]))
        )
        match section:
            case "masthead":
                template = self._random.choice(
                    [
                        '<h1><a href="/">{}</a></h1>',
                        "<h1>{}</h1>",
                        "<div>{}</div>",
                        "{}",
                    ]
                )
                return (
                    template.format(self._sentence(1, 3, ""))
                    + body * self._chance(0.3)
                    + self._some(0.4, "menu")
                )
            case "notice" | "advert":
                return body + self._random.choice(
                    ["", "", "<button>OK</button>", ' <a href="/">More</a>']
                )
            case "form":
                return f"{title}{body * self._chance(0.6)}<label>Mail</label><input><button>Send</button>"
            case "comments":
                return title + "".join(
                    self._comment() for _ in range(self._random.randint(1, 5))
                )
            case "footer":
                return (
                    f"© {self._sentence(2, 12)}" * self._chance(0.7)
                    + body
                    + self._links() * self._chance(0.5)
                )
            case "sidebar":
                links = self._links() * self._chance(0.8)
                return (
                    title + body * self._chance(0.6) + links + self._some(0.3, "advert")
                )
        return title * (section == "related") + self._links()

    def _comment(self) -> str:
        author_template = self._random.choice(
            ['<div><a href="/">{}</a></div>', "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        inner_html = (
            f"{author_template.format(self._word())}<p>{self._sentence(3, 70)}</p>"
        )
        return self._box(
            self._random.choice(["article", "div"]), "comment reply item", inner_html
        )

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._sentence(1, 5, "")}</a>'
            for _ in range(self._random.randint(2, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _box(self, semantic_tag: str, classes: str, body: str) -> str:
        tag = semantic_tag if self._has_elements else "div"
        if self._is_telling and tag in ("div", "section"):
            return (
                f'<{tag} class="{self._random.choice(classes.split())}">{body}</{tag}>'
            )
        return (
            f"<{tag}>{body}</{tag}>"
            if self._is_bare
            else f'<{tag} class="{self._word()}">{body}</{tag}>'
        )

    def _sentence(self, min_words: int, max_words: int, terminator: str = ".") -> str:
        return (
            " ".join(
                self._random.choices(
                    self._words, k=self._random.randint(min_words, max_words)
                )
            )
            + terminator
        )

    def _word(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(3, 7))
        )

    def _chance(self, prob: float) -> bool:
        return self._random.random() < prob
