"""Synthetic training data for the content extractor: common page layouts filled with placeholder text.

Crawled pages are unlabelled. The extractor uses structure, lengths and attribute tokens but never the words of
the text, so these generated pages, whose main text is known, can train it for any language.
"""

import random

from firmatlas.llm.dom import MODIFIER_WORDS, HINT_WORDS, TOPIC_WORDS

# Semantic HTML tag for each boilerplate category that has one.
_TAGS = {
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def example_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and main text."""
    page = _SyntheticPage(random.Random(seed))
    return page.html(), "\n\n".join(page.main_text)


class _SyntheticPage:
    """A page names its parts with semantic tags, with classes, or not at all. Some of its names mislead."""

    def __init__(self, rng: random.Random):
        self.draw = rng
        self.main_text = []
        self.blocks = 0
        self.naming = rng.choice(["tags", "tags", "classes", "classes", "none"])
        self.named = self.naming != "none"

    def html(self) -> str:
        if self.chance(0.06):
            return self.text(1, 200, keep=True) if self.chance(0.2) else self.story()
        before = self.some("notice", "header", "menu", "advert")
        after = self.some("form", "footer", "notice")
        columns = [
            self.some("sidebar", "advert"),
            "" if self.named and self.chance(0.05) else self.main_column(),
        ]
        self.draw.shuffle(columns)
        if self.chance(0.1):
            body = f"<table><tr><td>{columns[0]}<td>{columns[1]}</table>"
        else:
            body = self.wrapped("".join(columns))
        if "<h1>" in body and self.chance(0.06):
            return f'{before}<div class="sidebar-layout">{body}</div>{after}'
        if len(self.main_text) > 3 and self.chance(0.1):
            return self.draw.choice(
                [f"<form>{before}{body}{after}", f"{before}<form>{body}</form>{after}"]
            )
        if self.chance(0.08):
            body = f'<div class="{self.description()}">{body}</div>'
        return self.wrapped(before + body + after)

    def main_column(self) -> str:
        tag, attr = "div", f' class="{self.word("content")}"' * self.named
        if self.naming == "tags":
            tag, attr = self.draw.choice(
                ["article", "article", "article", "main", "div"]
            ), attr * self.chance(0.3)
        if self.named and self.chance(0.15):
            attr = f' class="post {self.description()} {self.description()}"'
        outer_headline = self.headline() if self.chance(0.15) else ""
        article = self.story(has_headline=not outer_headline)
        if not self.named or self.chance(0.93):
            article = f"<{tag}{attr}>{article}</{tag}>"
        article = outer_headline + article
        distractors = [
            self.wrapped(f"<div>{self.lines(2)}</div>")
            * (tag == "article" and self.chance(0.2))
            for _ in "ab"
        ]
        column = (
            self.some("menu", chance=0.2)
            + article.join(distractors)
            + self.some("sidebar", "comments", "form")
        )
        return (
            f"<main>{column}</main>"
            if tag == "article" and self.chance(0.4)
            else self.wrapped(column)
        )

    def headline(self) -> str:
        tag = "h1" if self.chance(0.85) else "h2"
        headline = f"<{tag}>{self.text(1, 14, keep=True)}</{tag}>"
        if self.chance(0.2):
            return (
                f"<header>{headline}</header>"
                if (self.naming, tag) == ("tags", "h1")
                else f"<div>{headline}</div>"
            )
        return headline

    def story(self, has_headline: bool = True) -> str:
        headline = self.headline() if has_headline and self.chance(0.9) else ""
        sections = [self.section() for _ in range(self.draw.choice([1, 1, 1, 2, 3]))]
        sections += [
            self.anchored_section() for _ in range(self.draw.choice([0, 0, 0, 0, 1, 2]))
        ]
        if self.chance(0.3):
            tag = self.draw.choice(["div", "section"])
            attr = f' class="{self.word("content")}"' * self.chance(0.5)
            sections = [
                f"<{tag}{attr * self.named}>{section}</{tag}>" for section in sections
            ]
        boilerplate = self.some(
            "form", "sidebar", "footer", "comments", chance=0.15 * self.named
        )
        return (
            self.some("menu", "notice", chance=0.1 * self.named)
            + headline
            + "".join(sections)
            + boilerplate
        )

    def section(self) -> str:
        """Generate an article section. Without hints, only length separates it from boilerplate, so it can't be tiny."""
        max_words = self.draw.choice([3, 20, 60, 150, 400] if self.named else [90, 200])
        n_paragraphs = self.draw.choice([1, 2, 4, 8, 25] if self.named else [4, 8])
        tag = "div" if self.chance(0.12) else "p"
        parts = []
        for _ in range(n_paragraphs):
            text = self.text(
                1, max_words if self.chance(0.8) else 3, keep=True, links=0.2
            )
            parts.append(
                f"<{tag}>{self.with_insertion(text) if self.named and self.chance(0.03) else text}</{tag}>"
            )
            parts.append(self.insertion() if self.named and self.chance(0.02) else "")
            if self.chance(0.2):
                parts.append(self.inset())
            parts.append(
                self.some(
                    "advert", "sidebar", "notice", "form", chance=0.025 * self.named
                )
            )
        return "".join(parts)

    def anchored_section(self) -> str:
        """Generate an article section whose heading-derived id happens to contain a hint word."""
        anchor = f' id="{self.draw.choice(sorted(TOPIC_WORDS))}"'
        if self.chance(0.25):
            return f"<section{anchor}>{self.section()}</section>"
        heading = self.text(1, 5, keep=True)
        body = self.section()
        if self.chance(0.6):
            return f"<section{anchor}><h2>{heading}</h2>{body}</section>"
        anchor = (
            anchor
            if self.chance(0.5)
            else f' id="{self.word(self.draw.choice(list(HINT_WORDS)))}"'
        )
        return f"<h2{anchor}>{heading}</h2>{body}"

    def insertion(self) -> str:
        tag = self.draw.choice(["span", "ins", "a"])
        category = self.draw.choice(["advert", "notice", "form", "comments"])
        return f'<{tag} class="{self.word(category)}">{self.text(1, self.draw.choice([6, 60]))}</{tag}>'

    def with_insertion(self, text: str) -> str:
        words = text.split(" ")
        words.insert(self.draw.randint(0, len(words)), self.insertion())
        return " ".join(words)

    def description(self) -> str:
        return f"{self.draw.choice(sorted(MODIFIER_WORDS))}-{self.word(self.draw.choice(list(HINT_WORDS)))}"

    def inset(self) -> str:
        """Generate non-paragraph article content, such as a list, quote or table."""
        outer, inner, max_items, max_words = self.draw.choice(
            [
                ("{}", "<h2>{}</h2>", 1, 9),
                ("{}", "<pre>{}</pre>", 1, 60),
                ("{}<hr>", "{}", 1, 60),
                ("<ul>{}</ul>", "<li>{}</li>", 6, 15),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 50),
                ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1, 15),
                ("<table><tr>{}</table>", "<td>{}", 6, 5),
            ]
        )
        texts = (
            self.text(1, max_words, keep=True, links=0.1)
            for _ in range(self.draw.randint(1, max_items))
        )
        return outer.format("".join(map(inner.format, texts)))

    def some(self, *categories: str, chance: float = 0.55) -> str:
        return "".join(
            self.furniture(category) for category in categories if self.chance(chance)
        )

    def furniture(self, category: str) -> str:
        heading = f"<h3>{self.text(1, 4)}</h3>" * self.chance(0.5)
        if category == "menu":
            inner = self.links()
        elif category == "header":
            logo = self.draw.choice(
                [
                    "<h1>{}</h1>",
                    "<h1><a>{}</a></h1>",
                    "<div>{}</div>",
                    "<a>{}</a>",
                    "<p>{}</p>",
                ]
            )
            inner = logo.format(self.text(1, 5)) + self.some("menu", chance=0.8)
        elif category in ("sidebar", "footer"):
            inner = (
                heading
                + self.links() * self.chance(0.7)
                + self.lines(3) * self.chance(0.6)
            )
        elif category == "comments":
            inner = heading + "".join(
                self.comment() for _ in range(self.draw.randint(1, 5))
            )
        else:
            inner = self.lines(2) + f"<a>{self.text(1, 3)}</a>" * self.chance(0.4)
        if self.naming == "tags" and category in _TAGS and self.chance(0.8):
            return f"<{_TAGS[category]}>{inner}</{_TAGS[category]}>"
        has_hint = self.named and (category != "menu" or self.chance(0.7))
        prefix = f"{self.word('content')}-" * self.chance(0.15)
        attr = (
            f' {self.draw.choice(["class", "class", "id"])}="{prefix}{self.word(category)}"'
            * has_hint
        )
        tag = (
            "section"
            if has_hint and category in ("comments", "sidebar") and self.chance(0.3)
            else "div"
        )
        return f"<{tag}{attr}>{inner}</{tag}>"

    def comment(self) -> str:
        tag = self.draw.choice(
            ["div", "li", "article"] if self.naming == "tags" else ["div"]
        )
        attr = f' class="{self.word(self.draw.choice(["comments", "content"]))}"' * (
            self.named and self.chance(0.7)
        )
        return f"<{tag}{attr}><b>{self.text(1, 3)}</b><p>{self.text(3, 250 if self.named else 50)}</p></{tag}>"

    def links(self) -> str:
        outer, inner = self.draw.choice(
            [("<ul>{}</ul>", "<li><a>{}</a></li>"), ("{}", "<a>{}</a> | ")]
        )
        max_words = self.draw.choice([2, 10])
        return outer.format(
            "".join(
                inner.format(self.text(1, max_words))
                for _ in range(self.draw.randint(2, 6))
            )
        )

    def lines(self, max_lines: int) -> str:
        max_words = self.draw.choice([10, 30, 150] if self.named else [10, 30])
        if self.chance(0.4):
            return self.text(1, max_words, links=0.2)
        return "".join(
            f"<p>{self.text(1, max_words, links=0.2)}</p>"
            for _ in range(self.draw.randint(1, max_lines))
        )

    def text(
        self, min_words: int, max_words: int, keep: bool = False, links: float = 0.0
    ) -> str:
        """Generate a numbered block of placeholder words that contains a link with probability ``links``."""
        self.blocks += 1
        words = [
            str(self.blocks),
            *["lorem"] * (self.draw.randint(min_words, max_words) - 1),
        ]
        if keep:
            self.main_text.append(" ".join(words))
        if self.chance(links):
            first, last = sorted(self.draw.choices(range(len(words)), k=2))
            words[first] = f"<a>{words[first]}"
            words[last] += "</a>"
        return " ".join(words)

    def wrapped(self, inner: str) -> str:
        depth = self.draw.choice([0, 0, 0, 1, 1, 3])
        return "<div>" * depth + inner + "</div>" * depth

    def word(self, category: str) -> str:
        return self.draw.choice(HINT_WORDS[category].split())

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability
