"""Labelled example pages to train the block labeller with.

Pages are put together at random from the parts that web pages have, in many of the
ways in which sites mark them up: with telling tags, with telling names on plain tags,
or, for the article, with neither. Their prose consists of made-up words, so the labeller
cannot learn articles by heart.
"""

from __future__ import annotations

import random

from grantlake.llm.page_blocks import Block, page_blocks

_SYLLABLES = "an ba ción de en er fü gen hé ing ka le lo mi na ou pre qu ra ré sch st ti tion un ver wh ä % ***".split()

#: Parts other than the article: their tags, names and usual words in several languages.
PARTS = {
    "menu": ("nav ul div header", "nav menu navbar navigation topbar main-menu breadcrumbs tabs", "home about contact news menu login search accueil inicio startseite kontakt"),
    "header": ("header div", "header masthead site-header branding logo banner", "welcome official site daily news search sign in"),
    "footer": ("footer div section", "footer site-footer colophon bottom copyright legal", "© 2024 all rights reserved privacy terms imprint impressum mentions légales aviso legal contact"),
    "sidebar": ("aside div section", "sidebar widget aside secondary rail related recommended popular trending", "related popular most read latest also read more articles tags"),
    "notice": ("div section dialog", "cookie consent notice alert gdpr banner paywall popup modal", "we use cookies accept consent privacy this site uses datenschutz wir verwenden acepta utilisons des"),
    "advert": ("div aside section ins", "ad ads advert advertisement sponsored promo banner sponsor", "advertisement sponsored buy now sale offer anzeige publicité publicidad"),
    "form": ("form div fieldset", "form newsletter subscribe signup search login", "subscribe newsletter your email address sign up submit search password username"),
    "share": ("div ul", "share social sharing buttons toolbar tools", "share tweet facebook print email copy link follow us"),
    "comments": ("section div ol", "comments comment comment-list discussion replies respond disqus", "comments reply says wrote ago thanks great post report like"),
}
#: Words of other parts occur in articles too, so that no word alone decides.
_USUAL = sorted({word for _, _, usual in PARTS.values() for word in usual.split()})
ARTICLE_NAMES = "article post entry content article-body post-content entry-content story text main-content body page-content".split()


class _Writer:
    def __init__(self, seed: int):
        self._rng = random.Random(seed)
        self.pick, self.chance = self._rng.choice, lambda p: self._rng.random() < p
        self._telling = self.pick(["tag", "tag", "name", "both", "neither"])

    def words(self, least: int, most: int) -> str:
        common = self.pick([0, 0.1, 0.4])
        words = [self.pick(_USUAL) if self.chance(common) else "".join(self.pick(_SYLLABLES) for _ in range(self._rng.randint(1, 3))) for _ in range(self._rng.randint(least, most))]
        return " ".join(w + (self.pick([".", ",", "."]) if self.chance(0.12) else "") for w in words).capitalize() + self.pick([".", ".", ""])

    def _names(self, names: list[str]) -> str:
        name = self.pick(names) + (f" {self.pick(['wrap', 'box', 'inner', 'left', 'wide', 'css'])}-{self._rng.randint(1, 99)}" if self.chance(0.3) else "")
        return f' {self.pick(["class", "class", "id"])}="{name}"'

    def article(self) -> str:
        """The article; every text in it is marked with U+0001, other parts inside it are not."""
        mark, parts = "\x01", []
        if self.chance(0.85):
            parts.append(f"<h1>{mark}{self.words(1, 14)}</h1>")
        for _ in range(self._rng.choice([0, 1, 2, 3, 5, 8, 14])):
            kind = self._rng.random()
            text = mark + self.words(*self.pick([(1, 2), (1, 8), (8, 40), (30, 90)]))
            if kind < 0.72:
                parts.append(self.pick(["<p>{}</p>", "<p>{}</p>", "<p><b>{}<br>", "<p>{}", "<div>{}</div>", '<p>{} <a href="/x">link</a></p>']).format(text))
            elif kind < 0.82:
                parts.append(f"<{self.pick(['h2', 'h3', 'blockquote', 'pre', 'figcaption'])}>{text}")
                parts[-1] += f"</{parts[-1][1 : parts[-1].index('>')]}>"
            elif kind < 0.92:
                items = "".join(f"<li>{mark}{self.words(1, 15)}</li>" for _ in range(self._rng.randint(1, 6)))
                parts.append(f"<ul>{items}</ul>")
            elif kind < 0.95:
                parts.append(f"<table><tr><td>{mark}{self.words(1, 5)}</td><td>{mark}{self.words(1, 5)}</td></tr></table>")
            else:
                parts.append(self.part(self.pick(["advert", "share", "form", "sidebar"])))
        if len(parts) < 2:
            parts.append(f"<p>{mark}{self.words(1, 60)}</p>")
        tag = self.pick(["article", "article", "main"]) if self._telling in ("tag", "both") else self.pick(["div", "div", "section", "td"])
        names = self._names(ARTICLE_NAMES) if self._telling in ("name", "both") else ""
        return f"<{tag}{names}>{''.join(parts)}</{tag}>"

    def part(self, kind: str) -> str:
        """A part other than the article, always with a telling tag or name."""
        tags, names, usual = (x.split() for x in PARTS[kind])
        tag = self.pick(tags)
        attributes = self._names(names) if tag not in ("nav", "footer", "aside", "form", "header") or self.chance(0.5) else ""

        def text(least: int, most: int) -> str:
            return " ".join(self.pick(usual) for _ in range(self._rng.randint(1, 6))) if self.chance(0.5) else self.words(least, most)

        shape = self._rng.random()
        if kind == "comments":
            inside = f"<h3>{text(1, 3)}</h3>" + "".join(f"<{(t := self.pick(['div', 'p', 'li']))}>{self.words(3, 60)}</{t}>" for _ in range(self._rng.randint(1, 5)))
        elif kind == "form":
            inside = f"<label>{text(1, 5)}</label><input><button>{text(1, 2)}</button>"
        elif kind in ("menu", "share") or shape < 0.3:
            items = "".join(f'<li><a href="/x">{text(1, 2)}</a></li>' for _ in range(self._rng.randint(1, 9)))
            inside = items if tag in ("ul", "ol") else f"<ul>{items}</ul>"
        elif shape < 0.6:
            inside = "".join(f"<p>{text(1, 30)}</p>" for _ in range(self._rng.randint(1, 3)))
        else:
            inside = text(1, 20)
        return f"<{tag}{attributes}>{inside}</{tag}>"

    def page(self) -> str:
        before = [self.part(k) for k in ("header", "menu", "notice", "advert", "share", "sidebar") if self.chance(0.45)]
        after = [self.part(k) for k in ("share", "comments", "sidebar", "advert", "form", "notice", "menu", "footer") if self.chance(0.4)]
        self._rng.shuffle(before)
        return "<html><body>" + self.pick(["{}", "{}", '<div id="page">{}</div>', "<div>{}</div>"]).format("".join([*before, self.article(), *after]))


def example_page(seed: int) -> tuple[list[Block], list[bool]]:
    """Blocks of one made-up page, and which of them belong to the article."""
    blocks = page_blocks(_Writer(seed).page())
    return [b._replace(text=b.text.replace("\x01", "")) for b in blocks], ["\x01" in b.text for b in blocks]
