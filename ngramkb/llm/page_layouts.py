"""Made-up web pages that teach which blocks of a page are its article.

Pages are put together at random from the parts that sites have, around prose of
invented words. Every block's text begins with ARTICLE or OTHER, which says what it
is; the names and phrases of the parts are what can be learned.
"""

from __future__ import annotations

import functools
import random

ARTICLE, OTHER = "\x01", "\x02"

# How sites name the element around their article.
CONTENT_NAMES = (
    "content", "main-content", "article", "article-body", "post", "post-content", "post-body", "entry", "entry-content",
    "story", "story-body", "text", "page-content", "blog-post", "body-text", "mainText", "article__body", "news-text", "single",
)
# Other parts: the tags used for them, the names given to them, and phrases found there.
PARTS = {
    "menu": (("nav", "ul", "div"), ("menu", "nav", "navbar", "navigation", "topnav", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc"),
             ("Home", "About", "Contact", "News", "Products", "Log in", "Menu", "Next page", "Startseite", "Accueil", "Inicio")),
    "header": (("header", "div"), ("header", "site-header", "masthead", "topbar", "branding", "logo", "tagline"), ("Welcome", "Search", "Skip to content")),
    "footer": (("footer", "div"), ("footer", "site-footer", "copyright", "legal", "colophon", "bottom"),
               ("© 2024", "All rights reserved", "Privacy policy", "Terms of use", "Impressum", "Mentions légales")),
    "sidebar": (("aside", "div"), ("sidebar", "side", "widget", "rail", "related", "recommended", "popular", "trending", "tags", "more"),
                ("Related articles", "Most read", "Read more", "See also", "Archive")),
    "notice": (("div", "section"), ("cookie", "cookie-banner", "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "paywall", "disclaimer"),
               ("We use cookies to improve this site", "Accept all", "Got it", "Settings")),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "advertisement", "banner", "promo", "sponsor", "sponsored", "teaser", "ad-slot"),
               ("Advertisement", "Sponsored", "Buy now", "Anzeige", "Publicité")),
    "form": (("form", "div"), ("form", "newsletter", "subscribe", "signup", "login", "search", "contact-form"),
             ("Subscribe to our newsletter", "Your email", "Send", "Password", "Submit")),
    "comments": (("section", "div", "ol"), ("comments", "comment-list", "discussion", "disqus", "replies", "responses", "reader-comments"),
                 ("Leave a comment", "3 comments", "Reply", "says:", "Report")),
    "share": (("div", "ul"), ("share", "social", "share-buttons", "follow", "sharing"), ("Share", "Tweet", "Print", "Follow us")),
}
BEFORE = ("header", "menu", "menu", "notice", "advert", "form", "share", "sidebar")
WITHIN = ("advert", "share", "form", "sidebar", "notice", "comments")
AFTER = ("comments", "sidebar", "menu", "advert", "form", "footer", "footer", "notice", "share")


@functools.cache
def invented_words(n: int = 20_000) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 9))) for _ in range(n)]


class _Writer:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng

    def words(self, n: int) -> str:
        return " ".join(self.rng.choices(invented_words(), k=n))

    def prose(self, most: int = 40) -> str:
        return self.words(self.rng.randrange(1, most)).capitalize() + self.rng.choice(".....!?:")

    def named(self, tag: str, names: tuple[str, ...], inside: str) -> str:
        how = self.rng.choice(("class", "class", "id"))
        extra = self.rng.choice(("", "", f" {self.words(1)}"))
        return f'<{tag} {how}="{self.rng.choice(names)}{extra}">{inside}</{tag}>'

    def part(self, kind: str) -> str:
        rng = self.rng
        tags, names, phrases = PARTS[kind]
        blocks = []
        for _ in range(rng.choice((1, 1, 2, 3, 4, 8))):
            text = OTHER + rng.choice((rng.choice(phrases), self.words(rng.randrange(1, 4)), self.prose(25)))
            if kind == "comments" and rng.random() < 0.5:
                blocks.append(f'<article class="comment"><p>{text}</p></article>')
            elif kind == "header" and rng.random() < 0.5:
                blocks.append(f"<h1>{text}</h1>")
            elif kind in ("menu", "share") or rng.random() < 0.2:
                blocks.append(f'<li><a href="#">{text}</a></li>')
            else:
                blocks.append(rng.choice(("<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>", "<label>{}</label>", "{}<br>")).format(text))
        tag = rng.choice(tags)
        if tag in ("nav", "header", "footer", "form") and rng.random() < 0.5:
            return f"<{tag}>{''.join(blocks)}</{tag}>"
        return self.named(tag, names, "".join(blocks))

    def article(self) -> str:
        rng = self.rng
        text = lambda most=40: ARTICLE + self.prose(most)
        blocks = [f"<h1>{text(12)}</h1>"] if rng.random() < 0.8 else []
        if blocks and rng.random() < 0.2:
            blocks = [f"<header>{blocks[0]}</header>"]
        for _ in range(rng.choice((0, 1, 2, 3, 5, 8, 14)) if blocks else rng.randrange(2, 9)):
            kind = rng.random()
            if kind < 0.7:
                blocks.append(f"<p>{text(rng.choice((4, 20, 70)))}" + rng.choice(("</p>", "</p>", "")))
            elif kind < 0.78:
                blocks.append(f"<h2>{text(8)}</h2>")
            elif kind < 0.84:
                blocks.append(f"<ul>{''.join(f'<li>{text(12)}</li>' for _ in range(rng.randrange(1, 6)))}</ul>")
            elif kind < 0.88:
                blocks.append(rng.choice(("<blockquote>{}</blockquote>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>")).format(text()))
            elif kind < 0.91:
                blocks.append(f"<table>{''.join(f'<tr><td>{text(4)}</td><td>{text(4)}</td></tr>' for _ in range(rng.randrange(1, 5)))}</table>")
            else:
                blocks.append(self.part(rng.choice(WITHIN)))
        inside = "".join(blocks)
        if rng.random() < 0.3:
            inside = self.named("div", CONTENT_NAMES, inside)
        kind = rng.random()
        if kind < 0.45:
            return f"<article>{inside}</article>"
        if kind < 0.6:
            return f"<main>{inside}</main>"
        return self.named(rng.choice(("div", "section", "article", "main")), CONTENT_NAMES, inside) if kind < 0.93 else f"<div>{inside}</div>"


def page(rng: random.Random) -> str:
    """A page whose blocks' texts begin with what they are."""
    writer = _Writer(rng)
    if rng.random() < 0.05:
        return "".join(f"<p>{ARTICLE}{writer.prose()}</p>" for _ in range(rng.randrange(1, 9)))
    before = "".join(writer.part(kind) for kind in rng.choices(BEFORE, k=rng.randrange(5)))
    after = "".join(writer.part(kind) for kind in rng.choices(AFTER, k=rng.randrange(5)))
    inside = before + writer.article() + after
    if rng.random() < 0.3:
        inside = f'<div class="{rng.choice(("wrapper", "container", "page", "site", "row", "layout"))}">{inside}</div>'
    return f"<!DOCTYPE html><html><head><title>{writer.words(3)}</title></head><body>{inside}</body></html>"
