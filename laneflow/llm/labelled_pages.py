"""Labelled web pages to learn main texts from, put together from common page parts.

Every page has a main region in one of many usual containers, and around and
inside it parts that are not its text: menus, headers, footers, sidebars,
notices, adverts, forms and reader comments.  The parts are plain HTML with
``data-region`` marks; their texts are random words, so that only structure,
names and short set phrases tell regions apart.
"""

from __future__ import annotations

import random

PAGES = 400

CONTAINERS = """
article|main|div role="main"|div id="content"|div class="post-content"|div class="entry-content"|div class="article-body"
div itemprop="articleBody"|section class="story"|div class="text"|div|section|article class="post"|div id="main"
div class="body-text"|div class="page-body"|td class="content"|td|div class="mw-parser-output"|div class="blog-entry"
div class="news-detail"|main id="main-content"|div class="markdown"|div class="documentation"
""".replace("\n", "|").strip("|").split("|")

MENUS = """
nav|ul class="menu"|div class="navigation"|div id="navbar"|div class="breadcrumbs"|ol class="breadcrumb"|div id="menu"
div class="topnav"|div class="tabs"|div class="pagination"|div class="toolbar"|nav class="toc"|ul id="nav"|ul
div class="site-links"|div class="language-switch"|div class="tag-list"|div class="related-links"
""".replace("\n", "|").strip("|").split("|")

TEXT_PARTS = """
header|div class="header"|div id="masthead"|div class="site-title"|div class="topbar"|header class="page-header"
footer|div class="footer"|div id="footer"|div class="copyright"|footer class="site-footer"|div class="legal"
aside|div class="sidebar"|div id="right-column"|div class="widget"|div class="side-box"|aside class="related"
div class="cookie-notice"|div id="cookie-banner"|div class="alert"|div class="notice"|div role="alert"|div class="consent"
div class="gdpr-popup"|div class="modal"|dialog|div class="disclaimer"|div class="announcement"|div class="message-bar"
div class="ad"|div class="ads"|div class="advert"|div class="advertisement"|div id="sponsored"|div class="promo"
div class="banner-ad"|div class="ad-slot"|div class="teaser"|div class="recommended"|div class="outbrain"
form|form class="search"|div class="newsletter"|div class="subscribe"|form id="login"|div class="signup"|div class="share"
div class="social"|div class="author-box"|div class="print-only"|div class="rating"|div class="paywall"
""".replace("\n", "|").strip("|").split("|")

COMMENTS = """
section id="comments"|div class="comments"|div id="disqus_thread"|ol class="comment-list"|div class="reader-comments"
div class="discussion"|div class="responses"|section class="replies"|div id="respond"|div class="user-comments"
div class="feedback"|div class="guestbook"
""".replace("\n", "|").strip("|").split("|")

PHRASES = """
We use cookies to improve this site.|Accept all cookies|All rights reserved.|Copyright 2024|© 2023|Sign in|Log in
Subscribe to our newsletter|Share this page|Follow us|Read more|Advertisement|Sponsored|Privacy policy|Terms of use
Contact|Home|About us|Search|Menu|Skip to content|Your e-mail address|Leave a reply|Related articles|Most read|Next
""".replace("\n", "|").strip("|").split("|")

LETTERS = "eeeeaaaiiooutnnnrrsslldhcmpgbvfkwzéüñ"


def _element(opening: str, content: str, region: str = "") -> str:
    mark = f' data-region="{region}"' if region else ""
    return f"<{opening}{mark}>{content}</{opening.split()[0]}>"


class _Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        size = self.random.randint(least, most)
        words = ["".join(self.random.choices(LETTERS, k=self.random.randint(1, 11))) for _ in range(size)]
        words = [word + self.random.choices(["", ",", "."], [12, 1, 1])[0] for word in words]
        return " ".join(words).capitalize()

    def any(self, options: list[str]) -> str:
        return self.random.choice(options)

    def links(self, n: int) -> str:
        made = [f'<a href="#">{self.any([self.words(1, 3), self.any(PHRASES)])}</a>' for _ in range(n)]
        return self.any(["", " | "]).join(made) if self.random.random() < 0.3 else "".join(
            f"<li>{link}</li>" for link in made)

    def main_block(self) -> str:
        kind = self.random.random()
        if kind < 0.6:
            link = f' <a href="#">{self.words(1, 4)}</a> ' if self.random.random() < 0.3 else " "
            return f"<p>{self.words(1, 90)}{link}{self.words(0, 30)}</p>"
        if kind < 0.7:
            return f"<{self.any(['h2', 'h3'])}>{self.words(1, 8)}</h2>"
        if kind < 0.78:
            return "<ul>" + "".join(f"<li>{self.words(2, 25)}</li>" for _ in range(4)) + "</ul>"
        if kind < 0.84:
            return f"<blockquote><p>{self.words(8, 40)}</p></blockquote>"
        if kind < 0.88:
            return f"<pre>{self.words(5, 40)}</pre>"
        if kind < 0.92:
            return f"<figure><img src='x'><figcaption>{self.words(3, 20)}</figcaption></figure>"
        if kind < 0.96:
            cells = "".join(f"<tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr>" for _ in range(3))
            return f"<table>{cells}</table>"
        return f"<div>{self.words(10, 60)}</div>"

    def other_part(self) -> str:
        kind = self.random.random()
        if kind < 0.35:
            return _element(self.any(MENUS), self.links(self.random.randint(1, 9)), "other")
        text = self.any([self.words(2, 40), self.any(PHRASES), f"{self.any(PHRASES)} {self.words(1, 25)}"])
        if self.random.random() < 0.4:
            text = f"<{self.any(['p', 'div', 'h3'])}>{text}</p>" + self.links(self.random.randint(0, 4))
        if kind < 0.38:
            return _element("div", f'<a href="#">{self.any(PHRASES)}</a> {self.any(PHRASES)}', "other")
        return _element(self.any(TEXT_PARTS), text, "other")

    def comments(self) -> str:
        one = self.any(['<div class="comment">{}</div>', "<li>{}</li>", "<p>{}</p>", "<article>{}</article>"])
        made = "".join(one.format(f"<p>{self.words(3, 70)}</p>") for _ in range(self.random.randint(1, 5)))
        return _element(self.any(COMMENTS), f"<h3>{self.words(1, 3)}</h3>{made}", "other")

    def page(self) -> str:
        title = f"<h1>{self.words(2, 10)}</h1>"
        title = self.any([title, title, f"<header>{title}<p>{self.words(2, 6)}</p></header>"])
        blocks = [title, *(self.main_block() for _ in range(self.random.randint(1, 9)))]
        for _ in range(self.random.choice([0, 0, 0, 1, 2])):
            blocks.insert(self.random.randint(1, len(blocks)), self.other_part())
        if self.random.random() < 0.15:
            blocks.append(self.comments())
        if self.random.random() < 0.05:
            return f'<html><body data-region="main">{self.words(5, 99)}<br>{self.words(5, 99)}</body></html>'
        container = self.any(["article", "article", "main", *[self.any(CONTAINERS)] * 4])
        main = _element(container, "".join(blocks), "main")
        if main.startswith("<td"):
            main = f"<table><tr>{main}</tr></table>"
        around = [self.other_part() for _ in range(self.random.randint(1, 7))]
        place = self.random.randint(0, len(around))
        around.insert(place, main)
        if self.random.random() < 0.25:
            around.insert(place + 1, self.comments())
        body = "".join(around)
        if self.random.random() < 0.4:
            body = _element(self.any(["div id='wrapper'", "div class='container'", "div class='page'", "div"]), body)
        return f"<html><head><title>{self.words(2, 6)}</title></head><body>{body}</body></html>"


def labelled_pages(pages: int = PAGES, seed: int = 1) -> list[str]:
    """``pages`` labelled pages, the same for the same seed."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(pages)]
