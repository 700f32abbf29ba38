"""Labelled practice pages: texts of real pages set into many kinds of layout.

Few pages say which of their parts is the article.  So texts from a sample of
pages are laid out anew, as an article with menus, notices, adverts, forms and
comments around and within it, in the elements and class names that sites use
for these.  The place of every text is then known.  The few that do say so are
practice pages as they are.
"""

from __future__ import annotations

import random
from html import escape

from brickyard.llm.markup import Block, blocks

# The first character of each practice text tells whether it is part of the article.
_ARTICLE, _OTHER = "\ue000", "\ue001"

#: Short texts that parts around an article often hold.
PHRASES = {
    "menu": ["Home", "About us", "Contact", "News", "Products", "Login", "Search", "Startseite", "Kontakt", "Über uns", "Accueil", "Inicio", "Contacto", "Skip to content"],
    "notice": ["We use cookies to improve your experience.", "Accept all", "Wir verwenden Cookies.", "Nous utilisons des cookies.", "Este sitio usa cookies.", "Please enable JavaScript.", "Your session has expired."],
    "advert": ["Advertisement", "Sponsored", "Anzeige", "Publicité", "Publicidad", "Buy now and save 50%", "Special offer: order today!", "Click here"],
    "form": ["Your name", "E-mail address", "Subscribe to our newsletter", "Submit", "Send", "Password", "Sign up", "Absenden", "Envoyer", "Enviar"],
    "sidebar": ["Related articles", "Popular posts", "Archive", "Categories", "Tags", "Follow us", "Share this", "Read more", "Latest news"],
    "comment": ["Leave a reply", "3 comments", "Reply", "Posted by guest at 10:42", "Great article, thanks!", "I don't agree with this.", "Kommentare", "Commentaires", "Comentarios"],
    "footer": ["All rights reserved", "© 2024", "Privacy policy", "Terms of use", "Imprint", "Impressum", "Mentions légales", "Aviso legal", "Powered by"],
}

#: Elements and class names of each part; an empty class name leaves the attribute out.
ELEMENTS = {
    "article": (["article", "main", "div", "div", "section", "td"], ["", "", "content", "post", "entry-content", "article-body", "post-content", "story", "main-content", "text", "body", "page", "article", "main"]),
    "menu": (["nav", "nav", "div", "ul", "header"], ["", "menu", "navigation", "navbar", "topnav", "main-menu", "nav", "breadcrumbs", "breadcrumb", "links"]),
    "banner": (["header", "header", "div"], ["", "header", "site-header", "masthead", "top", "banner", "logo", "page-header"]),
    "notice": (["div", "div", "section", "aside"], ["notice", "cookie-notice", "cookie-banner", "consent", "alert", "popup", "modal", "gdpr", "warning", "message"]),
    "advert": (["div", "div", "aside", "section"], ["ad", "ads", "advert", "advertisement", "ad-banner", "sponsored", "promo", "sponsor", "ad-slot"]),
    "form": (["form", "form", "fieldset", "div"], ["", "form", "newsletter", "subscribe", "login-form", "search-form", "signup", "contact-form"]),
    "sidebar": (["aside", "aside", "div", "section", "td"], ["sidebar", "widget", "related", "side", "right-column", "share", "social", "tags", "popular", "recommended", "rail"]),
    "comment": (["section", "div", "div", "ol"], ["comments", "comment-list", "comment", "replies", "discussion", "responses", "disqus", "reader-comments"]),
    "footer": (["footer", "footer", "div"], ["", "footer", "site-footer", "copyright", "bottom", "legal", "colophon"]),
}


#: Elements that hold no article, also within one.
_AROUND = {"nav", "footer", "aside", "form"}
_AROUND_NAMES = {name for part, (_, names) in ELEMENTS.items() if part != "article" for name in names} - {"", "header", "top"}


def marked_labels(page: list[Block]) -> list[bool] | None:
    """Which blocks lie in the page's ``article`` elements and not in parts around the text; None if it has none or nothing else."""
    labels = []
    for b in page:
        tags, names = {e[0] for e in b.path}, {name for e in b.path for name in e[1:]}
        labels.append("article" in tags and not tags & _AROUND and not names & _AROUND_NAMES)
    return labels if any(labels) and not all(labels) else None


class _Layout:
    def __init__(self, texts: list[str], seed: int):
        self.draw, self.texts = random.Random(seed), texts

    def text(self, mark: str, words: int | None = None) -> str:
        text = self.draw.choice(self.texts)
        if words:
            text = " ".join(text.split()[:words])
        return mark + escape(text, quote=False)

    def inside(self, part: str, content: str, plain: bool = False) -> str:
        tags, names = ELEMENTS[part]
        tag, name = self.draw.choice(tags), self.draw.choice(names)
        if not name and tag in ("div", "section", "td", "ul", "fieldset") and part != "article" and not plain:
            name = next(n for n in names if n)
        attribute = f' {self.draw.choice(["class", "class", "class", "id"])}="{name}"' if name else ""
        opened = f"<{tag}{attribute}>{content}</{tag}>"
        return f"<table><tr>{opened}</tr></table>" if tag == "td" else opened

    def other(self, part: str) -> str:
        """A part that isn't the article, with short texts of its kind or of the page's."""
        draw = self.draw
        if part == "comment":
            items = [f'<{t} class="{draw.choice(["comment", "comment-body", "reply", "user"])}">{self.text(_OTHER)}</{t}>' for t in draw.choices(["p", "div", "li"], k=draw.randint(1, 5))]
            return self.inside(part, f"<h3>{_OTHER}{draw.choice(PHRASES[part])}</h3>" + "".join(items))
        n = draw.randint(1, 7) if part in ("menu", "sidebar", "footer") else draw.randint(1, 2)
        own = [_OTHER + draw.choice(PHRASES[part if part in PHRASES else "menu"]) if draw.random() < 0.5 else self.text(_OTHER, draw.randint(1, 4 if part == "menu" else 20)) for _ in range(n)]
        if part == "form":
            return self.inside(part, "".join(f"<label>{x}</label><input>" for x in own) + f"<button>{_OTHER}{draw.choice(PHRASES[part])}</button>")
        if part in ("menu", "sidebar", "footer") and draw.random() < 0.8:
            tag = draw.choice(["li", "li", "p", "div"])
            own = [f'<{tag}><a href="/">{x}</a></{tag}>' for x in own]
            return self.inside(part, f"<ul>{''.join(own)}</ul>" if tag == "li" else "".join(own))
        return self.inside(part, "".join(f"<p>{x}</p>" for x in own) if draw.random() < 0.5 else "<br>".join(own))

    def article(self) -> str:
        draw = self.draw
        parts = [f"<h1>{self.text(_ARTICLE, draw.randint(2, 12))}</h1>"] if draw.random() < 0.85 else []
        if parts and draw.random() < 0.2:
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(draw.choice([1, 2, 3, 5, 8, 12, 20])):
            tag = draw.choices(["p", "div", "h2", "li", "blockquote", "pre", "td", "figcaption"], [70, 5, 8, 6, 4, 2, 3, 2])[0]
            text = self.text(_ARTICLE, draw.choice([None, None, None, 3, 8]) if tag == "p" else 8 if tag in ("h2", "figcaption") else 30)
            if tag == "p" and draw.random() < 0.15:
                text = f'<a href="/x">{text}</a>' if draw.random() < 0.3 else f"<b>{text}<br>"
            whole = f"<{tag}>{text}</{tag}>"
            parts.append({"li": f"<ul>{whole}</ul>", "td": f"<table><tr>{whole}</tr></table>", "figcaption": f"<figure>{whole}</figure>"}.get(tag, whole))
        for part in ("advert", "sidebar", "notice", "form", "comment"):
            if draw.random() < 0.12:
                parts.insert(len(parts) if part == "comment" else draw.randint(1, len(parts)), self.other(part))
        return self.inside("article", "".join(parts))

    def page(self) -> str:
        draw = self.draw
        before = [self.other(p) for p, often in (("banner", 0.4), ("menu", 0.8), ("notice", 0.3), ("advert", 0.4), ("sidebar", 0.25), ("form", 0.15)) if draw.random() < often]
        after = [self.other(p) for p, often in (("sidebar", 0.35), ("comment", 0.4), ("advert", 0.25), ("form", 0.25), ("notice", 0.15), ("menu", 0.15), ("footer", 0.8)) if draw.random() < often]
        if draw.random() < 0.3:
            draw.shuffle(before)
        whole = "".join([*before, self.article(), *after])
        for _ in range(draw.choice([0, 0, 1, 2])):
            whole = f'<div class="{draw.choice(["wrapper", "container", "page", "row", "layout", "site", "inner"])}">{whole}</div>'
        return f"<html><body>{whole}</body></html>"


def practice_pages(texts: list[str], pages: int, seed: int = 0) -> list[tuple[list[Block], list[bool]]]:
    """The blocks of so many practice pages, and which of them are the article's."""
    texts = [t for t in texts if t.strip()] or [p for some in PHRASES.values() for p in some]
    out = []
    for i in range(pages):
        found = blocks(_Layout(texts, seed * 1_000_003 + i).page())
        labels = [b.text.startswith(_ARTICLE) for b in found]
        for b in found:
            b.text = b.text.replace(_ARTICLE, "").replace(_OTHER, "")
        out.append((found, labels))
    return out
