"""Made-up web pages with known main text, to learn page layouts from.

Pages are put together from the parts that sites have around and inside their
articles, with the tags and class names that are usual for them. The words
are drawn from sentences that the caller supplies, so that the parts differ
by layout and by the phrases typical of them, not by topic.
"""

from __future__ import annotations

import random

# A first character that marks a block as main text or not; both are private-use characters.
MAIN, OTHER = "\ue000", "\ue001"

# Usual elements and names of the parts that are not main text, and phrases found in them.
PARTS = {
    "menu": (("nav", "ul", "div"), "nav menu navbar navigation breadcrumb breadcrumbs tabs topmenu pagination toolbar"),
    "header": (("header", "div"), "header masthead topbar banner site-header branding logo"),
    "footer": (("footer", "div"), "footer site-footer bottom copyright legal colophon"),
    "sidebar": (("aside", "div", "section"), "sidebar side widget related recommended popular more-stories archive tags"),
    "notice": (("div", "section", "dialog"), "notice cookie cookies consent alert popup modal gdpr paywall warning"),
    "advert": (("div", "aside", "section"), "ad ads advert advertisement sponsor sponsored promo promotion banner-ad"),
    "form": (("form", "div"), "form search login signup subscribe newsletter contact"),
    "comments": (("section", "div", "ol"), "comments comment comment-list respond reply replies discussion disqus reader-comments"),
    "share": (("div", "ul"), "share social sharing follow meta byline"),
}
PHRASES = {
    "menu": ("Home", "About", "Contact", "News", "Start", "Inicio", "Accueil"),
    "header": ("Welcome", "Sign in", "Menu"),
    "footer": ("© 2024", "All rights reserved.", "Privacy policy", "Impressum", "Mentions légales"),
    "sidebar": ("Related articles", "Most read", "Tags"),
    "notice": ("We use cookies.", "Accept", "This site uses cookies to improve your experience."),
    "advert": ("Advertisement", "Buy now", "Sponsored"),
    "form": ("Search", "Subscribe to our newsletter", "Email", "Send"),
    "comments": ("Reply", "3 comments", "Leave a comment", "Posted by"),
    "share": ("Share", "Tweet", "Follow us"),
}
MAIN_NAMES = "content article post entry main story text article-body post-content entry-content page-content body".split()


class Layouts:
    """A source of labelled pages."""

    def __init__(self, sentences: list[str], seed: int = 5) -> None:
        self.rng = random.Random(seed)
        self.sentences = sentences or [p for own in PHRASES.values() for p in own]

    def words(self, most: int) -> str:
        return " ".join(self.rng.choice(self.sentences) for _ in range(self.rng.randint(1, most)))

    def named(self, tag: str, names: list[str], inner: str, always: bool) -> str:
        rng = self.rng
        if always or rng.random() < 0.5:
            tag += f' {rng.choice(("class", "class", "id"))}="{rng.choice(names)}"'
        return f"<{tag}>{inner}" + (f"</{tag.split()[0]}>" if rng.random() < 0.98 else "")

    def part(self, kind: str) -> str:
        """One region that is not main text."""
        rng, (tags, names) = self.rng, PARTS[kind]
        tag, own = rng.choice(tags), []
        for _ in range(rng.randint(1, 7 if kind in ("menu", "sidebar", "comments") else 3)):
            text = OTHER + (rng.choice(PHRASES[kind]) if rng.random() < 0.4 else self.words(3 if kind == "comments" else 1))
            if kind in ("menu", "share") or rng.random() < 0.2:
                text = f'<a href="/x">{text if rng.random() < 0.5 else OTHER + text.split()[0].strip(OTHER)}</a>'
            if tag in ("ul", "ol") or kind == "menu":
                own.append(f"<li>{text}</li>")
            elif kind == "form":
                inner = rng.choice(("label", "button", "p", "div"))
                own.append(f"<{inner}>{text}</{inner}><input>")
            elif not own and rng.random() < 0.5:
                own.append(text)
            else:
                inner = rng.choice(("p", "p", "div", "h3", *(("article", "blockquote") if kind == "comments" else ())))
                own.append(f"<{inner}>{text}</{inner}>")
        inner = "".join(own)
        if kind == "menu" and tag == "nav":
            inner = f"<ul>{inner}</ul>"
        return self.named(tag, names.split(), inner, tag in ("div", "ul", "ol", "section", "dialog"))

    def article(self) -> str:
        """The main text, sometimes with other parts in between."""
        rng, own = self.rng, []
        if rng.random() < 0.8:
            own.append(f"<h1>{MAIN}{self.words(1)}</h1>")
        for _ in range(rng.randint(1, 9)):
            length, kind = rng.random(), rng.random()
            if length < 0.75:
                text = MAIN + self.words(5)
            elif length < 0.9:
                text = MAIN + self.words(1).split()[0]
            else:  # license lines and the like occur in articles too
                text = MAIN + rng.choice(PHRASES[rng.choice([*PHRASES])])
            if kind < 0.6:
                own.append(f"<p>{text}</p>")
            elif kind < 0.75:
                own.append(f"<p><b>{text}<br>")
            elif kind < 0.85:
                own.append(f"<h2>{MAIN}{self.words(1)}</h2><p>{text}")
            elif kind < 0.92:
                own.append("<ul>" + "".join(f"<li>{MAIN}{self.words(1)}</li>" for _ in range(rng.randint(1, 4))) + "</ul>")
            else:
                own.append(f"<{(tag := rng.choice(('blockquote', 'div', 'pre', 'td')))}>{text}</{tag}>")
            if rng.random() < 0.06:
                own.append(self.part(rng.choice(("advert", "share", "form", "sidebar"))))
        tag = rng.choice(("article", "article", "main", "div", "section"))
        return self.named(tag, MAIN_NAMES, "".join(own), tag in ("div", "section") and rng.random() < 0.9)

    def page(self) -> str:
        rng = self.rng
        before = [self.part(k) for k in ("notice", "header", "menu", "advert", "form", "share", "sidebar") if rng.random() < 0.35]
        after = [self.part(k) for k in ("share", "comments", "sidebar", "advert", "form", "notice") if rng.random() < 0.35]
        rng.shuffle(before)
        end = self.part("footer") if rng.random() < 0.8 else ""
        return "<html><body>" + "".join(before) + self.article() + "".join(after) + end
