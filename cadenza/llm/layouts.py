"""Invented web pages whose blocks are known to be article or not, to learn page layouts from."""

from __future__ import annotations

import random

# Words that sites use for parts of a page, in class and id names.
PARTS = {
    "menu": ["nav", "navbar", "menu", "main-menu", "topnav", "breadcrumb", "pagination", "tabs", "links", "navigation"],
    "header": ["header", "site-header", "masthead", "top-bar", "branding", "logo", "banner-top", "page-head"],
    "footer": ["footer", "site-footer", "bottom", "copyright", "legal", "colophon", "imprint", "foot", "fuss", "pied"],
    "sidebar": ["sidebar", "side-bar", "aside", "widget", "related", "related-posts", "most-read", "recommended", "left-col", "right-rail"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "promotion", "ad-slot", "adsbox", "commercial"],
    "notice": ["cookie", "cookie-notice", "consent", "gdpr", "notice", "alert", "popup", "modal", "subscribe", "newsletter", "paywall"],
    "comments": ["comments", "comment", "comment-list", "responses", "discussion", "disqus", "replies", "reader-comments"],
    "share": ["share", "social", "share-buttons", "tags", "byline-links", "toolbar", "follow-us"],
    "article": ["article", "content", "post", "entry-content", "article-body", "story", "post-content", "main-content", "text",
                "body-text", "entry", "blog-post", "story-body", "page-content", "inhalt", "contenu", "contenido"],
    "plain": ["wrapper", "container", "row", "col-8", "page", "outer", "site", "grid", "inner", "section", "block", "box"],
}
# Words that are usual outside the article, in English, German, French and Spanish.
USUAL = {
    "menu": "home about contact news sport search login startseite kontakt suche anmelden accueil contact connexion inicio contacto buscar",
    "header": "welcome search login subscribe menu willkommen bienvenue bienvenido magazine online",
    "footer": "copyright all rights reserved privacy policy terms imprint impressum datenschutz mentions legales aviso legal derechos ©",
    "sidebar": "related popular latest trending more read also mehr beliebt articles similaires relacionados",
    "advert": "advertisement sponsored buy now sale offer free discount anzeige jetzt kaufen publicité achetez oferta compra",
    "notice": "cookies we use accept consent privacy agree akzeptieren zustimmen accepter acceptar aceptar subscribe newsletter",
    "comments": "reply says comment posted report like antworten répondre responder thanks agree",
    "share": "share tweet facebook email print teilen partager compartir tags",
    "form": "name email submit send message password required senden envoyer enviar",
}
# Tags and parts of names that say something about a block.  Any other name could stand for anything.
TELLING = frozenset("a article aside b blockquote body button center dd div dl dt em font footer form h1 h2 h3 h4 h5 h6 header label li main "
                    "nav ol p pre section span strong table td th tr ul".split()
                    + [x for names in PARTS.values() for name in names for x in name.split("-")])
USUAL_WORDS = frozenset(" ".join(USUAL.values()).split())
_SOUNDS = "a e i o u th er on an re he in ed nd ha at en es of or sch ung keit eau ment que ción ado la de le el tion ß é ñ".split()


class Page:
    """Builds one page: its HTML, and for each text block whether it belongs to the article."""

    def __init__(self, rng: random.Random):
        self.rng, self.html, self.labels = rng, [], []
        self.semantic = rng.random() < 0.5
        # Many sites name nothing, or by rules of their own.  Some names even belong to other parts.
        self.naming = rng.choices(["usual", "none", "own", "mixed"], [62, 15, 17, 6])[0]
        self.table = self.naming != "usual" and rng.random() < 0.4

    def words(self, n: int, part: str | None = None) -> str:
        rng, out = self.rng, []
        share = rng.choice([0.35, 0.35, 1])
        for _ in range(n):
            usual = part in USUAL and rng.random() < share
            out.append(rng.choice(USUAL[part].split()) if usual else "".join(rng.choices(_SOUNDS, k=rng.randint(1, 4))))
        if rng.random() < 0.8:
            out[0] = out[0].capitalize()
            out[-1] += rng.choice([".", ".", "", "!"])
        return " ".join(out)

    def text(self, tag: str, n: int, article: bool, part: str | None = None, linked: bool = False) -> None:
        words = self.words(n, part)
        inner = f'<a href="/x">{words}</a>' if linked else words
        if not linked and self.rng.random() < 0.2:
            inner = f"<{self.rng.choice(['b', 'em', 'span', 'strong'])}>{inner}"  # often never closed
        self.html.append(f"<{tag}>{inner}</{tag}>" if tag else inner)
        self.labels.append(article)
        if not tag:
            self.html.append("<hr>")

    def open(self, part: str, tag: str | None = None) -> str:
        rng = self.rng
        tag = tag if tag and (self.semantic or rng.random() < 0.3) else "div"
        if self.table and part != "plain":
            self.html.append(rng.choice(["<tr><td>", "<tr><td colspan=2>", "<tr><td width=150>"]))
            return "</td></tr>"
        named = self.naming != "none" and (tag == "div" or rng.random() < 0.3)
        names = rng.sample(PARTS[part], rng.choice([1, 1, 2]))
        if self.naming == "own" or self.naming == "mixed" and rng.random() < 0.3:
            names = ["-".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=rng.randint(2, 6))) for _ in range(rng.choice([1, 2])))]
        elif self.naming == "mixed" and rng.random() < 0.3:
            names += rng.sample(PARTS[rng.choice(list(PARTS))], 1)
        self.html.append(f'<{tag} {rng.choice(["class", "class", "id"])}="{" ".join(names)}">' if named else f"<{tag}>")
        return f"</{tag}>"

    def other(self, part: str) -> None:
        """A part of the page that is no article."""
        rng = self.rng
        tags = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "comments": "section"}
        end = self.open(part, tags.get(part))
        if part == "menu" or part in ("sidebar", "share") and rng.random() < 0.6:
            self.html.append("<ul>")
            for _ in range(rng.randint(2, 9)):
                self.text("li", rng.randint(1, 2 if part == "menu" else 7), False, part, rng.random() < 0.9)
            self.html.append("</ul>")
        elif part == "comments":
            self.text("h3", rng.randint(1, 3), False, part)
            for _ in range(rng.randint(1, 6)):
                self.text(rng.choice(["p", "p", "div", "li"]), rng.randint(3, 60), False, part)
        else:
            for _ in range(rng.choice([1, 1, 2, 3])):
                self.text(rng.choice(["", "p", "div", "h3", "p"]), rng.randint(1, 30), False, part, rng.random() < 0.3)
        if part in ("notice", "comments") and rng.random() < 0.3:
            self.form()
        self.html.append(end)

    def form(self) -> None:
        self.html.append("<form>")
        for _ in range(self.rng.randint(1, 4)):
            self.text(self.rng.choice(["label", "p", "div", "button"]), self.rng.randint(1, 4), False, "form")
            self.html.append("<div></div>")
        self.html.append("</form>")

    def article(self) -> None:
        rng = self.rng
        ends = [self.open("article", rng.choice(["article", "article", "main"]))]
        if rng.random() < 0.3:
            ends.append(self.open(rng.choice(["plain", "article"])))
        if rng.random() < 0.85:
            self.text(rng.choice(["h1", "h1", "h2"]), rng.randint(2, 14), True)
        for _ in range(rng.choice([1, 2, 4, 8, 14])):
            kind = rng.random()
            if kind < 0.8:
                # Where names tell the parts apart, an article may also say what usually stands elsewhere.
                odd = rng.choice(list(USUAL)) if self.naming == "usual" and rng.random() < 0.2 else None
                self.text(rng.choice(["p"] * 8 + ["div", "blockquote", "pre"]), rng.choice([1, 3] if odd else [1, 3, 12, 40, 90]), True, odd)
            elif kind < 0.87:
                self.text(rng.choice(["h2", "h3"]), rng.randint(1, 8), True)
            elif kind < 0.93:
                self.html.append("<ul>")
                for _ in range(rng.randint(2, 5)):
                    self.text("li", rng.randint(1, 20), True)
                self.html.append("</ul>")
            else:
                self.other(rng.choice(["advert", "share", "sidebar", "notice"]))
        if self.naming == "usual" and rng.random() < 0.15:
            self.text("p", rng.randint(1, 4), True, "footer")  # a licence line of the article itself
        self.html += reversed(ends)


def made_up_page(rng: random.Random) -> tuple[str, list[bool]]:
    """The HTML of an invented page and a label for each of its text blocks."""
    page = Page(rng)
    page.html.append("<html><head><title>x</title></head><body>")
    wrapped = [page.open("plain") for _ in range(rng.choice([0, 0, 1, 2]))]
    page.html.append("<table>" * page.table)
    for part in ("notice", "header", "menu", "advert", "sidebar"):
        if rng.random() < (0.8 if part == "menu" else 0.4):
            page.other(part)
    page.article()
    for part in ("share", "advert", "comments", "sidebar", "menu", "notice"):
        if rng.random() < 0.35:
            page.other(part)
    if rng.random() < 0.15:
        page.form()
    if rng.random() < 0.85:
        page.other("footer")
    page.html += ["</table>" * page.table, *wrapped, "</body></html>"]
    return "".join(page.html), page.labels
