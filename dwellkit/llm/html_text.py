"""Main text of web pages, by a linear-chain conditional random field over DOM leaf blocks.

A page is read into blocks of text with their ancestors' tags, classes and
ids.  The field labels the chain of blocks as article or not, from features
of the ancestors and of the text, and Viterbi decoding picks the best chain.
It is trained on labelled pages that put text of the given pages into common
page layouts, where every block's label is known.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.arrow import map_rows
from dwellkit.llm.sampling import first_rows

HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "select", "textarea",
          "button", "iframe", "object"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "input", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that can stand in a head; any other, or text, closes it, as its end tag may be left out.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style",
           "template", "title"}
#: Elements whose classes tell about the page, not about a part of it.
WHOLE_PAGE = {"html", "body"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
#: Elements that a new one of the kind closes, as their end tags are often left out.
UNNESTED = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "h1", "h2", "h3", "h4", "h5", "h6"}


class Blocks(HTMLParser):
    """Collects ``(text, path, link_chars)`` for every leaf block of a page."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, tuple[str, ...], int]] = []
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.linked = self.hidden = 0
        self.link: int | None = None  # depth of the stack where a link was opened
        self.feed(page)
        self.close()
        self.flush()

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            path = tuple(name for _, names in self.stack for name in names)
            self.found.append((text, path, self.linked))
        self.parts, self.linked = [], 0

    def pop(self) -> str:
        """Close the innermost element; a link opened inside ends with it, even if its end tag is missing."""
        closed, _ = self.stack.pop()
        self.hidden -= closed in HIDDEN
        if self.link is not None and self.link > len(self.stack):
            self.link = None
        return closed

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.stack and self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self.handle_endtag("head")
        if tag in INLINE:
            if tag == "a":
                self.link = len(self.stack)
            if tag == "br":
                self.parts.append(" ")
            return
        if not self.hidden and tag not in HIDDEN:  # a button or a picture doesn't divide its paragraph
            self.flush()
        if tag in VOID:
            return
        if tag in UNNESTED and self.stack and self.stack[-1][0] in UNNESTED:
            if self.stack[-1][0] == tag or self.stack[-1][0] == "p":
                self.pop()
        words = [w for k, v in attrs if k in ("class", "id", "role") and v and tag not in WHOLE_PAGE
                 for w in re.split(r"[^a-z]+", v.lower()) if w]
        self.stack.append((tag, (f"<{tag}>", *words)))
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.link = None
            return
        if not self.hidden:
            self.flush()
        if any(t == tag for t, _ in self.stack):
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.stack and self.stack[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self.hidden:
            self.parts.append(data)
            if self.link is not None:
                self.linked += len(data)


def features(text: str, path: tuple[str, ...], linked: int) -> list[str]:
    """Features of one block: its ancestors, its own tag, and the shape of its text."""
    own = next((p for p in reversed(path) if p[0] == "<"), "")
    return ["bias", f"own {own}", *{f"in {p}" for p in path},
            f"length {min(10, len(text).bit_length())}",
            f"links {min(4, 5 * linked // (len(text) + 1))}",
            f"ends {text[-1] in '.!?:;…。'}", f"sign {text[0] in '©→«»|•'}"]


def log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class Field:
    """A two-label chain: feature weights for the article label, and transition weights."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.moves = [[0.0, 0.0], [0.0, 0.0]]

    def scores(self, blocks: list[tuple]) -> list[float]:
        get = self.weights.get
        return [sum([get(f, 0.0) for f in features(*b)]) for b in blocks]

    def learn(self, chain: list[list[str]], labels: list[int], rate: float) -> None:
        """One gradient step on the log-likelihood of a page, by forward and backward sums."""
        w, m = self.weights, self.moves
        score = [sum(w[f] for f in fs) for fs in chain]
        forward, backward = [(0.0, score[0])], [(0.0, 0.0)]
        for s in score[1:]:
            a, b = forward[-1]
            forward.append((log_sum(a + m[0][0], b + m[1][0]), s + log_sum(a + m[0][1], b + m[1][1])))
        for s in reversed(score[1:]):
            a, b = backward[-1][0], backward[-1][1] + s
            backward.append((log_sum(m[0][0] + a, m[0][1] + b), log_sum(m[1][0] + a, m[1][1] + b)))
        backward.reverse()
        total = log_sum(*forward[-1])
        for i, fs in enumerate(chain):
            error = labels[i] - math.exp(forward[i][1] + backward[i][1] - total)
            for f in fs:
                w[f] += rate * error
            if i:
                for a in (0, 1):
                    for b in (0, 1):
                        p = math.exp(forward[i - 1][a] + m[a][b] + b * score[i] + backward[i][b]
                                     - total)
                        m[a][b] += rate * ((labels[i - 1], labels[i]) == (a, b)) - rate * p

    def decode(self, blocks: list[tuple]) -> list[int]:
        """The best label chain, by Viterbi."""
        if not blocks:
            return []
        score, m, back = self.scores(blocks), self.moves, []
        best = (0.0, score[0])
        for s in score[1:]:
            came = [int(best[1] + m[1][b] > best[0] + m[0][b]) for b in (0, 1)]
            best = (best[came[0]] + m[came[0]][0], best[came[1]] + m[came[1]][1] + s)
            back.append(came)
        label = int(best[1] > best[0])
        out = [label]
        for came in reversed(back):
            label = came[label]
            out.append(label)
        return out[::-1]


#: Layout parts around an article, by what they are; {} holds text, and {w} a word that says nothing.
ASIDES = [
    "<nav><ul>{li}</ul></nav>", '<div class="nav menu"><ul>{li}</ul></div>',
    '<div id="navigation">{li}</div>', '<div class="breadcrumb breadcrumbs">{a}</div>',
    "<header><h1>{s}</h1><p>{s}</p></header>", '<div id="header" class="masthead">{s}</div>',
    "<header><p>{a}</p></header>", "<aside><h2>{s}</h2><p>{t}</p><p>{t}</p></aside>",
    '<div class="sidebar"><h3>{s}</h3><p>{t}</p></div>', '<div id="sidebar widget"><ul>{li}</ul></div>',
    '<div class="ad">{t}</div>', '<div class="ads advert advertisement">{t}</div>',
    '<div class="sponsored promo banner"><p>{t}</p></div>', '<div class="cookie notice"><p>{t}</p></div>',
    '<div class="cookie-consent banner">{t}</div>', '<div class="notice alert" role="alert">{t}</div>',
    '<div id="gdpr" class="popup modal overlay"><p>{t}</p></div>',
    '<form><p>{s}</p><label>{s}</label></form>', '<form class="newsletter signup subscribe">{t}</form>',
    '<div class="newsletter subscribe"><p>{t}</p></div>', '<div class="share social">{a}</div>',
    '<div class="related recommended"><h3>{s}</h3><ul>{li}</ul></div>',
]
ENDS = [
    '<section class="comments" id="comments"><h2>{s}</h2><div class="comment"><p>{t}</p><p>{t}</p></div>'
    '<div class="comment"><p>{t}</p></div></section>',
    '<div id="comments"><ul><li class="comment reply"><p>{t}</p></li><li><p>{t}</p></li></ul></div>',
    '<div class="discussion responses"><p>{t}</p><p>{t}</p></div>',
    "<footer>© {s} · {t}</footer>", "<footer><p>{t}</p><ul>{li}</ul></footer>",
    '<div id="footer" class="copyright legal">© {t}</div>',
]
ARTICLES = [
    "<article>{x}</article>", "<main><article>{x}</article></main>", "<main>{x}</main>",
    '<div class="article content">{x}</div>', '<div id="content" class="post entry">{x}</div>',
    '<div class="story body text"><div>{x}</div></div>', '<section class="main">{x}</section>',
] + ["<div>{x}</div>", '<div class="{w}"><div class="{w}">{x}</div></div>', '<div id="{w}">{x}</div>'] * 2
PARAGRAPHS = ["<p>{}</p>"] * 8 + ["<h2>{}</h2>", "<blockquote>{}</blockquote>", "<li>{}</li>",
                                  "<p><b>{}<br>", "<pre>{}</pre>", "<div>{}</div>", "<td>{}</td>"]
#: Paragraphs of pages that have no others, as some editors write them.
DIVS = ["<div>{}</div>", '<div class="{w}">{}</div>', '<div class="{w}"><span>{}</span></div>']
#: Marks the text of article blocks in labelled pages; taken away before features are read.
MARK = "\ue000"


def labelled_pages(texts: list[str], pages: int, seed: int = 1
                   ) -> Iterator[tuple[list[tuple], list[int]]]:
    """Pages made of the given texts in common layouts, as blocks and their labels."""
    rng = random.Random(seed)

    def text(mark: str = "") -> str:
        words = rng.choice(texts).split()[:rng.choice((3, 8, 20, 60, 200))]
        return mark + " ".join(words).replace("&", "&amp;").replace("<", "&lt;")

    def word() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 7)))

    def fill(layout: str) -> str:
        links = "".join(f'<li><a href="/">{text()[:20]}</a></li>' for _ in range(rng.randint(2, 7)))
        for slot, make in (("{w}", word), ("{li}", lambda: links), ("{a}", lambda: f'<a href="/">{text()[:30]}</a>'),
                           ("{s}", lambda: text()[:40]), ("{t}", text)):
            while slot in layout:
                layout = layout.replace(slot, make(), 1)
        return layout

    for _ in range(pages):
        body = ["<h1>{}</h1>".format(text(MARK))] * (rng.random() < 0.8)
        kinds = DIVS if rng.random() < 0.25 else PARAGRAPHS
        body += [rng.choice(kinds).replace("{w}", word()).format(text(MARK)) for _ in range(rng.randint(1, 14))]
        for part in rng.sample(ASIDES, rng.randint(0, 2)) + rng.sample(ENDS[:3], rng.randint(0, 1)):
            body.insert(rng.randint(1, len(body)), fill(part))
        page = "".join(map(fill, rng.sample(ASIDES, rng.randint(1, 5))))
        page += fill(rng.choice(ARTICLES)).replace("{x}", "".join(body))
        page += "".join(map(fill, rng.sample(ASIDES, rng.randint(0, 2)) + rng.sample(ENDS, 2)))
        blocks = Blocks(f"<body>{page}").found
        labels = [int(MARK in b[0]) for b in blocks]
        yield [(t.replace(MARK, "") or "-", path, n) for t, path, n in blocks], labels


def train(pages: DataFrame, sample_pages: int = 200, made_pages: int = 600, passes: int = 4) -> Field:
    """Train the field on pages made from the text of at most ``sample_pages`` given pages."""
    given = pages.where("html is not null").select("html", F.xxhash64("html").alias("key"))
    first = first_rows(given.select("key").distinct(), F.col("key") / 2.0 ** 64 + 0.5, ["key"], sample_pages)
    last = max((r["key"] for r in first), default=0)
    rows = sorted(given.where(F.col("key") <= last).groupBy("key").agg(F.min("html").alias("html")).collect())
    texts = [b[0] for r in rows for b in Blocks(r["html"]).found] or ["text"]
    made = [([features(*b) for b in blocks], labels)
            for blocks, labels in labelled_pages(texts, made_pages)]
    field = Field()
    for turn in range(passes):
        for chain, labels in made:
            field.learn(chain, labels, 0.1 / (1 + turn))
    field.weights = dict(field.weights)
    return field


def extract_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """One row ``page_id, url, text, n_chars`` per page; blocks are joined by an empty line.

    Null and empty pages, and pages without an article, give an empty text.
    Repeated rows are read each; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or train(pages))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            blocks = Blocks(html or "").found
            kept = [b[0] for b, label in zip(blocks, shared.value.decode(blocks)) if label]
            text = "\n\n".join(kept)
            yield page_id, url, text, len(text)

    return map_rows(pages.select("page_id", "url", "html"),
                    "page_id bigint, url string, text string, n_chars bigint", run)
