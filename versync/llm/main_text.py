"""Main text of web pages: a linear-chain conditional random field labels each block as article or surroundings."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.llm.common import CACHE_ENTRIES, map_texts, table
from versync.llm.html_blocks import Block, blocks

# What the training pages are made of.  {t} is running text, {s} a short phrase, {l} a list of links.
ARTICLE_FRAMES = """article|main|div class="content"|div id="article-body"|div class="post entry"|section class="story"|
div class="article text"|main id="main" role="main"|div class="page wrapper"|div|td|section""".replace("\n", "").split("|")
ARTICLE_PARTS = ["<h1>{s}</h1>", "<h2>{s}</h2>", "<p>{t}</p>", "<p>{t}</p>", "<p>{t}</p><p>{t}</p>", "<p>{s}</p>", "<p>{s}.</p>",
                 "<ul><li>{s}</li><li>{t}</li><li>{s}</li></ul>", "<blockquote><p>{t}</p></blockquote>", "<p><b>{t}<br>{t}",
                 "<pre>{s}</pre>", "<ol><li>{t}</li><li>{s}</li></ol>", '<p>{t} <a href="x">{s}</a> {t}</p>', "<div>{t}</div>",
                 "<table><tr><td>{s}</td><td>{s}</td></tr></table>", "<h3>{s}</h3><p>{t}</p>", "<figure><figcaption>{s}</figcaption></figure>"]
AROUND_FRAMES = {
    "menu": """nav|div class="menu"|ul class="nav navbar"|div id="navigation"|div role="navigation"|div class="breadcrumbs"|
div class="pagination"|div class="tags links"|div class="toc"|menu""",
    "header": """header|div id="header"|div class="site-header top"|div class="masthead logo"|div role="banner"|div class="topbar" """,
    "footer": """footer|div id="footer"|div class="site-footer bottom"|div role="contentinfo"|div class="copyright legal" """,
    "sidebar": """aside|div class="sidebar"|div id="sidebar-right"|div class="widget related"|div role="complementary"|
div class="recommended popular more"|section class="related-posts" """,
    "notice": """div class="cookie-notice"|div class="notice alert"|div class="cookie consent gdpr"|div class="popup modal overlay"|
div role="alert"|div role="dialog"|noscript|dialog|div class="message warning"|div class="disclaimer" """,
    "advert": """div class="ad"|div class="ads banner"|div class="advert advertisement"|div class="promo sponsored"|div id="ad-top"|
ins class="adsbygoogle"|section class="sponsor promotion" """,
    "form": """form|div class="newsletter signup subscribe"|div class="search form"|div class="login"|fieldset|div role="search"|
div class="share social"|button""",
    "comments": """section class="comments"|div id="comments"|ol class="comment-list"|div class="comment reply"|div class="disqus thread"|
div class="responses discussion"|section id="reader-comments"|div class="reviews feedback" """,
}
AROUND_PARTS = {
    "menu": ["{l}", "{l}", '<a href="x">{s}</a> <a href="y">{s}</a>', "<p>{s}</p>"],
    "header": ["<h1>{s}</h1>", "<p>{s}</p>", "{l}", '<a href="/">{s}</a>', "{s}"],
    "footer": ["&copy; {s}", "<p>{t}</p>", "{l}", "<p>All rights reserved. {s}</p>", "{s}"],
    "sidebar": ["<h3>{s}</h3>{l}", "<p>{t}</p>", "<h2>{s}</h2><p>{t}</p>", "{t}", "{l}"],
    "notice": ["<p>{t}</p>", "We use cookies. {t}", "{t}", "{s}", "<h2>{s}</h2><p>{t}</p>"],
    "advert": ["{t}", "<p>{t}</p>", '<a href="x">{s}</a>', "<h3>{s}</h3><p>{t}</p>", "{s}"],
    "form": ["<label>{s}</label><input><button>{s}</button>", "<p>{t}</p><input>", "{s}", "<p>{s}</p>"],
    "comments": ["<h3>{s}</h3><p>{t}</p><p>{t}</p>", "<div><b>{s}</b><p>{t}</p></div>", "<ul><li><p>{t}</p></li></ul>", "{t}", "<p>{t}</p>"],
}
_LEFT = "\u2063"  # an invisible character that marks surroundings in training pages; no feature depends on it


def labelled_pages(count: int = 500, seed: int = 11) -> list[tuple[list[Block], list[int]]]:
    """Invented pages, put together from the parts above in random order, with each block's label (1: article)."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeiounrstlmdé") for _ in range(rng.randint(2, 9)))

    def fill(part: str, mark: str) -> str:
        short = lambda: mark + " ".join(word() for _ in range(rng.randint(1, 7))).capitalize()
        long = lambda: mark + " ".join(word() for _ in range(rng.randint(5, 60))).capitalize() + rng.choice(".... !?")
        links = lambda: "<ul>" + "".join(f'<li><a href="/{word()}">{short()}</a></li>' for _ in range(rng.randint(2, 5))) + "</ul>"
        for slot, make in (("{t}", long), ("{s}", short), ("{l}", links)):
            while slot in part:
                part = part.replace(slot, make(), 1)
        return part if not mark or mark in part else mark + part

    def framed(frame: str, inner: str) -> str:
        return f"<{frame.strip()}>{inner}</{frame.split()[0]}>"

    def around(kind: str) -> str:
        frame = rng.choice(AROUND_FRAMES[kind].replace("\n", "").split("|"))
        return framed(frame, "".join(fill(rng.choice(AROUND_PARTS[kind]), _LEFT) for _ in range(rng.randint(1, 2))))

    pages = []
    for _ in range(count):
        inner = [fill(rng.choice(ARTICLE_PARTS), "") for _ in range(rng.randint(1, 9))]
        for _ in range(rng.choice((0, 0, 1, 2))):
            inner.insert(rng.randint(0, len(inner)), around(rng.choice(("advert", "comments", "form", "notice", "menu", "sidebar"))))
        kinds = [kind for kind in ("header", "menu", "notice", "advert", "sidebar") if rng.random() < 0.5]
        after = [kind for kind in ("comments", "advert", "sidebar", "form", "footer", "menu") if rng.random() < 0.4]
        body = [*map(around, kinds), framed(rng.choice(ARTICLE_FRAMES), "".join(inner)), *map(around, after)]
        page = "".join(body)
        if rng.random() < 0.4:
            page = framed(rng.choice(('div class="container"', 'div id="page" class="wrapper"', 'div class="row"')), page)
        found = blocks(page)
        pages.append((found, [int(_LEFT not in block.text) for block in found]))
    return pages


@dataclass
class ChainModel:
    """Weights for "article": of features, by block, and of the step from each label to the next."""

    features: dict[str, float] = field(default_factory=lambda: defaultdict(float))
    steps: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def label(self, page: list[Block], known: dict[frozenset, float] | None = None) -> list[int]:
        """The most likely labels of a page's blocks (Viterbi)."""
        if not page:
            return []
        weight, steps, back = self.features.get, self.steps, []
        other = article = 0.0
        for i, block in enumerate(page):
            above = known.get(block.above) if known is not None else None
            if above is None:
                above = sum(weight(name, 0.0) for name in block.above)
                if known is not None and len(known) < CACHE_ENTRIES:
                    known[block.above] = above
            score = above + sum(weight(name, 0.0) for name in block.own)
            if i:
                from_article = (article + steps[1][0] > other + steps[0][0], article + steps[1][1] > other + steps[0][1])
                back.append(from_article)
                other, article = (max(article + steps[1][0], other + steps[0][0]), max(article + steps[1][1], other + steps[0][1]))
            article += score
        labels = [int(article > other)]
        for from_article in reversed(back):
            labels.append(int(from_article[labels[-1]]))
        return labels[::-1]


def _log_add(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log1p(math.exp(min(a, b) - high))


def train(pages: Iterable[tuple[list[Block], list[int]]] | None = None, passes: int = 6, rate: float = 0.3) -> ChainModel:
    """Fits the field to labelled pages by gradient steps on each page's conditional likelihood.

    Expected labels and steps come from the forward and backward sums; each weight has its own
    falling step size.
    """
    model, squares = ChainModel(), defaultdict(lambda: 1e-6)
    step_squares = [[1e-6, 1e-6], [1e-6, 1e-6]]
    examples = [page for page in (labelled_pages() if pages is None else pages) if page[0]]
    for _ in range(passes):
        for page, labels in examples:
            names = [(*block.above, *block.own) for block in page]
            scores = [sum(model.features[name] for name in own) for own in names]
            t = model.steps
            forward = [(0.0, scores[0])]
            for score in scores[1:]:
                o, a = forward[-1]
                forward.append((_log_add(o + t[0][0], a + t[1][0]), _log_add(o + t[0][1], a + t[1][1]) + score))
            backward = [(0.0, 0.0)]
            for score in reversed(scores[1:]):
                o, a = backward[-1]
                backward.append((_log_add(t[0][0] + o, t[0][1] + score + a), _log_add(t[1][0] + o, t[1][1] + score + a)))
            backward.reverse()
            total = _log_add(*forward[-1])
            for i, own in enumerate(names):
                error = labels[i] - math.exp(forward[i][1] + backward[i][1] - total)
                if abs(error) > 1e-4:
                    for name in own:
                        squares[name] += error * error
                        model.features[name] += rate * (error / math.sqrt(squares[name]) - 1e-3 * model.features[name])
            for x in (0, 1):
                for y in (0, 1):
                    expected = sum(math.exp(forward[i][x] + t[x][y] + y * scores[i + 1] + backward[i + 1][y] - total)
                                   for i in range(len(page) - 1))
                    error = sum(labels[i] == x and labels[i + 1] == y for i in range(len(page) - 1)) - expected
                    step_squares[x][y] += error * error
                    t[x][y] += rate * error / math.sqrt(step_squares[x][y])
    return ChainModel(dict(model.features), model.steps)


def extract_main_text(pages: DataFrame, model: ChainModel | None = None, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Adds ``text``, the article of each page: its blocks in page order, joined by line feeds.

    Null and empty pages, and pages without an article, have empty text.  A column ``text`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train())

    def make():
        known: dict[frozenset, float] = {}

        def one(page: str) -> tuple[str]:
            found = blocks(page, shared.value.features)
            return ("\n".join(block.text for block, label in zip(found, shared.value.label(found, known)) if label),)

        return one

    return map_texts(pages, make, "text string", keep, text=html, as_bytes=False)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extracts the main text of every page.  Columns: page_id, url, text, n_chars."""
    found = extract_main_text(table(spark, folder, "pages", "page_id", "url", "html"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
