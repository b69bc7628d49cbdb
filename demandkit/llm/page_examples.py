"""Labelled web pages from which the main-text extractor learns.

Pages are put together from the parts that real sites use, around invented
words. Every text starts with a mark that tells whether it is main text.
"""

from __future__ import annotations

import random

MAIN, OTHER = "\x02", "\x03"
PAGES = 400

# Where sites keep their article, and what it is made of.
ARTICLES = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
    '<div id="main-content">{}</div>', '<div class="post"><div class="entry-content">{}</div></div>', '<section class="story body">{}</section>',
    '<div class="article-text">{}</div>', "<div>{}</div>", '<div role="main">{}</div>', '<td class="text">{}</td>',
)
PARTS = (
    "<p>{long}</p>", "<p>{long}</p>", "<p>{long}</p>", "<p>{long}", "<p>{short}</p>", "<h2>{title}</h2>", "<h3>{title}</h3>", "<p><b>{long}<br>",
    "<ul><li>{short}</li><li>{short}</li><li>{short}</li></ul>", "<ol><li>{short}</li><li>{short}</li></ol>", "<blockquote>{long}</blockquote>",
    '<p>{short} <a href="/x">{word}</a> {tail}</p>', "<table><tr><td>{word}</td><td>{short}</td></tr></table>", "<pre>{short}</pre>",
    "<figure><img src=a.png><figcaption>{short}</figcaption></figure>", "<div>{long}</div>",
)
# What stands around the article, or inside it, without being part of it.
MENUS = (
    '<nav><ul>{links}</ul></nav>', '<ul class="menu">{links}</ul>', '<div id="navigation">{links}</div>', '<div class="breadcrumbs">{links}</div>',
    '<header><a href="/">{word}</a><p>{short}</p></header>', '<div class="header top-bar"><h2>{title}</h2>{links}</div>', '<header><h1>{title}</h1>{links}</header>',
)
ASIDES = (
    '<aside><h3>{title}</h3><p>{short}</p></aside>', '<aside class="sidebar"><ul>{links}</ul><p>{long}</p></aside>', '<div class="sidebar widget"><h3>{title}</h3>{links}</div>',
    '<div class="ad">{short}</div>', '<div class="ad">{long}</div>', '<div class="advert banner"><p>{short}</p></div>', '<div id="ads-sponsored"><a href="/b">{short}</a></div>',
    '<div class="promo">{short}</div>', '<div class="cookie-notice"><p>{long}</p></div>', '<div class="notice alert">{short}</div>', '<div class="consent popup"><p>{short}</p></div>',
    '<form action="/s"><label>{word}</label><p>{short}</p></form>', '<form class="newsletter subscribe"><p>{short}</p></form>', '<div class="share social">{links}</div>',
    '<div class="related"><h3>{title}</h3><ul>{links}</ul></div>', '<div class="author meta byline">{word}</div>',
)
ENDINGS = (
    "<footer>{copyright}</footer>", '<footer><p>{copyright}</p><ul>{links}</ul></footer>', '<div class="footer">{copyright} {tail}</div>', '<div id="footer-legal"><p>{copyright}</p></div>',
)
COMMENTS = (
    '<section id="comments"><h3>{title}</h3><p>{long}</p><p>{short}</p></section>', '<div class="comments"><div class="comment"><p>{long}</p></div><div class="comment"><p>{short}</p></div></div>',
    '<ol class="comment-list"><li><p>{short}</p></li><li><p>{long}</p></li></ol>', '<div class="reviews responses"><p>{long}</p></div>',
)


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))


def _fill(part: str, mark: str, rng: random.Random) -> str:
    sentence = lambda low, high: mark + _words(rng, low, high).capitalize() + rng.choice(("", ".", ".", "."))
    while "{" in part:
        at = part.index("{")
        name = part[at + 1 : part.index("}", at)]
        value = {
            "long": lambda: sentence(15, 90), "short": lambda: sentence(3, 16), "title": lambda: mark + _words(rng, 2, 9).capitalize(),
            "word": lambda: mark + _words(rng, 1, 2), "tail": lambda: _words(rng, 3, 20) + ".",
            "copyright": lambda: mark + "&copy; 2020 " + sentence(2, 25)[1:],
            "links": lambda: "".join(f'<li><a href="/{i}">{mark}{_words(rng, 1, 3)}</a></li>' for i in range(rng.randint(2, 7))),
        }[name]()
        part = part[:at] + value + part[at + len(name) + 2 :]
    return part


def example_pages(count: int = PAGES, seed: int = 7) -> list[str]:
    """``count`` marked pages; the same seed gives the same pages."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        body = [_fill("<h1>{title}</h1>", MAIN, rng)] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 10)):
            body.append(_fill(rng.choice(PARTS), MAIN, rng))
            if rng.random() < 0.08:
                body.append(_fill(rng.choice(ASIDES), OTHER, rng))
        around = lambda parts, most: "".join(_fill(rng.choice(parts), OTHER, rng) for _ in range(rng.randint(0, most)))
        article = rng.choice(ARTICLES).format("".join(body)) if rng.random() < 0.97 else ""
        pages.append(f"<body>{around(MENUS, 2)}{around(ASIDES, 2)}{article}{around(COMMENTS, 1)}{around(ASIDES, 2)}{around(ENDINGS, 1)}</body>")
    return pages
