"""Labelled web pages to train the main-text model on.

The pages are written here, not collected: usual page layouts, filled with words
at random. Every text is put down together with its label, so the labels are
right by construction. Class names are those that page templates commonly use.
"""

from __future__ import annotations

import random

SYLLABLES = "an be co da el fi go hu in jo ka lu mi no or pa qui ra si to un ve wa xi yo zu é ñ ü".split()

# (opening tag, closing tag) of what surrounds main text.
SHELLS = [
    ("<article>", "</article>"),
    ("<main><article class='post'>", "</article></main>"),
    ("<main>", "</main>"),
    ("<div class='content'>", "</div>"),
    ("<div id='content'><div class='entry-content'>", "</div></div>"),
    ("<div class='post-body'>", "</div>"),
    ("<section class='article-body'>", "</section>"),
    ("<div role='main'>", "</div>"),
    ("<div class='story text'>", "</div>"),
]
# Everything else: where it usually stands, its tags, and whether it is a list of links.
BEFORE = [
    ("<nav>", "</nav>", True), ("<header>", "</header>", False), ("<div class='menu'>", "</div>", True),
    ("<div class='ad'>", "</div>", False), ("<div class='cookie-notice banner'>", "</div>", False),
    ("<div id='header'>", "</div>", True), ("<div class='breadcrumb'>", "</div>", True), ("<form class='search'>", "</form>", False),
    ("<div class='navbar'>", "</div>", True), ("<div role='navigation'>", "</div>", True),
]
INSIDE = [
    ("<aside>", "</aside>", False), ("<div class='ad advert'>", "</div>", False), ("<div class='share social'>", "</div>", True),
    ("<div class='notice'>", "</div>", False), ("<div class='related'>", "</div>", True), ("<div class='promo sponsored'>", "</div>", False),
    ("<form class='newsletter subscribe'>", "</form>", False), ("<nav class='toc'>", "</nav>", True),
]
AFTER = [
    ("<footer>", "</footer>", False), ("<aside class='sidebar'>", "</aside>", False), ("<div id='sidebar'>", "</div>", True),
    ("<div class='comments'>", "</div>", False), ("<section id='comments'><div class='comment'>", "</div></section>", False),
    ("<div class='footer copyright'>", "</div>", False), ("<div class='widget'>", "</div>", True), ("<div class='ad'>", "</div>", False),
    ("<div class='related'>", "</div>", True), ("<div class='cookie consent'>", "</div>", False), ("<form>", "</form>", False),
    ("<ol class='comment-list'><li>", "</li></ol>", False),
]


def labelled_pages(n: int = 300, seed: int = 7) -> list[tuple[str, list[int]]]:
    """``n`` pages, each with a label per text block in page order: 1 for main text."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))
        return text.capitalize() + rng.choice([".", ".", ".", "", "!"])

    def other(kind: tuple[str, str, bool], labels: list[int]) -> str:
        opening, closing, links = kind
        count = rng.randint(2, 6) if links else rng.randint(1, 3)
        labels += [0] * count
        if links:
            return opening + "<ul>" + "".join(f"<li><a href='/x'>{words(1, 3)}</a></li>" for _ in range(count)) + "</ul>" + closing
        mark = "&copy; " if "foot" in opening else ""
        tag = rng.choice(["p", "div"])
        return opening + "".join(f"<{tag}>{mark}{words(2, 60)}</{tag}>" for _ in range(count)) + closing

    def paragraph() -> str:
        text = words(1, 120)
        if rng.random() < 0.2:
            text = f"{words(1, 8)} <a href='/y'>{words(1, 3)}</a> {text}"
        form = rng.choice(["<p>{}</p>"] * 5 + ["<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>"])
        return form.format(text)

    pages = []
    for _ in range(n):
        labels: list[int] = []
        page = "<html><head><title>x</title></head><body>"
        page += "".join(other(k, labels) for k in rng.sample(BEFORE, rng.randint(0, 3)))
        opening, closing = rng.choice(SHELLS)
        page += opening
        if rng.random() < 0.8:
            page += f"<h1>{words(2, 12)}</h1>"
            labels.append(1)
        for _ in range(rng.randint(1, 9)):
            page += paragraph()
            labels.append(1)
            if rng.random() < 0.08:
                page += other(rng.choice(INSIDE), labels)
        page += closing + "".join(other(k, labels) for k in rng.sample(AFTER, rng.randint(0, 3)))
        pages.append((page + "</body></html>", labels))
    return pages
