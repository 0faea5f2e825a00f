"""Block elements of a web page, with their texts and the features that tell an article from the rest."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import log1p

import numpy as np

#: Elements that start a block of their own. All others are part of the text around them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary
table tbody tfoot thead tr ul""".split())
#: Elements whose content is never shown as text of the page. A head has only such ones, and options are in lists.
HIDDEN = frozenset("""button datalist iframe noframes noscript object script select style svg template textarea title
video""".split())
#: Hidden elements that hold mere text for browsers, so that nothing but their own end tag ends them.
PLAIN = frozenset("iframe noframes noscript script style textarea title".split())
#: Start tags that end a hidden element whose own end tag is missing.
ENDED_BY = {"button": frozenset(["button"]), "select": frozenset(["input", "select", "textarea"]),
            "svg": BLOCKS | frozenset("b big br code em i img nobr s small span strong sub sup tt u var".split())}
#: Parts of a drawing that may hold page elements.
DRAWN = frozenset(["desc", "foreignobject", "title"])
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in class, id and role attributes that speak for or against an article.
ARTICLE_WORDS = frozenset("""article articlebody blog body content contents copy entry hentry main maincontent news page
paragraph post postbody prose read story text""".split())
OTHER_WORDS = frozenset("""ad ads advert advertisement alert author banner bar bottom breadcrumb breadcrumbs captcha
categories comment comments consent contact cookie cookies copyright disclaimer discussion disqus dropdown feedback foot
footer form gdpr head header login logo masthead menu meta modal nav navbar navigation newsletter notice pager pagination
popup privacy promo promoted recommended related replies reply respond response responses search share sharing shoutbox
sidebar side signup skip social sponsor sponsored subscribe subscription tag tags teaser toolbar top tracking trending
widget""".split())
ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements by what they usually hold: articles, other things, lists, paragraphs and headings.
KINDS = {**dict.fromkeys(("article", "main"), 0), **dict.fromkeys(("nav", "aside", "header", "footer", "form", "menu", "dialog"), 1),
         **dict.fromkeys(("ul", "ol", "li", "dl", "dt", "dd"), 2), **dict.fromkeys(("p", "pre", "blockquote"), 3),
         **dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6"), 4)}


#: What ends a comment, and what starts markup.
COMMENT_END = re.compile("(?<=<!--)-?>|--!?>")
MARKUP = re.compile("<[A-Za-z/!?]")


def without_cut_tag(page: str) -> str:
    """A page without the unfinished tag at its end. So each tag has an end, and is looked at once."""
    end = page.rfind(">") + 1
    cut = MARKUP.search(page, end)
    return page[:cut.start()] if cut else page


class PageTree(HTMLParser):
    """The block elements in page order, parents first, and the blocks of text with the element each is in.

    Any text is a page. What browsers don't show is left out: declarations and
    ``<![...>`` up to the next ``>``, a comment that doesn't end with all that
    follows, and tags that are cut off or have an open quotation mark. The
    work grows with the length of the page, however broken it is.
    """

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words = ["body"], [-1], [(0, 0)]
        self.links, self.inner = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.open, self.hidden, self.in_link, self.pieces = [0], [], 0, []
        self.in_tag, self.standing = False, Counter()
        self.feed(without_cut_tag(page))
        self.close()
        self.end_block()

    def skip(self, place: int) -> int:
        """The place after the next ``>`` from ``place`` on, or the end of the page."""
        return self.rawdata.find(">", place) + 1 or len(self.rawdata)

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_html_declaration(self, i: int) -> int:
        return self.skip(i)

    parse_pi = parse_html_declaration

    def parse_starttag(self, i: int) -> int:
        self.in_tag = True  # the parser takes a tag that it can't read for text
        end = super().parse_starttag(i)
        self.in_tag = False
        return end if end > i and self.rawdata[end - 1] == ">" else self.skip(max(i, end))

    def close_from(self, place: int) -> None:
        """End the open element at ``place`` and all within it."""
        self.standing.subtract(self.tags[i] for i in self.open[place:])
        del self.open[place:]

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1], text))
        self.pieces = []

    def end_head(self) -> None:
        """What a head left open ends with it; later on, a page in a text field is no end of anything."""
        if len(self.tags) == 1 and not self.blocks:
            self.hidden = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.end_head()
        if self.hidden and tag in ENDED_BY.get(self.hidden[0], ()) and DRAWN.isdisjoint(self.hidden):
            ended = self.hidden[0]
            self.hidden = []
            if tag == ended == "select":
                return  # a second start tag counts as the end tag
        if self.hidden or tag in HIDDEN:
            if tag not in VOID:
                self.hidden.append(tag)
            return
        if tag not in BLOCKS:
            self.inner[self.open[-1]] += 1
            self.in_link += tag == "a"
            if tag in ("br", "td", "th"):
                self.pieces.append(" ")
            return
        self.end_block()
        self.in_link = 0
        if tag in ("html", "head", "body", "hr"):
            return
        if self.tags[self.open[-1]] == "p" or tag == self.tags[self.open[-1]] == "li":
            self.close_from(len(self.open) - 1)  # the next block ends a paragraph, and the next item an item
        named = [w.lower() for name, value in attrs if name in ("class", "id", "role", "itemprop")
                 for w in ATTRIBUTE_WORD.findall(value or "")]
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        self.words.append((sum(w in ARTICLE_WORDS for w in named), sum(w in OTHER_WORDS for w in named)))
        self.links.append(0)
        self.inner.append(0)
        self.open.append(len(self.tags) - 1)
        self.standing[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag):]
            return
        if tag == "head":
            self.end_head()
        if self.hidden:
            if self.hidden[0] in PLAIN or not self.standing[tag]:
                return
            self.hidden = []  # the element around it ends, and so does what is hidden
        if tag == "a":
            self.in_link = max(0, self.in_link - 1)
        elif tag in BLOCKS:
            self.end_block()
            if self.standing[tag]:
                self.close_from(next(i for i in range(len(self.open) - 1, 0, -1) if self.tags[self.open[i]] == tag))

    def handle_data(self, data: str) -> None:
        if not self.hidden and not self.in_tag:
            self.pieces.append(data)
            if self.in_link:
                self.links[self.open[-1]] += len(data)

    def features(self) -> np.ndarray:
        """One row for each element: its own tag and attribute words, its subtree, its ancestors and its siblings."""
        n = len(self.tags)
        chars, marks, counts = [0] * n, [0] * n, [0] * n
        for node, text in self.blocks:
            chars[node] += len(text)
            marks[node] += text.count(".") + text.count(",")
            counts[node] += 1
        links, tags, size = list(self.links), [1 + i for i in self.inner], [1] * n
        children, kids_like, largest = [0] * n, {}, [0] * n
        titles = [int(KINDS.get(tag) == 4) for tag in self.tags]
        prose = [chars[i] if tag == "p" else 0 for i, tag in enumerate(self.tags)]
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            for total in (chars, marks, counts, links, tags, size, titles, prose):
                total[up] += total[i]
            largest[up] = max(largest[up], chars[i])
            children[up] += 1
            kids_like[up, self.tags[i]] = kids_like.get((up, self.tags[i]), 0) + 1
        whole = max(1, chars[0])
        depth, above, seen, rows = [0] * n, [(0, 0, 0, 0)] * n, [0] * n, []
        for i in range(n):
            up, kind, (good, bad) = self.parents[i], KINDS.get(self.tags[i], 5), self.words[i]
            if i:
                depth[i] = depth[up] + 1
                a = above[up]
                above[i] = (a[0] + (kind == 0), a[1] + (kind == 1), a[2] + min(good, 1), a[3] + min(bad, 1))
                seen[up] += 1
            one_hot = [0.0] * 6
            one_hot[kind] = 1.0
            rows.append((*one_hot, good, bad, *above[i], depth[i], log1p(chars[i]), chars[i] / whole,
                         links[i] / (1 + chars[i]), chars[i] / tags[i], marks[i] / (1 + chars[i]),
                         chars[i] / (1 + counts[i]), log1p(size[i]),
                         seen[up] / children[up] if i else 0.0, kids_like[up, self.tags[i]] if i else 0,
                         chars[i] / (1 + largest[up]) if i else 1.0,
                         titles[i], prose[i] / (1 + chars[i]), chars[up] / whole if i else 1.0,
                         links[up] / (1 + chars[up]) if i else 0.0, prose[up] / (1 + chars[up]) if i else 0.0,
                         *(min(w, 1) for w in (self.words[up] if i else (0, 0)))))
        return np.array(rows, np.float32)
