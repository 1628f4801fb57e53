"""Extract the main text of web pages by what the pages of a host agree on.

Pages of a host share templates. Each page scores its containers (``div``, ``article`` and
so on) by the running text in them, and votes for the path of the best one: its tags and classes,
without digits. If a title or a lead stands beside that container, the one around them is taken.
The votes are counted per host in Spark. Then each page gives the text under the most voted path of its
host that holds enough there, measured by the page's own best container; a page without any such
path, or without a host, uses that container.

Menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are left out wherever they are. What a class or id merely calls so, or a form, still counts
as text if it holds most of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.rows import slices
from keelson.operators.common import broadcast_if_small
from keelson.workspace import ensure_checkpoint_dir

# Voted paths of a host that a page may use; pages that have none of them use their own.
HOST_PATHS = 20

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']*(?:\"[^\"]*\"|'[^']*'))*[^>\"']*|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|style|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_WORDS = re.compile(r"[a-z]+")

_CONTAINERS = frozenset(
    "body div section article main nav aside header footer form table tbody td th ul ol dl figure blockquote".split()
)
_BLOCKS = _CONTAINERS | frozenset("p li h1 h2 h3 h4 h5 h6 tr dt dd pre figcaption hr address caption details summary".split())
_LEFT_OUT = frozenset("nav aside footer button".split())
# Words in a class or id that tell what a container is for.
_PURPOSES = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    gdpr header menu nav navbar navigation newsletter notice popup promo related replies share sharing sidebar social
    sponsor sponsored subscribe toolbar""".split()
)
_HEADERS = frozenset({"header"})
_MOST = 0.5
# Characters in a line: a page whose best container has no more than that cannot tell its template.
_LINE = 80


@dataclass
class _Container:
    parent: int
    path: str
    tag: str
    left_out: bool = False
    header: bool = False
    named: bool = False
    named_header: bool = False
    text: int = 0
    score: float = 0.0


class Page:
    """The containers and text blocks of one page, in page order."""

    def __init__(self, source: str | None):
        self.containers = [_Container(-1, "", "")]
        # Container, text, characters inside links, whether it is a heading.
        self.blocks: list[tuple[int, str, int, bool]] = []
        self._read(source or "")
        self._judge()

    def _read(self, source: str) -> None:
        at, here, linked, heading = 0, 0, False, False
        parts: list[str] = []
        links = 0

        def close() -> None:
            nonlocal links
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                self.blocks.append((here, text, min(links, len(text)), heading))
            parts.clear()
            links = 0

        for token in _TOKEN.finditer(source):
            if token.start() > at:
                parts.append(source[at : token.start()])
                links += (token.start() - at) * linked
            at = token.end()
            tag = (token[3] or "").lower()
            if tag == "a":
                linked = not token[2]
            elif tag == "br":
                parts.append(" ")
            elif tag in _BLOCKS:
                close()
                heading = not token[2] and len(tag) == 2 and tag[0] == "h" and tag != "hr"
                if tag in _CONTAINERS:
                    here = self._leave(here, tag) if token[2] else self._enter(here, tag, token[4])
        parts.append(source[at:])
        close()

    def _enter(self, here: int, tag: str, attributes: str) -> int:
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
        classes = sorted(set(_WORDS.findall(found.get("class", "").lower())))
        words = {*classes, *_WORDS.findall(found.get("id", "").lower()), *_WORDS.findall(found.get("role", "").lower())}
        above = self.containers[here]
        new = _Container(here, f"{above.path}/{'.'.join([tag, *classes])}", tag)
        hidden = "hidden" in found or "display:none" in found.get("style", "").replace(" ", "").lower()
        new.left_out = above.left_out or hidden or tag in _LEFT_OUT
        purposes = words & _PURPOSES if tag not in ("body", "main", "article") else set()
        new.header = tag == "header"
        new.named = tag == "form" or bool(purposes - _HEADERS)
        new.named_header = bool(purposes & _HEADERS)
        self.containers.append(new)
        return len(self.containers) - 1

    def _leave(self, here: int, tag: str) -> int:
        at = here
        while at > 0 and self.containers[at].tag != tag:
            at = self.containers[at].parent
        return self.containers[at].parent if at > 0 else here

    def _judge(self) -> None:
        """Add up the text of every container, drop what has another purpose, and score the rest."""
        for place, text, _, _ in self.blocks:
            self.containers[place].text += len(text)
        for container in reversed(self.containers[1:]):
            self.containers[container.parent].text += container.text
        everything = self.containers[0].text
        for container in self.containers[1:]:
            above = self.containers[container.parent]
            small = container.text < _MOST * everything
            container.left_out |= above.left_out or (container.named and small)
            container.header |= above.header or (container.named_header and small)
        for place, text, links, _ in self.blocks:
            if not self.containers[place].left_out and not self.containers[place].header:
                self.containers[place].score += max(0, len(text) - 2 * links)
        # A container counts most of what lies in its parts, so it beats them only together.
        for container in reversed(self.containers[1:]):
            self.containers[container.parent].score += 0.8 * container.score

    def best_path(self) -> str | None:
        """The path of the container with the most running text, title and lead included; null if there is none."""
        best = max(range(len(self.containers)), key=lambda i: self.containers[i].score)
        return self.containers[self._widened(best)].path if self.containers[best].score > 0 else None

    def _widened(self, best: int) -> int:
        """The container around ``best`` that also holds its title and lead.

        It must hold mostly the same text. What is around an article, or the page's own header, is not part of it.
        """
        holders = {self._below_header(place) for place, _, _, _ in self.blocks}
        around = best
        while self.containers[around].tag not in ("article", "main", "body") and self.containers[around].parent > 0:
            around = self.containers[around].parent
            if around not in holders:
                continue
            inside, within = self._inside({best}), self._inside({around})
            if self._running(inside) < _MOST * self._running(within):
                break
            titled = self._starts_with_heading(inside)
            page = self.containers[around].tag == "body"
            for place, text, links, heading in self.blocks:
                if inside[place] or not within[place] or self.containers[place].left_out:
                    continue
                if heading:
                    adds = not titled and around == (place if page else self._below_header(place))
                else:
                    adds = not page and place == around and len(text) > 2 * links
                if adds:
                    best = around
                    break
        return best

    def _below_header(self, place: int) -> int:
        """The container that text at ``place`` belongs to: for text in a header, the one around that."""
        while self.containers[place].header:
            place = self.containers[place].parent
        return place

    def _starts_with_heading(self, inside: list[bool]) -> bool:
        return next((heading for place, _, _, heading in self.blocks if inside[place]), False)

    def _inside(self, tops: set[int]) -> list[bool]:
        """For every container, whether it is one of ``tops`` or lies in one."""
        inside = [False] * len(self.containers)
        for i, container in enumerate(self.containers):
            inside[i] = i in tops or (container.parent >= 0 and inside[container.parent])
        return inside

    def _at(self, path: str) -> list[bool]:
        return self._inside({i for i, container in enumerate(self.containers) if container.path == path})

    def _running(self, inside: list[bool]) -> int:
        """Characters of running text in the containers that ``inside`` marks."""
        return sum(
            max(0, len(text) - 2 * links)
            for place, text, links, _ in self.blocks
            if inside[place] and not self.containers[place].left_out and not self.containers[place].header
        )

    def running_under(self, path: str) -> int:
        """Characters of running text in all containers at ``path``."""
        return self._running(self._at(path))

    def text_under(self, path: str) -> str:
        """The text blocks in all containers at ``path``; of headers, only the headings."""
        inside = self._at(path)
        return "\n\n".join(
            text
            for place, text, _, heading in self.blocks
            if inside[place] and not self.containers[place].left_out and (heading or not self.containers[place].header)
        )


def extract_text(source: str | None, paths: list[str] | None) -> str:
    """The text under the first of ``paths`` that holds enough of it, else under the page's own best path.

    Enough is half as much running text as the own path has, or any text if that has no more than a line.
    """
    page = Page(source)
    own = page.best_path()
    most = page.running_under(own) if own is not None else 0
    for path in paths or []:
        if (path == own or most <= _LINE or page.running_under(path) >= _MOST * most) and (text := page.text_under(path)):
            return text
    return page.text_under(own) if own is not None else ""


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every page.

    Defined cases: a null or empty page, or one without running text, has an empty text; a null key
    passes through; rows that repeat are each extracted; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(source).alias("source"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "source", 4 << 20):
            paths = [Page(x.as_py()).best_path() for x in batch["source"]]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(paths, pa.string())], names=["host", "path"])

    votes = rows.where("host != ''").select("host", "source").mapInArrow(vote, "host string, path string")
    counted = votes.where("path is not null").groupBy("host", "path").agg(F.count("*").alias("n"))
    by_votes = Window.partitionBy("host").orderBy(F.desc("n"), "path")
    top = counted.withColumn("place", F.row_number().over(by_votes)).where(F.col("place") <= HOST_PATHS)
    chosen = top.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "path")))["path"].alias("paths")).checkpoint()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "source", 4 << 20):
            texts = [extract_text(s.as_py(), p.as_py()) for s, p in zip(batch["source"], batch["paths"], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["url"], pa.array(texts, pa.string())], names=["key", "url", "text"]
            )

    joined = rows.join(broadcast_if_small(chosen), "host", "left").select("key", "url", "source", "paths")
    return joined.mapInArrow(extract, f"key {rows.schema['key'].dataType.simpleString()}, url string, text string")
