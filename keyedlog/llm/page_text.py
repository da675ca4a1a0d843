"""Main text of web pages by wrappers inferred from pages of the same host.

A page is a stream of tags and texts. All pages of one host are aligned, first few by few and then the results with each
other: a repeated part becomes a repeated group, what only some pages have becomes an optional group, and a
text that differs between pages becomes a slot. The result is a regular expression over tokens without
unions. Pages built too differently get a wrapper of their own.

The wrapper then chooses each page's blocks. Texts that stay the same are the host's own furniture. Of several articles
the one whose slots hold the most text is the main one. Parts that declare themselves as menus, notices, adverts,
forms or comments are left out from the start.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.operators.records import sized_broadcast
from keyedlog.session import cut_lineage

MOST_HOSTS_SENT = 2000
# Different pages that must have a text for it to be the host's own.
SHARED_BY = 3
# Least likeness of two streams of blocks that are built alike, and how many wrappers a host keeps before the most alike are merged.
ALIKE = 0.5
MOST_WRAPPERS = 16

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?/a-zA-Z][^<>]*(?:>|$)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = {"br", "hr", "img", "meta", "link", "input", "wbr", "source", "area", "base", "col", "embed", "track"}
# Tags that don't end a block of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
LEFT_OUT = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog", "iframe", "menu", "object", "canvas", "title"}
FURNITURE = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "disclaimer", "footer", "form", "header", "login", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup",
    "promo", "promoted", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget", "complementary", "contentinfo",
}
# Words that may stand beside those above in a declared name, as in "site-footer"; any other word gives it another meaning.
BESIDE = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "global", "group", "icons", "inner", "item", "items",
    "left", "link", "links", "list", "main", "outer", "page", "panel", "primary", "right", "row", "secondary", "section", "site", "text", "top", "wrap", "wrapper",
}
MAIN = {"article", "main"}


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, value) of a page: "open" and "close" with tag and declared names, "text" with its text."""
    at = 0
    for found in TOKEN.finditer(page):
        if found.start() > at:
            yield "text", "", page[at : found.start()]
        at = found.end()
        if found[3]:
            named = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(found[4])) if found[4] else ""
            yield "close" if found[2] else "open", found[3].lower(), named.lower()
    if at < len(page):
        yield "text", "", page[at:]


def _furniture(name: str, named: str, region: str) -> bool:
    """Whether a tag declares that it isn't main text; the header of an article belongs to it."""
    if name in LEFT_OUT:
        return not (name == "header" and region)
    for declared in named.split():
        words = set(re.split(r"[^a-z]+", declared)) - {""}
        of_page = words & FURNITURE - ({"header"} if region else set())
        if of_page and words <= FURNITURE | BESIDE:
            return True
    return False


Block = tuple[str, str, str]


def blocks(page: str) -> list[Block]:
    """(region, path, text) of each block of text outside the parts left out.

    The region numbers the articles around a block, as in "main1/article2", and the path names the tags. Tags left open end
    with the one around them, and a page that stops early ends all of them.
    """
    found: list[Block] = []
    stack: list[tuple[str, bool, str]] = []
    parts: list[str] = []
    numbers: dict[str, int] = {}
    path, out, region = "", False, ""

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((region, path, text))

    for kind, name, value in tokens(page):
        if kind == "text":
            if not out:
                parts.append(value)
            continue
        if name in INLINE and not (kind == "open" and _furniture(name, value, region)) and not out:
            continue
        if name == "br":
            parts.append(" ")
            continue
        finish()
        if kind == "open" and name not in VOID:
            if name == "p" and stack and stack[-1][0] == "p":
                stack.pop()
            _, left_out, inside = stack[-1] if stack else ("", False, "")
            left_out = left_out or _furniture(name, value, inside)
            if name in MAIN and not left_out:
                inside = f"{inside}/{name}" if inside else name
                numbers[inside] = numbers.get(inside, 0) + 1
                inside += str(numbers[inside])
            stack.append((name, left_out, inside))
        elif kind == "close":
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if at is not None:
                del stack[at:]
        path = "/".join(s[0] for s in stack)
        out, region = (stack[-1][1], stack[-1][2]) if stack else (False, "")
    finish()
    return found


def page_wrapper(found: list[Block]) -> list[dict]:
    """The wrapper of a single page: each run of blocks with one path is a part, and all of its texts are fixed."""
    page = hash_text("\n".join(text for _, _, text in found))
    parts: list[dict] = []
    for region, path, text in found:
        if parts and (parts[-1]["region"], parts[-1]["path"]) == (region, path):
            parts[-1]["fixed"].append(text)
            parts[-1]["repeated"] = True
        else:
            parts.append(
                {"region": region, "path": path, "fixed": [text], "slot": False, "repeated": False, "optional": False, "pages": [page], "chars": 0}
            )
        parts[-1]["chars"] += len(text)
    return parts


def hash_text(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=6).digest())


def _places(wrapper: list[dict]) -> list[tuple[str, str]]:
    return [(part["region"], part["path"]) for part in wrapper]


def merge_wrappers(one: list[dict], two: list[dict]) -> list[dict]:
    """The wrapper of both wrappers' pages: parts in only one become optional, and texts in only one make a slot."""
    merged: list[dict] = []
    for kind, a, b, c, d in SequenceMatcher(None, _places(one), _places(two), autojunk=False).get_opcodes():
        if kind != "equal":
            merged += [part | {"optional": True} for part in one[a:b] + two[c:d]]
            continue
        for old, new in zip(one[a:b], two[c:d], strict=True):
            also = set(new["fixed"])
            merged.append(
                old
                | {
                    "fixed": [text for text in old["fixed"] if text in also],
                    "slot": old["slot"] or new["slot"] or set(old["fixed"]) != also,
                    "repeated": old["repeated"] or new["repeated"],
                    "optional": old["optional"] or new["optional"],
                    # A few pages are enough to tell whether a text is shared.
                    "pages": sorted({*old["pages"], *new["pages"]})[:SHARED_BY],
                    "chars": old["chars"] + new["chars"],
                }
            )
    return merged


def likeness(one: list[dict], two: list[dict]) -> float:
    """How alike two wrappers are built, from 0 to 1."""
    places = _places(one), _places(two)
    return 1.0 if places[0] == places[1] else SequenceMatcher(None, *places, autojunk=False).ratio()


def add_wrapper(wrappers: list[list[dict]], new: list[dict]) -> list[list[dict]]:
    """A host's wrappers after one more: it is merged into the most alike, if that is built alike."""
    best = max(range(len(wrappers)), key=lambda i: likeness(wrappers[i], new), default=None)
    if best is not None and likeness(wrappers[best], new) >= ALIKE:
        wrappers[best] = merge_wrappers(wrappers[best], new)
        return wrappers
    wrappers.append(new)
    if len(wrappers) > MOST_WRAPPERS:
        a, b = max(combinations(range(len(wrappers)), 2), key=lambda pair: likeness(wrappers[pair[0]], wrappers[pair[1]]))
        wrappers[a] = merge_wrappers(wrappers[a], wrappers.pop(b))
    return wrappers


def infer_wrappers(pages: list[str]) -> list[list[dict]]:
    """The wrappers of some pages of a host."""
    wrappers: list[list[dict]] = []
    for page in pages:
        found = page_wrapper(blocks(page))
        if found:
            wrappers = add_wrapper(wrappers, found)
    return wrappers


class Choice:
    """What a wrapper says about blocks: the region of the main text and the texts that are the host's own."""

    def __init__(self, wrapper: list[dict]) -> None:
        self.wrapper = wrapper
        size: dict[str, int] = {}
        self.own: set[Block] = set()
        varies = any(part["slot"] for part in wrapper)
        for part in wrapper:
            # Without any slot the pages are copies and don't tell their text from the host's.
            shared = varies and len(part["pages"]) >= SHARED_BY
            if shared:
                self.own |= {(part["region"], part["path"], text) for text in part["fixed"]}
            if part["region"]:
                size[part["region"]] = size.get(part["region"], 0) + part["chars"] * (part["slot"] or not shared)
        self.region = max(size, key=lambda region: size[region], default="")

    def text(self, found: list[Block]) -> str:
        """The main text of a page with these blocks. Where the main region is missing, the page's largest takes its place."""
        region = self.region
        if region and not any(r == region for r, _, _ in found):
            size: dict[str, int] = {}
            for r, _, text in found:
                size[r] = size.get(r, 0) + len(text)
            region = max(size, key=lambda r: (bool(r), size[r]), default="")
        # What an outer article says before or after the inner one belongs to it.
        inside = {region[: match.start()] for match in re.finditer("/|$", region)} if region else {""}
        return " ".join(block[2] for block in found if block[0] in inside and block not in self.own)


def main_text(page: str | None, choices: list[Choice]) -> str:
    """The page's main text, as the host's wrapper that is most like it chooses."""
    found = blocks(page or "")
    if len(choices) > 1:
        own = page_wrapper(found)
        choices = [max(choices, key=lambda choice: likeness(choice.wrapper, own))]
    return (choices or [Choice(page_wrapper(found))])[0].text(found)


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrappers as JSON) from all pages of each host.

    Each task merges the pages that it reads, a second step merges some tasks' results and a third those, so that a host with very
    many pages meets in one task only as a few wrappers.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hosts = [(host, json.dumps(infer_wrappers(group["html"].tolist()))) for host, group in frame.groupby("host")]
            yield pd.DataFrame(hosts, columns=["host", "wrappers"])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        wrappers: list[list[dict]] = []
        for text in sorted(frame["wrappers"]):
            for wrapper in json.loads(text):
                wrappers = add_wrapper(wrappers, wrapper)
        return pd.DataFrame({"host": [frame["host"].iloc[0]], "wrappers": [json.dumps(wrappers)]})

    kind = "host string, wrappers string"
    parts = pages.where("html is not null").select(_host().alias("host"), "html").mapInPandas(read, kind)
    some = parts.withColumn("salt", F.pmod(F.xxhash64("wrappers"), F.lit(32))).groupBy("host", "salt").applyInPandas(merge, kind)
    return some.groupBy("host").applyInPandas(merge, kind)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages(page_id, url, html, ...)``.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by one.
    A null or empty page has an empty text. Pages without a host in their url are taken as one host's. Repeated rows give equal ones.
    """
    wrappers = sized_broadcast(cut_lineage(host_wrappers(pages)), MOST_HOSTS_SENT)
    rows = pages.select("page_id", "url", "html", _host().alias("host")).join(wrappers, "host", "left").drop("host")

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str | None, list[Choice]] = {None: []}
        for frame in frames:
            texts = []
            for page, wrappers in zip(frame["html"], frame["wrappers"], strict=True):
                if wrappers not in known:
                    if len(known) > 1000:
                        known = {None: []}
                    known[wrappers] = [Choice(wrapper) for wrapper in json.loads(wrappers)]
                texts.append(main_text(page, known[wrappers]))
            yield frame[["page_id", "url"]].assign(text=texts)

    found = rows.mapInPandas(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
