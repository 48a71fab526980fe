"""Main text of web pages through wrappers inferred per template of a host.

The pages of a host are filled from templates. A page is read as a stream of tokens, one
per block of text, that name the block's containers and kind. Pages of a host with text in
the same containers share a template. Streams of one template are
aligned one after the other into a wrapper, a union-free regular expression: tokens that
match stay, repeated ones become a group that may repeat, tokens that only some pages have
become optional, and text that differs between pages becomes a slot. The wrapper then says
which slots hold the article, and every page gives up the text of those slots.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from finpanel.llm.scratch import written

#: A tag ends before the next one begins, so that broken markup is read once, not again from every ``<``.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|select|svg|iframe|object|title)\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^<>\"'])*+)>", re.S | re.I,
)
#: Containers nested deeper than this count as part of the one around them; their text stays.
MAX_DEPTH = 64
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPACE = re.compile(r"\s+")

#: Elements that run along with the text around them.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold blocks; all others only begin a new one.
CONTAINERS = set(
    "article aside body button details dialog div fieldset figure footer form head header main menu nav section table".split()
)
#: Containers, and words in the class, id or role of any element, that hold no article text.
ASIDE = set("aside button dialog fieldset footer form head header menu nav".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related "
    "replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())


def _label(tag: str, attributes: str) -> str:
    """The element's name; with a minus sign in front if it can't hold article text."""
    if tag in ("html", "body"):
        return tag
    words = {w for m in _NAMED.findall(attributes) for w in re.split(r"[^a-z]+", "".join(m).lower())} if attributes else set()
    return f"-{tag}" if tag in ASIDE or words & ASIDE_WORDS else tag


def _unmark_frames(labels: list[str], found: list[tuple[tuple[int, ...], str, str]]) -> None:
    """Take the minus sign off elements that frame the page itself, such as a form around all of it.

    These hold most of the page's text, and no better place for the article stands free
    outside of them: an article, else a main element, else the page's h1, else more than a
    tenth as much text. So long comments below a short article stay marked. Elements that
    are asides by their own name, such as nav, never frame a page; a form may.
    """
    size: dict[int, int] = {}
    for path, _, said in found:
        for i in path:
            if labels[i][0] == "-" and (labels[i][1:] not in ASIDE or labels[i] in ("-form", "-fieldset")):
                size[i] = size.get(i, 0) + len(said)
    half = sum(len(said) for _, _, said in found) / 2

    def rank(path: tuple[int, ...], kind: str) -> int:
        names = {labels[i].lstrip("-") for i in path}
        return 3 if "article" in names else 2 if "main" in names else kind == "h1"

    for frame in sorted(i for i, n in size.items() if n > half):  # outer ones first
        inside = max(rank(path, kind) for path, kind, _ in found if frame in path)
        free = [x for x in found if frame not in x[0] and not any(labels[i][0] == "-" for i in x[0])]
        outside = max((rank(path, kind) for path, kind, _ in free), default=0)
        if inside > outside or not outside and 10 * sum(len(said) for *_, said in free) <= size[frame]:
            labels[frame] = labels[frame][1:]


def blocks(page: str | None) -> list[tuple[str, str]]:
    """(token, text) of each block of text in page order; the token is its containers and kind."""
    page, out, stack, labels, text, kind, at = page or "", [], [], [], [], "text", 0
    deeper: dict[str, int] = {}

    def close() -> None:
        said = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if said:
            out.append((tuple(i for _, i in stack), kind, said))
        text.clear()

    for m in _MARKUP.finditer(page):
        text.append(page[at:m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        close()
        if m[2]:
            kind = "text"
            open_tags = [t for t, _ in stack]
            if deeper.get(tag):
                deeper[tag] -= 1
            elif tag in open_tags:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag):]
        elif tag not in _VOID:
            label = _label(tag, m[4])
            if len(stack) == MAX_DEPTH and (tag in CONTAINERS or label[0] == "-"):
                deeper[tag] = deeper.get(tag, 0) + 1
                kind = "text"
            elif tag in CONTAINERS or label[0] == "-":
                stack.append((tag, len(labels)))
                labels.append(label)
                kind = "text"
            else:
                kind = tag
    text.append(re.sub(r"<[a-zA-Z/!][^<>]*+\Z", "", page[at:]))  # a tag cut off at the end
    close()
    _unmark_frames(labels, out)
    return [(">".join([*(labels[i] for i in path), kind]), said) for path, kind, said in out]


def folded(tokens: list[list]) -> list[list]:
    """Items [token, optional, repeated, text, words] with immediate repeats of up to three items made one."""
    out: list[list] = []
    for item in tokens:
        out.append(list(item))
        for n in (1, 2, 3):
            if len(out) >= 2 * n and [x[0] for x in out[-n:]] == [x[0] for x in out[-2 * n:-n]]:
                for kept, again in zip(out[-2 * n:-n], out[-n:]):
                    kept[1:] = [kept[1] and again[1], True, None, kept[4] + again[4]]
                del out[-n:]
                break
    return out


def aligned(wrapper: list[list], other: list[list]) -> list[list]:
    """The wrapper generalised so that it also covers ``other``."""
    out: list[list] = []
    for what, i, j, k, m in SequenceMatcher(None, [x[0] for x in wrapper], [x[0] for x in other], False).get_opcodes():
        if what == "equal":
            for a, b in zip(wrapper[i:j], other[k:m]):
                out.append([a[0], a[1] or b[1], a[2] or b[2], a[3] if a[3] == b[3] else None, a[4] + b[4]])
        else:
            out += [[x[0], True, *x[2:]] for x in (*wrapper[i:j], *other[k:m])]
    return folded(out)


def article_tokens(wrapper: list[list]) -> list[str]:
    """Tokens of the slots that hold the article.

    These are the slots inside an article or main element, but for asides within. A template
    without such elements has its article in the container with the most varying text.
    """
    def within(token: str, tags: tuple[str, ...]) -> bool:
        path = token.split(">")[:-1]
        marks = [i for i, label in enumerate(path) if label.lstrip("-") in tags]
        return bool(marks) and not any(label[0] == "-" and label != "-header" for label in path[marks[0]:]) and not any(
            label[0] == "-" for label in path[:marks[0]])

    for tags in (("article",), ("main",)):
        if found := {x[0] for x in wrapper if within(x[0], tags)}:
            return sorted(found)
    size: dict[str, int] = {}
    slots = [x for x in wrapper if x[3] is None] or wrapper  # a template's only page has no varying text
    for token, _, _, _, words in slots:
        path = token.rpartition(">")[0]
        if not any(label[:1] == "-" for label in path.split(">")):
            size[path] = size.get(path, 0) + words
    best = max(size, key=lambda path: (size[path], path), default=None)
    return sorted({x[0] for x in wrapper if best is not None and (x[0].rpartition(">")[0] + ">").startswith(best + ">")
                   and not any(label[0] == "-" for label in x[0].split(">"))})


def _template(found: list[tuple[str, str]]) -> str:
    """Names a page's template: a hash of the containers that hold its text, asides left out."""
    paths = {token.rpartition(">")[0] for token, _ in found}
    kept = sorted(path for path in paths if not any(label[:1] == "-" and label != "-header" for label in path.split(">")))
    return hashlib.blake2b("\n".join(kept).encode(), digest_size=12).hexdigest()


def _stream(page: str | None) -> tuple[str, str]:
    """A page's template, and its folded tokens as JSON, with a hash in place of a long text."""
    found = blocks(page)
    return _template(found), json.dumps(folded([[token, False, False, text if len(text) <= 80 else hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).hexdigest(), text.count(" ") + 1] for token, text in found]))


def _merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Align the streams of each template, which arrive one template after the other."""
    group, wrapper, seen = None, None, set()

    def row() -> pd.DataFrame:
        return pd.DataFrame({"host": [group[0]], "template": [group[1]], "stream": [json.dumps(wrapper)]})

    for frame in frames:
        for host, template, stream in zip(frame["host"], frame["template"], frame["stream"]):
            if wrapper is not None and (host, template) == group:
                other = json.loads(stream)
                shape = tuple(x[0] for x in other)
                if shape in seen and len(wrapper) == len(shape):
                    wrapper = [[a[0], a[1], a[2] or b[2], a[3] if a[3] == b[3] else None, a[4] + b[4]] for a, b in zip(wrapper, other)]
                else:
                    wrapper = aligned(wrapper, other)
                    seen = {tuple(x[0] for x in wrapper)}
                continue
            if wrapper is not None:
                yield row()
            group, wrapper = (host, template), json.loads(stream)
            seen = {tuple(x[0] for x in wrapper)}
    if wrapper is not None:
        yield row()


@F.udf(StringType(), useArrow=False)
def _host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, template, stream, tokens): each template's wrapper as JSON and the tokens of its article slots.

    Pages are aligned within each task first, so a large host costs one wrapper per task
    and template.
    """
    schema = "host string, template string, stream string"
    read = F.udf(_stream, "template string, stream string", useArrow=False)
    streams = pages.select(_host("url").alias("host"), read("html").alias("page")).select("host", "page.*")
    partial = streams.sortWithinPartitions("host", "template").mapInPandas(_merge, schema)
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = partial.repartition(parts, "host", "template").sortWithinPartitions("host", "template", "stream").mapInPandas(_merge, schema)
    tokens = F.udf(lambda stream: article_tokens(json.loads(stream)), "array<string>", useArrow=False)
    return written(merged.withColumn("tokens", tokens("stream")))


def main_text(pages: DataFrame) -> DataFrame:
    """The article text of every page: page_id, url, text.

    Takes page_id, url and html. White space within a block becomes one space and blocks
    are joined by one space in page order. A null or blank page gives an empty text. Pages
    without a valid host are read as pages of one further host.
    """
    found = wrappers(pages).select("host", "template", "tokens")

    def read(page: str | None) -> tuple[str, list[str], list[str]]:
        said = blocks(page)
        return _template(said), [token for token, _ in said], [text for _, text in said]

    parsed = F.udf(read, "template string, kinds array<string>, texts array<string>", useArrow=False)
    rows = pages.select("page_id", "url", _host("url").alias("host"), parsed("html").alias("page")).select("page_id", "url", "host", "page.*")
    wanted = F.filter("texts", lambda _, i: F.array_contains("tokens", F.get("kinds", i)))
    return rows.join(found, ["host", "template"], "left").select(
        "page_id", "url", F.coalesce(F.array_join(wanted, " "), F.lit("")).alias("text")
    )
