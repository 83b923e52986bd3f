"""Main text of web pages, after the removal of the markup that a site repeats.

Every page is parsed into elements, and every element gets a hash of its whole subtree.  Spark
counts on how many pages of a host each subtree occurs; those on most pages are the site's
template and are deleted.  What the page marks as its article is exempt, as sites also repeat
whole articles.  Parts whose tag, role or class says that they are not main text go as well,
because menus, adverts and footers also differ from page to page.
"""

from __future__ import annotations

import functools
import html
import re
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.llm.batches import list_array
from blogsift.session import materialise

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*> | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)> | <(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""(?<![^\s"'])(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?(?![\w-])""", re.I)

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template svg".split())
# Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements that are never main text.
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
MAIN = frozenset(["article", "main"])
# Words in a class or id that name such parts.
LABELS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted recommended related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
HEADS = frozenset(["header", "banner", "masthead"])
# Inside the article, only blocks that bear one of these names as a whole are no part of it; a heading,
# a paragraph or a section may hold such a word in the name of its subject.
PARTS = frozenset("ad ads advert advertisement comments comment-list comments-area disqus_thread newsletter related-posts related-articles share share-buttons sharing social-share sponsored".split())
BLOCKS = frozenset("div section ul ol dl table".split())
# Words that tell a reader's or another article from the page's own.
READERS = frozenset("comment comments reply replies related promo promoted sponsored ad teaser".split())
# An open element of the first kind ends where one of the second kind begins.
ENDS = {"p": frozenset("p div ul ol dl table section article main aside nav header footer form h1 h2 h3 h4 h5 h6 pre blockquote figure hr address details".split()), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}


@dataclass(slots=True)
class Element:
    tag: str
    attributes: str = ""
    main: bool = False  # is, or lies in, the page's article
    parts: list = field(default_factory=list)  # texts and elements in page order
    hash: int = 0


def parse(page: str) -> Element:
    """The page as a tree; end tags that match nothing are ignored, and open elements end with the page."""
    root = Element("")
    stack, at, size = [root], 0, len(page)
    while at < size:
        start = at
        while (start := page.find("<", start)) >= 0 and not (token := TOKEN.match(page, start)):
            start += 1
        if start < 0:
            stack[-1].parts.append(page[at:])
            break
        if start > at:
            stack[-1].parts.append(page[at:start])
        at, tag = token.end(), (token[2] or token[5] or "").lower()
        if not tag:
            continue
        if token[1] or token[4]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), len(stack))
            del stack[depth:]
            continue
        attributes = token[3] or token[6] or ""
        while stack[-1].tag in ENDS and tag in ENDS[stack[-1].tag]:
            stack.pop()
        new = Element(tag, attributes, stack[-1].main or tag in MAIN or "main" in attributes and ("role", "main") in marks(attributes))
        stack[-1].parts.append(new)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else size
        elif tag not in VOID and not attributes.endswith("/"):
            stack.append(new)
    return root


def walk(root: Element):
    """All elements, each after those inside it."""
    found, stack = [], [root]
    while stack:
        found.append(stack.pop())
        stack += [p for p in found[-1].parts if not isinstance(p, str)]
    return reversed(found)


def hash_subtrees(root: Element) -> None:
    """Give every element the hash of its tag, attributes and content, white space aside.

    The article and what holds it keep 0: they are never template.
    """
    for e in walk(root):
        if not e.main and all(isinstance(p, str) or p.hash for p in e.parts):
            content = [str(p.hash) if not isinstance(p, str) else " ".join(p.split()) for p in e.parts]
            e.hash = text_hash(f"{e.tag} {e.attributes.strip()} {'<'.join(filter(None, content))}")


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


@functools.lru_cache(10_000)
def marks(attributes: str) -> frozenset[tuple[str, str]]:
    """The (name, word) pairs of the attributes that tell what an element is for."""
    found = set()
    for name, *values in ATTRIBUTE.findall(attributes):
        words = "".join(values).lower().split() or [""]
        found |= {(name.lower(), word) for word in words}
    return frozenset(found)


def is_aside(e: Element) -> bool:
    """Whether the tag, role, class or id marks the element as something else than main text."""
    if e.tag in ASIDE or e.tag in RAW or e.tag == "header" and not e.main:
        return True
    if not e.attributes or e.tag in ("body", "html"):
        return False
    inside = e.main and e.tag not in MAIN
    labels = READERS if e.tag in MAIN else LABELS | HEADS
    for name, word in marks(e.attributes):
        if name == "hidden" or name == "aria-hidden" and word == "true" or name == "role" and word in ROLES:
            return True
        if inside:
            if name in ("class", "id") and e.tag in BLOCKS and word in PARTS:
                return True
        elif name in ("class", "id") and not word.startswith(("has-", "with-", "no-")) and labels.intersection(re.split(r"[^a-z]+", word)):
            return True
    return False


def unmarked(root: Element):
    """All elements outside the parts that go by their marks; only these have to be compared with other pages."""
    stack = [root]
    while stack:
        e = stack.pop()
        if not is_aside(e):
            yield e
            stack += [p for p in e.parts if not isinstance(p, str)]


def main_text(root: Element, template: frozenset[int] | set[int]) -> str:
    """The text of the blocks that are neither template nor aside, joined by spaces in page order."""
    has_main = any(e.tag in MAIN for e in unmarked(root))
    out, stack = [], [root]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(html.unescape(item))
            continue
        if is_aside(item) or item.hash in template:
            out.append(" ")
            continue
        parts = [p for p in item.parts if not has_main or item.main or not isinstance(p, str)]
        edge = [] if item.tag in INLINE else [" "]
        stack += [*edge, *reversed(parts), *edge]
    return " ".join("".join(out).split())


def host(url: str):
    """The host of an address in lower case; empty for null and for what is not an address."""
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def extract_text(pages: DataFrame, id_col: str = "page_id", url: str = "url", markup: str = "html", *, min_pages: int = 10, min_share: float = 0.5) -> DataFrame:
    """(id, url, text, n_chars) of every page: its main text, and the number of code points.

    A subtree outside the article is template if at least ``min_pages`` different pages of one host
    hold it, and these are at least ``min_share`` of the host's different pages: on a large site,
    many pages share a heading or a list item that is their own text.  White space becomes one
    space, and blocks are joined by one.  Null and empty pages give an empty text; pages without a
    valid address belong to no site, so nothing on them is template.
    """

    def subtrees(batches):
        for batch in batches:
            pages, found = [p or "" for p in batch.column(2).to_pylist()], []
            for root in map(parse, pages):
                hash_subtrees(root)
                inside = {e.hash for e in unmarked(root) if e.hash and e.tag and e.tag not in INLINE and e.tag not in RAW and e.tag not in VOID}
                found.append(np.array(sorted(inside), np.int64))
            offsets = np.concatenate([[0], np.cumsum(list(map(len, found)), dtype=np.int64)])
            whole = pa.array(list(map(text_hash, pages)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], whole, list_array(np.concatenate([*found, np.zeros(0, np.int64)]), offsets)], names=["id", "host", "page", "trees"])

    def texts(batches):
        for batch in batches:
            out = []
            for page, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                root = parse(page or "")
                if template:
                    hash_subtrees(root)
                out.append(main_text(root, frozenset(template or ())))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, pa.string()), pa.array(list(map(len, out)), pa.int64())], names=[id_col, url, "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), host(url).alias("host"), F.col(markup).alias("html"))
    trees = materialise(rows.mapInArrow(subtrees, f"id {kind}, host string, page long, trees array<long>"), "subtrees")
    trees = trees.where("host <> ''")
    # Copies of a page say nothing about the template, so they count once.
    sites = trees.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    trees = trees.select("id", "host", "page", F.explode("trees").alias("tree"))
    shared = trees.select("host", "tree", "page").distinct().groupBy("host", "tree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    template = shared.join(sites, "host").where(F.col("n") >= min_share * F.col("pages"))
    on_page = materialise(trees.join(template, ["host", "tree"], "left_semi").groupBy(F.col("id").alias("_id")).agg(F.collect_set("tree").alias("template")), "template")
    joined = pages.select(F.col(id_col), F.col(url), F.col(markup).alias("html")).join(on_page, F.col(id_col) == F.col("_id"), "left")
    return joined.select(id_col, url, "html", "template").mapInArrow(texts, f"`{id_col}` {kind}, `{url}` string, text string, n_chars long")
