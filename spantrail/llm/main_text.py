"""Main text of web pages by a site style tree.

Pages of one host are laid over each other: blocks with the same path of elements (and classes) form
one node of the host's tree. A node's importance is the entropy of what it shows, in look or content,
over the host's pages, held against the entropy of whole pages. A branch that shows nearly the same
everywhere (a notice, a call to subscribe) is furniture and is removed from every page. Elements whose
kind or name says what they are (navigation, adverts, forms, comments, ...) have no importance from
the start, and where a page marks its article, nothing outside it has any.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantrail.llm.tables import join_counted, read_table
from spantrail.llm.url_filter import url_host

LEAST_PAGES = 8            # pages with a node, from which its entropy says something
LEAST_IMPORTANCE = 0.1

QUOTED = r"""(?:[^<>"']++|"[^"]*"|'[^']*')*+"""
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)(?:({QUOTED})>|([^>]*)(?:>|\Z))|<[!?/][^>]*(?:>|\Z)", re.S)
NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
          "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
          "tfoot", "th", "thead", "tr", "ul"}
FURNITURE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "object", "canvas", "audio", "video"}
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                   "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "menu", "modal", "nav",
                   "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promoted", "recommended",
                   "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
                   "toolbar", "widget"}
SELF_CLOSING = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}


def page_blocks(html: str) -> list[tuple[str, str]]:
    """Blocks of a page as ``(node, text)`` in page order, without those that are furniture by kind.

    Character references are decoded and white space inside a block becomes one space. Unclosed,
    crossed and cut-off elements are read as browsers do, roughly.
    """
    found: list[tuple[str, str, bool]] = []
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]     # element, node, dropped, in an article
    pieces: list[str] = []

    def end_block() -> None:
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if text and not stack[-1][2]:
            found.append((stack[-1][1], text, stack[-1][3]))

    at = 0
    while at < len(html):
        token = TOKEN.search(html, at)
        if not stack[-1][2]:
            pieces.append(html[at:token.start() if token else None])
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        name, attributes = token[2].lower(), token[3] or token[4] or ""
        if token[1]:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if name in BLOCKS:
                end_block()
            if opened and (name in BLOCKS or not any(s[0] in BLOCKS for s in stack[opened + 1:])):
                del stack[opened:]
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if name in BLOCKS:
            end_block()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in SELF_CLOSING.get(name, {"p"}):
                    del stack[i:]
                    break
                if stack[i][0] in BLOCKS:
                    break
        elif name == "br":
            pieces.append(" ")
        if name in VOID or attributes.endswith("/") and name not in BLOCKS:
            continue
        _, node, dropped, inside = stack[-1]
        names = " ".join(a or b or c for a, b, c in NAMING.findall(attributes)) if attributes else ""
        dropped = dropped or name in FURNITURE or (name == "header" and not inside) or bool(attributes and (
            HIDDEN.search(attributes) or FURNITURE_NAMES.intersection(re.split(r"[^a-z]+", names.lower()))))
        if name in BLOCKS:
            node = f"{node}/{name}" + (f".{names}" if names else "")
        elif dropped and not stack[-1][2]:
            end_block()
        stack.append((name, node, dropped, inside or name in ("article", "main")))
    end_block()
    marked = any(inside for _, _, inside in found)
    return [(node, text) for node, text, inside in found if inside or not marked]


def site_furniture(pages: DataFrame) -> DataFrame:
    """Nodes of low importance on each host of ``pages`` (``host``, ``html``): ``host`` and ``nodes``."""
    def shown(batches):
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"]):
                nodes: dict[str, list[str]] = {}
                blocks = page_blocks(html)
                for node, text in blocks:
                    nodes.setdefault(node, []).append(text)
                if blocks:
                    rows.append((host, "", "content", hash_text(t for _, t in blocks)))
                for node, texts in nodes.items():
                    rows += [(host, node, "content", hash_text(texts)), (host, node, "look", len(texts))]
            yield pd.DataFrame(rows, columns=["host", "node", "kind", "value"])

    counted = pages.select("host", "html").mapInPandas(shown, "host string, node string, kind string, value long") \
        .groupBy("host", "node", "kind", "value").count()
    entropy = F.log2(F.sum("count")) - F.sum(F.col("count") * F.log2("count")) / F.sum("count")
    nodes = (counted.groupBy("host", "node", "kind").agg(entropy.alias("entropy"), F.sum("count").alias("pages"))
             .groupBy("host", "node").agg(F.max("entropy").alias("importance"), F.max("pages").alias("pages")))
    whole = nodes.where("node = ''").select("host", F.col("importance").alias("most"))
    low = (F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE * F.col("most"))
    return nodes.where("node <> ''").join(whole, "host").where(low).groupBy("host").agg(F.collect_list("node").alias("nodes"))


def hash_text(texts) -> int:
    """Signed 64-bit hash of some texts, the same in every process."""
    import xxhash
    return int.from_bytes(xxhash.xxh64_digest("\n".join(texts).encode("utf-8")), "big", signed=True)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (``page_id``, ``url``, ``html``): adds ``text`` and ``n_chars``.

    Blocks are joined by an empty line. A null or empty page has an empty text; pages without a URL
    count as one host. A host with few pages, or whose pages are all alike, keeps all its nodes.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), url_host(F.col("url")).alias("host"))

    def write(batches):
        for batch in batches:
            texts = []
            for html, low in zip(batch["html"], batch["nodes"]):
                low = set() if low is None else set(low)
                texts.append("\n\n".join(text for node, text in page_blocks(html) if node not in low))
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return join_counted(pages, site_furniture(pages), "host", "left").select("page_id", "url", "html", "nodes").mapInPandas(
        write, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
