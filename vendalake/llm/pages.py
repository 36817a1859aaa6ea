"""Main text of web pages, from containers that the pages of a host agree on.

Every page scores its containers by the plain text that they hold directly, less
their link text. Scores are summed per host and generalised path (tags and
classes, numbers masked), so a page with a short article and a long advert is
outvoted by its siblings. Each page is then read again from the innermost container
that holds all its paths with a good score on the host, as an article may be split
over several, and its main heading. An ``article`` element around that container is
taken whole, or else a ``main`` element.

Within a container, boilerplate elements are left out whole. A null or empty
page, or one without text in any container, gives an empty text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.session import new_run_folder
from vendalake.sources.landing import read_parquet_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|$)|<[!?][^>]*>"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that can hold an article.
CONTAINERS = {"body", "main", "article", "section", "div", "td"}
#: Elements never part of an article.
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
#: Words of a class, id or role that mark boilerplate.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe"
    r"|nav\w*|menu|breadcrumbs?|header|footer|sidebar|related|share|social|comment\w*|replies|disqus)(?:$|[\s_-])", re.I)
#: Elements that end a block of text at their start and end.
BLOCKS = CONTAINERS | BOILERPLATE | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr",
    "th", "blockquote", "pre", "figure", "figcaption", "address", "hr", "fieldset", "details", "summary", "html", "title"}
#: Elements that a page's head can hold; any other ends it, with or without an end tag.
HEAD_ELEMENTS = {"", "html", "head", "title", "meta", "link", "base", "style", "script", "noscript", "template"}
#: A path's score is good from this share of the best one on. A page's title is short, so its characters count more.
GOOD_SHARE = 0.1
TITLE_WEIGHT = 10
#: Elements that may lack an end tag, and the elements that then end them.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
_VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "col", "embed", "area", "base", "track"}


def _text_runs(page: str) -> Iterator[tuple[tuple[str, ...], int, int, str]]:
    """(path of containers, weight, block number, text) of the text outside boilerplate; links weigh -1."""
    stack: list[tuple[str, bool]] = []  # open containers and boilerplate elements
    path = ["html"]
    hidden = link = title = block = at = 0
    for tag in _MARKUP.finditer(page):
        if at < tag.start() and not hidden:
            yield tuple(path), -1 if link else TITLE_WEIGHT if title else 1, block, page[at:tag.start()]
        at = tag.end()
        name = (tag[3] or "").lower()
        if stack and not tag[2] and name not in HEAD_ELEMENTS and any(own == "head" for own, _ in stack):
            hidden -= sum(boilerplate for _, boilerplate in stack)
            stack.clear()
            del path[1:]
        if stack and not tag[2] and name in ENDED_BY.get(stack[-1][0], ()):
            hidden -= stack.pop()[1]
            path.pop()
        if name == "br" and not hidden:
            yield tuple(path), -1 if link else TITLE_WEIGHT if title else 1, block, " "
        block += name in BLOCKS
        if name == "a":
            link = 0 if tag[2] else 1
        if name == "h1":
            title = 0 if tag[2] else 1
        if name in _VOID or name not in CONTAINERS | BOILERPLATE and not (stack and stack[-1][0] == name) and not (
                name and not tag[2] and name not in ("b", "html") and BOILERPLATE_NAMES.search(_names(tag[4]))):
            continue
        if not tag[2]:
            boilerplate = name in BOILERPLATE or name != "body" and bool(BOILERPLATE_NAMES.search(_names(tag[4])))
            stack.append((name, boilerplate))
            hidden += boilerplate
            kind = next((x for x in (_CLASS.search(tag[4]) or [None, ""]).groups() if x), "") if "class" in tag[4].lower() else ""
            path.append(".".join([name, *sorted(re.sub(r"\d+", "#", kind).split())]))
        elif any(name == own for own, _ in stack):
            while stack:
                own, boilerplate = stack.pop()
                path.pop()
                hidden -= boilerplate
                if own == name:
                    break
    if at < len(page) and not hidden:
        yield tuple(path), -1 if link else TITLE_WEIGHT if title else 1, block, page[at:]


def _names(attributes: str) -> str:
    return " ".join("".join(x for x in found if x) for found in _NAMES.findall(attributes)) if "=" in attributes else ""


def container_scores(page: str) -> dict[str, int]:
    """Weighted characters of plain text less those of links, by the path of the container that holds them directly."""
    scores: dict[str, int] = defaultdict(int)
    for path, weight, _, text in _text_runs(page):
        if size := len(text.strip()):
            scores[">".join(path)] += weight * size
    return {path: score for path, score in scores.items() if score > 0}


def _shared_path(paths: list[str]) -> list[str]:
    shared = []
    for names in zip(*(path.split(">") for path in paths)):
        if len(set(names)) > 1:
            break
        shared.append(names[0])
    return shared


def _common_container(paths: list[str], headings: list[str]) -> str:
    """The innermost container around all paths and what main heading shares more than the body with them.

    If that is within an article, the outermost article; else, if within a main element, that.
    """
    shared = _shared_path(paths)
    for heading in headings:
        wider = _shared_path([">".join(shared), heading])
        if wider[-1].partition(".")[0] not in ("html", "body"):
            shared = wider
    kinds = [name.partition(".")[0] for name in shared]
    last = next((kinds.index(kind) for kind in ("article", "main") if kind in kinds), len(kinds) - 1)
    return ">".join(shared[:last + 1])


def main_text(page: str, scores: dict[str, int]) -> str:
    """The blocks in the container of the page's paths that score well on the host, joined by empty lines."""
    weighted = [(">".join(path), weight, block, text) for path, weight, block, text in _text_runs(page)]
    runs = [(path, block, text) for path, _, block, text in weighted]
    own = {path for path, _, text in runs if text.strip()}
    headings = [path for path, weight, _, text in weighted if weight == TITLE_WEIGHT and text.strip()]
    best = max((scores.get(path, 0) for path in own), default=0)
    good = [path for path in own if scores.get(path, 0) >= GOOD_SHARE * best] if best else []
    chosen = _common_container(good, headings) if good else None
    blocks: dict[int, list[str]] = {}
    for path, block, text in runs:
        if chosen is not None and (path == chosen or path.startswith(chosen + ">")):
            blocks.setdefault(block, []).append(text)
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(text for text in texts if text)


def extract_pages(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The pages with their main ``text`` in place of the html."""
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))

    def score(column: pa.Array) -> pa.Array:
        return pa.array([list(container_scores(text or "").items()) for text in column.to_pylist()],
                        pa.map_(pa.string(), pa.int64()))

    def read(column: pa.Array, scores: pa.Array) -> pa.Array:
        return pa.array([main_text(text or "", dict(own or ())) for text, own in zip(column.to_pylist(), scores.to_pylist())],
                        pa.string())

    votes = (pages.select(host.alias("_host"), F.explode(F.arrow_udf(score, "map<string,bigint>")(page)).alias("path", "score"))
             .groupBy("_host", "path").agg(F.sum("score").alias("score")))
    scores = votes.groupBy("_host").agg(F.map_from_entries(F.collect_list(F.struct("path", "score"))).alias("_paths"))
    folder = new_run_folder(spark, "page-paths")
    scores.write.parquet(folder)  # stored, so that Spark knows its size and sends it to the pages if it is small
    text = F.arrow_udf(read, "string").asNondeterministic()(page, "_paths")
    joined = pages.withColumn("_host", host).join(spark.read.parquet(folder), "_host", "left")
    return joined.withColumn("_text", text).drop("_host", "_paths", page, "text").withColumnRenamed("_text", "text")


def run_extract_pages(spark, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_parquet_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_pages(pages).withColumn("n_chars", F.length("text").cast("bigint"))
