"""Main text of web pages through page templates that are inferred per host.

A template (wrapper) is a regular expression without alternatives over a page's elements. It
starts as one page and is aligned with the next ones of its host: an element that some pages lack
becomes optional, neighbours of the same kind become a repeated group, and text is a slot. A text
that most pages of the host have in the same place is fixed and belongs to the template, also
inside the article. The main text is what fills the slots, without elements that are set apart.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import add

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featsieve.llm.rows import map_slices, read_table

#: Comments, elements without text of the page, and tags. Quotes count only after an equals sign, as
#: in browsers, and only where they are closed.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements inside a line of text; all others begin a block of their own.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening element closes when it is still open beside it.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
CLOSES |= dict.fromkeys("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split(), {"p"})

#: Elements, and words in class, id or role, that mark what is not the article.
APART_TAGS = set("aside button dialog footer form head menu nav select".split())
SIDE_TAGS = {"aside", "dialog", "footer", "nav"}
APART_WORDS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer form masthead menu nav navbar navigation newsletter notice popup promo related replies reply respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
REGION_TAGS = {"article", "main"}
#: Elements whose class tells about the page or the article as a whole, not about their own part.
WHOLE_TAGS = {"html", "body"} | REGION_TAGS

TEXT = "#"
#: Elements nested deeper than this count as part of the one around them.
DEEPEST = 200
#: Below this many pages, more fixed than other text on a page, and more than so many characters,
#: comes from copies of one article and not from a template.
SURE_PAGES = 10
LONG_TEXT = 1000
LONGEST_LIST = 200
SMALL_TABLE = 64 << 20


@lru_cache(maxsize=50_000)
def kind_of(tag: str, attributes: str) -> str:
    """An element's name with the words of its class, id and role, without numbers.

    Where some of them mark what is not the article, only those count: others, such as the name
    of a comment's author, differ from page to page.
    """
    if tag in WHOLE_TAGS:
        return tag
    words = {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[2] or m[3] or m[4] or "").lower()) if w} if attributes else set()
    return " ".join([tag, *sorted(words & APART_WORDS or words)])


@lru_cache(maxsize=50_000)
def is_apart(kind: str, inside: bool, recurs: bool) -> bool:
    """Whether an element is not part of an article; a header inside an article is its heading.

    A word alone says so only of an element that recurs on the pages of its host.
    """
    tag, *words = kind.split(" ")
    return tag in APART_TAGS or tag == "header" and not inside or recurs and not APART_WORDS.isdisjoint(words)


def parse(page: str) -> list:
    """A page's blocks as a tree: [kind, children], with texts as plain strings."""
    root: list = ["", []]
    open_, text, at = [root], [], 0

    def end_text() -> None:
        if text and (joined := " ".join(html.unescape("".join(text)).split())):
            open_[-1][1].append(joined)
        text.clear()

    for m in TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "br":
            text.append(" ")
        if tag in INLINE or tag == "br":
            continue
        end_text()
        if m[2]:
            if any(n[0].split(" ")[0] == tag for n in open_[1:]):
                while open_.pop()[0].split(" ")[0] != tag:
                    pass
            continue
        while len(open_) > 1 and open_[-1][0].split(" ")[0] in CLOSES.get(tag, ()):
            open_.pop()
        node = [kind_of(tag, m[4]), []]
        if len(open_) > DEEPEST:
            node[1] = open_[-1][1]
        else:
            open_[-1][1].append(node)
        if tag not in EMPTY and not m[4].endswith("/"):
            open_.append(node)
    text.append(page[at:])
    end_text()
    return root


# A template item: [kind, pages that have it, may repeat, items inside]. It may be missing when it
# has fewer pages than the template. A text is a slot; fixed texts are kept beside the items.


def folded(items: list) -> list:
    """Neighbours of one kind, all on the same pages, as one repeated group."""
    out: list = []
    for item in items:
        if out and out[-1][0] == item[0]:
            out[-1] = [item[0], max(out[-1][1], item[1]), True, align(out[-1][3], item[3], max)]
        else:
            out.append(item)
    return out


def as_template(node: list) -> list:
    return folded([[TEXT, 1, False, []] if isinstance(c, str) else [c[0], 1, False, as_template(c)] for c in node[1]])


def align(a: list, b: list, pages: Callable[[int, int], int] = add) -> list:
    """The template of two item lists: what both have in the same order, the rest optional."""
    if not a or not b:
        return a or b
    if [x[0] for x in a] == [x[0] for x in b]:
        return [[x[0], pages(x[1], y[1]), x[2] or y[2], align(x[3], y[3], pages)] for x, y in zip(a, b)]
    common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            common[i][j] = common[i + 1][j + 1] + 1 if a[i][0] == b[j][0] else max(common[i + 1][j], common[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            out.append([a[i][0], pages(a[i][1], b[j][1]), a[i][2] or b[j][2], align(a[i][3], b[j][3], pages)])
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and common[i + 1][j] >= common[i][j + 1]:
            out.append(a[i])
            i += 1
        else:
            out.append(b[j])
            j += 1
    out = folded(out)
    if len(out) > LONGEST_LIST:  # no common order: each kind may come anywhere
        out = folded(sorted(([k, n, True, inside] for k, n, _, inside in out), key=lambda x: x[0]))
    return out


def place_in(place: str, kind: str) -> str:
    """Place of an element's texts: the names of the elements around them."""
    return f"{place}/{kind.split(' ')[0]}"


def text_key(place: str, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{place} {text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def text_keys(node: list, place: str = "") -> set[int]:
    """Keys of a page's texts, each with its place."""
    own = {text_key(place, c) for c in node[1] if isinstance(c, str)}
    return own.union(*(text_keys(c, place_in(place, c[0])) for c in node[1] if not isinstance(c, str)))


def by_kind(items: list) -> dict[str, tuple[int, dict]]:
    """Pages and inner items of every kind of element in a template."""
    found: dict[str, tuple[int, list]] = {}
    for kind, pages, _, inside in items:
        most, known = found.get(kind, (0, []))
        found[kind] = max(most, pages), known + inside
    return {kind: (pages, by_kind(inside)) for kind, (pages, inside) in found.items()}


def length(node: list) -> int:
    return sum(len(c) if isinstance(c, str) else length(c) for c in node[1])


def around_article(root: list) -> set[int]:
    """Ids of the elements that hold the article, which no tag or word sets apart.

    The article is what the first h1 heads, and the longest article or main element with others
    of at least half its text. A comment can be an article element too: beside an h1 elsewhere,
    such an element needs half of the page's text. A header around the h1 may be the site's own.
    """
    regions: list[tuple[int, list, tuple]] = []
    heading: list[tuple] = []

    def look(node: list, around: tuple) -> None:
        for child in node[1]:
            if isinstance(child, str):
                continue
            tag = child[0].split(" ")[0]
            if tag in REGION_TAGS:
                regions.append((length(child), child, around))
            elif tag == "h1":
                names = [n[0].split(" ")[0] for n in around]
                if not heading and SIDE_TAGS.isdisjoint(names):
                    heading.append(around[: names.index("header")] if "header" in names else around)
            look(child, (*around, child))

    look(root, ())
    headed = {id(e) for around in heading for e in around}
    least = max([1, *(n for n, _, _ in regions)]) / 2
    page = length(root) / 2 if heading else 0
    return headed.union(*({id(e) for e in around} for n, region, around in regions if n >= least and (n >= page or id(region) in headed)))


def main_text(page: str, template: dict, fixed: frozenset[int], pages: int) -> str:
    """The article's blocks in page order, joined by two line feeds.

    These are all texts in slots that are not set apart by their element. One page alone shows no
    slots, nor do copies of one article: there, an article or main element with text is the region,
    and elsewhere all text counts that is not set apart.
    """
    blocks: list[tuple[str, bool, bool]] = []

    def walk(node: list, known: dict, place: str, inside: bool) -> None:
        for child in node[1]:
            if isinstance(child, str):
                blocks.append((child, inside, text_key(place, child) in fixed))
                continue
            seen, items = known.get(child[0], (0, {}))
            if id(child) in holders or not is_apart(child[0], inside, pages < 2 or seen > 1):
                walk(child, items, place_in(place, child[0]), inside or child[0].split(" ")[0] in REGION_TAGS)

    root = parse(page)
    holders = around_article(root)
    walk(root, template, "", False)
    slots = [text for text, _, framing in blocks if not framing]
    frame = sum(len(text) for text, _, framing in blocks if framing)
    copied = pages < SURE_PAGES and frame > max(LONG_TEXT, sum(map(len, slots)))
    if pages < 2 or copied or not slots:
        slots = [text for text, inside, _ in blocks if inside] or [text for text, _, _ in blocks]
    return "\n\n".join(slots)


def infer_templates(pages: DataFrame) -> DataFrame:
    """host, template (JSON), number of differing pages and keys of the fixed texts, from the
    columns host and html of all pages.

    Every task aligns its own pages first. What the tasks found is merged in two steps, so a host
    that holds a third of all pages brings no more than a few templates to its last step.
    """

    def start():
        def read(hosts: list, ids: list, texts: list) -> dict:
            roots = [parse(t) for t in texts]
            return {"host": hosts, "page": ids, "template": [json.dumps(as_template(r)) for r in roots], "texts": [list(text_keys(r)) for r in roots]}

        return read

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            for host, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                known = found.get(host, [[], 0])
                found[host] = [align(known[0], json.loads(own)), known[1] + 1]
        yield pa.RecordBatch.from_pydict({"host": pa.array(list(found), pa.string()), "template": pa.array([json.dumps(t) for t, _ in found.values()], pa.string()), "pages": pa.array([n for _, n in found.values()], pa.int64())})

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        out: list = []
        for t in sorted(group["template"]):
            out = align(out, json.loads(t))
        return pd.DataFrame({"host": [group["host"].iloc[0]], "template": [json.dumps(out)], "pages": [group["pages"].sum()]})

    read = map_slices(pages.select("host", F.xxhash64("html"), "html"), "host string, page long, template string, texts array<long>", start)
    differing = read.where(F.size("texts") > 0).dropDuplicates(["host", "page"]).checkpoint()
    schema = "host string, template string, pages long"
    first = differing.select("host", "template").mapInArrow(of_partition, schema)
    second = first.groupBy("host", F.pmod(F.xxhash64("template"), F.lit(32))).applyInPandas(merged, schema)
    templates = second.groupBy("host").applyInPandas(merged, schema)

    known = differing.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count("*").alias("n")).where("n > 1")
    fixed = known.join(differing.groupBy("host").agg(F.count("*").alias("pages")), "host").where("2 * n > pages")
    return templates.join(fixed.groupBy("host").agg(F.collect_list("text").alias("fixed")), "host", "left")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """page_id, url and text of every page; a null page counts as empty, an empty one has no text.

    Pages without a url form a host of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host"))
    templates = infer_templates(pages).checkpoint()
    small = (templates.agg(F.sum(F.octet_length("template") + F.octet_length("host") + 8 * F.greatest(F.size("fixed"), F.lit(0)))).first()[0] or 0) <= SMALL_TABLE

    def start():
        @lru_cache(maxsize=1000)
        def read(template: str, fixed: tuple[int, ...]) -> tuple[dict, frozenset[int]]:
            return by_kind(json.loads(template)), frozenset(fixed)

        return lambda ids, urls, texts, templates, fixed, counts: {"page_id": ids, "url": urls, "text": [main_text(p, *read(t or "[]", tuple(f or ())), n or 0) for p, t, f, n in zip(texts, templates, fixed, counts)]}

    joined = pages.join(F.broadcast(templates) if small else templates, "host", "left").select("page_id", "url", "html", "template", "fixed", "pages")
    return map_slices(joined, "page_id long, url string, text string", start)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
