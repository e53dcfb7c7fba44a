"""The main text of web pages, by comparing each page with its neighbours.

Pages of one site share their menus, notices and footers. Pages are sorted by
host and path, and each is compared with the nearest page before it and the
nearest one after it that have another text. The lines of a pair are aligned by
their longest common subsequence, and lines that both pages hold are deleted.
Pages in a row with the same text, such as one page under several query strings,
are compared as one and lose the same lines.

Articles may quote each other, and adverts rotate, so the page's own markup
corrects single lines: a line inside an article element stays even if a neighbour
has it, and a line in a part marked as a menu, form, advert or the like goes even
if no neighbour has it. All other lines stay unless a neighbour shares them,
whether or not the page has an article element.

Nulls: a null page has no text; a page with a null URL has no neighbours. An empty
table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaderwatch.llm.storage import stored

#: A comment, a declaration or a tag. A tag that isn't closed before the next one is text, so no text is scanned again and again.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
#: Elements that start and end a line; cells of a table row stay in one line.
LINES = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
            "form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre section summary table tr ul".split())
SPACED = {"br", "td", "th", "img"}
#: Elements that end at the next line if they aren't closed.
LOOSE = {"p", "li", "dd", "dt", "tr", "option"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Parts of a page that aren't its text, by element and by words in class, id or role.
PARTS = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
            "footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies "
            "share sharing sidebar social sponsor sponsored subscribe widget".split())
#: These hold the title when they stand inside an article.
HEADERS = {"header", "masthead"}
CONTENT = {"article", "main"}

ARTICLE, OTHER, PART = range(3)


def marked(attributes: str, names: set[str]) -> bool:
    """Whether class, id or role has one of the names as a word of its own."""
    return any(w in names for found in MARKS.findall(attributes) for w in re.split(r"[^a-z]+", "".join(found).lower()))


def page_lines(page: str | None) -> list[tuple[str, int]]:
    """The page's lines in order, each ARTICLE, OTHER or in a PART that isn't text."""
    lines: list[tuple[str, int]] = []
    held: list[str] = []
    skipped, depth, inside, at, page = "", 0, 0, 0, page or ""

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            lines.append((text, PART if skipped else ARTICLE if inside else OTHER))
        held.clear()

    while token := TOKEN.search(page, at):
        held.append(page[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        end, name, attributes = bool(token[1]), token[2].lower(), token[3]
        if name in RAW and not end:
            stop = re.compile(f"</{name}[^<>]*+>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
            continue
        if name in SPACED:
            held.append(" ")
        starts_line = name in LINES or name in PARTS
        if starts_line:
            close()
        if skipped:
            if skipped in LOOSE and starts_line and depth == 1 and not (end and name != skipped):
                skipped = ""
            elif name == skipped:
                depth += -1 if end else 1
                skipped = skipped if depth else ""
            if skipped or end:
                continue
        if name in CONTENT and (end or not marked(attributes, {"comment", "reply", "teaser"})):
            inside = max(inside - 1, 0) if end else inside + 1
        elif not end and name not in VOID and name not in ("html", "body") and (
                name in PARTS or marked(attributes, NAMES) or not inside and (name in HEADERS or marked(attributes, HEADERS))):
            if held and not starts_line:
                close()
            skipped, depth = name, 1
    # A tag that the page's end cuts off isn't text.
    cut = re.compile("<[a-zA-Z/!]").search(page, max(at, page.rfind(">") + 1))
    held.append(page[at : cut.start() if cut else len(page)])
    close()
    return lines


def common_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with each start of ``b``, 64 cells at a time."""
    where: dict[int, int] = {}
    for j, x in enumerate(b):
        where[x] = where.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for x in a:
        hit = row & where.get(x, 0)
        row = (row + hit | row - hit) & full
    bits = np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.append(0, np.cumsum(1 - np.unpackbits(bits, bitorder="little")[: len(b)].astype(np.int64)))


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places that make a longest common subsequence, in memory linear in the lines."""
    if not a or not b:
        return []
    if len(a) == 1:
        return [(0, b.index(a[0]))] if a[0] in b else []
    half = len(a) // 2
    cut = int((common_lengths(a[:half], b) + common_lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
    return aligned(a[:half], b[:cut]) + [(i + half, j + cut) for i, j in aligned(a[half:], b[cut:])]


def shared(a: list[int], b: list[int]) -> tuple[set[int], set[int]]:
    """Places of the shared lines in both pages; lines that only one page has are set aside first."""
    known = set(a) & set(b)
    own = [[i for i, x in enumerate(page) if x in known] for page in (a, b)]
    pairs = aligned([a[i] for i in own[0]], [b[j] for j in own[1]])
    return {own[0][i] for i, _ in pairs}, {own[1][j] for _, j in pairs}


def line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each page that may be text, compressed, which is what is moved to bring neighbours together."""
    squeeze = zstandard.ZstdCompressor(level=5)
    for batch in batches:
        packed = [squeeze.compress("\n".join(f"{kind}{text}" for text, kind in page_lines(page) if kind != PART).encode())
                  for page in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in ("page_id", "url", "place")), pa.array(packed, pa.binary())],
                                         names=["page_id", "url", "place", "packed"])


class Run:
    """Pages in a row with the same text, and the lines that they share with the pages beside them."""

    def __init__(self, site: str, lines: list[str]) -> None:
        self.site, self.lines = site, lines
        self.hashes = [int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True) for text in lines]
        self.gone: set[int] = set()
        self.pages: list[tuple] = []

    def output(self, part: int, edge: int) -> Iterator[dict]:
        """``edge``: 1 for the first run of a part, 2 for the last, 3 for the only one. Its first page describes it."""
        for i, (page_id, url, kinds) in enumerate(self.pages):
            told = edge and not i
            yield {"page_id": page_id, "url": url, "lines": self.lines, "kinds": list(kinds), "gone": sorted(self.gone),
                   "part": part, "edge": edge, "site": self.site if told else None, "hashes": self.hashes if told else None}


PAGES = "lines array<string>, kinds array<int>, gone array<int>, part int, edge int, site string, hashes array<long>"


#: Pages in a batch of the comparison's output.
BATCH = 1000


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Run]:
    """The pages of a part, which come in URL order, with copies that follow each other in one run."""
    last = None
    for batch in batches:
        for row in batch.to_pylist():
            packed = zstandard.ZstdDecompressor().decompress(row["packed"]).decode()
            lines = [line for line in packed.split("\n") if line]
            site, texts = (row["place"] or "").partition("/")[0], [line[1:] for line in lines]
            if not last or (last.site, last.lines) != (site, texts):
                if last:
                    yield last
                last = Run(site, texts)
            last.pages.append((row["page_id"], row["url"], bytes(int(line[0]) for line in lines)))
    if last:
        yield last


def compared_pages(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[dict]:
    """Compare each run of a part with the next one."""
    last, edge = None, 1
    for run in runs(batches):
        if last:
            if run.site and run.site == last.site:
                for known, new in zip((last, run), shared(last.hashes, run.hashes)):
                    known.gone |= new
            yield from last.output(part, edge)
            edge = 0
        last = run
    if last:
        yield from last.output(part, edge | 2)


def compare_batches(batches: Iterator[pa.RecordBatch], kinds: pa.Schema) -> Iterator[pa.RecordBatch]:
    pages = compared_pages(batches, TaskContext.get().partitionId())
    while done := list(islice(pages, BATCH)):
        yield pa.RecordBatch.from_pylist(done, kinds)


def edge_lines(pages: DataFrame) -> list[tuple[int, int, list[int]]]:
    """Lines that the outermost runs of each part share with any neighbour: part, edge, places.

    A run that goes on in the next part is one group there too, so both lose what
    either shares. Only line hashes of the outermost runs come to the driver.
    """
    edges = sorted(pages.filter("hashes IS NOT NULL").select("part", "edge", "site", "hashes", "gone").collect())
    gone = [set(e.gone) for e in edges]
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        if a.part == b.part or not a.site or a.site != b.site:
            continue
        if a.hashes == b.hashes:
            gone[i].update(gone[i + 1])
            gone[i + 1] = gone[i]
        else:
            for known, new in zip(gone[i : i + 2], shared(a.hashes, b.hashes)):
                known.update(new)
    return [(e.part, e.edge, sorted(places)) for e, places in zip(edges, gone)]


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and text, its lines joined by empty lines."""
    ids = [pages.schema["page_id"], pages.schema["url"]]
    schema = T.StructType([*ids, *T._parse_datatype_string(PAGES).fields])
    kinds = pa.schema([("page_id", pa_type(ids[0])), ("url", pa_type(ids[1])), ("lines", pa.list_(pa.string())),
                       ("kinds", pa.list_(pa.int32())), ("gone", pa.list_(pa.int32())), ("part", pa.int32()),
                       ("edge", pa.int32()), ("site", pa.string()), ("hashes", pa.list_(pa.int64()))])
    place = F.lower(F.regexp_replace(F.col("url").cast("string"), r"^[a-zA-Z]+://", ""))
    packed = pages.select("page_id", "url", "html", place.alias("place")).mapInArrow(line_batches, T.StructType(
        [*ids, T.StructField("place", T.StringType()), T.StructField("packed", T.BinaryType())]))
    compared = stored(packed.repartitionByRange("place", "page_id").sortWithinPartitions("place", "page_id")
                      .mapInArrow(partial(compare_batches, kinds=kinds), schema), "page-lines", "zstd")
    across = pages.sparkSession.createDataFrame(edge_lines(compared), "part int, edge int, more array<int>")
    numbered = F.arrays_zip("lines", "kinds", F.sequence(F.lit(0), F.size("lines") - 1).alias("places"))
    gone = F.concat("gone", F.coalesce("more", F.array().cast("array<int>")))
    kept = F.filter(numbered, lambda x: (x["kinds"] == ARTICLE) | ~F.array_contains(gone, x["places"]))
    text = F.when(F.size("lines") > 0, F.array_join(F.transform(kept, lambda x: x["lines"]), "\n\n")).otherwise("")
    return compared.join(F.broadcast(across), ["part", "edge"], "left").select("page_id", "url", text.alias("text"))


def pa_type(field: T.StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(field.dataType)
