"""Main text of web pages, found with wrappers inferred per host.

Pages of one host come from few templates. A page's structure is the sequence of
its text slots, each named by the block elements around it. Repeated slots or
groups of slots become one repeated group. The structures of a host are aligned
one after the other: what only some pages have becomes optional, and a text that
differs between pages becomes an open slot, while a text that all pages share stays
part of the template. The result is the host's wrapper, a regular expression without
alternatives. The article reaches from the first to the last open slot outside menus,
adverts and the like. Texts before and after it that all pages share are the template's own,
unless they stand in one element with open slots.

Each task first aligns its own pages to one wrapper per host, and equal wrappers are
merged before those of different tasks are aligned. A host with a third of all pages
therefore never meets in one task."""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SLICE_ROWS, map_rows, read_table, stored

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)(?:>|\Z)", re.DOTALL)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements whose content is not markup; it ends only at their own end tag.
RAW = {"script", "style", "textarea", "noscript", "template", "iframe", "svg", "title", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that an opening tag of the same group ends when the page left them open.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ARTICLE = {"article", "main"}
BOILERPLATE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "object",
                    "fieldset"}
# Words in class, id and role values that name parts around the article: other articles
# and their like, and parts of the page. Page wrappers use the latter for their layout.
OTHER_TEXTS = (r"ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?s?|widgets?|related|recommended|"
               r"comments?|commentlist|replies|respond|disqus")
PAGE_PARTS = (r"banner|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|colophon|sidebar|aside|share|sharing|"
              r"social|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|search|"
              r"pagination|pager|toolbar|contentinfo|complementary|skip|copyright|legal|disclaimer|tags?")
# What may follow such a word in a name: "footer-links" is a footer, "tag-politics" no list of tags.
HOLDERS = (r"areas?|bar|block|body|box|buttons?|cloud|col(?:umn)?|container|content|form|icons?|inner|items?|links?|list|media|"
           r"meta|outer|panel|row|section|slot|text|title|top|unit|wrap(?:per)?")


def naming(words: str) -> re.Pattern:
    """Finds names that end in one of ``words``, but for what holds it."""
    return re.compile(rf"(?:^|[\s_-])(?<!has-)(?<!with-)(?<!no-)(?:{words})(?:[_-]+(?:{HOLDERS}))*[_-]*(?:$|[\s\d])",
                      re.IGNORECASE)


BOILERPLATE_NAMES = naming(f"{OTHER_TEXTS}|{PAGE_PARTS}")
OTHER_ARTICLES = naming(OTHER_TEXTS)
LONGEST_GROUP = 4


def names_of(attributes: str) -> str:
    """The values of class, id and role."""
    return " ".join(value for m in NAMED.findall(attributes) for value in m[1:] if value)


def blocks(page: str) -> list[tuple[str, str]]:
    """The page's text blocks in order as (slot, text). The slot names the open block
    elements from the root, with their class, id and role. Inline tags stay inside a
    block, line breaks are white space, character references are decoded."""
    out: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    text: list[str] = []

    def flush() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        if block:
            out.append(("/".join(label for _, label in stack), block))
        text.clear()

    at = 0
    while match := TOKEN.search(page, at):
        text.append(page[at:match.start()])
        at = match.end()
        tag, names = (match[2] or "").lower(), names_of(match[3] or "")
        if match[0].startswith("<![CDATA["):
            text.append(html.escape(match[0][9:].removesuffix("]]>")))
        elif tag == "br":
            text.append(" ")
        elif not tag:
            continue
        elif match[1]:
            if stack and (stack[-1][0] == tag or tag not in INLINE and any(t == tag for t, _ in stack)):
                flush()
                while stack.pop()[0] != tag:
                    pass
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in INLINE or BOILERPLATE_NAMES.search(names):
            flush()
            while stack and stack[-1][0] in CLOSES.get(tag, ()):
                stack.pop()
            if tag not in VOID and not match[3].endswith("/"):
                label = re.sub(r"[/\s\d]+", " ", names).strip()
                stack.append((tag, f"{tag}.{label}" if label else tag))
    text.append(page[at:])
    flush()
    return out


def block_key(slot: str, text: str) -> str:
    """A short key of a text in a slot."""
    from xxhash import xxh64_hexdigest
    return xxh64_hexdigest(f"{slot}\n{text}".encode("utf-8", "replace"))


def structure(found: list[tuple[str, str]]) -> list[tuple]:
    """A page's wrapper: groups ``(slots, repeated, optional, texts)``. ``texts`` are the
    keys of the group's blocks, and None for open slots."""
    slots, out, at = [slot for slot, _ in found], [], 0
    while at < len(slots):
        for size in range(1, LONGEST_GROUP + 1):
            unit, end = slots[at:at + size], at + size
            while slots[end:end + size] == unit:
                end += size
            if end > at + size:
                break
        else:
            unit, end = slots[at:at + 1], at + 1
        out.append((tuple(unit), end > at + len(unit), False, [block_key(*block) for block in found[at:end]]))
        at = end
    return out


def align(one: list[tuple], other: list[tuple]) -> list[tuple]:
    """The wrapper of the pages of two wrappers. Groups that both have stay, repeated
    if either repeats; the others become optional. Texts that differ become open."""
    if one == other:
        return one
    out: list[tuple] = []
    units = [[group[0] for group in wrapper] for wrapper in (one, other)]
    for kind, a, b, c, d in SequenceMatcher(None, *units, autojunk=False).get_opcodes():
        if kind == "equal":
            groups = [(x[0], x[1] or y[1], x[2] or y[2], x[3] if x[3] == y[3] else None)
                      for x, y in zip(one[a:b], other[c:d])]
        else:
            groups = [(x[0], x[1], True, None) for x in one[a:b] + other[c:d]]
        for group in groups:
            if out and out[-1][0] == group[0]:
                out[-1] = (group[0], True, out[-1][2] and group[2], None)
            else:
                out.append(group)
    return out


def is_boilerplate(slot: str) -> bool:
    """Whether a slot lies in a part that surrounds articles. An article's own header
    holds its headline and counts as article. Names of an article or main element don't
    count, and of those around it only the ones for other articles."""
    inside, labels = False, [label.partition(".") for label in slot.split("/")]
    innermost = max((i for i, label in enumerate(labels) if label[0] in ARTICLE), default=-1)
    for i, (tag, _, names) in enumerate(labels):
        if inside:
            names = re.sub(r"header", "", names)
        if (tag in BOILERPLATE_TAGS and not (inside and tag == "header")
                or tag not in ("html", "body", *ARTICLE)
                and (OTHER_ARTICLES if i < innermost else BOILERPLATE_NAMES).search(names)):
            return True
        inside = inside or tag in ARTICLE
    return False


def in_article(slot: str) -> bool:
    """Whether a slot lies in an article or main element."""
    return any(label.partition(".")[0] in ARTICLE for label in slot.split("/"))


def container(slot: str) -> str:
    """The element around a slot's own."""
    return slot.rpartition("/")[0]


def article_slots(wrapper: list[tuple]) -> tuple[list[str], list[str]]:
    """The wrapper's slots outside boilerplate, and the keys of the template's own blocks in
    them: those that all pages share, before the first or after the last open slot. What
    stands in one element with open slots, or in an article or main element, is never the
    template's. Without open slots there is no telling, and nothing is."""
    slots = {slot for group in wrapper for slot in group[0] if not is_boilerplate(slot)}
    groups = [group for group in wrapper if slots.intersection(group[0])]
    opened = [i for i, group in enumerate(groups) if group[3] is None]
    around = groups[:opened[0]] + groups[opened[-1] + 1:] if opened else []
    shared = {container(slot) for i in opened for slot in groups[i][0]}
    return sorted(slots), sorted({key for group in around for key in group[3]
                                  if not any(in_article(slot) or container(slot) in shared for slot in group[0])})


def article_text(page: str, slots: set[str], fixed: set[str]) -> str:
    """The page's blocks in article slots but the template's own, joined by blanks. Where
    some of them lie in an article or main element, only those count."""
    found = [(slot, text) for slot, text in blocks(page)
             if slot in slots and not (fixed and block_key(slot, text) in fixed)]
    marked = [text for slot, text in found if in_article(slot)]
    return " ".join(marked or [text for _, text in found])


def with_host(pages: DataFrame) -> DataFrame:
    """Page id, URL, content (NULL as empty) and host ("" where the URL has none)."""
    url = F.col("url").cast("string")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), host.alias("host"))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of every host over all of its pages, as JSON, with its article slots."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, tuple[list[tuple], int]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS).to_pydict()
                for host, page in zip(rows["host"], rows["html"]):
                    new = structure(blocks(page))
                    old, n = wrappers.get(host, (new, 0))
                    wrappers[host] = align(old, new), n + 1
        yield pa.RecordBatch.from_pydict({
            "host": pa.array(wrappers, pa.string()),
            "wrapper": pa.array([json.dumps(w) for w, _ in wrappers.values()], pa.string()),
            "pages": pa.array([n for _, n in wrappers.values()], pa.int64())})

    def per_host(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[tuple] | None = None
        for text in sorted(rows["wrapper"]):
            groups = [(tuple(slots), *rest) for slots, *rest in json.loads(text)]
            wrapper = groups if wrapper is None else align(wrapper, groups)
        n = int(rows["pages"].sum())
        slots, fixed = article_slots(wrapper)
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(wrapper)], "pages": [n],
                             "slots": [slots], "fixed": [fixed]})

    partial = with_host(pages).select("host", "html").mapInArrow(per_task, "host string, wrapper string, pages long")
    distinct = partial.groupBy("host", "wrapper").agg(F.sum("pages").alias("pages"))
    return distinct.groupBy("host").applyInPandas(
        per_host, "host string, wrapper string, pages long, slots array<string>, fixed array<string>")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` (empty if there is
    none, and for NULL or empty pages) and ``n_chars``, its code points. Every input row
    gives one row."""
    wrappers = stored(host_wrappers(pages), "wrappers").select("host", "slots", "fixed")

    def start():
        known: dict[tuple, set[str]] = {}

        def step(rows: dict) -> dict:
            texts = []
            for page, slots, fixed in zip(rows["html"], rows["slots"], rows["fixed"]):
                key = tuple(slots or ())
                texts.append(article_text(page, known.setdefault(key, set(key)), set(fixed or ())))
            return {"page_id": rows["page_id"], "url": rows["url"], "text": texts,
                    "n_chars": list(map(len, texts))}
        return step

    return map_rows(with_host(pages).join(wrappers, "host", "left"),
                    "page_id long, url string, text string, n_chars long", start)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
