"""Extract the main text of web pages with wrappers inferred from pages of the same host.

A page is a tree of elements, each with a stream of tags and text slots.  Streams of the same element
on a host's pages are aligned again and again: neighbouring repeats fold into repeated groups, what
only some pages have becomes optional, and what comes in varying order becomes one repeated group.
The result is a union-free regular expression for every element, the host's wrapper, whose text
slots carry what all its pages put there.  From that each slot is kept as main text or not.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfact.operators.lineage import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Names such as "has-sidebar" and "comments-open" tell what else a page has, not what the element is.
_HAS_NAME = re.compile(r"(?<!\S)(?:(?:has|with|without|no)[-_]\S*|\S*[-_](?:free|open|closed|enabled|disabled)(?!\S))",
                       re.I)
_SPLIT_NAME = re.compile(r"[^a-z]+|(?<=[a-z])(?=[A-Z])")

# Elements inside a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                   "mark meter output picture q s samp small span strike strong sub sup time tt u var "
                   "wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text, and words of a class, id or role that often say the same.
ASIDE = frozenset("nav header footer aside head menu dialog button select option".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr header menu masthead nav "
    "navbar navigation newsletter notice notices notification pagination popup promo promotion "
    "related respond search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split())
MAIN = frozenset(("article", "main"))
# Names of what others wrote: next to any text of the page's own, this is never main text.
FOREIGN_NAMES = frozenset("ad ads advert advertisement adverts comment comments disqus promo promotion respond "
                          "sponsor sponsored".split())
# Paragraphs close one another, as do list items and cells, when their end tag is left out.
_CLOSED_BY_NEXT = {name: group for group in (
    frozenset(("p",)), frozenset(("li",)), frozenset(("dt", "dd")), frozenset(("tr",)),
    frozenset(("td", "th")), frozenset(("option",))) for name in group}


# Elements that are text of the container around them.
_TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table thead tbody tfoot tr "
                           "th td caption figure figcaption".split())
_HEADING = re.compile(r"(?:^|/)h[1-6](?:\.[^/]*)?$")
_PARAGRAPH = re.compile(r"(?:^|/)(?:p|pre|blockquote)(?:\.[^/]*)?(?:/|$)")
_REPEATS = re.compile(r"(.{1,24}?)\1+", re.S)
# Groups that the partial wrappers of a host are joined in first.
MERGE_PARTS = 64
# Elements inside one another; as in browsers, deeper ones count as neighbours.
MOST_DEPTH = 200
TEXT = "#"


def _step(tag: str, attributes: str) -> str:
    """A path step: the tag, with the words of its class, id and role."""
    if not attributes or "=" not in attributes:
        return tag
    words = {w.lower() for m in _NAMES.finditer(attributes)
             for w in _SPLIT_NAME.split(_HAS_NAME.sub("", m[1] or m[2] or m[3] or "")) if w}
    return ".".join([tag, *sorted(words)]) if words else tag


def read_page(source: str | None) -> tuple[dict[str, set[tuple]], list[tuple[str, str, int]]]:
    """A page's streams by element and its blocks: the slot, the text and its characters in links.

    Elements and slots are named by the path of open elements.  Character references are decoded and
    white space becomes one space.  Markup that is not closed, or closed twice, is tolerated.
    """
    source = source or ""
    # Of each open element: its tag, its path, and the tags and text slots in it.
    stack: list[tuple[str, str, list[str]]] = [("", "", [])]
    streams: dict[str, set[tuple]] = {}
    names: dict[str, str] = {}
    blocks: list[tuple[str, str, int]] = []
    parts: list[str] = []
    links, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1][1], text, links))
            stack[-1][2].append(TEXT)
        parts.clear()
        links = 0

    def leave(depth: int) -> None:
        while len(stack) > depth:
            _, path, inside = stack.pop()
            streams.setdefault(path, set()).add(_folded(tuple(inside)))

    for token in _TOKEN.finditer(source):
        if token.start() > at:
            parts.append(source[at:token.start()])
            links += in_link * (token.start() - at)
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not token[2]
            continue
        close()
        in_link = False
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    leave(depth)
                    break
            continue
        if tag in VOID or token[4].endswith("/"):
            continue
        if stack[-1][0] in _CLOSED_BY_NEXT.get(tag, ()):
            leave(len(stack) - 1)
        leave(MOST_DEPTH)
        step = _step(tag, token[4])
        path = f"{stack[-1][1]}/{step}" if len(stack) > 1 else step
        stack[-1][2].append(step)
        stack.append((tag, names.setdefault(path, path), []))
    parts.append(source[at:])
    close()
    leave(0)
    return streams, blocks


@lru_cache(1 << 14)
def _folded(stream: tuple[str, ...]) -> tuple:
    return folded(stream)


def folded(stream: Sequence[str]) -> tuple:
    """A stream with neighbouring repeats folded into groups, the innermost first.

    The result's nodes are tokens and tuples; a tuple is a group that may repeat.
    """
    nodes: list = []
    signs: dict = {}

    def sign(node) -> str:
        if node not in signs:
            signs[node] = chr(len(nodes))
            nodes.append(node)
        return signs[node]

    def group(repeats: re.Match) -> str:
        inner = tuple(nodes[ord(c)] for c in repeats[1])
        return repeats[1] if len(inner) == 1 and isinstance(inner[0], tuple) else sign(inner)

    text, before = "".join(map(sign, stream)), None
    while text != before:
        text, before = _REPEATS.sub(group, text), text
    return tuple(nodes[ord(c)] for c in text)


def _lifted(pattern: tuple, groups: set[tuple]) -> list[tuple]:
    """A pattern where what matches one of the other side's repeated groups once is that group."""
    out, at = [], 0
    while at < len(pattern):
        for group in groups:
            part = pattern[at:at + len(group)]
            if tuple(node for node, _ in part) == group:
                out.append((group, all(optional for _, optional in part)))
                at += len(group)
                break
        else:
            out.append(pattern[at])
            at += 1
    return out


def aligned(a: tuple, b: tuple) -> tuple:
    """The pattern of pairs (node, optional) for all that ``a`` or ``b`` matches.

    What only one of them has becomes optional.
    """
    if a == b:
        return a
    groups = [{node for node, _ in side if isinstance(node, tuple)} for side in (a, b)]
    left, right = _lifted(a, groups[1]), _lifted(b, groups[0])
    out: list[tuple] = []
    for what, a1, a2, b1, b2 in SequenceMatcher(
            None, [n for n, _ in left], [n for n, _ in right], autojunk=False).get_opcodes():
        if what == "equal":
            out += [(x[0], x[1] or y[1]) for x, y in zip(left[a1:a2], right[b1:b2])]
        else:
            out += [(node, True) for node, _ in left[a1:a2] + right[b1:b2]]
    return tuple(out)


def settled(pattern: tuple) -> tuple:
    """A pattern where no token is in two places: all between them becomes one repeated group.

    What comes in varying order is thus matched whatever the order, and a pattern never has more
    nodes than there are different tokens.
    """
    first: dict[str, int] = {}
    last: dict[str, int] = {}
    for n, (node, _) in enumerate(pattern):
        for token in _tokens((node,)):
            first.setdefault(token, n)
            last[token] = n
    out, at = [], 0
    while at < len(pattern):
        end = n = at
        while n <= end:
            end = max([end, *(last[token] for token in _tokens((pattern[n][0],)))])
            n += 1
        if end == at:
            out.append(pattern[at])
        else:
            part = pattern[at:end + 1]
            out.append((tuple(dict.fromkeys(_tokens(node for node, _ in part))), all(o for _, o in part)))
        at = end + 1
    return tuple(out)


@lru_cache(1 << 14)
def _in_aside(slot: str) -> bool:
    return any(step.partition(".")[0] in ASIDE for step in slot.split("/"))


def _container(slot: str) -> str:
    """The path of the element that a slot's paragraph, heading, list or table stands in."""
    steps = slot.split("/")
    while steps and steps[-1].partition(".")[0] in _TEXT_ELEMENTS:
        steps.pop()
    return "/".join(steps)


class Wrapper:
    """A host's pattern for each element and, by text slot, what its pages hold there."""

    def __init__(self) -> None:
        self.patterns: dict[str, tuple] = {}
        # By slot: blocks, characters, characters in links, a checksum of one text, whether it
        # varies, a checksum of one page, whether pages of other content have it too.
        self.slots: dict[str, list] = {}
        self._seen: set[int] = set()

    def add_page(self, streams: dict[str, set[tuple]], blocks: list[tuple[str, str, int]]) -> None:
        for path, found in streams.items():
            for stream in found:
                sign = hash((path, stream))
                if sign not in self._seen:
                    self._seen.add(sign)
                    self._align(path, tuple((node, False) for node in stream))
        page = 0
        for slot, text, _ in blocks:
            if not _in_aside(slot):
                page = crc32(f"{slot}\n{text}\n".encode(), page)
        for slot, text, links in blocks:
            self._fill(slot, [1, len(text), min(links, len(text)), crc32(text.encode()), False,
                              page, False])

    def add(self, other: str) -> None:
        """Take in a wrapper of other pages, as ``dump`` wrote it."""
        patterns, slots = json.loads(other)
        for path, pattern in patterns.items():
            self._align(path, tuple((_frozen(node), optional) for node, optional in pattern))
        for slot, found in slots.items():
            self._fill(slot, found)

    def dump(self) -> str:
        return json.dumps([self.patterns, self.slots], ensure_ascii=False)

    def _align(self, path: str, pattern: tuple) -> None:
        held = self.patterns.get(path)
        self.patterns[path] = settled(pattern if held is None else aligned(held, pattern))

    def _text_slots(self) -> Iterator[str]:
        """All text slots in the order of the patterns."""
        todo = [""]
        while todo:
            path = todo.pop()
            if path.endswith(TEXT):
                yield path[:-1]
                continue
            inside = dict.fromkeys(_tokens(node for node, _ in self.patterns.get(path, ())))
            todo += [path + TEXT if token == TEXT else f"{path}/{token}" if path else token
                     for token in reversed(inside)]

    def _fill(self, slot: str, found: list) -> None:
        held = self.slots.setdefault(slot, found)
        if held is not found:
            held[4] = held[4] or found[4] or held[3] != found[3]
            held[6] = held[6] or found[6] or held[5] != found[5]
            for n in range(3):
                held[n] += found[n]

    def main_slots(self) -> tuple[list[str], list[str]]:
        """Slots of the main text: inside an article or main element, and elsewhere.

        Neither has slots below elements that stand for menus and the like; what names say is
        judged page by page, see ``main_text``.  Elsewhere, a slot that is mostly links belongs to
        a menu, and text that is the same on pages of different content to the template, unless
        its container also has text that varies, as below a heading that all articles share.
        """
        inside, elsewhere = [], []
        varying = {_container(slot) for slot, (_, size, links, _, varies, *_) in self.slots.items()
                   if varies and 2 * links <= size and not _in_aside(slot)}
        for slot in self._text_slots():
            if _in_aside(slot):
                continue
            steps = [step.split(".") for step in slot.split("/")]
            _, size, links, _, varies, _, shared = self.slots[slot]
            if any(tag in MAIN or "main" in names for tag, *names in steps):
                inside.append(slot)
            elif (varies or not shared or _container(slot) in varying) and 2 * links <= size:
                elsewhere.append(slot)
        return inside, elsewhere


@lru_cache(1 << 14)
def _doubtful(slot: str) -> tuple[str, ...]:
    """The paths of forms and of elements with an aside name above a slot, the outermost first."""
    steps = slot.split("/")
    return tuple("/".join(steps[:n]) for n, (tag, *names) in enumerate(
        (step.split(".") for step in steps), 1)
        if tag == "form" or tag not in ("html", "body") and ASIDE_NAMES.intersection(names))


def _without_asides(blocks: dict[int, tuple[str, str]]) -> dict[int, tuple[str, str]]:
    """Blocks (slot, text) but for those in forms and named elements with other text outside.

    Adverts and comments go beside any other text, however short; for other names this has to be a
    paragraph, unless the element has none itself.  Headings alone are no other text.  Where there
    is none, the largest element is the main text's, whatever its name; then those in it are judged.
    """
    size: Counter[str] = Counter()
    for slot, text in blocks.values():
        size[slot] += len(text)
    doubts = {slot: _doubtful(slot) for slot in size}
    while any(doubts.values()):
        outside = [slot for slot, above in doubts.items() if not above and not _HEADING.search(slot)]
        has_paragraph = any(map(_PARAGRAPH.search, outside))
        held: dict[str, list[str]] = {}
        for slot, above in doubts.items():
            if above:
                held.setdefault(above[0], []).append(slot)
        foreign = {name: not FOREIGN_NAMES.isdisjoint(name.rpartition("/")[2].split(".")[1:]) for name in held}
        asides = {name for name, slots in held.items() if has_paragraph or outside and (
            foreign[name] or not any(_PARAGRAPH.search(slot[len(name):]) for slot in slots))}
        if asides:
            doubts = {slot: above for slot, above in doubts.items() if not above or above[0] not in asides}
        else:
            main = max(held, key=lambda name: (not foreign[name], sum(size[slot] for slot in held[name])))
            doubts |= {slot: doubts[slot][1:] for slot in held[main]}
    return {n: block for n, block in blocks.items() if block[0] in doubts}


def main_text(blocks: list[tuple[str, str, int]], inside: set[str], elsewhere: set[str]) -> str:
    """A page's main text, given its host's slots of main text.

    Text in an article or main element goes first, also below an aside name.  Only if such a name
    sets all of it apart from the page's other text, as with teasers of related articles, both stay.
    """
    articles, others = (_without_asides({n: (slot, text) for n, (slot, text, _) in enumerate(blocks)
                                         if slot in chosen}) for chosen in (inside, elsewhere))
    rest = {slot + "/" for slot, _ in others.values()}
    if all(any(not any(slot.startswith(above + "/") for slot in rest) for above in _doubtful(own))
           for own in {slot for slot, _ in articles.values()}):
        articles |= others
    return " ".join(articles[n][1] for n in sorted(articles))


def _frozen(node):
    return tuple(map(_frozen, node)) if isinstance(node, list) else node


def _tokens(nodes) -> Iterator[str]:
    for node in nodes:
        if isinstance(node, tuple):
            yield from _tokens(node)
        else:
            yield node


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of every host of (host, html), as host and wrapper.

    Each task aligns its own pages of a host; these wrappers are then aligned with one another in
    two steps, so a host with a third of all pages never meets in one task.
    """

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts: dict[str, Wrapper] = {}
        for batch in batches:
            for host, source in zip(batch.column(0), batch.column(1)):
                hosts.setdefault(host.as_py(), Wrapper()).add_page(*read_page(source.as_py()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()),
             pa.array([w.dump() for w in hosts.values()], pa.string())], ["host", "wrapper"])

    def join(table: pa.Table) -> pa.Table:
        whole = Wrapper()
        for other in sorted(table["wrapper"].to_pylist()):
            whole.add(other)
        return table.slice(0, 1).set_column(table.schema.get_field_index("wrapper"), "wrapper",
                                            pa.array([whole.dump()], pa.string()))

    partial = (pages.select("host", "html").mapInArrow(infer, "host string, wrapper string")
               .withColumn("part", F.spark_partition_id() % MERGE_PARTS))
    return (partial.groupBy("host", "part").applyInArrow(join, partial.schema)
            .groupBy("host").applyInArrow(join, partial.schema).drop("part"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of (page_id, url, html): page_id, url, text and n_chars.

    Blocks follow page order with one space between.  A page that has no text in its host's
    article slots gives that of the host's other content slots.  A null or empty page has an
    empty text; pages without a readable host share one wrapper.  Other columns are left out.
    """
    rows = pages.select("page_id", "url", "html").withColumn(
        "host", F.coalesce(F.lower(F.regexp_extract(
            "url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("")))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                wrapper = Wrapper()
                wrapper.add(text)
                found.append(wrapper.main_slots())
            slots = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], slots),
                 pa.array([f[1] for f in found], slots)], ["host", "inside", "elsewhere"])

    slots = materialize(infer_wrappers(rows).mapInArrow(
        choose, "host string, inside array<string>, elsewhere array<string>"), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, inside, elsewhere in zip(*batch.columns[2:]):
                texts.append(main_text(read_page(source.as_py())[1], set(inside.as_py() or ()),
                                       set(elsewhere.as_py() or ())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    key = pages.schema["page_id"].dataType.simpleString()
    return (rows.join(slots, "host", "left")
            .select("page_id", "url", "html", "inside", "elsewhere")
            .mapInArrow(extract, f"page_id {key}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
