"""Extract the main text of web pages with wrappers inferred from each host's pages.

A wrapper is a regular expression without unions over the elements of a
host's pages.  It starts as one page's token stream.  Aligning it with the
next page turns elements that only one of them has into optional groups,
runs of like elements into repeated groups, and differing texts into slots.
Aligning two wrappers works the same way, so each task infers wrappers from
the pages it reads and only those, one for each task and host, meet.

Every group of the finished wrapper counts how much text its slots hold.  The
part whose slots vary most between pages is the main region: the article
elements if they hold most of the varying text, else what is left when
headers around it and repeated records after it, as reader comments are, are
taken away.  A page's text is what it has in the slots of that region, without
texts that all pages share.  Names of elements and classes only say which
varying parts are menus, adverts, forms and the like.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import defaultdict
from collections.abc import Generator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.url_rules import host_and_path
from blotter.llm.words import slices
from blotter.session import store_rows
from blotter.sources.tables import read_input

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title template noscript iframe".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Open elements that the start of another one of the named kinds ends.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that such a start doesn't reach out of.
LISTS = ("ul", "ol", "dl", "table")
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that group blocks of text.
CONTAINERS = set("article body center dd div form html li main section table tbody td tr".split())
#: Elements that never hold a page's own text, by name and by class or id.
APART = set("aside button dialog footer head label legend menu nav select svg".split())
#: A name counts if nothing but these words makes it up: share-buttons does, share-price doesn't.
APART_WORDS = ("ads? advert advertisements? advertising banner breadcrumbs? comments? consent cookies? disclaimer footer menu nav navbar navigation newsletter "
               "notices? popup promo related replies share sidebar social sponsor sponsored subscribe")
PLACE_WORDS = ("area articles? bar block bottom box buttons? container content form group icons? inner items? left legal links? list main overlay page posts? "
               "primary right secondary section site slot top widget wrap wrapper [0-9]+")


def _names(words: str) -> re.Pattern:
    """Names made up of these words, with words for places around them."""
    word, place = "|".join(words.split()), "|".join(PLACE_WORDS.split())
    return re.compile(rf"(?:(?:{place})[-_])*(?:{word})(?:[-_](?:{word}|{place}))*", re.I)


APART_NAMES, HEADER_NAMES = _names(APART_WORDS), _names("header masthead")
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def key_of(tag: str, attributes: str) -> str:
    """An element's name and classes, numbers in them as 0; ids, which differ from page to page, only if they tell what it is."""
    names = []
    for kind, *values in NAMES.findall(attributes) if "=" in attributes else ():
        for name in "".join(values).split():
            if kind.lower() == "class" or APART_NAMES.fullmatch(name) or HEADER_NAMES.fullmatch(name):
                names.append(re.sub("[0-9]+", "0", name))
    return " ".join([tag, *names])


class Element:
    """An element of a page: its name, its key with classes, and its texts and elements in order."""

    __slots__ = ("tag", "key", "content")

    def __init__(self, tag: str, key: str):
        self.tag, self.key, self.content = tag, key, []


def parse(page: str) -> Element:
    """Read a token stream into nested elements, as browsers do with missing end tags."""
    root = Element("body", "body")
    stack, at = [root], 0
    places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each name in the stack
    blocks: list[int] = []

    def innermost(names) -> int:
        return max((places[name][-1] for name in names if places[name]), default=0)

    def close(names, inline: bool) -> None:
        """End the innermost open element of these names; an inline end reaches no further than its block."""
        k = innermost(names)
        if not k or inline and blocks and blocks[-1] > k:
            return
        while len(stack) > k:
            tag = stack.pop().tag
            places[tag].pop()
            if tag in BLOCKS:
                blocks.pop()

    while token := TOKEN.search(page, at):
        if token.start() > at:
            stack[-1].content.append(page[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            close({tag}, tag not in BLOCKS)
            continue
        if tag in BLOCKS:
            close({"p"}, True) if tag not in SIBLINGS else close(SIBLINGS[tag], False) if innermost(SIBLINGS[tag]) > innermost(LISTS) else None
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        element = Element(tag, key_of(tag, token[3]))
        stack[-1].content.append(element)
        if tag not in VOID:
            places[tag].append(len(stack))
            if tag in BLOCKS:
                blocks.append(len(stack))
            stack.append(element)
    stack[-1].content.append(page[at:])
    return root


# A wrapper's group is [key, optional, repeated, slot, characters, groups]; slot is None without text, True for texts that differ, or
# [texts, pages]: hashes of the texts that every page so far has there, and of different pages, as many as it takes to tell.

#: Different pages that must share a text before it counts as the host's and not as theirs: on pages without an article, and in articles.
SHARED_BY, SHARED_BY_ARTICLES = 2, 4
#: A slot with more different texts than this counts as varying.
TEXTS_HELD = 200


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=6).digest())


def text_of(element: Element) -> str:
    """An element's own text, without that of elements in it."""
    return " ".join(x.strip() for x in element.content if isinstance(x, str) and not x.isspace() and x)


def is_apart(key: str) -> bool:
    """Whether an element's name, class or id says that it holds no text of an article."""
    tag, *names = key.split(" ")
    return tag in APART or tag not in HEADINGS and tag != "p" and any(APART_NAMES.fullmatch(x) for x in names)


def is_header(key: str) -> bool:
    tag, *names = key.split(" ")
    return tag == "header" or tag not in HEADINGS and any(HEADER_NAMES.fullmatch(x) for x in names)


def page_hash(page: Element) -> int:
    """Hash of a page's texts outside menus and the like, so that copies count as one page whatever surrounds them."""
    texts, left = [], [page]
    while left:
        part = left.pop()
        if isinstance(part, str):
            texts += part.split()
        elif not is_apart(part.key):
            left += reversed(part.content)
    return _hash(" ".join(texts))


def _finish(steps: Generator):
    """The result of a generator that yields the generators whose results it needs, however deep they nest."""
    waiting, result = [steps], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as end:
            waiting.pop()
            result = end.value
    return result


def _fold(groups: list) -> Generator:
    """Turn runs of one to three like groups, repeated side by side, into repeated groups."""
    for period in (1, 2, 3):
        out: list = []
        for group in groups:
            out.append(group)
            if len(out) >= 2 * period and all(out[-k][0] == out[-k - period][0] for k in range(1, period + 1)):
                last = [out.pop() for _ in range(period)][::-1]
                for k, twin in enumerate(last, -period):
                    out[k] = yield _merge(out[k], twin)
                    out[k][2] = True
        groups = out
    return groups


def _group_of(element: Element, page: int) -> Generator:
    text = text_of(element)
    groups = []
    for part in element.content:
        if isinstance(part, Element):
            groups.append((yield _group_of(part, page)))
    return [element.key, False, False, [[_hash(text)], [page]] if text else None, len(text), (yield _fold(groups)) if len(groups) > 1 else groups]


def group_of(element: Element, page: int) -> list:
    """The wrapper of an element of the page with this hash."""
    return _finish(_group_of(element, page))


def _unite_slots(a: list | bool | None, b: list | bool | None) -> list | bool | None:
    if isinstance(a, list) and isinstance(b, list):
        if a[0] == b[0]:
            return a if a[1] == b[1] else [a[0], sorted({*a[1], *b[1]})[:SHARED_BY_ARTICLES]]
        texts = sorted({*a[0], *b[0]})
        if a[1] == b[1] and len(texts) <= TEXTS_HELD:  # side by side on the same pages
            return [texts, a[1]]
    return None if a is b is None else True


def _align(a: list, b: list) -> Generator:
    """Align two sequences of groups on their longest common subsequence; what only one has is optional."""
    out: list = []
    if [x[0] for x in a] == [x[0] for x in b]:
        for x, y in zip(a, b):
            out.append((yield _merge(x, y)))
        return out
    common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for k in range(len(b) - 1, -1, -1):
            common[i][k] = common[i + 1][k + 1] + 1 if a[i][0] == b[k][0] else max(common[i + 1][k], common[i][k + 1])
    i, k = 0, 0
    while i < len(a) or k < len(b):
        if i < len(a) and k < len(b) and a[i][0] == b[k][0]:
            out.append((yield _merge(a[i], b[k])))
            i, k = i + 1, k + 1
        elif k == len(b) or (i < len(a) and common[i + 1][k] >= common[i][k + 1]):
            out.append([a[i][0], True, *a[i][2:]])
            i += 1
        else:
            out.append([b[k][0], True, *b[k][2:]])
            k += 1
    return (yield _fold(out))


def _merge(a: list, b: list) -> Generator:
    return [a[0], a[1] or b[1], a[2] or b[2], _unite_slots(a[3], b[3]), a[4] + b[4], (yield _align(a[5], b[5])) if a[5] or b[5] else []]


def merge(a: list, b: list) -> list:
    """The least general group that matches what either group matches."""
    return _finish(_merge(a, b))


def to_json(wrapper: list) -> str:
    """A wrapper as a flat list: every group with the number of its groups, which follow it."""
    flat, left = [], [wrapper]
    while left:
        *group, groups = left.pop()
        flat.append([*group, len(groups)])
        left += reversed(groups)
    return json.dumps(flat)


def from_json(text: str) -> list:
    """The wrapper that :func:`to_json` has written."""
    done: list = []
    for *group, n in reversed(json.loads(text)):
        groups = [done.pop() for _ in range(n)]
        done.append([*group, groups])
    return done[0]


class Part:
    """A group of a finished wrapper: whether pages' own texts can lie in it, and hashes of the texts that all pages share."""

    __slots__ = ("key", "skipped", "region", "heading", "shared", "parts")

    def __init__(self, key: str, skipped: bool, region: bool, heading: bool, shared: set[int]):
        self.key, self.skipped, self.region, self.heading, self.shared, self.parts = key, skipped, region, heading, shared, []


def settle(wrapper: list) -> Part:
    """Find the main region of a finished wrapper, and decide which of its groups hold pages' own texts."""
    flat, above, first = [wrapper], [0], []
    for k, group in enumerate(flat):  # the list grows: groups come after the one that holds them
        first.append(len(flat))
        flat += group[5]
        above += [k] * len(group[5])
    tags = [group[0].partition(" ")[0] for group in flat]
    skipped = [is_apart(group[0]) for group in flat]

    def is_shared(k: int, in_article: bool) -> bool:
        """Lists take more pages than single texts, and those in articles are the articles' own."""
        if not isinstance(flat[k][3], list):
            return False
        texts, pages = flat[k][3]
        return len(pages) >= (SHARED_BY if len(texts) == 1 and not in_article else SHARED_BY_ARTICLES) and (len(texts) == 1 or not in_article)

    def inner(k: int) -> list[int]:
        return [i for i in range(first[k], first[k] + len(flat[k][5])) if not skipped[i]]

    own = [0 if is_shared(k, False) else group[4] for k, group in enumerate(flat)]
    varying = own[:]
    for k in range(len(flat) - 1, 0, -1):
        if not skipped[k]:
            varying[above[k]] += varying[k]
    for k, tag in enumerate(tags):  # some sites put whole pages into a form
        skipped[k] = skipped[k] or tag == "form" and 2 * varying[k] < varying[0]

    hidden, inside, articles = skipped[:], [False] * len(flat), []
    for k in range(1, len(flat)):
        hidden[k] = hidden[k] or hidden[above[k]]
        inside[k] = inside[above[k]]
        if tags[k] in MAIN and not hidden[k] and not inside[k]:
            inside[k] = True
            articles.append(k)
    if not articles or 2 * sum(varying[k] for k in articles) < varying[0]:
        inside = [False] * len(flat)
        _skip_surroundings(flat, tags, skipped, own, varying, inner)

    parts: list[Part] = []
    for k, group in enumerate(flat):
        heading = inside[k] and (tags[k] in HEADINGS or parts[above[k]].heading)
        parts.append(Part(group[0], skipped[k], inside[k], heading, set(group[3][0]) if is_shared(k, inside[k]) else set()))
        if k:
            parts[above[k]].parts.append(parts[k])
    return parts[0]


def _skip_surroundings(flat: list, tags: list, skipped: list, own: list, varying: list, inner) -> None:
    """Go down to the container that holds most of the varying text; skip headers around it and repeated records after it."""

    def has_records(k: int) -> bool:
        for i in (k, *inner(k)):
            fields = [x for x in inner(i) if varying[x]]
            if flat[i][2] and tags[i] in CONTAINERS and len(fields) > 1 and any(tags[x] in BLOCKS for x in fields) and not any(tags[x] in HEADINGS for x in fields):
                return True
        return False

    at = 0
    while groups := inner(at):
        best = max(groups, key=varying.__getitem__)
        if flat[best][2] or tags[best] not in CONTAINERS or 2 * varying[best] <= varying[at] or 2 * own[best] > varying[best]:
            break
        for k in groups:
            skipped[k] = k != best and (is_header(flat[k][0]) or k > best and has_records(k))
        at = best
    if tags[at] in ("html", "body"):
        for k in groups:
            skipped[k] = is_header(flat[k][0])


def _has_shared_text(element: Element, part: Part) -> bool:
    return bool(part.shared) and _hash(text_of(element)) in part.shared


def extract(page: Element, wrapper: Part) -> str:
    """The texts of a page in the wrapper's slots for own text, one block after the other.

    On a page that has the main region, only texts in it count.  A heading
    that all pages share stays if own text follows it.
    """
    blocks: dict[bool, list[str]] = {False: [], True: []}
    headings: list[str] = []
    texts: list[str] = []
    own = heading = has_region = False

    def end_block(region: bool) -> None:
        nonlocal own, heading
        if (own or heading) and (text := " ".join("".join(texts).split())):
            headings.append(text)
            if own:
                blocks[region] += headings
                headings.clear()
        texts.clear()
        own = heading = False

    # Of each open element: what is left of it, its part of the wrapper, the last part found in that, whether its texts are shared, and if it's a block.
    opened = [[iter(page.content), wrapper, 0, _has_shared_text(page, wrapper), True]]
    while opened:
        content, part, at, shared, block = opened[-1]
        item = next(content, None)
        if item is None:
            opened.pop()
            if block:
                end_block(part.region)
        elif isinstance(item, str):
            texts.append(html.unescape(item))
            if not item.isspace():
                own, heading = own or not shared, heading or part.heading
        else:
            order = [*range(at, len(part.parts)), *range(at)]  # a repeated group may start over
            found = next((k for k in order if part.parts[k].key == item.key), None)
            if found is None:  # optional neighbours with one key can hide the right group; then only the name can tell
                inner = Part(item.key, is_apart(item.key), part.region, part.heading, set())
            else:
                inner, opened[-1][2] = part.parts[found], found
            if inner.skipped:
                continue
            if item.tag in BLOCKS:
                end_block(part.region)
            elif item.tag == "br":
                texts.append(" ")
            if inner.region and not has_region:
                has_region = True
                headings.clear()
            opened.append([iter(item.content), inner, 0, _has_shared_text(item, inner), item.tag in BLOCKS])
    return "\n\n".join(blocks[has_region])


#: Hosts whose wrappers a task holds at once.
HOSTS_HELD = 5000


def _infer(batches):
    """Wrappers of the hosts in a task's pages."""
    held: dict[str, list] = {}

    def flush():
        out = pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(map(to_json, held.values()), pa.string())], names=["host", "wrapper"])
        held.clear()
        return out

    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            parsed = parse(page.as_py() or "")
            group = group_of(parsed, page_hash(parsed))
            held[host] = merge(held[host], group) if host in held else group
            if len(held) > HOSTS_HELD:
                yield flush()
    yield flush()


def _unite(wrappers: pa.Table) -> pa.Table:
    """One wrapper from those that tasks have inferred for a host."""
    united = None
    for wrapper in wrappers.column("wrapper"):
        group = from_json(wrapper.as_py())
        united = group if united is None else merge(united, group)
    return pa.table({"host": wrappers.column("host")[:1], "wrapper": pa.array([to_json(united)])})


def _apply(batches):
    wrappers: dict[str, Part] = {}
    for whole in batches:
        for batch in slices(whole, "html"):
            texts = []
            for page, wrapper in zip(batch.column("html"), batch.column("wrapper").to_pylist()):
                if wrapper not in wrappers:
                    if len(wrappers) > HOSTS_HELD:
                        wrappers.clear()
                    wrappers[wrapper] = settle(from_json(wrapper))
                texts.append(extract(parse(page.as_py() or ""), wrappers[wrapper]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Returns one row for each input row: ``page_id``, ``url``,
    ``text`` (blocks joined by an empty line, white space within them by one
    space, character references decoded) and ``n_chars``.  Null and empty
    pages have an empty text.  Pages with a null or unreadable URL share one
    wrapper.  Repeated rows are extracted each by itself.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    pages = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    wrappers = store_rows(pages.select("host", "html").mapInArrow(_infer, "host string, wrapper string")
                     .groupBy("host").applyInArrow(_unite, "host string, wrapper string"))
    return (pages.join(wrappers, "host").select("page_id", "url", "html", "wrapper")
            .mapInArrow(_apply, f"page_id {id_type}, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of all pages."""
    return extract_main_text(read_input(spark, data_dir, "pages"))
