"""Main text of web pages, by deducing the template that pages of a host share.

Pages of one host are made from a template.  Its tokens (blocks of text at
their place among the elements) occur in the same way on page after page, so
tokens with equal occurrence vectors form one equivalence class.  A class is
part of the template when it has enough words, more than half of the host's
articles have it beyond chance, and its tokens come in the same order.  What a
page has in the slots between these classes is its article.

A vector over a host's pages is never built in one place: each page adds a
hash to the token, and equal vectors have equal combined hashes.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.session import saved

# Standard deviations by which a token must be on more than half of the articles.
CERTAINTY = 3
# Words that an equivalence class must have; smaller ones come about by chance.
CLASS_WORDS = 3
ROWS = 256

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split())
_CONTAINERS = frozenset("article body div main section table tbody td tr".split())
# Elements whose content is never article text.
_SKIPPED = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noscript object option script select "
    "style svg template textarea title video".split())
_RAW = frozenset("script style textarea title noscript iframe template".split())
# Elements that are furniture, unless they turn out to hold the article.
_DOUBTFUL = frozenset("fieldset form header".split())
# The same by class, id or role: whole names only, since a layout may be called after what is beside the text.
_SKIPPED_ROLE = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|login|menu|modal|nav\w*|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|respond|share|sharing|sidebar|signup|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|\s)", re.IGNORECASE)
# Furniture however long it is; comments also when each of them is marked up as an article.
_NAMED_ROLE = re.compile(r"(?:^|\s)(?:(comments?|disqus)|ads?|advert\w*|menu|nav\w*)(?:$|\s)", re.IGNORECASE)
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
_ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text without a block element inside, and the containers around it."""
    place: str
    text: str


class _Open(NamedTuple):
    """An open element; ``doubtful`` numbers the elements around it that may be furniture."""
    name: str
    # Stands for the containers around the content.
    place: str
    skipped: bool
    doubtful: tuple[int, ...]


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page outside menus, forms, adverts and the like, in order.

    Character references are decoded and white space is collapsed.  Elements
    left open end with the element around them; stray end tags are ignored.
    Forms, headers, hidden elements and those that are furniture by their
    class count as text when they hold an ``article`` or ``main``, or most of
    the page's text, and so does a ``header`` inside an ``article`` or ``main``.
    What is named as menu, advert or comments does not count for its length.
    """
    found: list[tuple[Block, tuple[int, ...]]] = []
    holds_article: list[bool] = []
    named: list[re.Match | None] = []
    open_names: Counter[str] = Counter()
    stack: list[_Open] = []
    text: list[str] = []
    place, doubtful = "", ()

    def flush() -> None:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if joined:
                found.append((Block(place, joined), doubtful))

    at, size = 0, len(page)
    while at < size:
        token = _TOKEN.search(page, at)
        start, end = token.span() if token else (size, size)
        if start > at and not (stack and stack[-1].skipped):
            text.append(page[at:start])
        at = end
        if not token or not token[2]:
            continue
        name = token[2].lower()
        if (name in _INLINE and not (stack and (stack[-1].skipped or stack[-1].doubtful))
                and not (token[3] and _ROLE.search(token[3]))):
            continue  # plain inline markup neither splits nor hides text
        if name not in _INLINE:
            flush()
        if token[1]:
            while open_names[name]:
                closed = stack.pop().name
                open_names[closed] -= 1
                if closed == name:
                    break
        elif name in _RAW:
            closing = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else size
            continue
        elif name not in _VOID:  # a slash at the end closes no HTML element
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1].name == name:
                open_names[stack.pop().name] -= 1
            outer = stack[-1] if stack else _Open("", "", False, ())
            roles = " ".join(a or b or c for a, b, c in _ROLE.findall(token[3])) if token[3] else ""
            around = outer.doubtful
            if name in ("article", "main"):
                for i in around:
                    holds_article[i] = not (named[i] and named[i][1])
            elif name != "body" and (
                    name in _DOUBTFUL and not (name == "header" and any(s.name in ("article", "main") for s in stack))
                    or "hidden" in token[3].lower().split() or _SKIPPED_ROLE.search(roles)):
                around = (*around, len(holds_article))
                holds_article.append(False)
                named.append(_NAMED_ROLE.search(roles))
            label = re.sub(r"[\d\s]+", " ", f"{name} {roles}").strip().replace("/", "|")
            within = str(hash_text(f"{outer.place}/{label}")) if name in _CONTAINERS else outer.place
            open_names[name] += 1
            stack.append(_Open(name, within, outer.skipped or name in _SKIPPED, around))
        now = stack[-1].doubtful if stack else ()
        if now != doubtful:
            flush()
            doubtful = now
        place = stack[-1].place if stack else ""
    flush()
    if not holds_article:
        return [block for block, _ in found]
    sizes = [0] * len(holds_article)
    for block, around in found:
        for i in around:
            sizes[i] += len(block.text)
    total = sum(len(block.text) for block, _ in found)
    return [block for block, around in found
            if all(holds_article[i] or not named[i] and 2 * sizes[i] > total for i in around)]


def tokens_of(blocks: list[Block]) -> list[int]:
    """A number for every block, by its place, its text and how often both came before on the page."""
    seen: Counter[Block] = Counter()
    out = []
    for block in blocks:
        out.append(hash_text(f"{seen[block]}\n{block.place}\n{block.text}"))
        seen[block] += 1
    return out


def host_of(url):
    """Host name of a url column, in lower case; empty when there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _classes(tokens: DataFrame, *group: str) -> DataFrame:
    """Equivalence classes with enough words, each a list of tokens in page order."""
    return (tokens.groupBy(*group, "vector").agg(
        F.sum("words").alias("words"), F.sort_array(F.collect_list(F.struct("position", "token"))).alias("tokens"))
        .where(F.col("words") >= CLASS_WORDS).select(*group, "vector", F.col("tokens.token").alias("tokens")))


def _usual(articles: Column, of: Column) -> Column:
    """Whether more than half of all articles have a token, beyond chance."""
    return 2 * articles - of >= CERTAINTY * F.sqrt(of)


def deduce_templates(pages: DataFrame) -> DataFrame:
    """One row per host with a template: its ``classes``, lists of tokens in page order.

    ``pages`` has ``host`` and ``html``.  Pages with the same text count as
    one article, so copies do not turn an article into a template.  A host
    with few articles also has the classes that are usual over all hosts.
    """
    def tokens(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows: list[tuple] = []
            for host, page in zip(part.column("host").to_pylist(), part.column("html")):
                blocks = blocks_of(page.as_py())
                article = hash_text("\n".join(b.text for b in blocks))
                rows.append((host, article, 0, 0, 0))
                rows += ((host, article, token, i, len(block.text.split()))
                         for i, (token, block) in enumerate(zip(tokens_of(blocks), blocks)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()))],
                names=["host", "article", "token", "position", "words"])

    per_article = (pages.select("host", "html").mapInArrow(
        tokens, "host string, article long, token long, position long, words long")
        .groupBy("host", "article", "token").agg(F.max("position").alias("position"), F.max("words").alias("words")))
    seen = saved(per_article.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("position").alias("position"), F.max("words").alias("words"),
        F.bit_xor(F.xxhash64("host", "article")).alias("vector")), "page-tokens")
    # Read back from a table, so that Spark can split a host with many tokens in the join below.
    hosts = saved(seen.where("token = 0").select("host", F.col("articles").alias("of")), "page-hosts")
    counted = seen.where("token != 0").join(hosts, "host")
    own = _classes(counted.where(_usual(F.col("articles"), F.col("of"))), "host")
    # A single article does not tell what repeats, so such hosts take classes from others but give none.
    shared = saved(_classes(counted.where("of > 1").groupBy("token").agg(
        F.sum("articles").alias("articles"), F.sum("of").alias("of"), F.sum("position").alias("position"),
        F.max("words").alias("words"), F.bit_xor("vector").alias("vector"))
        .where(_usual(F.col("articles"), F.col("of")))), "page-classes")
    # The first token of a class tells which hosts have it.
    taken = seen.join(shared.withColumn("token", F.col("tokens")[0]), "token").select("host", "tokens")
    return own.select("host", "tokens").unionByName(taken).groupBy("host").agg(F.collect_set("tokens").alias("classes"))


def hash_text(text: str) -> int:
    """A 63-bit number for a text, never 0."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest()) >> 1 or 1


def main_text(page: str, classes: list[list[int]] | None) -> str:
    """Text in the slots of the template; a class that is not there whole and in order is text, too."""
    blocks = blocks_of(page)
    fixed: set[int] = set()
    if classes:
        places = {token: i for i, token in enumerate(tokens_of(blocks))}
        for tokens in classes:
            found = [places.get(token, -1) for token in tokens]
            if found[0] >= 0 and all(a < b for a, b in zip(found, found[1:])):
                fixed.update(found)
    return " ".join(b.text for i, b in enumerate(blocks) if i not in fixed)


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url``, main ``text`` and its length ``n_chars`` for every page.

    A null or empty page has empty text.  Pages without a host share one
    template; repeated rows are all returned.
    """
    read = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"),
                        F.coalesce(F.col(page), F.lit("")).alias("html"))
    # Read back from a table, so that Spark can split a host with many pages in the join below.
    templates = saved(deduce_templates(read), "page-templates")

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, len(part), ROWS):
                few = part.slice(at, ROWS)
                texts = [main_text(p.as_py(), classes) for p, classes in zip(
                    few.column("html"), few.column("classes").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [few.column("key"), few.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=[key, url, "text", "n_chars"])

    kinds = dict(read.dtypes)
    return read.join(templates, "host", "left").select("key", "url", "html", "classes").mapInArrow(
        extract, f"`{key}` {kinds['key']}, `{url}` {kinds['url']}, text string, n_chars long")
