"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block of the page. Lines in menus,
adverts, forms and the like are left out, and so are lines outside the article
where the page marks one that holds most of its text. Elsewhere text lengths are
summed in a sliding window of lines, where lines of mere links weigh nothing:
text between two points where the sum dives to nothing belongs to the main text
if the sum surges in between.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from expframe.llm.common import map_batches, read_table

# Elements that start a new line.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody
    td tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text; a page's own header and footer only outside an article.
SIDE = frozenset("""aside button datalist dialog footer form head iframe menu nav noscript object select svg
    template title""".split())
SIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
# Words in a class or id that mark an element as no part of the article.
SIDE_WORDS = frozenset("""ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice notices pagination popup promo
    promotion related replies respond share sharing sidebar social sponsor sponsored subscribe widget""".split())
# First words of class names that describe a page's layout, as in "has-sidebar", and say nothing of the element itself.
LAYOUT_WORDS = frozenset("has hide is layout no not show with without".split())
ARTICLE = frozenset({"article", "main"})

# An unclosed tag or comment reaches to the end of the page. A tag with quoted attributes ends at the next "<" at the
# latest, so however the quotes fall, the page is read a fixed number of times at most.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^'"<>]++|"[^"]*"|'[^']*')*+)>
    |<(?P<close2>/?)(?P<name2>[a-zA-Z][^\s/>]*+)[^>]*+(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Za-z][a-z]*")


def _is_side(name: str, attributes: str, in_article: bool) -> bool:
    if name in SIDE or name == "header" and not in_article:
        return True
    for key, *values in _MARKS.findall(attributes) if attributes else ():
        value = "".join(values)
        if key.lower() == "role":
            if value.lower() in SIDE_ROLES:
                return True
        elif name not in ("html", "body", "main") and any(w.lower() in SIDE_WORDS for w in _WORDS.findall(value)):
            if any(_names_side(one) for one in value.split()):
                return True
    return False


def _names_side(class_name: str) -> bool:
    words = [w.lower() for w in _WORDS.findall(class_name)]
    return bool(words) and words[0] not in LAYOUT_WORDS and not SIDE_WORDS.isdisjoint(words)


def page_lines(page: str) -> list[tuple[str, bool, bool, bool]]:
    """The page's blocks in order: text, whether it stands in side matter, whether in an article, whether all is links."""
    lines: list[tuple[str, bool, bool, bool]] = []
    text: list[str] = []
    open_: list[tuple[str, bool, bool]] = []  # elements that are open: name, side matter, article
    count = {"side": 0, "article": 0}
    names: dict[str, int] = {}
    in_link = False
    only_links = True  # so far in this line

    def end_line() -> None:
        nonlocal only_links
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            lines.append((line, count["side"] > 0, count["article"] > 0, only_links))
        only_links = True

    def leave() -> None:
        name, side, article = open_.pop()
        names[name] -= 1
        count["side"] -= side
        count["article"] -= article

    at = 0
    for m in _TOKEN.finditer(page):
        piece = page[at:m.start()]
        text.append(piece)
        only_links = only_links and (in_link or not piece or piece.isspace())
        at = m.end()
        name = (m["name"] or m["name2"] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not (m["close"] or m["close2"])
        if name == "br":
            text.append("\n")
        closing = bool(m["close"] or m["close2"])
        attributes = m["attributes"] or ""
        if name not in BLOCKS and name not in SIDE and (closing or not attributes) and name not in names:
            continue  # inline markup that holds no mark
        if name in VOID:
            if name == "hr":
                end_line()
            continue
        side = not closing and _is_side(name, attributes, count["article"] > 0)
        block = name in BLOCKS or name in ARTICLE or side
        if block or closing and names.get(name):
            end_line()
        if closing:
            if names.get(name):
                while open_[-1][0] != name:
                    leave()
                leave()
            continue
        if not block:
            continue
        if open_ and open_[-1][0] == "p":  # a paragraph ends where the next block starts
            leave()
        if name == "body":
            while names.get("head"):
                leave()
        article = name in ARTICLE
        if name == "main" and name not in names:  # what holds the page's main part is no side matter, whatever its class
            open_[:] = [(outer, False, inside) for outer, _, inside in open_]
            count["side"] = 0
        open_.append((name, side, article))
        names[name] = names.get(name, 0) + 1
        count["side"] += side
        count["article"] += article
    text.append(page[at:])
    only_links = only_links and (in_link or at == len(page))
    end_line()
    return lines


def main_text(page: str | None, window: int = 3, surge: int = 80) -> str:
    """The main text of one page: its blocks joined by an empty line, or "" if it has none.

    Side matter is left out. Where the page marks articles that hold at least
    half of the other text, their lines alone are kept, and all of them.
    Otherwise windows of ``window`` lines are summed, in which lines of mere links
    weigh nothing. That many such lines in a row, as in a menu, part the page into
    stretches. A stretch is main text if one of its windows reaches ``surge``
    characters (or a fifth of the page's highest sum, if that is less). Then it is
    kept from its first to its last line that weighs something, however short.
    """
    lines = [(line, article, link) for line, side, article, link in page_lines(page or "") if not side]
    marked = [line for line, article, _ in lines if article]
    if sum(map(len, marked)) * 2 >= sum(len(line) for line, *_ in lines):
        return "\n\n".join(marked)
    weights = [0 if link else len(line) for line, _, link in lines]
    sums = [sum(weights[i:i + window]) for i in range(len(weights))]
    least = min(surge, max(sums) / 5)
    kept: list[str] = []
    start = end = highest = 0
    for i, total in enumerate([*sums, 0]):
        highest = max(highest, total)
        if total and weights[i]:
            start, end = (start if end > start else i), i + 1
        if not total:  # the sum dives: neither this line nor the next ones weigh anything
            if highest >= least:
                kept += [line for line, *_ in lines[start:end]]
            start = end = highest = 0
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page with its main ``text`` and ``n_chars``, its code points.

    Null, empty and text-free pages give an empty text. Repeated pages give
    repeated rows.
    """
    kept = pages.select(*keep, html_col)
    schema = ", ".join(f"`{c}` {kind}" for c, kind in kept.dtypes[:-1])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(x) for x in batch.column(len(keep)).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(texts, pa.string()),
                                           pa.array(map(len, texts), pa.int64())], [*keep, "text", "n_chars"])

    return map_batches(kept, work, f"{schema}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every crawled page, without menus, adverts, comments and markup."""
    return extract_text(read_table(spark, folder, "pages"))
