"""Main-text extraction by site template removal (Gibson, Punera and Tomkins 2005).

Content repeated across many pages of a site is treated as template, regardless of markup. A first
pass hashes every block-level subtree of every page, Spark counts the hashes per host, and a second
pass removes the frequent subtrees. Ads and user comments vary in text but keep their DOM path, so
subtrees outside the article are also hashed, counted and removed by path. Paths learned from pages
with a dominant article can then be used to clean pages with a short one.

Frequency counts detect nothing on a host with one or two pages, so elements marked up as
boilerplate are also removed, and only the article is extracted from the remainder.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    explode,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    map_from_entries,
    nullif,
    pmod,
    regexp_extract,
    sequence,
    struct,
)

from tallyhouse.llm.expressions import null_as_empty
from tallyhouse.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    parse,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize

# Salt buckets per host for the page-to-template join; adaptive query execution splits them further.
HOST_SALTS = 16

# Tags, ARIA roles and class/id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# A list or container with more than this fraction of its text in links is treated as a menu.
MENU_LINK_DENSITY = 0.7

# Sentinel subtree hash, emitted for every page with a dominant article so they can be counted.
_STANDS_OUT = 0

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as template, measured over a host's distinct articles.

    Attributes:
        pages: Minimum number of articles the subtree must appear with.
        box_share: Minimum fraction of articles for layout containers such as ``div``.
        prose_share: Minimum fraction for prose elements such as paragraphs and lists. It is
            higher because articles may quote each other or be near-duplicates.
        place_share: Minimum fraction of dominant articles for a DOM path outside the article. An
            article is dominant if its text, excluding the headline, makes up most of its page.
    """

    pages: int = 3
    box_share: float = 0.2
    prose_share: float = 0.8
    place_share: float = 0.5


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) - 2**63


def _parse_attributes(element: Element) -> dict[str, str]:
    return {
        m[0].lower(): "".join(m[1:]) for m in _ATTRIBUTE.findall(element.attributes)
    }


def _remove_subtrees(root: Element, should_remove: Callable[[Element], bool]) -> None:
    """Remove matching subtrees in place, then update character counts and headline flags."""
    retained = [root]
    for element in retained:
        for index, child in enumerate(element.children):
            if isinstance(child, Element):
                if should_remove(child):
                    element.children[index] = ""
                else:
                    retained.append(child)
                element.chars -= child.chars
                element.link_chars -= child.link_chars
    for element in reversed(retained):
        element.has_headline = element.tag == "h1"
        for child in element.children:
            if isinstance(child, Element):
                element.chars += child.chars
                element.link_chars += child.link_chars
                element.has_headline |= child.has_headline


def _find_protected_elements(root: Element) -> set[Element]:
    """Return the elements exempt from boilerplate detection by class or id.

    These are headings, an article's title block, anything inside a code block, and main content
    wrappers, which can have class names such as ``has-sidebar``.
    """
    protected, code_elements = set(), set()
    for element in root.elements():
        children = [child for child in element.children if isinstance(child, Element)]
        if element.tag in ("pre", "code") or element in code_elements:
            code_elements.update(children)
        if element.tag in ("article", "main"):
            protected.update(node for node in (element, *children) if node.has_headline)
        is_large = element.tag != "header" and 2 * element.chars > root.chars
        is_wrapper = (
            element.has_main or is_large and element.has_headline == root.has_headline
        )
        if is_wrapper or element.tag in HEADING_TAGS:
            protected.add(element)
    return protected | code_elements


def _remove_boilerplate(root: Element) -> Element:
    """Remove elements that are hidden or marked up as boilerplate."""
    protected = _find_protected_elements(root)

    def is_boilerplate(element: Element) -> bool:
        if element.tag in BOILERPLATE_TAGS:
            return not element.has_main
        is_candidate = element.tag in ("form", "header")
        if element.attributes:
            attrs = _parse_attributes(element)
            hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
            if (
                hidden
                or attrs.get("aria-hidden") == "true"
                or attrs.get("role") in BOILERPLATE_ROLES
            ):
                return True
            names = _NAME_WORD.findall(
                f"{attrs.get('class', '')} {attrs.get('id', '')}"
            )
            matched_names = BOILERPLATE_NAMES.intersection(map(str.lower, names))
            # A comment section can be longer than the article, so size must not protect it.
            if "comments" in matched_names and not (
                element.has_headline or element.has_main
            ):
                return True
            is_candidate = is_candidate or bool(matched_names)
        return is_candidate and element not in protected

    _remove_subtrees(root, is_boilerplate)
    return root


def _find_article_element(root: Element) -> Element | None:
    """Find the ``article`` element that has the headline or most of the text.

    On a page without a headline, a sole non-empty ``article`` also qualifies.
    """
    articles = [
        node for node in root.elements() if node.tag == "article" and node.chars
    ]
    best = max(
        articles,
        key=lambda article: (article.has_headline, article.chars),
        default=None,
    )
    is_sole = len(articles) == 1 and not root.has_headline
    return (
        best
        if best and (best.has_headline or is_sole or 2 * best.chars > root.chars)
        else None
    )


def _is_headline(element: Element) -> bool:
    return element.tag == "h1"


def _is_menu(element: Element) -> bool:
    is_container = element.tag in CONTAINER_TAGS or element.tag in (
        "ul",
        "ol",
        "table",
        "td",
    )
    is_link_dense = element.link_chars > MENU_LINK_DENSITY * element.chars
    return is_container and is_link_dense and not element.has_headline


def _extract_article(root: Element) -> Element:
    """Remove menus and return the ``article``, or the smallest main container with most of the text.

    A container holding only the headline never qualifies, however short the body after it.
    """
    _remove_subtrees(root, _is_menu)
    if article := _find_article_element(root):
        return article
    char_threshold = max(root.chars / 2, _count_chars_within(root, _is_headline))
    candidates = (
        element
        for element in reversed(root.elements())
        if (element.has_headline or element.tag == "main")
        and (element.tag in CONTAINER_TAGS or element.tag == "td")
        and element.chars > char_threshold
    )
    return next(candidates, root)


def _subtree_path_hashes(root: Element) -> dict[Element, int]:
    """Map each subtree branching off a root-to-headline path to the hash of its own DOM path.

    A path segment is an element's tag, first class and id. Digits in ids are ignored because they
    usually identify individual posts.
    """
    path_hashes = {}
    queue = [(root, 0)] if root.has_headline else []
    for element, parent_hash in queue:
        for child in element.children:
            if isinstance(child, Element) and child.chars and not _is_headline(child):
                attrs = _parse_attributes(child)
                names = attrs.get("class", "").split()[:1], _NAME_WORD.findall(
                    attrs.get("id", "")
                )
                path_hash = _hash(f"{parent_hash} {child.tag} {names}")
                if child.has_headline:
                    queue.append((child, path_hash))
                else:
                    path_hashes[child] = path_hash
    return path_hashes


def _count_chars_within(root: Element, predicate: Callable[[Element], bool]) -> int:
    """Count a subtree's text characters that are inside elements matching ``predicate``."""
    total, stack = 0, [root]
    while stack:
        element = stack.pop()
        if predicate(element):
            total += element.chars
        else:
            stack.extend(
                child for child in element.children if isinstance(child, Element)
            )
    return total


def _fingerprint_page(page: str) -> dict:
    """Hash a page's article text, its block-level subtrees and their DOM paths."""
    root = parse(page)
    subtrees = {
        node.digest for node in root.elements() if node.chars and node.tag in BLOCK_TAGS
    }
    paths = _subtree_path_hashes(root)
    article = _extract_article(_remove_boilerplate(root))
    body_chars = article.chars - _count_chars_within(article, _is_headline)
    if article.has_headline and 2 * body_chars > root.chars:
        article_paths = {
            paths[element] for element in article.elements() if element in paths
        }
        subtrees |= {_STANDS_OUT, *paths.values()} - article_paths
    return {"article": _hash(article.text()), "subtrees": list(subtrees)}


def _remove_template_by_path(
    root: Element, shares: Mapping[int, float], rule: TemplateRule
) -> None:
    """Remove subtrees at the host's template DOM paths, unless only a headline would remain."""
    min_share = rule.place_share * shares.get(_STANDS_OUT, 1.0)
    matched = {
        node
        for node, path in _subtree_path_hashes(root).items()
        if shares.get(path, -1.0) >= min_share
    }
    if (
        _count_chars_within(root, lambda node: node in matched or _is_headline(node))
        < root.chars
    ):
        _remove_subtrees(root, matched.__contains__)


def _remove_template_by_content(
    root: Element, shares: Mapping[int, float], rule: TemplateRule
) -> None:
    """Remove subtrees repeated verbatim across the host's pages.

    An article made up mostly of repeated content may be a near-duplicate, so its prose is kept. If
    its headline is not repeated, it is more likely just short, so containers that appear on nearly
    all pages are still removed.
    """

    def is_template(element: Element) -> bool:
        min_share = (
            rule.box_share if element.tag in CONTAINER_TAGS else rule.prose_share
        )
        return shares.get(element.digest, -1.0) >= min_share

    def is_sitewide_container(element: Element) -> bool:
        return (
            element.tag in CONTAINER_TAGS
            and shares.get(element.digest, -1.0) >= rule.prose_share
        )

    article = _find_article_element(root)
    if not article or 2 * _count_chars_within(article, is_template) <= article.chars:
        _remove_subtrees(root, is_template)
    elif any(
        _is_headline(node) and node.digest not in shares for node in article.elements()
    ):
        _remove_subtrees(root, is_sitewide_container)


def _extract_page_text(
    page: str, shares: Mapping[int, float], rule: TemplateRule
) -> str:
    root = parse(page)
    _remove_template_by_path(root, shares, rule)
    _remove_template_by_content(_remove_boilerplate(root), shares, rule)
    return _extract_article(root).text()


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without the port or ``www.``, or null if it has no host."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
    )
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


def _valid_utf8_html() -> Column:
    return make_valid_utf8(null_as_empty("html"))


def detect_site_templates(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return each ``host``'s frequent ``subtree`` hashes and the ``share`` of articles with each.

    Pages are deduplicated by article within a host. Only hashes are shuffled, and their counts are
    partially aggregated first, so a skewed host's cost stays proportional to its page count.
    """

    @arrow_udf("struct<article:bigint,subtrees:array<bigint>>")
    def fingerprint_pages(htmls: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"article": pa.int64(), "subtrees": pa.list_(pa.int64())}
        )
        return pa.array(
            (_fingerprint_page(page.as_py()) for page in htmls), result_type
        )

    host_pages = pages.select(extract_host("url").alias("host"), "html").filter(
        isnotnull("host")
    )
    fingerprints = materialize(
        host_pages.select(
            "host", fingerprint_pages(_valid_utf8_html()).alias("page")
        ).select("host", "page.*")
    )
    totals = fingerprints.groupBy("host").agg(count_distinct("article").alias("total"))
    frequent_subtrees = (
        fingerprints.select("host", "article", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count_distinct("article").alias("articles"))
        .filter(col("articles") >= rule.pages)
    )
    share = (col("articles") / col("total")).alias("share")
    shares = lookup(frequent_subtrees, totals, ["host"], "inner").select(
        "host", "subtree", share
    )
    return shares.filter(col("share") >= min(rule.box_share, rule.prose_share))


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    templates: DataFrame | None = None,
) -> DataFrame:
    """Extract each page's main text from ``html``, returning ``page_id``, ``url`` and ``text``.

    Returns one row per input row, including duplicates, and ignores other columns. Null or empty
    HTML produces empty text. No template is applied to a page without a usable URL. Pass the
    ``detect_site_templates`` output of an earlier crawl as ``templates`` to skip the counting pass.
    """

    @arrow_udf("string")
    def extract_text(htmls: pa.Array, shares: pa.Array) -> pa.Array:
        rows = zip(htmls, shares)
        texts = (
            _extract_page_text(page.as_py(), dict(host_shares.as_py() or ()), rule)
            for page, host_shares in rows
        )
        return pa.array(texts, pa.string())

    templates = detect_site_templates(pages, rule) if templates is None else templates
    # A host has at most (subtrees per article / minimum share) entries, regardless of page count.
    shares = map_from_entries(collect_list(struct("subtree", "share"))).alias("shares")
    salts = explode(sequence(lit(0), lit(HOST_SALTS - 1)))
    salted_templates = materialize(
        templates.groupBy("host").agg(shares).withColumn("salt", salts)
    )
    salt = pmod(F.hash("page_id", "url"), lit(HOST_SALTS)).alias("salt")
    salted_pages = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host"), salt
    )
    text = extract_text(_valid_utf8_html(), "shares").alias("text")
    return lookup(salted_pages, salted_templates, ["host", "salt"]).select(
        "page_id", "url", text
    )
