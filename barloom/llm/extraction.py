"""Extract the main text of web pages by inferring each site's template from token equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens that a template emits
together occur equally often on each page of the site. The tokens of a host are therefore grouped by *occurrence
vector*, the frequent groups are nested into a template, and the content that fills its slots is the page's data.

Each vector is represented by a fingerprint that is a sum of per-page hashes. All pages of a host contribute through a
plain aggregation, and no task has to hold all of them, even if one host makes up a third of the crawl.

A section with its own layout may be too small a fraction of its host for its classes to be frequent. Its pages are
then treated as a separate *site* with its own inferred template, and the same applies recursively to its subsections.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    regexp_replace,
    struct,
    xxhash64,
)

from barloom.llm.arrays import chunk_slices
from barloom.llm.frames import stored
from barloom.llm.html_tokens import CONTAINER_TAGS, PAGE_ROLE, Element, tokenize_page
from barloom.llm.page_slots import TemplateToken, extract_article_text
from barloom.llm.url_filter import url_host
from barloom.session import prepare_lookup, broadcast_if_small

# Minimum fraction of a site's pages that a class must appear on to be frequent. Also bounds the template size.
MIN_PAGE_FRACTION = 0.1
# Minimum page count for template text. Tags need only two pages, but a few articles can share a line by chance.
MIN_TEXT_PAGES = 6

_TOKEN_COLUMNS = [
    "site",
    "page",
    "role",
    "slot",
    "is_text",
    "place",
    "occurrences",
    "prose",
]
_TOKENS_SCHEMA = "site string, page long, role long, slot long, is_text boolean, place long, occurrences long, prose long"
# Section keys have the form "<parent site>/<role of the marker container>". Hosts never contain a slash.
_SECTION_SUFFIX_PATTERN = "/[0-9]+$"


def _decode_html(html: bytes | None) -> str:
    return (html or b"").decode(errors="replace")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the first position, count and amount of prose per page and role. Containers sum the prose they hold."""
    for batch in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["html"])
    ):
        rows = []
        for site, page, html in zip(
            *(batch[name].to_pylist() for name in ("site", "page", "html"))
        ):
            role_stats = {}
            slots: dict[Element, int] = {}
            for position, (role, element, text, prose) in enumerate(
                tokenize_page(_decode_html(html))
            ):
                if not text:
                    slots[element] = (
                        element.role
                        if element.tag in CONTAINER_TAGS
                        else slots[element.parent]
                    )
                row = role_stats.setdefault(
                    role, [site, page, role, slots[element], bool(text), position, 0, 0]
                )
                row[-2] += 1
                if text:
                    row[-1] += prose
                    role_stats[slots[element]][-1] += prose
            # Skip pages with no blocks, since they carry no information about the template.
            rows += role_stats.values() if len(role_stats) > 2 else ()
        if rows:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)], _TOKEN_COLUMNS
            )


def _with_site_and_page_keys(pages: DataFrame) -> DataFrame:
    """Key each row by its host (``site``) and HTML hash (``page``), nesting the original columns under ``given``."""
    site = url_host(col("url")).alias("site")
    return pages.select(
        site, xxhash64("html").alias("page"), struct("*").alias("given")
    )


def _compute_token_stats(keyed_pages: DataFrame) -> DataFrame:
    pages = keyed_pages.where("site != ''").select(
        "site", "page", col("given.html").cast("binary").alias("html")
    )
    return pages.mapInArrow(_count_tokens, _TOKENS_SCHEMA)


def _find_recurring_roles(
    keyed_pages: DataFrame, parent_roles: DataFrame | None
) -> DataFrame:
    """Return each site's recurring roles with an ``is_frequent`` flag. ``parent_roles`` has those of parent sites."""
    roles = (
        _compute_token_stats(keyed_pages)
        .groupBy("site", "role", "slot", "is_text")
        .agg(
            expr("sum(cast(xxhash64(page, occurrences) AS decimal(20, 0))) AS vector"),
            expr("count(*) AS pages"),
            expr("sum(occurrences) AS occurrences"),
            expr("sum(place) AS place"),
            expr("sum(prose) / count(*) AS weight"),
            expr("min(occurrences) < max(occurrences) AS repeats"),
        )
    )
    is_recurring = expr(f"pages >= if(is_text, {MIN_TEXT_PAGES}, 2)")
    if parent_roles is None:
        roles = roles.where(is_recurring).withColumn("known_role", lit(False))
    else:
        roles = roles.withColumn(
            "parent", regexp_replace("site", _SECTION_SUFFIX_PATTERN, "")
        )
        for key in ("role", "slot"):
            parent_keys = parent_roles.where("is_frequent").selectExpr(
                "site AS parent", f"role AS {key}", f"true AS known_{key}"
            )
            roles = roles.join(
                broadcast_if_small(parent_keys), ["parent", key], "left"
            ).fillna({f"known_{key}": False})
        # Sections inherit their parent's tokens. Exclude new text in a parent container: it may be a duplicate article.
        roles = roles.where(
            col("known_role") | (is_recurring & ~expr("is_text AND known_slot"))
        )
    roles = stored(roles, "roles")
    page_counts = roles.where(col("role") == PAGE_ROLE).selectExpr(
        "site", "pages AS site_pages"
    )
    is_frequent = col("known_role") | (
        col("pages") >= MIN_PAGE_FRACTION * col("site_pages")
    )
    return roles.join(broadcast_if_small(page_counts), "site").withColumn(
        "is_frequent", is_frequent
    )


def _find_sections(keyed_pages: DataFrame, roles: DataFrame) -> DataFrame | None:
    """Map ``site`` and ``page`` to a ``section`` for pages with an infrequent layout. Return None if there are none.

    A page's section is identified by its most common container that recurs but is not frequent.
    """
    markers = roles.where(
        f"role = slot AND NOT is_frequent AND pages >= {MIN_TEXT_PAGES}"
    )
    if markers.isEmpty():
        return None
    page_sections = stored(
        _compute_token_stats(
            keyed_pages.join(
                broadcast_if_small(markers.select("site").distinct()), "site", "semi"
            )
        )
        .where("role = slot")
        .join(
            broadcast_if_small(markers.select("site", "role", "pages")),
            ["site", "role"],
        )
        .groupBy("site", "page")
        .agg(expr("concat(site, '/', max(struct(pages, role)).role) AS section")),
        "sections",
    )
    large_sections = (
        page_sections.groupBy("section")
        .count()
        .where(col("count") >= MIN_TEXT_PAGES)
        .select("section")
    )
    return (
        None
        if large_sections.isEmpty()
        else broadcast_if_small(
            page_sections.join(broadcast_if_small(large_sections), "section")
        )
    )


def _assign_sections(
    keyed_pages: DataFrame, sections: DataFrame, how: str = "left"
) -> DataFrame:
    return keyed_pages.join(sections, ["site", "page"], how).selectExpr(
        "nvl(section, site) AS site", "page", "given"
    )


def _build_equivalence_classes(roles: DataFrame) -> DataFrame:
    return (
        prepare_lookup(roles)
        .where("is_frequent")
        .withColumn("token", struct(*TemplateToken._fields))
        .groupBy("site", "vector", "pages", "occurrences")
        .agg(
            expr("sort_array(collect_list(struct(place, token))).token AS tokens"),
            expr("bool_and(is_text) AS is_text"),
        )
        # Text that recurs without any markup of its own is a duplicate article, not part of a template.
        .where("NOT is_text")
        .groupBy("site")
        .agg(
            expr(
                "sort_array(collect_list(struct(-pages, occurrences, tokens))).tokens AS classes"
            )
        )
    )


def _infer_templates(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all pages keyed by their innermost site, and the template of each site."""
    keyed_pages = pending_pages = _with_site_and_page_keys(pages)
    roles = _find_recurring_roles(pending_pages, None)
    templates = [_build_equivalence_classes(roles)]
    # A section has less than MIN_PAGE_FRACTION of its parent's pages, so the loop terminates after a few iterations.
    while (sections := _find_sections(pending_pages, roles)) is not None:
        keyed_pages = _assign_sections(keyed_pages, sections)
        pending_pages = _assign_sections(pending_pages, sections, "inner")
        roles = _find_recurring_roles(pending_pages, roles)
        templates.append(_build_equivalence_classes(roles))
    return keyed_pages, reduce(DataFrame.union, templates)


def infer_site_templates(pages: DataFrame) -> DataFrame:
    """Return the frequent equivalence ``classes`` of each ``site`` that has a template. See ``page_slots.Template``."""
    return _infer_templates(pages)[1]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article from each page's ``html``, one block per line, whitespace normalized.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed. If the host has no
    template, or ``url`` is null or has no host, extraction uses only the page's own markup. Null or empty ``html``,
    or a page without an article, produces an empty string. Ties in slot weight resolve to the first slot. Duplicate
    rows and other columns are preserved, and an existing ``text`` column is overwritten. Pages are never truncated,
    character references outside the Unicode range become U+FFFD, and empty input produces empty output.
    """

    @arrow_udf("string")
    def extract_text(sites: pa.Array, htmls: pa.Array, classes: pa.Array) -> pa.Array:
        template_cache, texts = {}, []
        for site, html, template in zip(sites.to_pylist(), htmls, classes):
            if site not in template_cache:
                template_cache[site] = [
                    [TemplateToken(**token) for token in tokens]
                    for tokens in template.as_py() or ()
                ]
            texts.append(
                extract_article_text(
                    tokenize_page(_decode_html(html.as_py())), template_cache[site]
                )
            )
        return pa.array(texts, pa.string())

    keyed_pages, templates = _infer_templates(pages)
    templates = broadcast_if_small(stored(templates, "templates"))
    text = extract_text("site", col("given.html").cast("binary"), "classes")
    page_with_text = col("given").withField("text", text).alias("given")
    return (
        keyed_pages.join(templates, "site", "left")
        .select(page_with_text)
        .select("given.*")
    )
