"""Extract the main text of web pages, removing site templates.

Markup alone identifies much of the boilerplate. The rest is detected by frequency: the subtree of every block
element is hashed, Spark counts the hashes per host, and subtrees found on many of a host's pages are removed.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from kerbstone.llm.batches import text_function
from kerbstone.llm.markup import Page
from kerbstone.llm.urls import url_host
from kerbstone.operators.joins import lookup_join, lookup_with_known_count
from kerbstone.operators.reshape import aggregate
from kerbstone.sources.parquet import materialise_with_metrics, materialise

_OUTLINE_SCHEMA = "struct<content: bigint, subtrees: array<struct<digest: bigint, in_article: boolean>>>"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a site template.

    The subtree must appear on at least ``min_pages`` and ``min_share`` of its host's distinct pages. Inside an
    element marked as the article, ``min_article_share`` replaces ``min_share``. Pages are deduplicated by text
    so that copies of an article are not mistaken for a template.
    """

    min_pages: int = 4
    min_share: float = 0.3
    min_article_share: float = 0.8


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return ``page_id``, ``url``, the ``text`` extracted from ``html`` and the ``template_subtrees`` count per row.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines. Pages of any length and depth are parsed in full, even if malformed. Null or textless markup
    yields an empty string, and a page without a host has no template. Null and duplicate ids are preserved,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    keyed = pages.selectExpr(
        "page_id", "url", "html", "xxhash64(page_id, url, html) AS page"
    )
    with_host = keyed.selectExpr("page", "html", f"{url_host('url')} AS host").filter(
        "host != ''"
    )
    with_outline = with_host.withColumn(
        "outline", text_function(_extract_outlines, _OUTLINE_SCHEMA)("html")
    )
    outlines = materialise(
        with_outline.selectExpr("page", "xxhash64(host) AS site", "outline.*")
    )

    subtrees = outlines.selectExpr("page", "site", "content", "inline(subtrees)")
    templates, count = materialise_with_metrics(
        _find_templates(outlines, subtrees, rule)
    )
    matches = lookup_with_known_count(
        subtrees, templates, count, ["site", "digest"], "left_semi", spread_by=["page"]
    )
    matches, count = materialise_with_metrics(
        aggregate(matches, ["page"], digests="collect_set(digest)"),
        "sum(size(digests))",
    )
    joined = lookup_with_known_count(keyed, matches, count, ["page"], hot={})
    return joined.withColumn(
        "text", text_function(_extract_page_texts, "string")("html", "digests")
    ).selectExpr(
        "page_id",
        "url",
        "text",
        "coalesce(array_size(digests), 0) AS template_subtrees",
    )


def _find_templates(
    outlines: DataFrame, subtrees: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return the ``site`` and ``digest`` of each template subtree. Both counts use map-side partial aggregation."""
    site_counts = aggregate(outlines, ["site"], pages="count(DISTINCT content)")
    subtree_counts = aggregate(
        subtrees, ["site", "digest", "in_article"], holders="count(DISTINCT content)"
    )
    candidates = materialise(subtree_counts.filter(f"holders >= {rule.min_pages}"))
    threshold_sql = (
        f"pages * IF(in_article, {rule.min_article_share}, {rule.min_share})"
    )
    joined = lookup_join(candidates, site_counts, ["site"], spread_by=["digest"])
    return joined.filter(f"holders >= {threshold_sql}").select("site", "digest")


def _extract_outlines(markup: pa.Array) -> list[dict]:
    outlines = []
    for page in map(Page, markup.to_pylist()):
        unique_subtrees = {
            subtree.digest: subtree.in_article for subtree in page.subtrees
        }
        subtrees = [
            {"digest": digest, "in_article": in_article}
            for digest, in_article in unique_subtrees.items()
        ]
        outlines.append(
            {"content": xxh3_64_intdigest(page.text()) >> 1, "subtrees": subtrees}
        )
    return outlines


def _extract_page_texts(markup: pa.Array, templates: pa.ListArray) -> list[str]:
    pairs = zip(markup.to_pylist(), templates.to_pylist(), strict=True)
    return [Page(html).text(without=set(digests or ())) for html, digests in pairs]
