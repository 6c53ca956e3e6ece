"""Main text extraction from web pages by removing each site's template (boilerplate).

The subtree of every block element is hashed, and Spark counts the pages per host that contain each
hash. Frequent subtrees form the host's template and are removed from its pages.
:mod:`tapledger.llm.page_layout` then selects the article from the remaining content.

Only hashes are shuffled for the count. A host's template fits in one row because its size is
bounded by ``1 / share`` times the number of subtrees per page. Spark broadcasts the templates when
they are small enough; otherwise it shuffles the pages once and splits the skewed hosts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.llm.batches import as_bytes, map_texts
from tapledger.llm.html_tree import LAYOUT_TAGS, Element
from tapledger.llm.page_layout import PageLayout
from tapledger.llm.urls import extract_host
from tapledger.workspace import materialize

# Sentinel subtree hash added to every non-empty page, so its count is the host's page count.
_ALL_PAGES_KEY = -1


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and fraction of a host's pages that must contain a template subtree."""

    pages: int
    share: float


# Layout boxes such as menus are boilerplate even if they appear in only one section of a site.
BOX_THRESHOLD = RecurrenceThreshold(pages=3, share=0.01)
# Authors also reuse headings and stock sentences, so prose is removed only if it is on most pages.
PROSE_THRESHOLD = RecurrenceThreshold(pages=5, share=0.6)


def _hash_subtrees(layout: PageLayout) -> dict[Element, int]:
    """Hash each block element that contains text. The lowest bit flags layout boxes."""
    hashes = {}
    for element in layout.page.elements:
        if element.chars and element.is_block:
            is_content = element in layout.in_article or layout.holds_most_text(element)
            hashes[element] = element.digest & ~1 | (
                element.tag in LAYOUT_TAGS and not is_content
            )
    return hashes


def _page_hashes(html: str) -> tuple[int, list[int]]:
    """Return the hash of the page's main content and its distinct subtree hashes."""
    layout = PageLayout(html)
    subtree_hashes = set(_hash_subtrees(layout).values())
    content_hash = xxhash.xxh3_64_intdigest("\n".join(layout.main_blocks())) >> 1
    return content_hash, [*subtree_hashes, _ALL_PAGES_KEY] if subtree_hashes else []


def find_templates(
    pages: DataFrame,
    box_threshold: RecurrenceThreshold = BOX_THRESHOLD,
    prose_threshold: RecurrenceThreshold = PROSE_THRESHOLD,
) -> DataFrame:
    """Return one row per ``host`` with recurring subtrees, listing their hashes in ``template``.

    Pages with identical content are counted once, so an article served under many URLs is not
    mistaken for a template.
    """
    page_hashes = map_texts(
        F.col("html"),
        lambda html_docs: [_page_hashes(html) for html in html_docs],
        "struct<content: long, subtrees: array<long>>",
    )
    with_host_df = pages.select(
        extract_host(F.col("url")).alias("host"), "html"
    ).filter("host != ''")
    counts_df = materialize(
        with_host_df.select("host", page_hashes.alias("page"))
        .select("host", "page.content", F.explode("page.subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(F.count_distinct("content").alias("pages"))
        .filter(F.col("pages") >= min(box_threshold.pages, prose_threshold.pages))
    )
    is_total = F.col("subtree") == _ALL_PAGES_KEY
    host_totals_df = counts_df.filter(is_total).select(
        "host", F.col("pages").alias("host_pages")
    )
    cutoffs = [
        F.greatest(F.lit(t.pages), F.col("host_pages") * t.share)
        for t in (box_threshold, prose_threshold)
    ]
    min_pages = F.when(F.col("subtree") % 2 == 1, cutoffs[0]).otherwise(cutoffs[1])
    recurring_df = (
        counts_df.filter(~is_total)
        .join(host_totals_df, "host")
        .filter(F.col("pages") >= min_pages)
    )
    return recurring_df.groupBy("host").agg(
        F.sort_array(F.collect_list("subtree")).alias("template")
    )


def _extract_main_blocks(html: str, template: pa.Array | None) -> tuple[list[str], int]:
    """Return the page's main text blocks and the number of template subtrees removed.

    ``template`` must be sorted.
    """
    layout = PageLayout(html)
    subtrees, removed = _hash_subtrees(layout), set()
    if template:
        hashes = list(subtrees.values())
        template_hashes = template.to_numpy()
        in_template = (
            template_hashes.take(template_hashes.searchsorted(hashes), mode="clip")
            == hashes
        )
        removed = {
            element for element, is_match in zip(subtrees, in_template) if is_match
        }
    return layout.main_blocks(removed), len(removed)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, separator: str = "\n"
) -> DataFrame:
    """Extract the main text of each page after removing its host's template.

    Returns one row per input row with ``page_id``, ``url``, ``text`` and ``template_subtrees`` (the
    number of subtrees removed). The text consists of the article's blocks in document order,
    decoded, with whitespace collapsed, and joined by ``separator``.

    ``templates`` defaults to the result of :func:`find_templates` on ``pages``. Null or empty HTML
    produces an empty string. Pages without a host have no template, and duplicate rows produce
    identical results.
    """
    templates = materialize(find_templates(pages)) if templates is None else templates
    html_df = pages.select(
        "page_id",
        F.col("url").cast("string").alias("url"),
        extract_host(F.col("url")).alias("host"),
        as_bytes(F.col("html")).alias("html"),
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed_counts = [], []
            for html, template in zip(batch["html"], batch["template"]):
                blocks, num_removed = _extract_main_blocks(
                    html.as_py().decode(errors="replace"), template.values
                )
                texts.append(separator.join(blocks))
                removed_counts.append(num_removed)
            output = batch.select(["page_id", "url"])
            output = output.append_column(
                "text", pa.array(texts, batch.schema.field("url").type)
            )
            yield output.append_column(
                "template_subtrees", pa.array(removed_counts, pa.int32())
            )

    schema = html_df.selectExpr(
        "page_id", "url", "'' AS text", "0 AS template_subtrees"
    ).schema
    return html_df.join(templates, "host", "left").mapInArrow(extract_batches, schema)
