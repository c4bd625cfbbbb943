"""Extract the main text from web pages by removing per-site template boilerplate.

Every element subtree that contains text is hashed, and Spark counts the distinct pages per host on which each hash
occurs. Frequent subtrees form the host's template and are removed regardless of their markup. The rest is filtered by
markup: navigation, adverts and similar elements are dropped, and a marked-up article takes priority over other content.

Pages are parsed twice instead of persisting their blocks, so that counting shuffles only hashes.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from moodmill.llm.frames import (
    broadcast_or_salted_join,
    salted_join,
    scratch_space,
    unique_column_name,
)
from moodmill.llm.html_blocks import IN_ARTICLE, PLAIN, Page, read_page
from moodmill.llm.tasks import sanitise_text, with_arrow_columns
from moodmill.llm.urls import url_host
from moodmill.storage import store

_PARAGRAPH_CHARACTERS = 200
_REPRINT_RATIO = 3


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count (`pages`) and fraction (`share`) of a host's distinct pages that a template subtree must occur on.

    Article content can legitimately repeat, so `pages_in_article` and `share_in_article` apply inside marked-up articles.
    """

    pages: int = 3
    share: float = 0.3
    pages_in_article: int = 5
    share_in_article: float = 0.8


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Add a `text` column with the main text extracted from `html`, without truncating long pages.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order with
    a blank line. Null, empty and boilerplate-only pages produce an empty string. Pages whose `url` is null or has no
    host are filtered by markup alone. Duplicate pages count once, so their article is not mistaken for a template.
    Returns one row per input row and preserves all columns, except that an existing `text` column is replaced.
    """
    templates = site_templates(pages, thresholds)
    host_col = unique_column_name(pages, "_host")
    template_col = unique_column_name(pages, "_template")
    # Each host's list is small: at most its average number of subtrees per page divided by the share threshold.
    templates_by_host = templates.groupBy(F.col("host").alias(host_col)).agg(
        F.collect_list(F.struct("subtree", "also_in_article")).alias(template_col)
    )
    joined = broadcast_or_salted_join(
        pages.withColumn(host_col, url_host("url")),
        templates_by_host,
        templates.count(),
        host_col,
        "url",
        "left",
    )

    def extract_batch(htmls: pa.Array, template_lists: pa.Array) -> list[pa.Array]:
        lookups = (
            {entry["subtree"]: entry["also_in_article"] for entry in row.as_py() or ()}
            for row in template_lists
        )
        return [
            pa.array(
                map(main_text, map(read_page, htmls.to_pylist()), lookups), pa.string()
            )
        ]

    return with_arrow_columns(
        joined,
        [sanitise_text("html"), F.col(template_col)],
        extract_batch,
        "text string",
    ).drop(host_col, template_col)


def site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each `host`'s template `subtree` hashes, with a `pages` count and an `also_in_article` removal flag."""
    with_host = pages.select(url_host("url").alias("host"), "html").filter("host != ''")
    hashed = with_arrow_columns(
        with_host,
        sanitise_text("html"),
        _hash_subtrees,
        "content long, subtrees array<long>",
    ).drop("html")
    with scratch_space(pages.sparkSession, "templates") as scratch:
        deduped = store(hashed.dropDuplicates(["host", "content"]), "pages", scratch)
        page_counts = deduped.groupBy("host").agg(F.count("*").alias("site_pages"))
        subtree_counts = (
            deduped.select("host", F.explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .count()
        )
        recurring = store(
            subtree_counts.filter(F.col("count") >= thresholds.pages),
            "recurring",
            scratch,
        )
        share = F.col("count") / F.col("site_pages")
        also_in_article = (F.col("count") >= thresholds.pages_in_article) & (
            share >= thresholds.share_in_article
        )
        frequent = salted_join(recurring, page_counts, "host", "subtree").filter(
            share >= thresholds.share
        )
        templates = frequent.select(
            "host",
            "subtree",
            F.col("count").alias("pages"),
            also_in_article.alias("also_in_article"),
        )
        return store(templates, "templates")


def main_text(page: Page, template: Mapping[int, bool]) -> str:
    """Return the main text of `page` with template subtrees removed.

    `template` maps each subtree hash to whether it is also removed inside articles. Only blocks with the highest
    priority (`standing`) are kept. Outside articles, blocks with high link density are dropped too. If template matches
    exceed a paragraph's length and make up most of an article, it is treated as a reprint and kept in full.
    """
    deltas = {False: [0] * (len(page.blocks) + 1), True: [0] * (len(page.blocks) + 1)}
    for subtree, start, stop in page.subtrees:
        if subtree in template:
            deltas[template[subtree]][start] += 1
            deltas[template[subtree]][stop] -= 1
    max_priority = max((block.standing for block in page.blocks), default=PLAIN)
    flagged = zip(page.blocks, accumulate(deltas[False]), accumulate(deltas[True]))
    candidates = [
        (block, frequent, sitewide)
        for block, frequent, sitewide in flagged
        if block.standing == max_priority
    ]
    if max_priority != IN_ARTICLE:
        main_blocks = [
            block
            for block, *matches in candidates
            if not any(matches) and 2 * block.linked <= len(block.text)
        ]
    else:
        main_blocks = [block for block, _, sitewide in candidates if not sitewide]
        template_chars = sum(
            len(block.text) for block, _, sitewide in candidates if sitewide
        )
        if template_chars > max(
            _PARAGRAPH_CHARACTERS,
            _REPRINT_RATIO * sum(len(block.text) for block in main_blocks),
        ):
            main_blocks = [block for block, _, _ in candidates]
    return "\n\n".join(block.text for block in main_blocks)


def _hash_subtrees(htmls: pa.Array) -> list[pa.Array]:
    """Return each page's content hash and the set of subtree hashes it is computed from."""
    subtree_sets = [
        sorted({subtree for subtree, _, _ in read_page(html).subtrees})
        for html in htmls.to_pylist()
    ]
    content_hashes = [
        xxh3_64_intdigest(str(subtrees).encode()) >> 1 for subtrees in subtree_sets
    ]
    return [
        pa.array(content_hashes, pa.int64()),
        pa.array(subtree_sets, pa.list_(pa.int64())),
    ]
