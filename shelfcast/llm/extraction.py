"""Extract the main text of web pages using wrapper induction.

Pages from the same host share a template. A sample of them is merged into a wrapper (a tree of slots), and each page
is aligned to it by simple tree matching. Spark then counts each slot's values across the host's pages: constant slots
are boilerplate, and variable slots are content. Since menus and adverts can also vary, elements that the markup
identifies as such are removed first. The article region of the remaining content is returned.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    row_number,
    xxhash64,
)

from shelfcast.llm.frames import as_text, workspace
from shelfcast.llm.kernels.dom import Element, parse_html
from shelfcast.llm.kernels.wrappers import (
    find_article,
    assign_slots,
    is_aligned,
    merged,
    remove_boilerplate,
    build_shape,
)
from shelfcast.llm.urls import extract_host
from shelfcast.operators.joins import HotKeys
from shelfcast.sources.scratch import stage

_CONTENTS_SCHEMA = (
    "host string, contents array<struct<content: bigint, decides: boolean>>"
)
_CONTENTS_TYPE = pa.list_(pa.struct({"content": pa.int64(), "decides": pa.bool_()}))


def extract_main_text(
    pages: DataFrame, n_seed_pages: int = 8, boilerplate_threshold: float = 0.6
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html``, and ``n_chars`` for each page.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.
    Each host's wrapper is induced from ``n_seed_pages`` pages, sampled by hash. Text is boilerplate if it appears in
    the same slot on at least two of the host's distinct pages, and on at least ``boilerplate_threshold`` of them.
    Duplicate pages therefore do not turn an article into boilerplate. Pages with no host, or no other page on their
    host, are cleaned using markup only. Text that is unaligned on any page (e.g. near the end of a long one) is also
    counted by its label path across all pages.

    Null or empty HTML yields empty text, and pages are never truncated. Ties between regions go to the first.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input yields an empty result.
    """
    html = coalesce(as_text("html"), lit(""))
    pages = pages.select(
        "page_id", "url", extract_host(as_text("url")).alias("host"), html.alias("html")
    )
    pages_with_host = pages.where("host <> ''")
    hot_hosts = HotKeys(pages, ["host"])
    with workspace(pages.sparkSession) as store:
        wrappers = store(_induce_wrappers(pages_with_host, n_seed_pages))
        pages_with_wrapper = hot_hosts.join(pages_with_host, wrappers, "host").select(
            "host", "html", "wrapper"
        )
        content_hashes = store(
            pages_with_wrapper.mapInArrow(
                _hash_page_batches, _CONTENTS_SCHEMA
            ).distinct()
        )
        host_templates = stage(
            wrappers.join(
                _find_boilerplate_hashes(content_hashes, boilerplate_threshold), "host"
            )
        )
    joined = hot_hosts.join(pages, host_templates, "host", "left")
    text = arrow_udf(_extract_batch_texts, "string")("html", "wrapper", "constants")
    return joined.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def _induce_wrappers(pages: DataFrame, n_seed_pages: int) -> DataFrame:
    """Induce one wrapper per host. Each task shuffles only its top pages per host, so hot hosts cause no skew."""
    rank = row_number().over(Window.partitionBy("host").orderBy("lot"))
    seed_pages = pages.select("host", "html", xxhash64("html").alias("lot")).withColumn(
        "rank", rank
    )
    seed_pages = seed_pages.where(col("rank") <= n_seed_pages).sortWithinPartitions(
        "host", "lot"
    )

    def merge_seed_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in _iter_rows(batch["host"], batch["html"])
        )
        for host, group in groupby(rows, itemgetter(0)):
            wrapper = reduce(
                merged, (build_shape(_parse_content_tree(html)) for _, html in group)
            )
            yield pa.record_batch(
                {
                    "host": [host],
                    "wrapper": [json.dumps(wrapper, separators=(",", ":"))],
                }
            )

    return seed_pages.mapInArrow(merge_seed_pages, "host string, wrapper string")


def _find_boilerplate_hashes(content_hashes: DataFrame, threshold: float) -> DataFrame:
    """Return boilerplate hashes (``constants``) for hosts that have any: at most mean slots per page / ``threshold``."""
    page_counts = content_hashes.groupBy("host").agg(count("*").alias("n_pages"))
    hash_counts = content_hashes.select("host", inline("contents")).groupBy(
        "host", "content"
    )
    hash_counts = hash_counts.agg(
        count("*").alias("count"), F.max("decides").alias("decides")
    )
    frequent_hashes = HotKeys(content_hashes, ["host"], ["content"]).join(
        hash_counts.where("count > 1 AND decides"), page_counts, "host"
    )
    frequent_hashes = frequent_hashes.where(col("count") >= threshold * col("n_pages"))
    return frequent_hashes.groupBy("host").agg(
        collect_list("content").alias("constants")
    )


def _iter_rows(*columns: pa.Array) -> Iterator[list]:
    """Yield rows lazily, since converting a whole batch of pages to Python objects would use much more memory."""
    return ([value.as_py() for value in row] for row in zip(*columns))


def _parse_content_tree(html: str) -> Element:
    page = parse_html(html)
    remove_boilerplate(page)
    return page


def _contents_by_slot(
    page: Element, wrapper: str
) -> Iterator[tuple[Element, int, bool]]:
    """Yield each element with direct text twice: with that text hashed by slot, then by label path.

    The flag marks hashes eligible as boilerplate. A path hash is eligible only if the element has no wrapper slot.
    """
    assign_slots(page, json.loads(wrapper))
    queue = [(page, 0)]
    for element, path_hash in queue:
        queue += [
            (child, _hash_text(f"{path_hash} {child.label}"))
            for child in element.elements()
        ]
        if blocks := element.own_blocks():
            text_hash = _hash_text("\n".join(block.text for block in blocks))
            yield element, _hash_text(f"slot {element.slot} {text_hash}"), True
            yield element, _hash_text(f"path {path_hash} {text_hash}"), not is_aligned(
                element
            )


def _hash_text(text: str) -> int:
    return int.from_bytes(
        blake2b(text.encode(), digest_size=8).digest(), "big", signed=True
    )


def _hash_page_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content_hashes = [
            _hash_page_contents(html, wrapper)
            for html, wrapper in _iter_rows(batch["html"], batch["wrapper"])
        ]
        yield pa.record_batch(
            {
                "host": batch["host"],
                "contents": pa.array(content_hashes, _CONTENTS_TYPE),
            }
        )


def _hash_page_contents(html: str, wrapper: str) -> list[tuple[int, bool]]:
    """Return the page's sorted, distinct content hashes, each flagged as eligible if it is eligible for any element."""
    hashes = sorted(
        (content_hash, is_eligible)
        for _, content_hash, is_eligible in _contents_by_slot(
            _parse_content_tree(html), wrapper
        )
    )
    return list(dict(hashes).items())


def _extract_batch_texts(
    pages: pa.Array, wrappers: pa.Array, constants: pa.Array
) -> pa.Array:
    return pa.array(
        [_extract_page_text(*row) for row in _iter_rows(pages, wrappers, constants)],
        pa.string(),
    )


def _extract_page_text(
    html: str, wrapper: str | None, constants: list[int] | None
) -> str:
    page = _parse_content_tree(html)
    if boilerplate_hashes := set(constants or ()):
        for element, content_hash, _ in _contents_by_slot(page, wrapper):
            # Keep <article> text: pages that differ only in a detail, such as a date, may share the same article.
            if content_hash in boilerplate_hashes and element.tag != "article":
                element.children = element.elements()
    return " ".join(block.text for block in find_article(page).blocks())
