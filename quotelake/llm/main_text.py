"""Extract the main text of web pages using each host's most common content paths in the DOM."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import aliased_exprs
from quotelake.llm.batches import Batches, map_batches, split_text_batches
from quotelake.llm.page_outline import PageOutline
from quotelake.operators.joins import lookup, salted_lookup
from quotelake.sources.location import materialize, temporary_scratch

# Broadcast the host paths table if its estimated size is within this limit.
MAX_BROADCAST_BYTES = 32 * 2**20

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]+)"


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.nullif(
            F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1), F.lit("")
        ).alias("host"),
    )


def _extract_candidate_paths(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, column="html"):
        best_containers = (
            PageOutline(html).best_container() for html in batch["html"].to_pylist()
        )
        paths = pa.array(
            [container and container.path for container in best_containers], pa.string()
        )
        yield pa.record_batch({"host": batch["host"], "path": paths}).drop_null()


def select_host_paths(
    pages: DataFrame, min_votes: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Return each ``host`` with its most common content ``paths``, sorted by descending vote count.

    Each page votes for the path of its best container. A path needs at least ``min_votes`` votes and
    ``min_share`` of its host's total, which allows a small number of layouts per host.
    """
    pages_with_host = (
        _with_host(pages).filter("host IS NOT NULL").select("host", "html")
    )
    votes = map_batches(
        pages_with_host, _extract_candidate_paths, "host string, path string"
    )
    with temporary_scratch(pages.sparkSession, "votes") as scratch:
        path_counts = materialize(
            votes.groupBy("host", "path").agg(*aliased_exprs(votes="count(*)")),
            "tally",
            scratch,
        )
        host_totals = path_counts.groupBy("host").agg(
            *aliased_exprs(turnout="sum(votes)")
        )
        selected_paths = lookup(
            path_counts.filter(F.col("votes") >= min_votes), host_totals, "host"
        )
        selected_paths = selected_paths.filter(
            F.col("votes") >= min_share * F.col("turnout")
        )
        ranked_paths_expr = (
            "sort_array(collect_list(struct(-votes AS rank, path))).path"
        )
        return materialize(
            selected_paths.groupBy("host").agg(*aliased_exprs(paths=ranked_paths_expr)),
            "host-paths",
        )


def extract_page(html: str, host_paths: Sequence[str]) -> tuple[str, str | None]:
    """Return a page's main text and the DOM path it was extracted from."""
    outline = PageOutline(html)
    for path in host_paths:
        containers = outline.containers_at(path)
        if not all(container.is_furniture for container in containers):
            return outline.text_of(containers), path
    fallback = outline.best_container()
    return (outline.text_of([fallback]), fallback.path) if fallback else ("", None)


def _extract_pages(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, column="html"):
        rows = zip(batch["html"].to_pylist(), batch["paths"].to_pylist())
        texts, paths = zip(
            *(extract_page(html, host_paths or ()) for html, host_paths in rows)
        )
        extracted = {
            "text": pa.array(texts, pa.string()),
            "path": pa.array(paths, pa.string()),
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"]} | extracted
        )


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Extract each page's main text, without menus, headers, footers, sidebars, notices, ads, forms or comments.

    ``pages`` must have ``page_id``, ``url`` and ``html``. Text comes from the first matching path in ``host_paths``,
    which defaults to :func:`select_host_paths` on the same pages. This finds a short article even next to a long
    block of unrelated text. A page with no host or no matching path falls back to its own best container.

    Returns ``page_id``, ``url``, the ``path`` used and the ``text``: one block per line in document order, with
    character references decoded and whitespace collapsed. Each input row votes and produces one output row, even
    with a null or duplicate ``page_id``. Null or empty HTML yields empty text, and empty input returns no rows.
    """
    host_paths = select_host_paths(pages) if host_paths is None else host_paths
    pages = _with_host(pages)
    estimated_bytes = (
        host_paths.selectExpr(
            "sum(octet_length(concat_ws('', host, paths)) + 64)"
        ).first()[0]
        or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        pages_with_paths = pages.join(F.broadcast(host_paths), "host", "left")
    else:
        pages_with_paths = salted_lookup(
            pages, host_paths, "host", pages, "left", spread="page_id"
        )
    pages_with_paths = pages_with_paths.select("page_id", "url", "html", "paths")
    return map_batches(
        pages_with_paths,
        _extract_pages,
        "page_id long, url string, text string, path string",
    )
