"""Extract the main text of web pages using a per-host consensus on the content container.

Scoring a page in isolation is unreliable: a long sidebar can outscore a short article. Instead,
each page votes for the generalised tag and class path of its best container. Spark counts the votes
per host, and a second pass extracts each page's text using its host's consensus paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.buffers import text_slices
from pixelframe.llm.columns import or_empty, url_host
from pixelframe.llm.joins import join_lookup
from pixelframe.llm.markup import Page
from pixelframe.llm.staging import persist_result, staging
from pixelframe.partitioning import repartition_small_input

MIN_VOTES = 3
MIN_VOTE_SHARE = 0.2


def extract_main_text(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_chars`` and ``by_consensus`` for each page.

    The text contains the container's blocks in document order, one per line, with HTML entities
    decoded and whitespace collapsed. Nested menus, notices, adverts, forms and comments are
    removed. Pages with no host, or no container on a consensus path, fall back to their own scores,
    with ties going to the inner or later container. Null or empty HTML returns empty text.
    Duplicate rows each vote and are each returned. Other columns are ignored, and empty input
    returns no rows.
    """
    pages = repartition_small_input(pages.select("page_id", "url", "html"))
    consensus = find_consensus_paths(pages, min_votes, min_share)
    keyed = pages.withColumn("host", _host_key())
    joined = join_lookup(
        keyed, consensus, ["host"], salt_by=["page_id", "url"], how="left"
    )
    extract = F.arrow_udf(_extract_text_batches, "text string, by_consensus boolean")
    extracted = joined.select(
        "page_id", "url", extract(or_empty("html"), "paths").alias("found")
    )
    n_chars = F.length("found.text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "found.text", n_chars, "found.by_consensus"
    )


def find_consensus_paths(
    pages: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return up to ``1 / min_share`` consensus ``paths`` per hashed ``host``, most votes first."""
    if not 0.01 <= min_share <= 1:
        raise ValueError("min_share must be from 0.01 to 1")
    best_path = F.arrow_udf(_best_container_paths, "bigint")(or_empty("html"))
    with staging(pages.sparkSession, "path-votes") as stage:
        votes = pages.select(_host_key().alias("host"), best_path.alias("path"))
        votes = stage(votes.groupBy("host", "path").agg(F.count("*").alias("votes")))
        host_totals = votes.groupBy("host").agg(
            F.sum(F.when(F.col("path").isNotNull(), F.col("votes"))).alias("n_votes"),
            F.sum("votes").alias("n_pages"),
            F.count("*").alias("n_rows"),
        )
        host_totals = stage(host_totals.filter(F.col("n_votes") >= min_votes))
        candidates = votes.filter(
            F.col("path").isNotNull() & (F.col("votes") >= min_votes)
        )
        consensus = (
            join_lookup(candidates, host_totals, ["host"], salt_by=["path"])
            .filter(F.col("votes") >= min_share * F.col("n_votes"))
            .groupBy("host", F.col("n_pages").alias("n_rows"))
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("votes", "path")), False
                ).path.alias("paths")
            )
        )
        return persist_result(consensus, "winning-paths")


def _host_key() -> Column:
    """Hash the URL host. Pages without a host share no template, so each gets its own key."""
    host = url_host("url")
    return F.when(host != "", F.xxhash64(host)).otherwise(F.xxhash64("page_id", "html"))


def _best_container_paths(pages: pa.Array) -> pa.Array:
    best = (Page(markup.as_py()).best_container() for markup in pages)
    return pa.array(
        [container.path if container.score else None for container in best], pa.int64()
    )


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    def extract_text(markup: str, paths: list[int] | None) -> tuple[str, bool]:
        page = Page(markup)
        container = page.best_container(paths or ())
        return page.text_of(container), container.path in (paths or ())

    result_type = pa.struct({"text": pa.string(), "by_consensus": pa.bool_()})
    for pages, paths in batches:
        for chunk in text_slices(pages):
            extracted = map(
                extract_text, pages[chunk].to_pylist(), paths[chunk].to_pylist()
            )
            yield pa.array(list(extracted), result_type)
