"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Adjacent pages in a host's path order usually share a template. Their lines are aligned by longest
common subsequence, and shared lines are removed. The sort carries line hashes instead of text, and
pages are joined by row number, so skew across hosts is not a problem. Variants of one article also
sort consecutively, so each is aligned with the pages just before and after their run.

Diffing alone misses boilerplate that varies between pages, such as adverts and comments, and would
remove a sentence quoted by both articles. Explicit markup therefore takes precedence: lines marked
as boilerplate (`FURNITURE`) are always removed, and lines marked as article content are retained.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.alignment import common_subsequence
from starloom.llm.blocks import split_batches
from starloom.llm.corpus import text_or_empty
from starloom.llm.html_lines import FURNITURE, UNMARKED, Line, parse_page
from starloom.operators.lookup import (
    find_hot_keys,
    hot_keys_of_sample,
    is_broadcastable,
    lookup,
)
from starloom.operators.numbering import explode_sequence, number_rows, with_previous
from starloom.operators.rows import (
    first_per_key,
    last_per_key,
    repartition_if_single_split,
)
from starloom.sources.scratch import materialized, materialize

# Matches scheme, user, host, port, and path with query. Captures the host and the path with query.
_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*?)(?::\d*)?(?=[/?#]|$)([^#]*)"
# Tracking, session and display parameters, which do not identify the page.
_IGNORED_QUERY_PARAMETER = re.compile(
    r"(utm(_\w+)?|ref|referrer|source|from|share|[a-z]*clid|sid|\w*sess\w*|print|amp)(=|$)",
    re.I,
)
# Pages with the same title and at least this much text overlap are variants of one article.
_VARIANT_OVERLAP_THRESHOLD = 0.9
_LINE_BATCH_SIZE = 1 << 16
_OUTLINE = pa.struct(
    {
        "digest": pa.binary(),
        "path": pa.string(),
        "title": pa.int64(),
        "content": pa.int64(),
        "hashes": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "roles": pa.binary(),
    }
)
_OUTLINE_DDL = """struct<digest: binary, path: string, title: long, content: long,
    hashes: array<long>, lengths: array<int>, roles: binary>"""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from `html`, returning `page_id`, `url` and `text` for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null or empty pages yield an empty string; pages are never truncated.

    Each page is diffed against the neighbour with the longer common path prefix, or the earlier
    one on a tie. Duplicate pages are diffed once, but each gets an output row. When choosing a
    neighbour, all adjacent pages with the same text, or the same URL apart from tracking
    parameters, are skipped. A neighbour with the same title and at least 90% text overlap causes
    no deletions. A page with no neighbour or host is cleaned using only its markup.
    """
    url = F.make_valid_utf8(text_or_empty("url"))
    prepared_pages = repartition_if_single_split(
        pages.select("page_id", "url", "html")
    ).withColumns(
        {
            "host": F.lower(F.regexp_extract(url, _URL, 1)),
            "path": F.regexp_extract(url, _URL, 2),
            "html": F.make_valid_utf8(text_or_empty("html")),
        }
    )
    deletions = _find_lines_to_delete(prepared_pages.filter("host <> ''"))

    # Re-reading the pages is cheaper than persisting their text between passes.
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, digest binary, lines array<string>"
    hot_keys = (
        {}
        if is_broadcastable(deletions)
        else hot_keys_of_sample(deletions, "digest", F.col("copies"))
    )
    texts = lookup(
        prepared_pages.mapInArrow(_extract_texts, schema),
        deletions,
        "digest",
        spread_by="page_id",
        hot=hot_keys,
    )
    retained_lines = F.filter(
        "lines", lambda _, i: ~F.ifnull(F.get("deleted", i), F.lit(False))
    )
    return texts.select(
        "page_id", "url", F.array_join(retained_lines, "\n\n").alias("text")
    )


@materialized
def _find_lines_to_delete(pages: DataFrame) -> DataFrame:
    """Return the `deleted` line mask and number of `copies` for each page `digest` with deletions.

    The mask excludes lines marked as boilerplate, which are always removed.
    """
    outlines = materialize(
        pages.mapInArrow(_extract_outlines, f"host string, outline {_OUTLINE_DDL}")
    )
    outlines = outlines.withColumn("digest", F.col("outline.digest"))
    unique_outlines = materialize(first_per_key(outlines, ["digest"], "outline.path"))
    pairs = _pair_adjacent_pages(
        number_rows(unique_outlines, ["host", "outline.path", "digest"], "place")
    )
    diffs = pairs.mapInArrow(
        _diff_page_pairs, "digest binary, nearness int, deleted array<boolean>"
    )
    nearest_diffs = last_per_key(diffs, ["digest"], "nearness")
    deletions = nearest_diffs.filter(F.array_contains("deleted", True)).drop("nearness")
    return deletions.join(
        outlines.groupBy("digest").agg(F.count("*").alias("copies")), "digest"
    )


def _find_variant_runs(pages: DataFrame) -> DataFrame:
    """Return the row numbers just `before` and `after` each run of one article's variants."""
    page_keys = pages.select("host", "place", "outline.path", "outline.content")
    shifted = page_keys.withColumn("place", F.col("place") + 1)
    previous_keys = shifted.toDF("host", "place", "previous_path", "previous_content")
    # The full outer join also adds a boundary before each host's first page and after its last.
    boundaries = (
        page_keys.join(previous_keys, ["host", "place"], "full")
        .filter("(path = previous_path OR content = previous_content) IS NOT TRUE")
        .select("host", "place")
    )
    return (
        with_previous(boundaries, "host", ["place"], ["place"])
        .filter("previous_place IS NOT NULL")
        .select(
            (F.col("previous_place") - 1).alias("before"), F.col("place").alias("after")
        )
    )


def _pair_adjacent_pages(pages: DataFrame) -> DataFrame:
    """Pair each page (`place`, `outline`) with the pages (`partner`, `other`) adjacent to its run."""
    run_members = explode_sequence(
        _find_variant_runs(pages), F.col("after") - F.col("before") - 1, "step"
    )
    # Pairs of direct neighbours are symmetric, so keep one direction and align them only once.
    position_pairs = materialize(
        run_members.withColumn("place", F.col("before") + F.col("step"))
        .select("place", F.explode(F.array("before", "after")).alias("partner"))
        .filter("partner <> place + 1")
    )
    outlines = pages.select("place", "host", "outline")
    neighbours = outlines.toDF("partner", "other_host", "other")
    hot_keys = find_hot_keys(position_pairs, "partner", neighbours)
    pairs = lookup(
        position_pairs.join(outlines, "place"),
        neighbours,
        "partner",
        "inner",
        spread_by="place",
        hot=hot_keys,
    )
    n_lines = F.size("outline.hashes") + F.size("other.hashes")
    return pairs.filter("host = other_host").select(
        "place", "outline", "partner", "other", n_lines.alias("lines")
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[bytes, str, list[Line]]]:
    """Yield (digest, title, lines) for each page. The digest covers the host, title and lines."""
    for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
        title, lines = parse_page(html)
        content = "\n".join(
            [host, repr(title), *(f"{role}{text}" for text, role in lines)]
        )
        yield xxhash.xxh3_128_digest(content.encode()), title, lines


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _normalise_path(path: str) -> str:
    base_path, _, query = path.partition("?")
    params = [
        param
        for param in query.split("&")
        if param and not _IGNORED_QUERY_PARAMETER.match(param)
    ]
    return "?".join([base_path.rstrip("/"), *sorted(params)])


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_outline(path: str, digest: bytes, title: str, lines: list[Line]) -> tuple:
        content = [text for text, role in lines if role != FURNITURE]
        page_keys = (
            _normalise_path(path),
            _hash(title) if title else None,
            _hash("\n".join(content)),
        )
        hashes = [_hash(line.text) for line in lines]
        roles = bytes(line.role for line in lines)
        return digest, *page_keys, hashes, [len(line.text) for line in lines], roles

    for batch in split_batches(batches, "html"):
        pages = zip(batch["path"].to_pylist(), _parse_pages(batch))
        outlines = [build_outline(path, *page) for path, page in pages]
        yield pa.record_batch(
            {"host": batch["host"], "outline": pa.array(outlines, _OUTLINE)}
        )


def _extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        digests, _, page_lines = zip(*_parse_pages(batch))
        texts = [
            [text for text, role in lines if role != FURNITURE] for lines in page_lines
        ]
        output_batch = batch.select(["page_id", "url"]).append_column(
            "digest", pa.array(digests)
        )
        yield output_batch.append_column(
            "lines", pa.array(texts, pa.list_(pa.string()))
        )


def _diff_page_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Diff each pair of pages, yielding candidate deletion masks with a path proximity score."""
    schema = pa.schema(
        {"digest": pa.binary(), "nearness": pa.int32(), "deleted": pa.list_(pa.bool_())}
    )
    for batch in split_batches(batches, "lines", _LINE_BATCH_SIZE):
        pairs = zip(
            *(
                batch[name].to_pylist()
                for name in ("place", "outline", "partner", "other")
            )
        )
        yield pa.RecordBatch.from_pylist(
            [row for pair in pairs for row in _deletion_candidates(*pair)], schema
        )


def _deletion_candidates(
    position: int, outline: dict, neighbour_position: int, neighbour: dict
) -> Iterator[dict]:
    earlier, later = (
        (outline, neighbour) if position < neighbour_position else (neighbour, outline)
    )
    prefix_length = len(commonprefix([earlier["path"], later["path"]]))
    lcs_masks = common_subsequence(
        np.array(earlier["hashes"]), np.array(later["hashes"])
    )
    threshold = (
        _VARIANT_OVERLAP_THRESHOLD
        if outline["title"] is not None and outline["title"] == neighbour["title"]
        else 1
    )
    for is_later, (page, is_shared) in enumerate(zip((earlier, later), lcs_masks)):
        roles = np.frombuffer(page["roles"], np.uint8)
        is_content = roles != FURNITURE
        lengths = np.array(page["lengths"])
        is_variant = (
            lengths[is_content & is_shared].sum()
            >= threshold * lengths[is_content].sum()
        )
        if (page is outline or neighbour_position == position - 1) and not is_variant:
            deletion_mask = (is_shared & (roles == UNMARKED))[is_content].tolist()
            proximity = 2 * prefix_length + is_later
            yield {
                "digest": page["digest"],
                "nearness": proximity,
                "deleted": deletion_mask,
            }
