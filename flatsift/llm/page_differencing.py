"""Main text extraction by diffing each page against its nearest neighbours in URL order.

Pages with adjacent paths on the same host usually share a template. Their lines are aligned by longest common
subsequence (LCS), and shared lines are removed as boilerplate. The article is what remains around the unique text.
"""

from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from flatsift.llm.batches import apply_arrow_batches, text_or_empty
from flatsift.llm.html_lines import HEADLINE, LINE_TYPE, Line, extract_lines
from flatsift.llm.key_ranges import IS_GUEST, RANGE, partition_with_overlap
from flatsift.llm.url_filter import extract_host, extract_path

_PAGE_BATCH_SIZE = 128
# Minimum weight at any distance from the headline, so a misdetected headline cannot suppress the article.
_MIN_PROXIMITY_WEIGHT = 1 / 12


class _Page(NamedTuple):
    site: tuple[int, str]
    is_guest: bool
    key: Any
    url: str | None
    lines: list[Line]


def extract_main_text(
    pages: DataFrame,
    reach: int = 2,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return one row per page with `key`, `url`, the main `text`, its `n_chars`, and the `n_shared_lines` removed.

    Each page is compared with the `reach` preceding and following pages on its host, ordered by path and then by
    `key`. Blocks are separated by a blank line, and pages are never truncated. Null or empty HTML yields empty text.
    A page with no host, or the only page on its host, is cleaned based on markup alone. Duplicate pages, including
    duplicate rows, do not cause lines to be removed from each other. Other columns are ignored.

    Only the extracted lines are shuffled, once, range-partitioned by host and path. A large host spans many tasks.
    """
    lines_arrow_type = to_arrow_type(DataType.fromDDL(f"array<{LINE_TYPE}>"))

    def parse_html_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_lines(document) for document in documents.to_pylist()],
            lines_arrow_type,
        )

    parsed_df = pages.select(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        col(key).alias("key"),
        col(url).cast("string").alias("url"),
        apply_arrow_batches(
            parse_html_batch, f"array<{LINE_TYPE}>", text_or_empty(html)
        ).alias("lines"),
    )
    sort_cols = ["host", "path", "key"]
    schema = (
        StructType([*parsed_df.select("key", "url").schema])
        .add("text", "string")
        .add("n_shared_lines", "long")
    )
    arrow_schema = to_arrow_schema(schema)

    def diff_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            (
                page.key,
                page.url,
                *extract_article(
                    page.lines, [other.lines for other in neighbours], 2 * reach
                ),
            )
            for page, neighbours in _with_neighbours(_iter_pages(batches), reach)
            if not page.is_guest
        )
        while rows := list(islice(results, _PAGE_BATCH_SIZE)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(arrow_schema))
            )

    sorted_df = partition_with_overlap(
        parsed_df, sort_cols, reach
    ).sortWithinPartitions(RANGE, *sort_cols, "url", "lines")
    extracted_df = sorted_df.mapInArrow(diff_partition, schema)
    id_cols = col("key").alias(key), col("url").alias(url)
    return extracted_df.select(
        *id_cols, "text", length("text").cast("long").alias("n_chars"), "n_shared_lines"
    )


def extract_article(
    lines: list[Line], neighbours: Sequence[list[Line]], quorum: int
) -> tuple[str, int]:
    """Return the article text in `lines` and the number of lines removed as shared with `neighbours`.

    Different articles may contain the same paragraph or heading. Within the article, a shared heading or a shared
    line styled like the page's unique prose is therefore removed only if at least `quorum` neighbours contain it.
    A link-only line is kept only if it is styled like prose.
    """
    texts = [line.text for line in lines]
    alignments = (
        common_subsequence(texts, [line.text for line in neighbour])
        for neighbour in neighbours
    )
    match_counts = Counter(
        chain.from_iterable(
            shared for shared in alignments if not _is_duplicate_article(lines, shared)
        )
    )
    unique_indices = [i for i in range(len(lines)) if i not in match_counts]
    extent = _article_extent(lines, unique_indices)
    prose_styles = {
        lines[i].style for i in unique_indices if i in extent and lines[i].weight
    }

    def is_boilerplate(index: int) -> bool:
        line = lines[index]
        has_prose_style = (
            line.in_article or line.is_enclosed
        ) and line.style in prose_styles
        return match_counts[index] >= quorum or not (
            has_prose_style or line.in_article and line.prominence
        )

    boilerplate = set(filter(is_boilerplate, match_counts))
    content = [lines[i] for i in extent if i not in boilerplate]
    return "\n\n".join(
        line.text for line in content if not line.is_link or line.style in prose_styles
    ), len(boilerplate)


def common_subsequence(texts: Sequence[str], other_texts: Sequence[str]) -> list[int]:
    """Return the indices in `texts` of an LCS with `other_texts`. Only lines present in both are aligned."""
    text_to_id = {text: i for i, text in enumerate(set(texts) & set(other_texts))}
    if not text_to_id:
        return []
    indices = [i for i, text in enumerate(texts) if text in text_to_id]
    left, right = (
        np.array([text_to_id[text] for text in side if text in text_to_id])
        for side in (texts, other_texts)
    )
    return [indices[i] for i in _align(left, right, 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterable[int]:
    """Return the LCS indices in `left`, shifted by `offset`, using Hirschberg's linear-space algorithm."""
    if np.array_equal(left, right):
        return range(offset, offset + len(left))
    if len(left) == 1 or len(right) == 0:
        return [offset] if left[0] in right else []
    mid = len(left) // 2
    split = int(
        (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        ).argmax()
    )
    return [
        *_align(left[:mid], right[:split], offset),
        *_align(left[mid:], right[split:], offset + mid),
    ]


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths


def _is_duplicate_article(lines: list[Line], shared_indices: list[int]) -> bool:
    """Check whether a neighbour sharing these lines has the same article, and so cannot identify boilerplate."""
    shared_weight = sum(lines[i].weight for i in shared_indices)
    total_weight = sum(line.weight for line in lines)
    if 2 * shared_weight < total_weight:
        return False
    unique_prominence = max(
        (
            lines[i].prominence
            for i in set(range(len(lines))).difference(shared_indices)
        ),
        default=0,
    )
    shares_headline = any(
        lines[i].prominence >= max(HEADLINE, unique_prominence + 1)
        for i in shared_indices
    )
    return (
        shared_weight == total_weight
        or shares_headline
        or any(lines[i].in_article for i in shared_indices)
    )


def _article_extent(lines: list[Line], unique_indices: list[int]) -> range:
    """Return the range of the box with the most unique text, extended to the headline and same-style unique lines."""
    if not unique_indices:
        return range(0)
    headline = max(unique_indices, key=lambda i: lines[i].prominence)
    has_headline = lines[headline].prominence >= HEADLINE
    if has_headline and lines[headline].in_article and len(lines[headline].box) > 1:
        return lines[headline].box
    proximity = (
        _proximity_weights(lines, set(unique_indices), headline)
        if has_headline
        else [1.0] * len(lines)
    )
    box_weights = Counter()
    for i in unique_indices:
        box_weights[lines[i].box] += lines[i].weight * proximity[i]
    main_box = max(box_weights, key=box_weights.get)
    core_range = range(
        min(main_box.start, headline) if has_headline else main_box.start, main_box.stop
    )

    def can_extend_article(index: int) -> bool:
        """Check if a line can extend the article. Classless boxes all match, so count only in the headline's box."""
        in_other_named_box = (
            lines[index].has_named_box and main_box.start not in lines[index].box
        )
        return (
            index in core_range
            or in_other_named_box
            or has_headline
            and index in lines[headline].box
        )

    core_styles = {lines[i].style for i in unique_indices if i in core_range}
    matching_indices = [
        i
        for i in unique_indices
        if lines[i].style in core_styles and can_extend_article(i)
    ]
    return range(
        min(core_range.start, matching_indices[0]),
        max(core_range.stop, matching_indices[-1] + 1),
    )


def _proximity_weights(
    lines: list[Line], unique_indices: set[int], headline: int
) -> list[float]:
    """Return line weights that halve with each box after the headline's, decaying faster at a new section."""
    weights = [_MIN_PROXIMITY_WEIGHT] * headline
    box_weights = {lines[headline].box: 1.0}
    weight = 1.0
    for i, line in enumerate(lines[headline:], start=headline):
        if line.box not in box_weights:
            starts_section = line.prominence > 0 or i not in unique_indices
            weight = box_weights[line.box] = max(
                weight / (8 if starts_section else 2), _MIN_PROXIMITY_WEIGHT
            )
        weights.append(box_weights[line.box])
    return weights


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[_Page]:
    for batch in batches:
        for start in range(0, len(batch), _PAGE_BATCH_SIZE):
            rows = batch.slice(start, _PAGE_BATCH_SIZE)
            fields = [
                field.to_numpy(zero_copy_only=False).tolist()
                for field in rows["lines"].flatten().flatten()
            ]
            lines = map(Line, *fields)
            sizes = np.diff(rows["lines"].offsets).tolist()
            for row, size in zip(
                rows.select([RANGE, "host", IS_GUEST, "key", "url"]).to_pylist(),
                sizes,
                strict=True,
            ):
                yield _Page(
                    (row[RANGE], row["host"]),
                    row[IS_GUEST],
                    row["key"],
                    row["url"],
                    list(islice(lines, size)),
                )


def _with_neighbours(
    pages: Iterator[_Page], reach: int
) -> Iterator[tuple[_Page, list[_Page]]]:
    """Yield each page with its same-host neighbours within `reach`, holding only that sliding window in memory."""
    for (_, host), host_pages in groupby(pages, lambda page: page.site):
        window = deque([None] * (2 * reach), maxlen=2 * reach + 1)
        for next_page in chain(host_pages, [None] * reach):
            window.append(next_page)
            if page := window[reach]:
                yield page, [
                    other for other in window if host and other and other is not page
                ]
