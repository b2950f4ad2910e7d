"""Benchmark decontamination: find benchmark passages in training text, and remove the passages or their documents.

The benchmark's word n-grams are broadcast as a hash set. Each task hashes and looks up every n-gram in its documents,
then compares the words of each hit, so hash collisions cause no false positives. The corpus is never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length, pmod, xxhash64

from flatsift.distributed.scratch import scratch_table
from flatsift.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from flatsift.llm.batches import (
    apply_arrow_batches,
    filter_by_annotation,
    struct_array,
    text_or_empty,
    with_struct_fields,
)
from flatsift.llm.words import NOT_ALPHANUMERIC, Words

DEFAULT_WINDOW = 10
_CONTAMINATION_SCHEMA = "n_words long, n_hit long, spans array<struct<start: long, stop: long>>, item_ids array<string>"
_WORD_PATTERN = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = DEFAULT_WINDOW,
    text: str = "text",
    max_broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark`, a table of `item_id` and `text`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Items are split into sliding
    windows of `window_size` words; a shorter item is a single window, and an item without words has none.

    Adds `n_words`, `n_hit` (words covered by any matching window), their `spans` (word indices from `start` to `stop`,
    exclusive) and the sorted, distinct `item_ids` of the matches. Null text has no words, and long texts are never
    truncated. Duplicate items count once, items with a null id match but are not listed, and duplicate documents get
    identical results.

    The benchmark size is computed eagerly. If it exceeds `max_broadcast_bytes`, the benchmark is broadcast in chunks
    of about that size and the corpus is scanned once per chunk. Chunking does not affect the result.
    """
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        text_or_empty("text").alias("text"),
    )
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_chunks = max(1, math.ceil(total_bytes / max_broadcast_bytes))
    for chunk in range(n_chunks):
        chunk_items = (
            items_df.where(pmod(xxhash64("item_id", "text"), n_chunks) == chunk)
            .distinct()
            .toArrow()
        )
        documents = _scan(
            scratch_table(documents) if chunk else documents,
            chunk_items,
            window_size,
            text,
            goes_on=chunk > 0,
        )
    return documents


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = DEFAULT_WINDOW,
    text: str = "text",
) -> DataFrame:
    """Drop the documents in which `find_contamination` finds a match, keeping the input schema."""
    return filter_by_annotation(
        documents,
        text,
        lambda df: find_contamination(df, benchmark, window_size),
        col("n_hit") == 0,
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = DEFAULT_WINDOW,
    text: str = "text",
) -> DataFrame:
    """Run `find_contamination` and add `clean_text`, the text with its contaminated spans removed.

    Each span is removed from the start of its first word to the end of its last. All other text is preserved, and
    null text becomes an empty string.
    """

    def clean_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return struct_array(
            clean_text=pa.array(
                map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
            )
        )

    annotated_df = find_contamination(documents, benchmark, window_size, text)
    return with_struct_fields(
        annotated_df,
        apply_arrow_batches(
            clean_batch, "clean_text string", text_or_empty(text), col("spans")
        ),
    )


def _scan(
    documents: DataFrame, items: pa.Table, window_size: int, text: str, goes_on: bool
) -> DataFrame:
    """Scan `documents` for the windows of `items`. If `goes_on` is set, merge in the matches from earlier chunks."""
    # Broadcast a plain dict of arrays, so executors can deserialize it without this package installed.
    broadcast_windows = documents.sparkSession.sparkContext.broadcast(
        vars(_WindowSet.of(items, window_size))
    )

    def scan_batch(
        texts: pa.Array, spans: pa.Array | None = None, item_ids: pa.Array | None = None
    ) -> pa.Array:
        words = Words.of(texts, NOT_ALPHANUMERIC)
        is_hit, matched_ids = _WindowSet(**broadcast_windows.value).find_in(words)
        if goes_on:
            start, stop = (field.to_numpy() for field in spans.flatten().flatten())
            is_hit[
                concat_ranges(
                    words.offsets[offsets_to_row_indices(spans.offsets.to_numpy())]
                    + start,
                    stop - start,
                )
            ] = True
            for row, previous_ids in enumerate(item_ids.to_pylist()):
                matched_ids[row].update(previous_ids)
        return struct_array(
            n_words=np.diff(words.offsets),
            n_hit=row_sums(is_hit, words.offsets),
            spans=_hit_spans(is_hit, words.offsets),
            item_ids=pa.array(
                [sorted(matched_ids[row] - {None}) for row in range(len(texts))],
                pa.list_(pa.string()),
            ),
        )

    previous_matches = [col("spans"), col("item_ids")] if goes_on else []
    return with_struct_fields(
        documents,
        apply_arrow_batches(
            scan_batch, _CONTAMINATION_SCHEMA, text_or_empty(text), *previous_matches
        ),
    )


@dataclass(frozen=True)
class _WindowSet:
    """A hash set of the benchmark's windows. Their words are stored to verify hits and identify the matching items.

    The bucket for `hashes[h]` is `windows[groups[h] : groups[h + 1]]`. Each row of `windows` holds an index into
    `item_ids` and the window's start and stop offsets in `data`.
    """

    hashes: pd.Index
    groups: np.ndarray
    windows: np.ndarray
    widths: set[int]
    data: bytes
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> "_WindowSet":
        words = Words.of(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        word_counts = np.diff(words.offsets)
        window_counts = np.maximum(word_counts - window_size + 1, word_counts > 0)
        item_indices = offsets_to_row_indices(lengths_to_offsets(window_counts))
        starts = concat_ranges(words.offsets[:-1], window_counts)
        widths = np.minimum(word_counts, window_size)[item_indices]
        hashes = np.zeros(len(starts), np.uint64)
        for width, window_hashes in _rolling_hashes(words, set(widths.tolist())):
            hashes[widths == width] = window_hashes[starts[widths == width]]
        distinct_hashes, bucket_sizes = np.unique(hashes, return_counts=True)
        windows = np.column_stack(
            [item_indices, words.starts[starts], words.starts[starts + widths]]
        ).astype(np.int32)
        return cls(
            hashes=pd.Index(distinct_hashes),
            groups=lengths_to_offsets(bucket_sizes),
            windows=windows[np.argsort(hashes)],
            widths=set(widths.tolist()),
            data=words.data.tobytes(),
            item_ids=items["item_id"].to_pylist(),
        )

    def find_in(self, words: Words) -> tuple[np.ndarray, dict[int, set[str | None]]]:
        """Return a mask of the `words` covered by a matching window, and the matching item ids for each row."""
        is_hit = np.zeros(words.offsets[-1], bool)
        matched_ids, ids_by_phrase = defaultdict(set), {}
        for width, window_hashes in _rolling_hashes(words, self.widths):
            buckets = self.hashes.get_indexer(window_hashes)
            starts = np.flatnonzero(buckets >= 0)
            rows = words.offsets.searchsorted(starts, "right") - 1
            hits = np.column_stack([rows, starts, buckets[starts]])[
                starts + width <= words.offsets[rows + 1]
            ]
            for row, start, bucket in hits.tolist():
                phrase = words.phrase(start, width)
                if phrase not in ids_by_phrase:
                    ids_by_phrase[phrase] = self._items_reading(phrase, bucket)
                if ids_by_phrase[phrase]:
                    is_hit[start : start + width] = True
                    matched_ids[row] |= ids_by_phrase[phrase]
        return is_hit, matched_ids

    def _items_reading(self, phrase: bytes, bucket: int) -> set[str | None]:
        candidates = self.windows[
            self.groups[bucket] : self.groups[bucket + 1]
        ].tolist()
        return {
            self.item_ids[item_index]
            for item_index, start, stop in candidates
            if self.data[start:stop] == phrase
        }


def _rolling_hashes(words: Words, widths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width in `widths` with the rolling hashes of all windows of that many words."""
    word_hashes = words.hashes()
    window_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        window_hashes = window_hashes[:-1] * GOLDEN_GAMMA + word_hashes[width - 1 :]
        if width in widths:
            yield width, window_hashes


def _hit_spans(is_hit: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the spans of consecutive matched words in each row."""
    hits = np.flatnonzero(is_hit)
    rows = offsets.searchsorted(hits, "right") - 1
    # Adding the row index creates a gap between rows, so spans never cross a document boundary.
    run_starts = np.flatnonzero(np.diff(hits + rows, prepend=-2) > 1)
    start = (hits - offsets[rows])[run_starts]
    spans = struct_array(
        start=start, stop=start + np.diff(run_starts, append=len(hits))
    )
    return list_array(spans, hits[run_starts].searchsorted(offsets))


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    word_bounds = (
        [word.span() for word in _WORD_PATTERN.finditer(text)] if spans else []
    )
    clean_starts = [0, *(word_bounds[span["stop"] - 1][1] for span in spans)]
    clean_stops = [*(word_bounds[span["start"]][0] for span in spans), len(text)]
    return "".join(
        text[start:stop] for start, stop in zip(clean_starts, clean_stops, strict=True)
    )
