"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), using only built-in Spark functions.

Text is tokenized into words. A k-mer is a sequence of `k` consecutive words and contains `k - s + 1` s-mers of `s`
words each. It is a closed syncmer if its first or last s-mer has the minimum hash. Selection depends only on the
k-mer itself, so a passage yields the same anchors wherever it appears. About `2 / (k - s + 1)` of all k-mers are
selected, and two texts that share `2k - s - 1` consecutive words are guaranteed to share an anchor.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    array_union,
    coalesce,
    col,
    get,
    least,
    lit,
    lpad,
    map_from_entries,
    map_values,
    map_zip_with,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from flatsift.llm.batches import with_struct_fields

K, S = 5, 2
# Thai, Lao, Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u2E80-\u9FFF"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"
_HEX_DIGITS = 8


def with_fingerprints(
    documents: DataFrame, text: str = "text", k: int = K, s: int = S
) -> DataFrame:
    """Add `anchors` and `fingerprint`, computed over the full text. No shuffle is required.

    Identical texts, including duplicate rows, get the same values. Null or blank text has no anchors and fingerprint ''.
    """

    def build_fields(anchor_array: Column) -> Column:
        return struct(
            anchor_array.alias("anchors"),
            fingerprint(anchor_array).alias("fingerprint"),
        )

    return with_struct_fields(documents, _let(anchors(col(text), k, s), build_fields))


def anchors(text: Column, k: int = K, s: int = S) -> Column:
    """Return the closed syncmers of `text` in order, as structs of a zero-based word `position` and a 32-bit `hash`.

    Ties for the minimum hash qualify. A text with words but no syncmer gets a single anchor covering the full text.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")

    def make_anchor(position: Column, content: Column) -> Column:
        return struct(
            position.alias("position"),
            shiftrightunsigned(xxhash64(content), 32).alias("hash"),
        )

    def find_anchors(words: Column) -> Column:
        syncmers = transform(
            _syncmer_starts(words, k, s),
            lambda pos: make_anchor(pos, F.slice(words, pos + 1, k)),
        )
        fallback = array_repeat(
            make_anchor(lit(0), words), (size(words) > 0).cast("int")
        )
        return _let(
            when(size(words) >= k, syncmers),
            lambda selected: when(size(selected) > 0, selected).otherwise(fallback),
        )

    return _let(
        regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0), find_anchors
    )


def fingerprint(anchor_array: Column) -> Column:
    """Concatenate the distinct anchor hashes in ascending order, as eight hexadecimal digits each."""
    sorted_hashes = sort_array(array_distinct(anchor_array["hash"]))
    return array_join(
        transform(sorted_hashes, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of the hashes in two anchor arrays, or 1 if both are empty."""
    n_shared = size(array_intersect(left["hash"], right["hash"]))
    return coalesce(
        try_divide(n_shared, size(array_union(left["hash"], right["hash"]))), lit(1.0)
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return the first `left` and first `right` position of each hash present in both anchor arrays.

    All anchors from the same copied passage have the same offset between the two positions.
    """

    def get_first_positions(anchor_array: Column) -> Column:
        def deduplicate_by_hash(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda entry, i: ~entry["hash"].eqNullSafe(get(ordered, i - 1)["hash"]),
            )

        entries = transform(
            anchor_array,
            lambda x: struct(x["hash"].alias("hash"), x["position"].alias("position")),
        )
        return map_from_entries(_let(sort_array(entries), deduplicate_by_hash))

    pairs_by_hash = map_zip_with(
        get_first_positions(left),
        get_first_positions(right),
        lambda _, a, b: struct(a.alias("left"), b.alias("right")),
    )
    matches = F.filter(
        map_values(pairs_by_hash),
        lambda pair: pair["left"].isNotNull() & pair["right"].isNotNull(),
    )
    return sort_array(matches)


def _syncmer_starts(words: Column, k: int, s: int) -> Column:
    """Return the start positions of the closed syncmers. Requires at least `k` words."""
    last_offset = k - s

    def select_starts(hashes: Column) -> Column:
        def is_syncmer(pos: Column) -> Column:
            return least(hashes[pos], hashes[pos + last_offset]) == array_min(
                F.slice(hashes, pos + 1, last_offset + 1)
            )

        return F.filter(sequence(lit(0), size(words) - k), is_syncmer)

    smer_starts = sequence(lit(1), size(words) - s + 1)
    return _let(
        transform(smer_starts, lambda pos: F.hash(F.slice(words, pos, s))),
        select_starts,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at each reference."""
    return transform(array(value), lambda bound: func(bound))[0]
