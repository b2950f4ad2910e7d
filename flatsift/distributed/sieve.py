"""A size-bounded Bloom filter, used to avoid shuffling wide rows that have no join match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from flatsift.distributed.scratch import checkpoint

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
# 16 MB, which is selective up to about 30 million keys. More keys add false positives but never false negatives.
_MAX_WORDS = 1 << 21


def bloom_might_contain(
    key: Column, keys_df: DataFrame, is_reused: bool = False
) -> Column:
    """Test whether `key` is in the materialised, single-column `keys_df`, allowing a few false positives.

    Set `is_reused` if several queries apply the predicate, to avoid rebuilding the filter for each one.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)

    def word_index_and_mask(value: Column) -> tuple[Column, Column]:
        bit_positions = [
            shiftright(F.hash(value), 6 * index) for index in range(_BITS_PER_KEY)
        ]
        bit_masks = [
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        ]
        return pmod(xxhash64(value), num_words), reduce(
            lambda a, b: a.bitwiseOR(b), bit_masks
        )

    zero_words = keys_df.sparkSession.range(num_words, numPartitions=1).select(
        "id", lit(0).cast("long").alias("bits")
    )
    words = (
        zero_words.union(keys_df.select(*word_index_and_mask(keys_df[0])))
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
    )
    bitset_df = words.agg(sort_array(collect_list(struct("id", "bits")))["bits"])
    bitset = (checkpoint(bitset_df) if is_reused else bitset_df).scalar()
    word_index, mask = word_index_and_mask(key)
    return bitwise_not(get(bitset, word_index.cast("int"))).bitwiseAND(mask) == 0
