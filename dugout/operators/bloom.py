"""Bloom filters that drop rows with no matching join key at scan time, without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from dugout.operators.relational import aggregate

# With this many 64-bit words, the false positive rate is at most about 3% for up to 16 million keys.
_DEFAULT_FILTER_WORDS = 2**21
_BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    num_words: int = _DEFAULT_FILTER_WORDS,
    rest: bool = False,
) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, plus a few false positives. ``rest`` returns the complement.

    The keys are aggregated into a Bloom filter in which each key sets a few bits of one 64-bit word. The filter has at
    most ``num_words`` rows, so it can be broadcast for any number of keys; more keys only raise the false positive rate.
    """
    word_index = f"pmod(xxhash64({key}), {num_words})"
    bit_positions = (
        f"int(shiftright(xxhash64({key}), {58 - 6 * n}) & 63)"
        for n in range(_BITS_PER_KEY)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    hashed = keys_df.selectExpr(f"{word_index} AS _word", f"{bitmask} AS _bits")
    bloom_filter = broadcast(aggregate(hashed, ["_word"], "bit_or(_bits) AS _bits"))
    return df.join(
        bloom_filter,
        expr(f"{word_index} = _word AND ({bitmask}) & ~_bits = 0"),
        "anti" if rest else "semi",
    )


def bloom_anti_join(
    df: DataFrame,
    exclude_df: DataFrame,
    keys: Sequence[str],
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Perform an exact anti join that shuffles only the rows of ``df`` that may match. Scans both sides twice.

    Passing ``candidates`` saves one scan of ``df``. It must be the full result of ``apply_bloom_filter`` on ``df`` for
    the excluded keys or a superset of them.
    """
    # Cast the keys to matching types, since equal numbers of different types can hash differently.
    exclude_keys = exclude_df.to(df.select(*keys).schema.toNullable())
    key = ", ".join(keys)
    false_positives = apply_bloom_filter(
        df if candidates is None else candidates, exclude_keys, key
    ).join(exclude_keys, list(keys), "left_anti")
    return false_positives.unionByName(
        apply_bloom_filter(df, exclude_keys, key, rest=True)
    )
