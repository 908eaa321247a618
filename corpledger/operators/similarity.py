"""Exact text similarity join based on the Jaccard similarity of trigrams.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) with trigram pairs as signatures.
With each text's trigrams sorted by ascending frequency, two similar texts must share two trigrams
in their prefixes. Only texts that share such a pair are compared, so common words such as
"holdings" produce no candidates, and no match is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from corpledger.functions.text import extract_trigrams
from corpledger.operators.grouping import (
    repartition_for_fan_out,
    disable_broadcast,
    skew_join,
    union_all,
)
from corpledger.runtime import materialize

# Longer texts use single-trigram signatures, because the number of pairs grows quadratically.
_MAX_PAIR_SIGNATURE_PREFIX = 100
# Floating-point tolerance, so a product such as 0.8 * 15 cannot exceed its exact integer value.
_EPSILON = 1e-9


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Find all pairs of left and right ``text`` values whose similarity is at least ``threshold``.

    Returns ``left_text``, ``right_text`` and ``similarity``, with one row per distinct pair.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    texts = repartition_for_fan_out(_with_rare_ngrams(left, right, threshold), "text")
    texts = texts.withColumn("id", monotonically_increasing_id()).checkpoint()
    size = F.size("pieces")
    left_uses_pairs = (_min_overlap(size, threshold) >= 2) & (
        size <= _MAX_PAIR_SIGNATURE_PREFIX
    )
    # The left text determines the signature type (pair or single trigram). A right text emits
    # every type that a left text of compatible length could use.
    right_uses_pairs = size * threshold <= _MAX_PAIR_SIGNATURE_PREFIX + _EPSILON
    right_uses_singles = (size * threshold**2 <= 1 + _EPSILON) | (
        size >= _MAX_PAIR_SIGNATURE_PREFIX * threshold
    )
    left_signatures = _explode_signatures(
        texts.filter("on_left"), "left", left_uses_pairs, ~left_uses_pairs
    )
    right_signatures = _explode_signatures(
        texts.filter("on_right"), "right", right_uses_pairs, right_uses_singles
    )

    required_overlap = (col("left_size") + col("right_size")) * (
        threshold / (1 + threshold)
    ) - _EPSILON
    candidates = (
        left_signatures.join(disable_broadcast(right_signatures), "signature")
        .filter(least("left_most_shared", "right_most_shared") >= required_overlap)
        .select("left_id", "right_id")
        .distinct()
    )
    for side in ("left", "right"):
        text_lookup = texts.select(
            *(col(c).alias(f"{side}_{c}") for c in ("id", "text", "pieces"))
        )
        candidates = skew_join(
            candidates, disable_broadcast(text_lookup), [f"{side}_id"], "inner"
        )
    overlap = F.size(array_intersect("left_pieces", "right_pieces"))
    similarity = overlap / (F.size("left_pieces") + F.size("right_pieces") - overlap)
    scored = candidates.select(
        "left_text", "right_text", similarity.alias("similarity")
    )
    return scored.filter(col("similarity") >= threshold)


def _min_overlap(size: Column, threshold: float) -> Column:
    return ceil(size * threshold - _EPSILON).cast("int")


def _with_rare_ngrams(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return each distinct text with its side flags, trigrams (``pieces``) and prefix (``rare``)."""
    combined = union_all(
        left.select("text", lit(True).alias("is_left")),
        right.select("text", lit(False).alias("is_left")),
    )
    texts = combined.groupBy("text").agg(
        bool_or("is_left").alias("on_left"), bool_or(~col("is_left")).alias("on_right")
    )
    trigrams = (
        repartition_for_fan_out(texts, "text")
        .checkpoint()
        .withColumn("piece", explode(extract_trigrams("text")))
    )
    frequencies = materialize(
        trigrams.groupBy("piece").agg(count("*").alias("frequency"))
    )
    # Hash trigrams to integers, which are cheaper to shuffle and compare.
    sort_key = struct("frequency", xxhash64("piece").alias("piece"))
    sorted_trigrams = sort_array(collect_list(sort_key))["piece"]
    size = F.size("pieces")
    return (
        skew_join(trigrams, frequencies, ["piece"], "inner")
        .groupBy("text", "on_left", "on_right")
        .agg(sorted_trigrams.alias("pieces"))
        .withColumn(
            "rare", F.slice("pieces", 1, size - _min_overlap(size, threshold) + 2)
        )
    )


def _explode_signatures(
    texts: DataFrame, side: str, use_pairs: Column, use_singles: Column
) -> DataFrame:
    """Emit each text's signatures, with the maximum overlap if that signature is the rarest shared."""
    first_index, second_index = col("i"), col("j")
    return (
        texts.select("*", posexplode("rare").alias("i", "first"))
        .withColumn(
            "j",
            explode(
                sequence(
                    first_index,
                    when(use_pairs, F.size("rare") - 1).otherwise(first_index),
                )
            ),
        )
        .filter((first_index < second_index) | use_singles)
        .select(
            xxhash64("first", get("rare", second_index)).alias("signature"),
            col("id").alias(f"{side}_id"),
            F.size("pieces").alias(f"{side}_size"),
            (
                F.size("pieces")
                - second_index
                + (first_index < second_index).cast("int")
            ).alias(f"{side}_most_shared"),
        )
    )
