"""Homomorphic multiset hashes of documents, using built-in Spark functions.

A paragraph is a non-empty, newline-delimited span. Its SHA-512 is read as a vector of 64 signed
integers, and a text's fingerprint is the element-wise sum of its paragraph vectors modulo 2^32
(after Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997). Fingerprints are
therefore independent of paragraph order, and paragraphs can be added or removed incrementally
without reading the rest of the text.

The components are small and zero-centred, so a fingerprint is also a random projection of the
paragraph counts, which `estimate_similarity` relies on. Accidental collisions are negligible, but
the hash width is not designed to resist deliberate attacks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sha2,
    shiftright,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

FINGERPRINT_DIM = 64
MODULUS = 1 << 32


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint column, an array of `FINGERPRINT_DIM` integers, without a shuffle.

    Null, empty and newline-only texts have no paragraphs and get an all-zero fingerprint.
    Duplicate paragraphs count once per occurrence.
    """
    return docs.withColumn(output_col, fingerprint(col(text_col)))


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text."""
    return add_paragraphs(array_repeat(lit(0).cast("bigint"), FINGERPRINT_DIM), text)


def add_paragraphs(vector: Column, paragraphs: Column) -> Column:
    """Return the fingerprint `vector` with the newline-delimited `paragraphs` added."""
    return _update_fingerprint(vector, paragraphs, 1)


def remove_paragraphs(vector: Column, paragraphs: Column) -> Column:
    """Return the fingerprint `vector` with the newline-delimited `paragraphs` removed."""
    return _update_fingerprint(vector, paragraphs, -1)


def group_fingerprints(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate one `fingerprint` over all paragraphs in each group, such as a shard or source."""
    sums = (
        F.sum(col("fingerprint")[idx].cast("decimal(38,0)"))
        for idx in range(FINGERPRINT_DIM)
    )
    components = (coalesce(total % MODULUS, lit(0)).cast("bigint") for total in sums)
    return df.groupBy(*keys).agg(array(*components).alias("fingerprint"))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, clamped to [0, 1].

    Equal fingerprints score exactly 1. The estimate has a standard error of up to 1/8 and is valid
    until a component wraps around, which takes millions of repeats of one paragraph.
    """

    def dot(a: Column, b: Column) -> Column:
        products = zip_with(a, b, lambda x, y: _to_signed(x) * _to_signed(y))
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    cosine = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    clamped = least(greatest(cosine, lit(0.0)), lit(1.0))
    return when(left == right, 1.0).otherwise(clamped)


def as_hex(vector: Column) -> Column:
    """Format a fingerprint as a string of eight lowercase hex digits per component."""
    return lower(
        array_join(transform(vector, lambda value: lpad(F.hex(value), 8, "0")), "")
    )


def _to_signed(value: Column) -> Column:
    return when(value >= MODULUS // 2, value - MODULUS).otherwise(value).cast("double")


def _update_fingerprint(vector: Column, text: Column, sign: int) -> Column:
    def parse_digest_words(digest: Column) -> Column:
        hex_words = (
            substring(digest, start + 1, 8)
            for start in range(0, 2 * FINGERPRINT_DIM, 8)
        )
        return array(*(conv(hex_word, 16, 10).cast("bigint") for hex_word in hex_words))

    def add_digest(acc: Column, words: Column) -> Column:
        def update_component(value: Column, idx: Column) -> Column:
            word = words[shiftright(idx, 2)]
            shift = idx.bitwiseAND(3) * 8
            byte = call_function("shiftright", word, shift).bitwiseAND(255)
            return value + byte * (2 * sign) - 255 * sign

        return transform(acc, update_component)

    def apply_modulus(acc: Column) -> Column:
        return transform(acc, lambda value: pmod(value, MODULUS))

    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: sha2(paragraph, 512))
    return aggregate(
        transform(digests, parse_digest_words), vector, add_digest, apply_modulus
    )
