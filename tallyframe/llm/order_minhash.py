"""Order MinHash fingerprints, in built-in functions only (Marçais et al. 2019).

Plain MinHash sees a text as a set. Order MinHash also sees how often and in which order its k-mers
occur, so that likeness falls with the edit distance. Each k-mer is numbered by its occurrence.
Under a random order the few smallest numbered k-mers are selected, put back in text order and
hashed as a tuple. A signature has one such hash for each of many orders.

All orders come from one sort. The numbered k-mers are hashed onto a circle, and each order reads
the circle from its own starting point. Every one of them is a uniformly random order; they are
nearly independent once a text has more k-mers than the signature selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import count_leading, indexes, let
from tallyframe.llm.columns import text_of

# A run between white space, or one character of the scripts that are written without spaces.
_TOKEN = r"[^\s\x{2E80}-\x{9FFF}]+|[\x{2E80}-\x{9FFF}]"

# A mark is one long, with a hash above and a position in the text below, so that marks sort fast.
_POSITION_MASK = 2**30 - 1
_HASH_MASK = ~_POSITION_MASK


def _pack_hash_and_position(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(_HASH_MASK).bitwiseOR(position)


def _hash_kmers(tokens: Column, k: int) -> Column:
    """The hashes of all k-mers in text order. Fewer tokens, even none, are one k-mer."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0)))
    return F.transform(
        starts, lambda at: F.xxhash64(*(F.get(tokens, at + i) for i in range(k)))
    )


def _build_hash_ring(kmers: Column) -> Column:
    """The marks of the numbered k-mers, sorted by the hash of k-mer and occurrence number."""

    def numbered(by_kmer: Column) -> Column:
        def renumber(mark: Column, at: Column) -> Column:
            kmer = mark.bitwiseAND(_HASH_MASK)
            earlier = at - count_leading(by_kmer, lambda other: other < kmer)
            occurrence = F.when(F.get(by_kmer, at - 1) >= kmer, earlier).otherwise(0)
            return _pack_hash_and_position(
                F.xxhash64(kmer, occurrence), mark.bitwiseAND(_POSITION_MASK)
            )

        return F.transform(by_kmer, renumber)

    return F.sort_array(
        let(F.sort_array(F.transform(kmers, _pack_hash_and_position)), numbered)
    )


def _select_kmer_tuples(
    kmers: Column, circle: Column, orders: int, selected: int
) -> Column:
    size = F.size(circle)

    def tuple_from(first: Column) -> Column:
        steps = indexes(F.least(F.lit(selected), size))
        places = F.transform(
            steps, lambda on: circle[(first + on) % size].bitwiseAND(_POSITION_MASK)
        )
        return F.hash(F.transform(F.sort_array(places), lambda place: kmers[place]))

    origins = F.lit([order * 2**64 // orders - 2**63 for order in range(orders)])
    return F.transform(
        origins,
        lambda origin: let(
            count_leading(circle, lambda mark: mark < origin), tuple_from
        ),
    )


def order_minhash(
    text: Column, k: int = 2, selected: int = 2, orders: int = 32
) -> Column:
    """The signature of a text that isn't null: ``orders`` hashes of ``selected`` k-mers each."""
    if min(k, selected, orders) < 1:
        raise ValueError("k, selected and orders must be positive")
    hashes = let(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0),
        lambda tokens: _hash_kmers(tokens, k),
    )
    return let(
        hashes,
        lambda kmers: let(
            _build_hash_ring(kmers),
            lambda circle: _select_kmer_tuples(kmers, circle, orders, selected),
        ),
    )


def with_signatures(
    docs: DataFrame,
    text_column: str = "text",
    output_column: str = "signature",
    **sizes: int,
) -> DataFrame:
    """Add the ``order_minhash`` of every text, with its ``sizes`` if given.

    K-mers are made of words, whatever white space parts them, and of single Chinese and Japanese
    characters. Null, empty and blank texts share one signature. Texts of any length are read whole,
    and each row on its own, so equal texts get equal signatures. Nothing is shuffled.
    """
    return docs.withColumn(output_column, order_minhash(text_of(text_column), **sizes))


def signature_similarity(left: Column, right: Column) -> Column:
    """The share of orders in which two signatures selected the same tuple, from 0 to 1."""
    same = F.zip_with(left, right, lambda a, b: a == b)
    return F.size(F.array_remove(same, False)) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """A signature as text, with eight hex digits for each order."""
    return F.lower(F.array_join(F.transform(signature, _to_hex32), ""))


def _to_hex32(number: Column) -> Column:
    return F.lpad(F.hex(number.bitwiseAND(2**32 - 1)), 8, "0")
