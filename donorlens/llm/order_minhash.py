"""Order MinHash: fingerprints that respond to edits and to the order of passages.

Every run of ``WORDS`` words gets its occurrence number within the text and a hash
of both.  The hash deals runs into bins; the smallest ``TUPLE`` of each bin, put
back into text order, form one entry of the signature.  Two texts agree on an
entry only if they share these runs in the same order.  All work is done by
Spark's own functions within a row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm.columns import let

WORDS = 3
TUPLE = 2
BIN_BITS = 7  # with few bins, half-edited texts can agree on none, like unrelated ones
HASH_BITS = 28
PLACE_BITS = 28  # of a run's position; longer texts than 268 million words do not fit in a string
_PLACE = (1 << PLACE_BITS) - 1
_UNUSED = 64 - BIN_BITS - HASH_BITS


def _keyed(value: Column, place: Column) -> Column:
    """One sortable number from the upper bits of a hash and a position."""
    return F.shiftleft(F.shiftrightunsigned(value, _UNUSED), PLACE_BITS).bitwiseOR(place.cast("long"))


def _upper(keyed: Column, bits: int = PLACE_BITS) -> Column:
    return F.shiftright(keyed, bits)


def _runs(text: Column) -> Column:
    """Hashes of all word runs; a shorter text is one run, a text without words none."""
    words = F.transform(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w))
    return let(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<long>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - WORDS, F.lit(0))),
                    lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(WORDS))))))


def _numbered(runs: Column) -> Column:
    """Sorted keys of every run with its occurrence number hashed in."""
    def repeated(keys: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(keys) - 1),
                          lambda i: (i == 0) | (_upper(keys[i]) != _upper(keys[F.greatest(i - 1, F.lit(0))])))
        numbers = let(starts, lambda s: F.flatten(F.transform(
            s, lambda at, j: F.sequence(F.lit(1), F.coalesce(F.get(s, j + 1), F.size(keys)) - at))))
        return F.zip_with(keys, numbers, lambda k, n: _keyed(
            F.xxhash64(_upper(k), n), k.bitwiseAND(F.lit(_PLACE))))

    once = F.transform(runs, lambda h, i: _keyed(F.xxhash64(F.shiftrightunsigned(h, _UNUSED), F.lit(1)), i))
    keys = F.sort_array(F.transform(runs, _keyed))
    return F.sort_array(F.when(F.size(F.array_distinct(runs)) == F.size(runs), once).otherwise(let(keys, repeated)))


def signature(text: Column) -> Column:
    """Order MinHash of a text as an array of longs, bin number in the upper and tuple hash in the lower 32 bits.

    Null, empty and blank texts have an empty signature; a short text lacks bins.
    """
    bin_shift = PLACE_BITS + HASH_BITS

    def entries(runs: Column) -> Column:
        smallest = let(_numbered(runs), lambda keys: F.filter(keys, lambda k, i: (i < TUPLE) | (
            _upper(k, bin_shift) != _upper(keys[F.greatest(i - TUPLE, F.lit(0))], bin_shift))))

        def tuples(kept: Column) -> Column:
            starts = F.filter(F.sequence(F.lit(0), F.size(kept) - 1), lambda i: (i == 0) | (
                _upper(kept[i], bin_shift) != _upper(kept[F.greatest(i - 1, F.lit(0))], bin_shift)))
            return let(starts, lambda s: F.transform(s, lambda at, j: F.shiftleft(_upper(kept[at], bin_shift), 32).bitwiseOR(
                F.shiftrightunsigned(F.xxhash64(F.transform(
                    F.sort_array(F.transform(F.slice(kept, at + 1, F.coalesce(F.get(s, j + 1), F.size(kept)) - at),
                                             lambda k: k.bitwiseAND(F.lit(_PLACE)))),
                    lambda place: runs[place.cast("int")])), 32))))

        return F.when(F.size(runs) == 0, runs).otherwise(let(smallest, tuples))

    return let(_runs(F.coalesce(text, F.lit(""))), entries)


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins that either signature fills on which both agree; 1 for two empty signatures."""
    bins = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 32)), F.transform(b, lambda x: F.shiftright(x, 32))))
    return F.when(bins == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / bins)


def as_hex(sign: Column) -> Column:
    """A signature as text, ten hex digits per entry."""
    return F.array_join(F.transform(sign, lambda x: F.lower(F.lpad(F.hex(x), 10, "0"))), "")


def document_signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, signature`` of every whole text, one row per input row; equal texts have equal signatures."""
    return docs.select(F.col(id_col).alias("doc_id"), signature(F.col(text_col)).alias("signature"))
