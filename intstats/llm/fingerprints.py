"""Document fingerprints by Order MinHash, which follow the edit distance of texts.

A text is a sequence of words.  Its elements are the pairs of neighbouring
words, each numbered by the equal pairs before it, so that repeating a phrase
counts.  Every element is hashed to a place on a ring, and each of ``PICKS``
hash functions selects the element that is least far ahead of its own point
of the ring.  One part of the fingerprint hashes two selected elements in the
order in which they stand in the text.  Two texts agree in it if both have
the same two elements in the same order, so moving passages about lowers
their likeness just as replacing them does.

A fingerprint is one column expression of Spark's own functions over one
text: it needs no shuffle, and rows may repeat or lack ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from intstats.llm.text import WORD

#: Hash functions, each of which selects one element and begins one part.
PICKS = 64
#: Distance between the two hash functions of a part: points this far apart rarely select neighbours.
APART = 27
#: Hexadecimal digits of a part.
DIGITS = 4
#: Low bits of an element that hold its place: a string has fewer than 2**30 words.
PLACE_BITS = 30


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _halving(array: Column) -> Column:
    """Powers of two, falling to 1, that add up to at least the size of the array."""
    return F.transform(F.sequence(F.floor(F.log2(F.size(array))).cast("int"), F.lit(0)), lambda x: F.pow(F.lit(2), x).cast("int"))


def _most(steps: Column, holds: Callable[[Column], Column]) -> Column:
    """The largest number that ``holds``, where it holds for every smaller one too."""
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(holds(n + step), n + step).otherwise(n))


def _element(hashed: Column, place: Column) -> Column:
    """A long with the hash in its high bits and the place in its low ones."""
    return hashed.bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(place)


def _same(a: Column, b: Column) -> Column:
    return F.shiftright(a.bitwiseXOR(b), PLACE_BITS) == 0


def _elements(text: Column) -> Column:
    """Every pair of neighbouring words, sorted by hash; the last word is paired with nothing."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    pairs = lambda w: F.transform(w, lambda x, i: _element(F.xxhash64(x, F.get(w, i + 1)), i))
    one_at_least = lambda w: F.when(F.size(w) == 0, F.array(F.lit(""))).otherwise(w)
    return F.sort_array(_bound(_bound(words, one_at_least), pairs))


def _numbered(elements: Column, steps: Column) -> Column:
    """Hash again, with its number, every element that has equal ones before it; sorted by hash."""

    def number(x: Column, i: Column) -> Column:
        equal = lambda back: _same(F.get(elements, i - back), x)
        repeated = _element(F.xxhash64(F.shiftright(x, PLACE_BITS), _most(steps, equal)), x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))
        return F.when(equal(F.lit(1)), repeated).otherwise(x)

    return F.sort_array(F.transform(elements, number))


def _selected(elements: Column, steps: Column) -> Column:
    """The first element at or after each of ``PICKS`` even points of the ring of hashes."""
    points = F.array(*[F.lit(i * (1 << 64) // PICKS - (1 << 63)) for i in range(PICKS)])
    before = lambda point: _most(steps, lambda n: (n <= F.size(elements)) & (F.get(elements, n - 1) < point))
    return F.transform(points, lambda point: F.get(elements, before(point) % F.size(elements)))


def _parts(picks: Column) -> Column:
    """Hashes of pairs of selected elements in text order, as one hexadecimal string."""
    place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    hashed = lambda x: F.shiftright(x, PLACE_BITS)

    def part(x: Column, i: Column) -> Column:
        y = F.get(picks, (i + APART) % PICKS)
        ordered = F.when(place(x) <= place(y), F.xxhash64(hashed(x), hashed(y))).otherwise(F.xxhash64(hashed(y), hashed(x)))
        return F.right(F.lower(F.lpad(F.hex(ordered), 16, "0")), F.lit(DIGITS))

    return F.array_join(F.transform(picks, part), "")


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a whole text: ``PICKS`` parts of ``DIGITS`` hexadecimal digits.

    Texts with the same words in the same order have the same fingerprint.  A
    null text counts as empty, and all texts without words share one
    fingerprint.
    """
    text = F.col(text) if isinstance(text, str) else text
    pick = lambda elements: _bound(_halving(elements), lambda steps: _bound(_numbered(elements, steps), lambda x: _selected(x, steps)))
    return _bound(_bound(_elements(text), pick), _parts)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of the parts in which two fingerprints agree, from 0 to 1; null if either is null."""
    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))
    part = lambda x, i: F.substring(x, i * DIGITS + 1, DIGITS)
    agree = lambda a, b: F.filter(F.sequence(F.lit(0), F.lit(PICKS - 1)), lambda i: part(a, i) == part(b, i))
    share = lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.size(agree(a, b)) / PICKS)
    return _bound(one, lambda a: _bound(other, lambda b: share(a, b)))
