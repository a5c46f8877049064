"""Document fingerprints that survive edits, after the I-Match method.

Only terms within a band of document frequency count: words that many documents
use tell nothing, and the rarest are often slips.  The terms in that band are the
lexicon.  It is divided at random into subsets, and the distinct terms that a text
has in a subset are sorted and hashed.  An edit only changes the hashes of the
subsets that hold one of the changed terms, so texts with much in common agree on
many subsets, and equal texts on all.

A subset tells most when a text has one or two terms in it.  So texts with many
words use subsets with small shares of the lexicon, and a text carries two sizes
of them, one of which it shares with texts of up to four times its number of words.

Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored
from ledgerlens.plans.storage import workspace

# What separates words: ASCII characters that are neither letters nor digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Share of the documents that use a term of the lexicon: inverse document frequencies of 3 to 7.6.
BAND = (0.0005, 0.05)
# Lexicons up to this number of terms (8 bytes each) are sent to every executor.  A document has a few
# hundred distinct words, so about as many, divided by the least share, can lie in the band.
BROADCAST_TERMS = 2_000_000
# Subsets of each of the two sizes in a fingerprint, and the characters that stand for one.
SUBSETS = 32
DIGITS = 4
NONE = "-" * DIGITS
# Subsets that at least count as compared, so that few terms in common don't make texts alike.
LEAST_COMPARED = 8


def _terms(text: Column) -> Column:
    """Hashes of the distinct words of a text; none for null."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS))
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def build_lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """The terms (``term``, a hash) that at least the first and at most the second share of all documents use."""
    count = docs.count()
    uses = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    kept = uses.where(F.col("count").between(band[0] * count, band[1] * count)).select("term")
    return stored(kept, workspace(docs.sparkSession, "lexicon"))


def _members(terms: Column, parts: Column, first: int) -> Column:
    """``place, term`` of the terms that fall in ``SUBSETS`` subsets, each of them one of ``parts`` of the lexicon.

    The lexicon is divided again until there are enough subsets.  Places count
    from ``first``.
    """
    times = F.greatest(F.lit(1), (SUBSETS / parts).cast("int"))

    def division(time: Column) -> Column:
        def member(term: Column) -> Column:
            place = time * parts + F.pmod(F.xxhash64(term, parts, time), parts).cast("int") + first
            return F.struct(place.alias("place"), term.alias("term"))

        return F.transform(terms, member)

    members = F.flatten(F.transform(F.sequence(F.lit(0), times - 1), division))
    return F.filter(members, lambda m: m["place"] < first + SUBSETS)


def _subset_hashes(members: Column, first: int) -> Column:
    """The hashes of the sorted terms in each of a text's subsets, as text."""
    places = F.sequence(F.lit(first), F.lit(first + 2 * SUBSETS - 1))
    subsets = F.transform(places, lambda place: F.filter(members, lambda m: m["place"] == place))

    def piece(subset: Column) -> Column:
        last = F.pmod(F.xxhash64(subset["term"]), F.lit(16**DIGITS))
        return F.when(F.size(subset) == 0, NONE).otherwise(F.lpad(F.hex(last), DIGITS, F.lit("0")))

    return F.array_join(F.transform(subsets, piece), "")


def fingerprint(rows: DataFrame, texts: list[str], lexicon: DataFrame) -> DataFrame:
    """``rows`` with a fingerprint in place of each of the columns ``texts``.

    A fingerprint is text: the level of its subsets as one hexadecimal digit,
    then ``DIGITS`` characters for each subset, dashes where the text has no
    term.  A text without any term of the lexicon, null and empty ones included,
    gets a hash of all its words instead, so it is like equal ones only.  Rows
    that are equal in all columns come out once.
    """
    kept = [c for c in rows.columns if c not in texts]
    names = [f"k{i}" for i in range(len(kept))]
    keyed = rows.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(kept, names)], *[F.col(f"`{t}`").alias(f"t{i}") for i, t in enumerate(texts)])
    for i in range(len(texts)):
        keyed = keyed.withColumn(f"t{i}", _terms(F.col(f"t{i}")))
    members = []
    for i in range(len(texts)):
        # The greatest power of 4 that is no more than the number of words.
        bits = F.greatest(F.lit(1), F.floor((F.length(F.bin(F.size(f"t{i}"))) - 1) / 2)) * 2
        parts = F.call_function("shiftleft", F.lit(1), bits.cast("int"))
        keyed = keyed.withColumn(f"p{i}", parts).withColumn(f"h{i}", F.xxhash64(F.sort_array(f"t{i}")))
        members += [_members(F.col(f"t{i}"), F.col(f"p{i}") * 4**k, (2 * i + k) * SUBSETS) for k in (0, 1)]
    names += [f"{c}{i}" for i in range(len(texts)) for c in "ph"]
    found = keyed.select(*names, F.explode_outer(F.concat(*members)).alias("member")).select(*names, "member.*")
    if lexicon.count() <= BROADCAST_TERMS:
        lexicon = F.broadcast(lexicon)
    found = found.join(lexicon.select(F.col("term").alias("known")), F.col("term") == F.col("known"), "left")
    member = F.when(F.col("known").isNotNull(), F.struct("place", "term"))
    found = found.groupBy(*names).agg(F.sort_array(F.collect_set(member)).alias("members"))

    found = found.select(*names, *[_subset_hashes(F.col("members"), 2 * i * SUBSETS).alias(f"s{i}") for i in range(len(texts))])

    def text(i: int) -> Column:
        whole = F.concat(F.lit("="), F.lpad(F.hex(f"h{i}"), 16, F.lit("0")))
        level = F.hex(((F.length(F.bin(f"p{i}")) - 1) / 2).cast("long"))
        return F.when(F.col(f"s{i}") == NONE * 2 * SUBSETS, whole).otherwise(F.concat(level, f"s{i}"))

    out = {t: text(i) for i, t in enumerate(texts)} | {c: F.col(k) for c, k in zip(kept, names)}
    return found.select(*[out[c].alias(c) for c in rows.columns])


def likeness(one: Column, two: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of subsets with equal terms, for the size that shows most.

    Subsets in which neither text has a term don't count.  Equal fingerprints
    are alike by 1, and null ones are like nothing.
    """

    def shared(a: int, b: int) -> Column:
        def piece(of: Column, size: int, i: Column) -> Column:
            return F.substring(of, i * DIGITS + 2 + size * SUBSETS * DIGITS, F.lit(DIGITS))

        places = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
        used = F.filter(places, lambda i: (piece(one, a, i) != NONE) | (piece(two, b, i) != NONE))
        equal = F.filter(used, lambda i: piece(one, a, i) == piece(two, b, i))
        return F.size(equal) / F.greatest(F.size(used), F.lit(LEAST_COMPARED))

    apart = F.ascii(F.translate(F.left(one, F.lit(1)), "ABCDEF", ":;<=>?")) - F.ascii(F.translate(F.left(two, F.lit(1)), "ABCDEF", ":;<=>?"))
    whole = one.startswith("=") | two.startswith("=")
    return (
        F.when(one == two, 1.0)
        .when(one.isNull() | two.isNull() | whole, 0.0)
        .when(apart == 0, F.greatest(shared(0, 0), shared(1, 1)))
        .when(apart == 1, shared(0, 1))
        .when(apart == -1, shared(1, 0))
        .otherwise(0.0)
    )
