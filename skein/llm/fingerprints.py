"""I-Match fingerprints of documents, robust to edits, from Spark SQL functions alone.

Very common words say nothing about a document and very rare ones are often slips, so only terms
within a band of document frequency count: the lexicon. A document's distinct lexicon terms are
sorted and hashed. As one edited term changes that hash, the same is done for randomised subsets of
the lexicon: each takes terms in a random order of its own until the document has one in it. Two
texts agree in a subset as often as they share terms, so the share of equal hashes tells how alike
they are.

Some texts have few lexicon terms or none: short ones, or those of which a corpus holds many slightly
differing copies. An edit may bring in most of them, so every fingerprint also has such hashes of all
terms, and these compare a text with few lexicon terms to any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import cut_lineage

# Terms in 1 of 500 to 1 of 50 distinct texts. A corpus of documents with w distinct words on average has
# at most 500 w such terms, whatever its size.
LEAST_SHARE = 0.002
MOST_SHARE = 0.02
LEAST_DOCUMENTS = 2
SUBSETS = 16
# With fewer lexicon terms than this, all terms of a text stand for them.
LEAST_TERMS = 8
_FEW_DIGESTS = 200_000
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _terms(text: Column) -> Column:
    return F.transform(F.split(F.coalesce(text, F.lit("")), _WHITE_SPACE), lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> list[int]:
    """Hashes of the terms that occur in ``least_share`` to ``most_share`` of the distinct texts of ``docs``.

    Copies don't count, or a text with many of them would make its own terms too common.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    copies = cut_lineage(texts.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")))
    total, repeated = copies.count(), copies.where("copies > 1")
    # Texts needn't be moved if the digests of the repeated ones are few.
    if repeated.count() <= _FEW_DIGESTS:
        repeated = F.broadcast(repeated)
    # Each of n copies counts for one n-th.
    part = F.coalesce(1 / F.col("copies"), F.lit(1.0)).alias("part")
    terms = texts.join(repeated, "digest", "left").select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"), part)
    counts = terms.groupBy("term").agg(F.round(F.sum("part")).alias("count"))
    within = F.col("count").between(max(LEAST_DOCUMENTS, least_share * total), max(LEAST_DOCUMENTS, most_share * total))
    return sorted(r["term"] for r in counts.where(within).select("term").collect())


def _firsts(terms: Column, subsets: int) -> Column:
    """For each subset, the hash of the first of ``terms`` in the subset's order."""
    order = F.sequence(F.lit(0), F.lit(subsets - 1))
    return F.transform(order, lambda k: F.array_min(F.transform(terms, lambda t: F.xxhash64(t, k))))


def with_fingerprint(docs: DataFrame, text: str, name: str, terms: list[int], subsets: int = SUBSETS) -> DataFrame:
    """Add ``name``: the fingerprint of column ``text`` by the lexicon ``terms``.

    It is ``2 * subsets + 1`` hashes of eight hexadecimal digits, joined by ``-``: that of all lexicon terms
    of the text, those of its lexicon terms by subset, and those of all its terms by subset. Equal texts have
    equal fingerprints. In a text with few lexicon terms (an empty or NULL one too) all terms stand for them.
    """
    listed = ",".join(map(str, terms)) or "NULL"
    kept = F.expr(f"filter(__terms, term -> term IN ({listed}))")
    digits = F.transform("__hashes", lambda h: F.lpad(F.lower(F.hex(F.pmod(h, F.lit(1 << 32)))), 8, "0"))
    chosen = F.col("__chosen")
    return (
        docs.withColumn("__terms", F.array_sort(F.array_distinct(_terms(F.col(text)))))
        .withColumn("__kept", kept)
        .withColumn("__chosen", F.when(F.size("__kept") >= LEAST_TERMS, F.col("__kept")).otherwise(F.col("__terms")))
        .withColumn("__hashes", F.concat(F.array(F.xxhash64(chosen)), _firsts(chosen, subsets), _firsts(F.col("__terms"), subsets)))
        .withColumn(name, F.array_join(digits, "-"))
        .drop("__terms", "__kept", "__chosen", "__hashes")
    )


def likeness(one: Column, other: Column) -> Column:
    """Share (0 to 1) of subsets in which two fingerprints agree.

    Lexicon terms count, or all terms if these stand for the lexicon terms of either text.
    """
    a, b = F.split(one, "-"), F.split(other, "-")
    subsets = F.floor(F.size(a) / 2).cast("int")
    lexical = lambda x: F.slice(x, F.lit(2), subsets)
    general = lambda x: F.slice(x, subsets + 2, subsets)
    agreeing = lambda part: F.size(F.filter(F.arrays_zip(part(a).alias("a"), part(b).alias("b")), lambda p: p["a"] == p["b"]))
    by_all = (lexical(a) == general(a)) | (lexical(b) == general(b))
    return F.when(by_all, agreeing(general)).otherwise(agreeing(lexical)) / subsets
