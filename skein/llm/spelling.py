"""Groups of spelling variants: words one letter apart, and the usual form that each rare one stands for.

Words that differ by one letter still have most of their letter runs in common. Runs of a fixed length are
either too common to tell words apart or too easily broken, so the index uses runs of variable length: a
small dictionary holds the runs that many words contain, and a word is split into its shortest runs that
aren't among them. Common letters thus end up in longer runs.

One edit can only change the runs near it. A word's bound is the largest number of its runs that an edit at
any place can affect. If two words are one edit apart, one of the rarest runs of both, as many as the bound
and one more, is therefore the same and stands equally far from the words' beginnings or from their ends.
Only the lists of those runs are merged, and what meets there is verified by its edit distance.

Runs are never longer than half the word, so an edit always leaves one in place and no pair is missed. Of
two words of different length, the longer one is split by the shorter one's limit.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import cut_lineage

LEAST_LETTERS, LEAST_USES = 6, 5
USUAL_TIMES = 5
SHORTEST_RUN, LONGEST_RUN = 2, 6
# A run is common if more than one in so many runs of its length is the same: the dictionary has at most so
# many runs of each length, however many words there are.
COMMON_SHARE = 2000
_SAME_LENGTH, _SHORTER, _LONGER = 0, 1, 2


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of Latin letters in the whole texts, A-Z in lower case.

    A word that occurs several times has as many rows. A NULL or empty text has none.
    """
    lower = F.translate(F.col("text"), string.ascii_uppercase, string.ascii_lowercase)
    found = F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def count_words(words: DataFrame, letters: int = LEAST_LETTERS, uses: int = LEAST_USES) -> DataFrame:
    """``word, n``: words of at least ``letters`` letters that have at least ``uses`` rows."""
    counted = words.where(F.char_length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= uses)


def common_runs(words: DataFrame) -> dict[str, int]:
    """How often each common run occurs in the distinct ``word`` values: a table of bounded size."""
    runs = F.expr(
        f"""flatten(transform(sequence({SHORTEST_RUN}, {LONGEST_RUN - 1}),
            q -> transform(sequence(1, greatest(char_length(word) - q + 1, 1)), p -> substring(word, p, q))))"""
    )
    counts = words.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    letters = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    return {r["run"]: r["n"] for r in counts.where(F.col("n") > letters / COMMON_SHARE).collect()}


class RunIndex:
    """Splits words into runs of variable length and tells which of them must be looked up."""

    def __init__(self, common: dict[str, int]):
        self.common = common
        self._ends = {run[k:] for run in common for k in range(1, len(run) + 1)}

    def split(self, word: str, longest: int) -> list[tuple[int, int]]:
        """Begin and end of the runs: from each letter the shortest one that isn't common, if no earlier covers it."""
        out, covered = [], 0
        for begin in range(len(word) - SHORTEST_RUN + 1):
            end = begin + SHORTEST_RUN
            while end < len(word) and end - begin < longest and word[begin:end] in self.common:
                end += 1
            if end > covered:
                out.append((begin, end))
                covered = end
        return out

    def most_affected(self, word: str, runs: list[tuple[int, int]], longest: int) -> int:
        """The largest number of ``runs`` that one edit can change, make longer or cover by another."""
        most = 0
        for at in range(len(word) + 1):
            # Runs that begin from here on may reach the edit in the other word.
            reach = at
            while reach and at - reach + 1 < longest and (at - reach + 1 < SHORTEST_RUN or word[reach - 1 : at] in self.common):
                reach -= 1
            # The edit inserts a letter before ``at``, or replaces or deletes the one there.
            for after in range(at, min(at + 1, len(word)) + 1):
                hit = 0
                for begin, end in runs:
                    if end <= at:
                        hit += begin >= reach
                    elif begin >= after:
                        # A run from before the edit may end with this one.
                        hit += end - after < longest and word[after : end - 1] in self._ends
                    else:
                        hit += 1
                most = max(most, hit)
        return most

    def looked_up(self, word: str, longest: int) -> list[tuple[int, int]]:
        """The rarest runs, as many as one edit can affect and one more; equal runs all count."""
        runs = self.split(word, longest)
        rank = sorted((self.common.get(word[a:b], 0), a - b, word[a:b], a, b) for a, b in runs)
        needed = min(self.most_affected(word, runs, longest), len(rank) - 1)
        return [r[3:] for r in rank if r[:3] <= rank[needed][:3]]

    def keys(self, word: str) -> Iterator[tuple[str, int]]:
        """Index entries of a word, with the part that it plays in pairs that meet there."""
        length = len(word)
        for shorter, part in ((length, _SHORTER), (length - 1, _LONGER)):
            for begin, end in self.looked_up(word, min(LONGEST_RUN, shorter // 2)):
                run = word[begin:end]
                if part == _SHORTER:
                    yield f"{length}={begin}{run}", _SAME_LENGTH
                yield f"{shorter}<{begin}{run}", part
                yield f"{shorter}>{length - end}{run}", part


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: all pairs of ``words`` (``word, n``) one edit apart, in both directions.

    An edit inserts, deletes or replaces one letter. Words are distinct and have at least four letters.
    """
    common = common_runs(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = RunIndex(common)
        for batch in batches:
            found = [(k, key, part) for k, word in enumerate(batch["word"].to_pylist()) for key, part in runs.keys(word)]
            row, key, part = zip(*found) if found else ((), (), ())
            kept = batch.select(["word", "n"]).take(pa.array(row, pa.int64()))
            yield pa.record_batch([pa.array(key, pa.string()), pa.array(part, pa.int8()), *kept], ["key", "part", "word", "n"])

    listed = words.mapInArrow(index, "key string, part tinyint, word string, n bigint")
    lists = cut_lineage(listed.select(F.xxhash64("key").alias("key"), "part", "word", "n"))
    one = lists.where(F.col("part") != _LONGER)
    other = lists.where(F.col("part") != _SHORTER).select(
        "key", F.col("part").alias("other_part"), F.col("word").alias("other"), F.col("n").alias("other_n")
    )
    met = one.join(other, "key").where(
        ((F.col("part") == _SHORTER) & (F.col("other_part") == _LONGER))
        | ((F.col("part") == _SAME_LENGTH) & (F.col("other_part") == _SAME_LENGTH) & (F.col("word") < F.col("other")))
    )
    near = met.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n").distinct()
    near = cut_lineage(near)
    return near.unionByName(near.toDF("other", "other_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word ends. Steps double from round to round."""
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = cut_lineage(reached.join(further, "root", "left"))
        reached = ahead.select("word", F.coalesce("next", "root").alias("root"))
        if ahead.where("next IS NOT NULL").isEmpty():
            return reached


def spelling_variants(words: DataFrame, usual_times: int = USUAL_TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct ``words`` (``word, n``).

    ``n_near`` counts the words one edit apart. ``form`` is the most used of them (of equals the first in
    code-point order) if it is used at least ``usual_times`` as often as the word, else NULL; ``form_n`` is its
    ``n``. ``root`` is the last word on the way from form to form, the word itself if it has none. NULL words
    are left out; an empty table gives none.
    """
    words = cut_lineage(words.where("word IS NOT NULL").select("word", F.col("n").cast("bigint").alias("n")))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= usual_times * F.col("n")
    named = cut_lineage(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _last_forms(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

