"""Column expressions that measure texts inside Spark's own engine.

A word is a longest run of characters other than space and the control
characters tab to carriage return; case and punctuation stay as they are.
A null text measures like an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
GRAM = 5


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def _paired(left: str, right: str, step: int) -> Column:
    """Each item of ``left`` combined with the item ``step`` places on in ``right``."""
    later = F.slice(right, F.lit(step + 1), F.greatest(F.size(right) - step, F.lit(0)))
    return F.zip_with(left, later, lambda x, y: x.bitwiseXOR(F.shiftleft(y, step)))


def with_five_word_hashes(df: DataFrame, hashes: str, name: str) -> DataFrame:
    """Add one order-sensitive hash per window of five items of a column of hashes.

    Pairs are combined into fours and fours into fives, three passes in all, each far
    cheaper than hashing five values per window.  Shorter arrays have no window.
    """
    two, four = f"{name}_two", f"{name}_four"
    df = df.withColumn(two, _paired(hashes, hashes, 1))
    df = df.withColumn(four, _paired(two, two, 2))
    return df.withColumn(name, F.slice(_paired(four, hashes, 4), F.lit(1),
                                       F.greatest(F.size(hashes) - (GRAM - 1), F.lit(0)))).drop(two, four)


def where_measured(df: DataFrame, condition: Column | str) -> DataFrame:
    """The rows that meet a condition on costly computed columns.

    A plain filter would be moved below the columns it tests, and compute them twice or,
    inside lambdas, once per item; the planner leaves a generator where it is.
    """
    condition = F.expr(condition) if isinstance(condition, str) else condition
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.explode(F.when(condition, F.array(row))).alias("row")).select("row.*")


def removed_chars(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` lie in matches of ``pattern``."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of every whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_upper``
    (ASCII capitals), ``n_lines`` and ``n_dup_lines`` (lines that hold a word; those
    equal to an earlier line), ``n_distinct_words`` and
    ``n_repeat_words`` (words inside a five-word window that occurs at least twice
    in the text, the first occurrence included).  All are long.

    The intermediate arrays are columns of their own because a lambda re-evaluates
    any expression it closes over, but reads a column for free.
    """
    size = F.size
    out = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    out = out.withColumn("_words", words_of(F.col("_text")))
    out = out.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD)))
    out = out.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    out = with_five_word_hashes(out, "_hashes", "_grams")
    # Only texts with a repeated window pay for the sort that finds its places.
    out = out.withColumn("_sorted", F.when(
        size(F.array_distinct("_grams")) < size("_grams"),
        F.sort_array(F.transform("_grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    out = out.withColumn("_repeats", F.sort_array(F.transform(F.filter(
        "_sorted", lambda x, i: (x["h"] == F.get("_sorted", i - 1)["h"]).eqNullSafe(True)
        | (x["h"] == F.get("_sorted", i + 1)["h"]).eqNullSafe(True)), lambda x: x["i"])))
    covered = F.aggregate(
        "_repeats", F.struct(F.lit(-GRAM).alias("last"), F.lit(0).alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(GRAM), p - a["last"])).alias("n")),
        lambda a: a["n"])
    return out.select(
        *docs.columns,
        size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        removed_chars(F.col("_text"), SYMBOLS).alias("n_symbols"),
        removed_chars(F.col("_text"), "[A-Z]+").alias("n_upper"),
        size("_lines").cast("long").alias("n_lines"),
        (size("_lines") - size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        size(F.array_distinct("_hashes")).cast("long").alias("n_distinct_words"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
