"""Finding secrets in texts: fixed patterns, and random-looking tokens by Markov models.

Three patterns find assigned credentials, access keys and long hexadecimal strings.
Other long tokens are judged by how likely their character pairs are under two
first-order Markov models, one of random strings and one of ordinary identifiers: a
token is a secret where the mean log-likelihood ratio per pair passes a threshold.
Both models are learned from labelled samples with Spark.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.sampling import first_by_hash
from cohortforge.llm.text_measures import words_of

# Kind -> pattern, in the order that breaks ties between spans with one start.  A match of
# ``assign`` counts only if its value (group 2) has MIN_VALUE characters; the match still
# uses up its text.  For the other two a too short match can hide no longer one, so their
# least lengths (16 and 32) are part of the pattern.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"[0-9a-f]{32,}+",
}
MIN_VALUE = 8
# Tokens the models judge: long runs that hold both a digit and a letter.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = [*PATTERNS, "random"]

# A character's class is its place in this list, from 1; any other character is class 0.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
CLASSES = len(ALPHABET) + 1
# Mean log-likelihood ratio per character pair above which a token counts as a secret.
THRESHOLD = 0.5
# Documents whose digests and words make up the labelled samples.
SAMPLE_DOCUMENTS = 2_000


SPAN = "array<struct<start:int,kind:int,end:int>>"


def labelled_samples(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(token, is_secret): digests of sampled documents against identifiers made of their words.

    The sample is the first ``documents`` by a hash of the id.  Digests are written in the
    alphabets keys come in: base 64, capitals with digits, and hexadecimal.
    """
    some = first_by_hash(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), documents, docs.count(), "text")
    digest = F.sha2("text", 256)
    base64 = F.base64(F.unhex(digest))
    random = F.array(base64, F.upper(F.regexp_replace(base64, "[^A-Za-z0-9]", "")), digest)
    words = F.filter(words_of(F.col("text")), lambda w: w.rlike("^[A-Za-z]{3,}$"))
    names = F.transform(words, lambda w, i: F.concat(w, F.when(i % 3 == 0, "_").when(i % 3 == 1, "-").otherwise((i % 10).cast("string"))))
    return (some.select(F.explode(random).alias("token"), F.lit(True).alias("is_secret"))
            .unionByName(some.select(F.explode(names).alias("token"), F.lit(False).alias("is_secret"))))


def _pair_codes(token: Column) -> Column:
    """One number below CLASSES squared for each pair of neighbouring characters."""
    places = F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(ALPHABET)))
    return F.filter(F.zip_with(places, F.slice(places, F.lit(2), F.length(token)), lambda a, b: a * CLASSES + b),
                    lambda code: code.isNotNull())


def fit_pair_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random strings over identifiers.

    Each model gives the chance of a character after the one before it, with one count
    added to every pair.  The counts come from one grouped pass; their number is fixed.
    """
    counts = {(r["is_secret"], r["code"]): r["count"] for r in
              samples.select("is_secret", F.explode(_pair_codes(F.col("token"))).alias("code"))
              .groupBy("is_secret", "code").count().collect()}

    def chances(is_secret: bool) -> list[float]:
        out = []
        for first in range(CLASSES):
            row = [counts.get((is_secret, first * CLASSES + second), 0) + 1 for second in range(CLASSES)]
            out += [math.log(n / sum(row)) for n in row]
        return out

    return [a - b for a, b in zip(chances(True), chances(False), strict=True)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair; null for tokens without a pair."""
    table = F.array(*[F.lit(round(r, 4)) for r in ratios])
    total = F.aggregate(_pair_codes(token), F.lit(0.0), lambda a, code: a + F.get(table, code))
    return F.when(F.length(token) > 1, total / (F.length(token) - 1))


def _placed(text: str, found: str, pattern: str, kind: int) -> Column:
    """Spans of the matches in ``found``: the text between them tells where each begins."""
    between = F.split(F.col(text), pattern)
    lengths = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                         lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(a, x):
        begin = a["at"] + x["gap"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + x["own"]).alias("end"))
        return F.struct((begin + x["own"]).alias("at"), F.concat(a["spans"], F.array(span).cast(SPAN)).alias("spans"))

    placed = F.aggregate(lengths, start, step, lambda a: a["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(SPAN))


def _kept(spans: str, flags: str) -> Column:
    return F.filter(spans, lambda x, i: F.get(flags, i))


def with_secrets(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD,
                 text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``secret_spans``, arrays of (start, kind, end) sorted by start.

    ``kind`` is a place in KINDS.  ``secret_spans`` holds all base spans and those random
    tokens that overlap none of them.  Null and empty texts have no spans; repeated rows
    are scanned one by one.  Names starting with ``_s_`` are taken for the work in between.
    """
    out = docs.withColumn("_s_text", F.coalesce(F.col(f"`{text}`"), F.lit("")))
    for kind, pattern in PATTERNS.items():
        out = out.withColumn(f"_s_{kind}", F.regexp_extract_all("_s_text", F.lit(pattern), F.lit(0)))
    out = out.withColumn("_s_random", F.regexp_extract_all("_s_text", F.lit(TOKEN), F.lit(0)))
    values = F.regexp_extract_all("_s_text", F.lit(PATTERNS["assign"]), F.lit(2))
    out = out.withColumns({
        "_s_long": F.when(F.size("_s_assign") > 0, F.transform(values, lambda v: F.length(v) >= MIN_VALUE)),
        "_s_odd": F.when(F.size("_s_random") > 0, F.transform("_s_random", lambda t: F.coalesce(
            t.rlike("[0-9]") & t.rlike("[A-Za-z]") & (randomness(t, ratios) > threshold), F.lit(False)))),
        **{f"_s_{kind}_at": _placed("_s_text", f"_s_{kind}", pattern, i)
           for i, (kind, pattern) in enumerate([*PATTERNS.items(), ("random", TOKEN)])}})
    out = out.withColumn("base_spans", F.sort_array(F.concat(
        F.coalesce(_kept("_s_assign_at", "_s_long"), F.array().cast(SPAN)), "_s_access_at", "_s_hex_at")))
    free = F.filter(F.coalesce(_kept("_s_random_at", "_s_odd"), F.array().cast(SPAN)), lambda r: ~F.exists(
        "base_spans", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return (out.withColumn("secret_spans", F.sort_array(F.concat("base_spans", free)))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "base_spans", "secret_spans"))


def span_list(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, ratios: list[float], mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``; other columns unchanged.

    ``n_chars``, where there is one, follows the new text.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("_t"))
    found = with_secrets(row, ratios, text="_t")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(a, x):
        fresh = x["start"] >= a["at"]
        kept = F.substring(F.col("_t"), a["at"] + 1, x["start"] - a["at"])
        return F.struct(F.greatest(a["at"], x["end"]).alias("at"),
                        F.when(fresh, F.concat(a["text"], kept, F.lit(mask))).otherwise(a["text"]).alias("text"))

    masked = F.aggregate("secret_spans", start, step, lambda a: F.concat(
        a["text"], F.substring(F.col("_t"), a["at"] + 1, F.length("_t"))))
    found = found.withColumn("_new", F.when(F.size("secret_spans") > 0, masked).otherwise(F.col("_t")))
    new = {"text": F.col("_new")}
    if "n_chars" in docs.columns:
        new["n_chars"] = (F.when(F.size("secret_spans") > 0, F.length("_new")).otherwise(F.col("row.n_chars"))
                          .cast(docs.schema["n_chars"].dataType))
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
