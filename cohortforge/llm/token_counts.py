"""Token counts of texts, kept in a cache that grows with every corpus counted.

A count depends on a text and on a tokenizer only, so it is stored under the digests of
both.  A run digests all texts, encodes one text for each digest that the cache lacks,
appends the new counts, and reads everyone's count from the cache.  A corpus counted
before costs one scan without any encoding; copies cost one encoding in all.

Only ids and digests are grouped.  Texts move just once, and only to find the one text
that stands for a missing digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN_LIMIT = 4096
CACHE = "digest binary, n_tokens long, version string"
# Texts encoded by one call of the tokenizer library, in characters.
CHARS_AT_ONCE = 1_000_000
# A digest that more than one in so many rows hold is joined by broadcast; there are fewer than that of them.
FREQUENT = 1_000


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file, read once where the job starts: executors need neither file nor path."""

    content: bytes
    pieces: bool  # a SentencePiece model, otherwise a JSON definition

    @property
    def version(self) -> str:
        """Digest of the whole definition: any change to it starts a new set of counts."""
        return hashlib.sha256(self.content).hexdigest()

    def normalised(self, text: Column) -> Column:
        """The text with differences removed that cannot change its count.

        Null counts as empty; SentencePiece reads its blank mark as a blank.
        """
        text = F.coalesce(text, F.lit(""))
        return F.translate(text, "▁", " ") if self.pieces else text

    def counter(self) -> Callable[[list[str]], list[int]]:
        """A function that counts tokens, without begin, end or other added ones."""
        if self.pieces:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        import tokenizers

        model = tokenizers.Tokenizer.from_str(self.content.decode())
        model.no_truncation()
        model.no_padding()
        return lambda texts: [len(e.ids) for e in model.encode_batch(texts, add_special_tokens=False)]


def read_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a ``.model`` (SentencePiece) or ``.json`` file."""
    if not path.endswith((".model", ".json")):
        raise ValueError(f"not a .model or .json file: {path}")
    with open(path, "rb") as file:
        return Tokenizer(file.read(), path.endswith(".model"))


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """(digest, n_tokens) of one tokenizer version; none if the cache does not exist yet.

    Runs that met at the same time may both have stored a digest; it is returned once.
    """
    try:
        rows = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE)
    return rows.where(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _count_texts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(digest, n_tokens) of (digest, text) rows."""
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)  # a tokenizer file has a fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_of = shared.value.counter()
        for batch in batches:
            counts, waiting, chars = [], [], 0
            for text in batch.column(1):
                waiting.append(text.as_py())
                chars += len(waiting[-1])
                if chars > CHARS_AT_ONCE:
                    counts += counts_of(waiting)
                    waiting, chars = [], 0
            counts += counts_of(waiting) if waiting else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(count, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every whole text of ``docs`` (doc_id, text), one output row per input row.

    ``cache`` is a folder on shared storage, made on first use.  Returns ``doc_id``,
    ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens).  A null text counts as empty: no bytes, no tokens.  Null and
    repeated ids are kept; further columns are left out; an empty table gives no rows.

    A run that stops half-way leaves the cache as it was, or with complete new counts.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(tokenizer.normalised(F.col("text")), 256))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", digest.alias("digest"))
    keyed = texts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "digest").checkpoint()

    held = keyed.groupBy("digest").agg(F.min("doc_id").alias("chosen"), F.count("*").alias("copies"))
    missing = held.join(stored_counts(spark, cache, tokenizer.version), "digest", "left_anti").withColumnRenamed("digest", "wanted")
    # One row per missing digest; rows without an id, or with a repeated one, may bring a text twice.
    chosen = (texts.join(missing, (F.col("digest") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("chosen")))
              .select("digest", tokenizer.normalised(F.col("text")).alias("text")))
    counted = _count_texts(chosen, tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    (counted.withColumn("version", F.lit(tokenizer.version))
     .write.mode("append").partitionBy("version").parquet(cache))

    counts = stored_counts(spark, cache, tokenizer.version)
    frequent = held.where(F.col("copies") * FREQUENT > keyed.count()).select("digest")
    common = counts.join(frequent, "digest").withColumnRenamed("n_tokens", "common_tokens").checkpoint()
    known = keyed.join(F.broadcast(common), "digest", "left")
    rest = known.where("common_tokens IS NULL").join(counts, "digest")
    out = (known.where("common_tokens IS NOT NULL").withColumn("n_tokens", F.col("common_tokens")).unionByName(rest))
    return out.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
