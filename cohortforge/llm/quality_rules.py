"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a policy (a named set of rules) or the effect of
leaving a rule out is a bitwise operation on stored numbers, not a new scan of
the texts.  Thresholds are compared in whole numbers.

Null and empty texts have no words and fail ``few_words``.  Repeated rows are
judged one by one; an empty table gives an empty ledger.  Other columns of the
input are left out of the ledger apart from the ones named in ``keep``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.text_measures import where_measured, with_measures

# Rule name -> condition under which a document fails.  A rule's bit is its place in
# this list: append new rules, never reorder, so that stored ledgers stay readable.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines >= 3 AND 2 * n_dup_lines > n_lines",
    "capitals": "10 * n_upper > 4 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "few_distinct_words": "n_words >= 50 AND 20 * n_distinct_words < n_words",
}

# Policy version -> the rules that reject a document under it.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_windows"],
    "2": ["few_words", "repeated_windows", "symbols", "duplicate_lines", "capitals",
          "word_length"],
}
CURRENT_POLICY = "2"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_upper", "n_lines",
            "n_dup_lines", "n_distinct_words", "n_repeat_words"]


def rule_bit(name: str) -> int:
    return 1 << list(RULES).index(name)


def policy_mask(version: str) -> int:
    return sum(rule_bit(name) for name in POLICIES[version])


def rejected(version: str, failures: str = "failures") -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(version)).cast("long")) != 0


def rule_ledger(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document: ``keep``, the measurements and ``failures`` (long bit set)."""
    inputs = docs.select(*[F.col(c).alias(f"_keep_{i}") for i, c in enumerate(keep)],
                         F.col(text).alias("_input"))
    measured = with_measures(inputs, "_input")
    bits = [F.when(F.expr(rule), F.lit(rule_bit(name))).otherwise(F.lit(0)).cast("long")
            for name, rule in RULES.items()]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.select(*[F.col(f"_keep_{i}").alias(c) for i, c in enumerate(keep)],
                           *MEASURES, failures.alias("failures"))


def apply_policy(ledger: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """Add ``base_failed`` and ``kept`` under the policy to a ledger."""
    return ledger.withColumns({"base_failed": rejected("base"),
                               "kept": ~(rejected("base") | rejected(version))})


def ablation(ledger: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy does: one row per rule, from one pass over the ledger.

    ``failed`` counts documents that fail the rule, ``only_this`` those that no other
    rule of the policy rejects: what would come back if the rule were dropped.
    """
    names = POLICIES[version]
    hit = F.col("failures").bitwiseAND(F.lit(policy_mask(version)).cast("long"))
    counts = ledger.agg(*[F.count_if(hit.bitwiseAND(F.lit(rule_bit(n)).cast("long")) != 0).alias(f"f_{n}") for n in names],
                        *[F.count_if(hit == rule_bit(n)).alias(f"o_{n}") for n in names])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"f_{n}").alias("failed"), F.col(f"o_{n}").alias("only_this"))
        for n in names])))


def keep_good_documents(docs: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """The input rows, columns unchanged, that the policy accepts."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text"))
    judged = apply_policy(rule_ledger(row, keep=("row",)), version).select("row", "kept")
    return where_measured(judged, "kept").select("row.*")
