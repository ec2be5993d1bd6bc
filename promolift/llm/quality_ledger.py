"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one failure bit per rule, so a policy is a mask: applying another version,
or asking what a rule alone removes, needs no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.words import Text, mix, pieces, shingles

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])

#: Rule names in bit order, each with the condition under which a document fails.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: Policy versions: the rules whose failure removes a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("too_few_words", "repeated_phrases"),
    "v2": tuple(RULES),
}


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Measurements of each text; a null text counts as empty."""
    text = Text(texts)
    row, starts, ends = text.lines()
    n_lines = np.bincount(row, minlength=text.rows)
    keys = mix(text.hashes(starts, ends, lower=False) + row.astype(np.uint64))
    first = np.unique(keys, return_index=True)[1]
    distinct = np.bincount(row[first], minlength=text.rows)
    runs, at = shingles(text.words(lower=False), text.row, 3)
    _, same, count = np.unique(mix(runs + text.row[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = at[count[same] > 1]
    covered = np.zeros(len(text.row), bool)
    for k in range(3):
        covered[repeated + k] = True
    return {
        "n_words": text.n_words,
        "word_chars": text.per_row(text.inside & ((text.data & 0xC0) != 0x80)),
        "n_symbols": text.per_row(_SYMBOLS[text.data]),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - distinct,
        "n_repeat_words": np.bincount(text.row[covered], minlength=text.rows),
    }


def mask_of(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the measurements and ``failures``, a bit per failed rule.

    A null or empty text has zero words and fails ``too_few_words``. Repeated
    rows give repeated results, other columns are ignored, and no rows give no rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = {k: pa.array(v, pa.int64()) for k, v in measure(piece.column("text")).items()}
            yield pa.RecordBatch.from_pydict({"id": piece.column("id"), **found})

    measured = source.mapInArrow(run, f"id {id_type}, {MEASURES}").withColumnRenamed("id", id_col)
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, fails in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy version."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes."""
    mask = mask_of(policy)
    counted = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
        for rule in POLICIES[policy]
    ])
    each = counted.select("failed", "n", F.explode(rules).alias("r")).select("failed", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and the verdict of the newest policy for every document."""
    ledger = quality_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("v1")).alias("base_failed"),
        (passes("v1") & passes("v2")).alias("kept"),
        "n_lines", "failures",
    )
