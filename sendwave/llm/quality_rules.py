"""Quality rules kept as a ledger of failure bits.

Every text is measured once. Each rule is a condition on the measurements and
owns one bit; ``ledger`` stores the measurements and the bits a document fails.
A policy is a named, versioned list of rules, so applying or comparing policies
is integer arithmetic on the stored bits and never reads a text again.

Null and empty texts have no words: every measurement is 0 and they fail
``few_words``. Repeated rows each get their own ledger row; extra columns of the
input are passed through, unless they bear a name of the ledger's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendwave.llm.text import IS_WORD, repeats, run_hashes, slices, windows

WINDOW = 5
SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words n_lines word_chars n_symbols n_dup_lines n_repeat_words n_capitals n_letters n_dup_words"
).split()


def _share(part: str, whole: str, percent: float) -> Column:
    """``part`` is over ``percent`` of ``whole`` (false where ``whole`` is 0)."""
    return F.col(part) * 100 > F.col(whole) * percent




def _rules() -> dict[str, Column]:
    """Each rule's condition of failure. The order fixes its bit: append, never reorder."""
    return {
        "few_words": F.col("n_words") < 10,
        "repeated_windows": _share("n_repeat_words", "n_words", 20),
        "many_symbols": _share("n_symbols", "n_words", 20),
        "repeated_lines": _share("n_dup_lines", "n_lines", 30) & (F.col("n_dup_lines") >= 3),
        "mostly_capitals": _share("n_capitals", "n_letters", 50) & (F.col("n_letters") >= 30),
        "long_words": F.col("word_chars") > F.col("n_words") * 20,
        "few_distinct_words": _share("n_dup_words", "n_words", 90),
    }


# Published policies stay as they are; a change of mind is a new version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "mostly_capitals", "long_words"),
}
CURRENT = "v1"


def rule_names() -> list[str]:
    return list(_rules())


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = rule_names()
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True
    capital = np.zeros(256, dtype=bool)
    capital[65:91] = True
    letter = capital.copy()
    letter[97:123] = True
    for batch, texts in slices(batches, "text"):
        n = len(texts)
        words = texts.spans()
        code_point = (texts.data & 0xC0) != 0x80
        hashes = texts.hashes(words)
        salt = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)

        # A line counts when it holds a word; it repeats when an earlier one has the same bytes.
        lines = texts.lines()
        filled = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
        line_doc = lines.doc[filled]
        line_again, _ = repeats(texts.hashes(lines)[filled] ^ salt[line_doc])

        first, doc = windows(words, WINDOW)
        _, twice = repeats(run_hashes(hashes, first, first + WINDOW) ^ salt[doc])
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edge, first[twice], 1)
        np.add.at(edge, first[twice] + WINDOW, -1)
        covered = np.concatenate(([0], np.cumsum(np.cumsum(edge[:-1]) > 0)))

        word_again, _ = repeats(hashes ^ salt[words.doc])
        values = {
            "n_words": words.counts,
            "n_lines": np.bincount(line_doc, minlength=n),
            "word_chars": texts.per_document(code_point & IS_WORD[texts.data]),
            "n_symbols": texts.per_document(symbol[texts.data]),
            "n_dup_lines": np.bincount(line_doc[line_again], minlength=n),
            "n_repeat_words": np.diff(covered[words.bounds]),
            "n_capitals": texts.per_document(capital[texts.data]),
            "n_letters": texts.per_document(letter[texts.data]),
            "n_dup_words": np.bincount(words.doc[word_again], minlength=n),
        }
        kept = [batch.column(i) for i in range(batch.num_columns)]
        columns = [pa.array(values[m].astype(np.int64)) for m in MEASURES]
        yield pa.RecordBatch.from_arrays(kept + columns, names=batch.schema.names + list(MEASURES))


def ledger(documents: DataFrame, keep_text: bool = False) -> DataFrame:
    """One row per document: its columns, the measurements and ``failures``, a bit per failed rule.

    ``text`` itself is dropped unless ``keep_text``. Columns of the input that
    bear the name of a measurement or ``failures`` are replaced.
    """
    own = [c for c in documents.columns if c not in MEASURES and c != "failures"]
    schema = documents.select(own).schema
    for m in MEASURES:
        schema = schema.add(m, "long")
    measured = documents.select(own).mapInArrow(_measure, schema)
    bits = [F.when(cond, F.lit(1 << i)).otherwise(F.lit(0)) for i, cond in enumerate(_rules().values())]
    failures = bits[0]
    for b in bits[1:]:
        failures = failures.bitwiseOR(b)
    out = measured.withColumn("failures", failures.cast("long"))
    return out if keep_text else out.drop("text")


def rejected(policy: str = CURRENT) -> Column:
    """True where a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablations(rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of a policy: documents failing it, and those that only it rejects.

    ``n_alone`` is how many documents would come back if the rule were dropped.
    The ledger is first summed by its distinct bit patterns, of which there are
    at most two to the number of rules, so the rest is a few small rows.
    """
    mask = policy_mask(policy)
    patterns = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    names = rule_names()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[policy]])
    hit = F.col("r.bit").bitwiseAND(F.col("bits")) != 0
    return (
        patterns.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_alone"),
        )
    )
