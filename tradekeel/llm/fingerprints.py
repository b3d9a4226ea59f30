"""I-Match fingerprints (Chowdhury et al., 2002) over randomised lexicons (Kołcz et al., 2004).

The lexicon holds the terms that are neither very common nor very rare in the corpus. A signature
is a hash of a text's sorted, distinct terms from one random lexicon subset, so it ignores order,
repetition, case, stop words, typos and every term outside the subset. A fingerprint lists the
signatures for several subsets. No Python runs on executors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradekeel.llm.corpus import build_keyed_texts, store
from tradekeel.llm.expressions import let, find_matches

TERM_PATTERN = r"[\p{L}\p{N}]+"

# Fraction of the lexicon in each subset. Near-duplicates match on one of the large subsets; the
# small ones contain only a few of a text's terms, so they can still match after heavy editing.
SUBSET_FRACTIONS = (1, *[2 / 3] * 3, *[1 / 32, 1 / 64, 1 / 128, 1 / 256] * 7)
# Each term takes about 50 bytes. Larger lexicons use a shuffle join instead of a broadcast join.
MAX_BROADCAST_TERMS = 1_000_000

# The low bits of a term's code are its subset membership bitmask; the high bits are its hash.
_SUBSET_BITS = 32


@dataclass(frozen=True)
class Lexicon:
    """A stored table of ``term`` and ``code``. Fingerprints are comparable only within a lexicon."""

    terms: DataFrame
    size: int
    subsets: int


def build_lexicon(
    documents: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(5000),
    subset_fractions: Sequence[float] = SUBSET_FRACTIONS,
    seed: int = 0,
) -> Lexicon:
    """Build a lexicon of terms whose IDF, ln(N / document frequency), is in [min_idf, max_idf]."""
    if not 1 <= len(subset_fractions) <= _SUBSET_BITS:
        raise ValueError(f"There must be from 1 to {_SUBSET_BITS} subsets.")
    texts = build_keyed_texts(documents)
    idf = F.ln(F.lit(documents.count()) / F.col("count"))
    membership_exprs = (
        f"if(pmod(xxhash64(term, {seed}, {bit}), {2**32}) < {round(fraction * 2**32)}, {2**bit}L, 0)"
        for bit, fraction in enumerate(subset_fractions)
    )
    code_expr = " | ".join(
        [f"shiftleft(xxhash64(term), {_SUBSET_BITS})", *membership_exprs]
    )
    terms = store(
        texts.select(F.explode(_distinct_terms()).alias("term"))
        .groupBy("term")
        .count()
        .filter(idf.between(min_idf - 1e-12, max_idf + 1e-12))
        .selectExpr("term", f"{code_expr} AS code")
    )
    return Lexicon(terms, terms.count(), len(subset_fractions))


def fingerprint_documents(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each document, including duplicates.

    Identical texts get identical fingerprints. A text with no lexicon terms, such as a null or
    empty one, falls back to a hash of the full text and so matches only exact duplicates. Null
    document ids are preserved, and empty input produces empty output.
    """
    texts = build_keyed_texts(documents)
    fingerprints = store(fingerprint_texts(texts.drop("doc_id"), lexicon))
    return texts.drop("text").join(fingerprints, "row_key").drop("row_key")


def fingerprint_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with its ``fingerprint``, deduplicating on the remaining columns.

    Those columns must uniquely determine the text, which must not be null. Signatures are
    hex-encoded and dot-separated; a signature is empty if the text has no terms in its subset.
    """
    key_cols = [name for name in texts.columns if name != "text"]
    term_lookup = (
        F.broadcast(lexicon.terms)
        if lexicon.size <= MAX_BROADCAST_TERMS
        else lexicon.terms
    )
    term_codes = (
        texts.select("*", F.xxhash64("text").alias("_whole"))
        .select(
            *key_cols,
            "_whole",
            F.posexplode_outer(_distinct_terms()).alias("_at", "_term"),
        )
        .join(term_lookup.toDF("_term", "_code"), "_term", "left")
        .filter("_code IS NOT NULL OR coalesce(_at, 0) = 0")
        .groupBy(*key_cols, "_whole")
        .agg(F.expr("sort_array(collect_set(_code)) AS _codes"))
    )

    def compute_signature(subset_mask: Column) -> Column:
        return let(
            F.filter("_codes", lambda code: code.bitwiseAND(subset_mask) != 0),
            lambda codes: F.when(F.size(codes) > 0, F.hex(F.xxhash64(codes))).otherwise(
                ""
            ),
        )

    subset_masks = F.lit([2**bit for bit in range(lexicon.subsets)]).cast(
        "array<bigint>"
    )
    signatures = F.array_join(F.transform(subset_masks, compute_signature), ".")
    fallback = F.concat(F.hex("_whole"), F.lit("." * (lexicon.subsets - 1)))
    fingerprint = F.lower(F.when(F.size("_codes") > 0, signatures).otherwise(fallback))
    return term_codes.select(*key_cols, fingerprint.alias("fingerprint"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring subsets where both are empty."""
    matches = F.zip_with(
        F.split(left, r"\."),
        F.split(right, r"\."),
        lambda left_sig, right_sig: F.when(
            (left_sig != "") | (right_sig != ""), left_sig == right_sig
        ),
    )
    return let(
        F.array_compact(matches),
        lambda flags: F.size(F.filter(flags, lambda is_match: is_match))
        / F.size(flags),
    )


def _distinct_terms() -> Column:
    return F.array_distinct(find_matches(F.lower("text"), TERM_PATTERN))
