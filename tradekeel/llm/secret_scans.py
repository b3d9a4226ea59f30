"""Detect and redact credentials using regex rules and Shannon entropy.

All detection uses row-level built-in expressions, so it requires no shuffle.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradekeel.llm.corpus import text_or_empty, with_text
from tradekeel.llm.expressions import let, find_matches, prefix_scan
from tradekeel.operators.sizing import repartition_small_input


@dataclass(frozen=True)
class Rule:
    """A regex rule. A match is reported if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` if any ``window`` of it has at least ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Twenty random characters average about 3.35 (hex) and 4.03 (base64) bits per character.
# The thresholds are two standard deviations below that.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.75,
    ),
)

# High-entropy strings that are not secrets. A pattern may match any part of a candidate.
ALLOW_LIST = (
    r"^[0-9_-]+$",  # numbers
    r"^(?:[A-Z]?+[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[0-9]{0,4}+(?:[/_+-]|$))++$",  # words, paths
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # sample values and alphabets
)

PLACEHOLDER = "<SECRET>"

# Fixed-point scale for sums of c * log2(c), so that rounding errors don't accumulate.
_UNIT = 1 << 30


@dataclass(frozen=True)
class ScannerConfig:
    """Detector settings. The allow-list suppresses entropy findings only, never rule matches."""

    rules: Sequence[Rule] = RULES
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: Column) -> Column:
        """Return the ``kind``, ``start`` and ``end`` of each finding.

        Offsets are zero-based code points, end exclusive. Findings are sorted by start and then by
        kind in configuration order. Findings of different kinds may overlap.
        """
        detectors = [
            *map(_build_rule_detector, self.rules),
            *map(self._random_run, self.classes),
        ]
        span_arrays = [
            _find_match_spans(text, *detector, rank)
            for rank, detector in enumerate(detectors)
        ]
        kinds = F.lit([spec.kind for spec in (*self.rules, *self.classes)])
        return F.transform(
            F.sort_array(F.concat(*span_arrays)),
            lambda span: F.struct(
                kinds[span.rank].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    def _random_run(
        self, char_class: CharacterClass
    ) -> tuple[str, Callable[[Column], Column]]:
        def is_secret(candidate: Column) -> Column:
            allowed = F.lit(False)
            for pattern in self.allow_list:
                allowed |= candidate.rlike(pattern)
            entropy = peak_entropy(candidate, char_class.alphabet, char_class.window)
            return ~allowed & (entropy >= char_class.min_bits)

        return f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", is_secret


def scan_secrets(
    documents: DataFrame, scanner: ScannerConfig = ScannerConfig()
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` found in the full text of each row, including duplicates.

    Null or empty text has no spans. Null ids are preserved, and empty input returns no rows.
    """
    texts = repartition_small_input(documents.select("doc_id", "text"))
    return texts.select("doc_id", scanner.spans(text_or_empty()).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    scanner: ScannerConfig = ScannerConfig(),
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each finding, or group of overlapping findings, with the placeholder.

    All rows and other columns are preserved, ``n_chars`` is updated, and null text stays null.
    """
    text = F.col("text")
    redacted = let(
        scanner.spans(text_or_empty()),
        lambda spans: F.when(
            F.size(spans) > 0,
            F.array_join(_split_around_spans(text, spans), placeholder),
        ).otherwise(text),
    )
    return with_text(repartition_small_input(documents), redacted)


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window Shannon entropy of ``candidate``, in bits per character.

    ``candidate`` must contain only characters from ``alphabet``. A window's entropy is
    log2(w) - sum(c * log2(c)) / w over its character counts c. The sum is updated incrementally,
    since only the counts of the characters entering and leaving the window change. The counts are
    bit-packed into a few integers because every step has to copy them.
    """
    terms = [
        round(_UNIT * count * math.log2(count or 1)) for count in range(window + 2)
    ]
    term_deltas = F.lit(
        [after - before for before, after in zip(terms, terms[1:])]
    ).cast("array<bigint>")
    bit_width = (window + 1).bit_length()
    fields_per_word = 63 // bit_width
    positions = (divmod(code, fields_per_word) for code in range(len(alphabet)))
    fields_sql = ", ".join(
        f"struct({word} AS word, {1 << slot * bit_width}L AS unit)"
        for word, slot in positions
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_state(acc: Column, step: Column) -> Column:
        def get_count(field: Column) -> Column:
            return F.call_function("div", acc.counts[field.word], field.unit) % (
                1 << bit_width
            )

        def get_increment(field: Column, word: Column) -> Column:
            return F.when(field.word == word, field.unit).otherwise(0)

        decrement = F.coalesce(term_deltas[get_count(step.leaves) - 1], F.lit(0))
        prior_count = get_count(step.enters) - step.enters.eqNullSafe(step.leaves).cast(
            "int"
        )
        total = acc.total - decrement + term_deltas[prior_count]
        counts = F.transform(
            acc.counts,
            lambda packed, word: packed
            - get_increment(step.leaves, word)
            + get_increment(step.enters, word),
        )
        return build_state(counts, total, F.when(step.fills, F.least(acc.least, total)))

    def compute_min_total(char_fields: Column) -> Column:
        steps = F.transform(
            char_fields,
            lambda field, i: F.struct(
                field.alias("enters"),
                F.get(char_fields, i - window).alias("leaves"),
                (i >= window - 1).alias("fills"),
            ),
        )
        zeros = F.array_repeat(F.expr("0L"), math.ceil(len(alphabet) / fields_per_word))
        initial_state = build_state(zeros, F.expr("0L"), F.expr("bigint(NULL)"))
        return F.aggregate(steps, initial_state, update_state, lambda acc: acc.least)

    def get_bit_field(char: Column) -> Column:
        return F.expr(f"array({fields_sql})")[F.position(char, F.lit(alphabet)) - 1]

    min_total = let(
        F.transform(F.split(candidate, ""), get_bit_field), compute_min_total
    )
    return math.log2(window) - min_total / (_UNIT * window)


def _build_rule_detector(rule: Rule) -> tuple[str, Callable[[Column], Column]]:
    def is_secret(match: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.length(value) >= rule.min_length

    return rule.pattern, is_secret


def _find_match_spans(
    text: Column, pattern: str, is_secret: Callable[[Column], Column], rank: int
) -> Column:
    """Locate the matches that satisfy ``is_secret``, using cumulative match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.when(
            is_secret(match),
            F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.filter(
            F.zip_with(matches, prefix_scan(lengths, add), build_span),
            lambda s: s.isNotNull(),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(find_matches(text, pattern), locate_matches)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the sorted spans."""
    starts = F.concat(F.lit([0]), prefix_scan(spans["end"], F.greatest))
    ends = F.concat(spans["start"], F.array(F.length(text)))

    def decode_slice(utf32: Column, start: Column, end: Column) -> Column:
        # The decoder strips a leading byte-order mark, so prepend one to preserve any in the text.
        with_bom = F.concat(
            F.lit(b"\0\0\xfe\xff"), utf32.substr(4 * start + 1, 4 * (end - start))
        )
        return F.when(start <= end, F.decode(with_bom, "UTF-32"))

    # Each substring call rescans a string from its start; fixed-width UTF-32 avoids the scan.
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.zip_with(
            starts, ends, lambda start, end: decode_slice(utf32, start, end)
        ),
    )
