"""PII detection using regex matching, checksum validation and context-based scoring.

Everything is a per-row SQL expression, so there are no shuffles or Python UDFs. Patterns use
possessive quantifiers and only match from the start of a character run, which keeps matching
linear and avoids stack overflows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.llm.frames import Corpus

SPAN_FIELDS = ("kind", "start", "end", "score", "base")

# Context window size on each side of a span, and the score adjustments for keywords found in it.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.3

# Keywords indicating that a nearby number is not PII.
NON_PII_CONTEXT = "version|release|build|isbn|sku|serial|order|invoice|tracking|model"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _prefix_scan(values: str, combine: str) -> str:
    """Build SQL for an inclusive prefix scan of an array, using stride doubling in O(n log n).

    `combine` is a format string for a binary operation whose identity must be 0.
    """
    strides = "transform(sequence(0, int(log2(size(items) + 1))), k -> shiftleft(1, k))"
    combined = combine.format("item", "coalesce(get(so_far, i - reach), 0)")
    step = f"(so_far, reach) -> transform(so_far, (item, i) -> {combined})"
    return _let("items", values, f"aggregate({strides}, items, {step})")


def _check_digits(min_digits: int, max_digits: int, check: str = "true") -> str:
    """Build a SQL predicate that the `digits` of `found` have a valid length and pass `check`."""
    body = f"if(length(digits) BETWEEN {min_digits} AND {max_digits}, {check}, false)"
    return _let("digits", "regexp_replace(found, '[^0-9]', '')", body)


def _digit_sum(term: str) -> str:
    """Build SQL that sums `term` over each `digit`, with `place` as its index from the right."""
    digits = (
        "transform(split(reverse(digits), ''), letter -> ascii(letter) - ascii('0'))"
    )
    return (
        f"aggregate(transform({digits}, (digit, place) -> {term}), 0, (a, b) -> a + b)"
    )


_LUHN_CHECK = f"{_digit_sum('if(place % 2 = 0, digit, 2 * digit - if(digit > 4, 9, 0))')} % 10 = 0"
_ROUTING_NUMBER_CHECK = f"{_digit_sum('digit * array(1, 7, 3)[place % 3]')} % 10 = 0"

# ISO 7064 mod-97 check: move the first four characters to the end and map letters to 10-35.
_IBAN_CHECK = _let(
    "iban",
    "replace(found, ' ', '')",
    """length(iban) BETWEEN 15 AND 34 AND 1 = aggregate(
        split(concat(substring(iban, 5), left(iban, 4)), ''), 0,
        (rest, letter) -> (rest * if(letter > '9', 100, 10) + int(conv(letter, 36, 10))) % 97)""",
)

_IPV4_OCTET_CHECK = (
    "forall(split(found, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
)


@dataclass(frozen=True)
class Recognizer:
    """A pattern-based detection rule for one `kind` of PII.

    `is_valid` is a SQL predicate on the matched text, `found`, and `context` lists keywords that
    boost the `score`. Texts that lack the substring `needs` are skipped. Spans from a `base`
    recognizer are kept regardless of score.
    """

    kind: str
    pattern: str
    score: float
    context: str
    is_valid: str = "true"
    needs: str = ""
    base: bool = False


_CARD_CONTEXT = "card|credit|debit|visa|mastercard|amex|cvv|karte|carte|tarjeta"
_PHONE_CONTEXT = "phone|tel|call|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono"
_IP_CONTEXT = "ip|ipv4|ipv6|address|host|server|client|login"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "email|e-mail|mail|contact|write|courriel|correo",
        needs="@",
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        _IP_CONTEXT,
        _IPV4_OCTET_CHECK,
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.7,
        _CARD_CONTEXT,
        _check_digits(14, 19, _LUHN_CHECK),
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT,
        _check_digits(10, 15),
        needs="+",
        base=True,
    ),
    # Four groups of four digits, which the base pattern misses if an expiry date follows.
    Recognizer(
        "card",
        r"[2-6](?<![0-9]{2})[0-9]{3}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        0.4,
        _CARD_CONTEXT,
        _check_digits(16, 16, _LUHN_CHECK),
    ),
    # A phone number in national format, without a country code.
    Recognizer(
        "phone",
        r"(?=[(0-9])(?<![0-9])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
        0.3,
        _PHONE_CONTEXT,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
        0.6,
        _IP_CONTEXT,
        needs=":",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![0-9A-Za-z]{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        r"(?![0-9A-Za-z])",
        0.85,
        "iban|account|bank|transfer|konto|compte|cuenta",
        _IBAN_CHECK,
    ),
    Recognizer(
        "routing",
        r"[0-3](?<![0-9A-Za-z]{2})[0-9]{8}(?![0-9A-Za-z])",
        0.25,
        "routing|aba|rtn|bank",
        _check_digits(9, 9, _ROUTING_NUMBER_CHECK),
    ),
    Recognizer(
        "ssn",
        r"[0-8](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.5,
        "ssn|social security|taxpayer",
        "NOT found RLIKE '^000|^666|-00-|-0000'",
        needs="-",
    ),
)


def detect_pii(
    docs: DataFrame,
    *,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add PII `spans` (kind, start, end, score, base) and `redacted` text with <KIND> placeholders.

    Each recognizer finds its leftmost non-overlapping matches and drops those that fail validation.
    Its context keywords raise the score, and non-PII keywords lower it. Base spans are always kept.
    Other spans must reach `min_score` and not be fully contained in an earlier span. Spans are
    ordered by start, then by recognizer. Offsets are zero-based code points, with an exclusive end.

    Null and empty texts have no spans and are unchanged. Long texts are not truncated. Rows are
    processed independently, so duplicates are preserved and empty input returns an empty result.
    Other columns pass through unless an output column overwrites them.
    """
    corpus = Corpus(docs)
    candidates = ", ".join(
        _spans_sql(rule, rank) for rank, rule in enumerate(recognizers)
    )
    confirmed = (
        f"filter(concat({candidates}), span -> span.base OR span.score >= {min_score}D)"
    )
    outermost = "filter(confirmed, (span, i) -> span.base OR span.end > covered[i])"
    fields = ", ".join(f"span.{name} AS {name}" for name in SPAN_FIELDS)
    running_max_end = _prefix_scan(
        "concat(array(0), confirmed.end)", "greatest({}, {})"
    )
    annotated = (
        corpus.rows.withColumn("text", corpus.text(text_col))
        # Wrap the spans in a generator so Spark computes them once rather than per reference.
        .withColumn("confirmed", F.expr(f"explode(array(sort_array({confirmed})))"))
        .withColumn("covered", F.expr(running_max_end))
        .withColumn(
            "spans", F.expr(f"transform({outermost}, span -> struct({fields}))")
        )
        .withColumn(
            "redacted", F.expr(f"if(size(confirmed) = 0, text, {_redaction_sql()})")
        )
    )
    return corpus.restore(annotated, "spans", "redacted")


def _string_literal(text: str) -> str:
    """Build a SQL string literal that is independent of the session's escape and quote settings."""
    return f"string(X'{text.encode().hex()}')"


def _spans_sql(recognizer: Recognizer, rank: int) -> str:
    """Build SQL for a recognizer's spans in `text`, with null for each invalid match.

    Spark returns matches and the gaps between them but no offsets, so offsets are derived from
    their cumulative lengths.
    """
    pattern = _string_literal(recognizer.pattern)
    context = f"concat(right(gaps[i], {CONTEXT_CHARS}), ' ', left(gaps[i + 1], {CONTEXT_CHARS}))"

    def score_context(keywords: str, weight: float) -> str:
        return f"if({context} RLIKE {_string_literal(rf'(?iU)\b(?:{keywords})\b')}, {weight}D, 0D)"

    bonus = score_context(recognizer.context, CONTEXT_BONUS)
    penalty = score_context(NON_PII_CONTEXT, CONTEXT_PENALTY)
    span = f"""struct(
        ends[i] - length(found) AS start, {rank} AS rank, ends[i] AS end,
        {_string_literal(recognizer.kind)} AS kind, {recognizer.base} AS base,
        round(greatest(0D, least(1D, {recognizer.score}D + {bonus} - {penalty})), 4) AS score)"""
    spans = f"transform(matches, (found, i) -> if({recognizer.is_valid}, {span}, NULL))"
    lengths = "transform(matches, (found, i) -> length(gaps[i]) + length(found))"
    ends = _prefix_scan(lengths, "{} + {}")
    with_offsets = _let("gaps", f"split(text, {pattern})", _let("ends", ends, spans))
    extracted = f"regexp_extract_all(text, {pattern}, 0)"
    matches = (
        f"if(contains(text, {_string_literal(recognizer.needs)}), {extracted}, array())"
    )
    return _let("matches", matches, f"if(size(matches) > 0, {with_offsets}, array())")


def _redaction_sql() -> str:
    """Build SQL that replaces each span in `text` with a tag.

    `covered[i]` is the maximum end offset of the spans before span i.
    """

    def slice_text(start: str, end: str) -> str:
        return (
            f"array_join(slice(letters, {start} + 1, greatest({end} - {start}, 0)), '')"
        )

    tag = "if(span.end > covered[i], concat('<', upper(span.kind), '>'), '')"
    gap = slice_text("covered[i]", "span.start")
    segments = f"transform(confirmed, (span, i) -> concat({gap}, {tag}))"
    suffix = slice_text("element_at(covered, -1)", "size(letters)")
    return _let(
        "letters", "split(text, '')", f"concat(array_join({segments}, ''), {suffix})"
    )
