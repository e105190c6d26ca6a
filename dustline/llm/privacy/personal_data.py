"""Personal data (PII) detection using regex matching, checksum validation and context keyword scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    flatten,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from dustline.llm.frames import let, text_or_empty
from dustline.llm.privacy.spans import code_points, excerpt, matches
from dustline.llm.privacy.validators import (
    has_digit_count,
    is_ip_address,
    is_social_security_number,
    passes_luhn,
    passes_mod97,
)

CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20
CONTEXT_WEIGHT = 0.3


@dataclass(frozen=True)
class Recognizer:
    """Detects spans of one ``kind``: matches of the Java regex ``pattern`` that pass the ``confirm`` validator.

    A nearby ``supporting`` keyword raises the base ``score`` and an ``opposing`` one lowers it. ``mandatory`` spans
    are reported regardless of score. Every match must contain ``marker``, or a digit if ``marker`` is None.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()
    marker: str | None = None
    mandatory: bool = False


# Context keywords in English, German, French and Spanish.
EMAIL_KEYWORDS = ("email", "e-mail", "mail", "contact", "kontakt", "courriel", "correo")
IP_ADDRESS_KEYWORDS = (
    "ip",
    "address",
    "host",
    "server",
    "client",
    "adresse",
    "dirección",
)
VERSION_KEYWORDS = ("version", "release", "build", "section", "chapter", "versión")
CARD_KEYWORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
PHONE_KEYWORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
    "móvil",
)
BANK_KEYWORDS = (
    "iban",
    "account",
    "bank",
    "transfer",
    "konto",
    "compte",
    "virement",
    "cuenta",
)
SSN_KEYWORDS = ("ssn", "social security", "taxpayer")
CATALOGUE_KEYWORDS = ("isbn", "order", "invoice", "serial", "tracking", "sku", "part")

# Possessive quantifiers and matching only at the start of a run keep the search linear and avoid stack overflows.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        supporting=EMAIL_KEYWORDS,
        marker="@",
        mandatory=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        confirm=is_ip_address,
        supporting=IP_ADDRESS_KEYWORDS,
        opposing=VERSION_KEYWORDS,
        mandatory=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        confirm=lambda value: passes_luhn(value, 16, 19),
        supporting=CARD_KEYWORDS,
        opposing=CATALOGUE_KEYWORDS,
        mandatory=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.65,
        confirm=lambda value: has_digit_count(value, 8, 15),
        supporting=PHONE_KEYWORDS,
        marker="+",
        mandatory=True,
    ),
)

# The first two catch values that the base patterns miss when another number is adjacent. The last three are
# too ambiguous to pass the default threshold without a supporting keyword.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "listed_card",
        r"(?<=[0-9][ -])[0-9]{16}(?![0-9])|(?<![0-9])[0-9]{16}(?=[ -][0-9])",
        score=0.6,
        confirm=lambda value: passes_luhn(value, 16, 16),
        supporting=CARD_KEYWORDS,
        opposing=CATALOGUE_KEYWORDS,
    ),
    Recognizer(
        "listed_phone",
        r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3}[ -]?[0-9]{4}(?=[ .]{1,2}[0-9])",
        score=0.6,
        supporting=PHONE_KEYWORDS,
        marker="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.8,
        confirm=passes_mod97,
        supporting=BANK_KEYWORDS,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.35,
        confirm=lambda value: passes_luhn(value, 13, 15),
        supporting=CARD_KEYWORDS,
        opposing=CATALOGUE_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.4,
        confirm=is_social_security_number,
        supporting=SSN_KEYWORDS,
        opposing=CATALOGUE_KEYWORDS,
    ),
    Recognizer(
        "local_phone",
        r"[+(0-9][ ()./0-9-]{0,40}[0-9]",
        score=0.3,
        confirm=lambda value: ~value.startswith("+") & has_digit_count(value, 9, 12),
        supporting=PHONE_KEYWORDS,
        opposing=CATALOGUE_KEYWORDS,
    ),
)

DEFAULT_RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``personal_data`` column of spans (``kind, start, stop, score``) that are mandatory or reach ``threshold``.

    Spans are ordered by recognizer, then by start offset, and spans of different kinds may overlap. Each row is
    processed independently, without a shuffle. Use ``spans.redact`` to mask the spans.

    Null and empty texts have no spans. Texts are never truncated. Duplicate rows each get the same spans,
    and nulls in other columns have no effect. Empty input gives an empty DataFrame, and an existing
    ``personal_data`` column is replaced.
    """
    text = text_or_empty()

    def find_candidates(has_digit: Column) -> Column:
        return array(
            *(
                _find_validated_matches(recognizer, text, has_digit)
                for recognizer in recognizers
            )
        )

    def score_candidates(candidates: Column) -> Column:
        def build_scored_spans(utf32_text: Column) -> Column:
            return concat(
                *(
                    _score_matches(recognizer, candidates[i], utf32_text, threshold)
                    for i, recognizer in enumerate(recognizers)
                )
            )

        return when(
            size(flatten(candidates)) > 0, let(code_points(text), build_scored_spans)
        ).otherwise(array())

    return documents.withColumn(
        "personal_data",
        let(let(text.rlike("[0-9]"), find_candidates), score_candidates),
    )


def _find_validated_matches(
    recognizer: Recognizer, text: Column, has_digit: Column
) -> Column:
    candidates = matches(text, recognizer.pattern)
    if recognizer.confirm:
        candidates = F.filter(candidates, lambda match: recognizer.confirm(match.value))
    passes_prefilter = (
        has_digit if recognizer.marker is None else text.contains(recognizer.marker)
    )
    return when(passes_prefilter, candidates).otherwise(array())


def _score_matches(
    recognizer: Recognizer, candidates: Column, utf32_text: Column, threshold: float
) -> Column:
    def get_keyword_weight(context: Column, keywords: tuple[str, ...]) -> Column:
        has_keyword = (
            context.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b")
            if keywords
            else lit(False)
        )
        return when(has_keyword, CONTEXT_WEIGHT).otherwise(0.0)

    def adjust_score(context: Column) -> Column:
        score = (
            recognizer.score
            + get_keyword_weight(context, recognizer.supporting)
            - get_keyword_weight(context, recognizer.opposing)
        )
        return F.round(least(greatest(score, lit(0.0)), lit(1.0)), 6)

    def build_span(match: Column) -> Column:
        before = excerpt(utf32_text, match.start - CONTEXT_BEFORE, match.start)
        after = excerpt(utf32_text, match.stop, match.stop + CONTEXT_AFTER)
        score = let(concat_ws(" ", before, after), adjust_score).alias("score")
        kind = lit(recognizer.kind).alias("kind")
        return struct(kind, match.start.alias("start"), match.stop.alias("stop"), score)

    spans = transform(candidates, build_span)
    return (
        spans
        if recognizer.mandatory
        else F.filter(spans, lambda span: span.score >= threshold)
    )
