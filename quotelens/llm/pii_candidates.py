"""Regex-based generation of candidate PII spans, and feature extraction for each candidate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    signum,
    split,
    transform,
    when,
)

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 32

# Each match is wrapped in _MARK, so a single split yields both the matches and the text between
# them. Any _MARK already present in the text is replaced with _STAND_IN first.
_MARK, _STAND_IN = "\x01", "\x02"


class CandidateGenerator(NamedTuple):
    """A rule that emits the leftmost non-overlapping matches of ``pattern`` as candidates.

    ``clue`` is a prefilter regex: texts that do not match it are skipped. A match that satisfies
    the SQL predicate ``certain`` is PII by format alone; the model classifies all others.
    """

    kind: str
    clue: str
    pattern: str
    certain: str = "false"


_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = r"[A-Za-z0-9-]++"
_OBFUSCATED_AT = r"(?: ?[\[({<](?i:at)[\])}>] ?| (?i:at) | @ )"
_OBFUSCATED_DOT = r"(?:\.| ?[\[({<](?i:dot)[\])}>] ?| (?i:dot) )"
_OCTET = r"[0-9]{1,3}"
_HEXTET = r"[0-9A-Fa-f]{1,4}+"

# Quantifiers are possessive, and a match can only begin at the start of a run of its leading
# characters. The matches are the same, but very long runs take linear time and cannot overflow
# the stack.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> try_cast(part AS double) <= 255)",
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", "passes_luhn"),
    CandidateGenerator(
        "phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 9 AND 15"
    ),
    CandidateGenerator(
        "email",
        r"[@\])}>]| dot | DOT ",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++(?!@)",
    ),
    CandidateGenerator(
        "ip",
        ":",
        rf"(?<![0-9A-Za-z:]){_HEXTET}(?=:[0-9A-Fa-f]*+:)(?:::?{_HEXTET}){{1,7}}+",
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        rf"(?<![0-9]){_OCTET}(?:(?:\[\.\]|{_OBFUSCATED_DOT}){_OCTET}){{3}}(?![0-9])",
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}([ ./-]?)"
        r"(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:(?:\+|00)[0-9]{1,3}[ .-])?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-])"
        r"[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:[0-9]{7,13}|[0-9]{2}(?:[ .][0-9]{2}){4})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?=[(+0-9])(?=(?:[ ()+./-]{0,3}+[0-9]){7})\+?(?:[0-9]{1,4}+ ?(?=\())?"
        r"(?:\(\+?[0-9]{1,5}+\)[ .-]?)?"
        r"[0-9]{1,11}+(?:(?:[ ./-]| [/-] )[0-9]{1,11}+){0,5}+(?![0-9])",
    ),
)

# Common phone number formats: a leading country code, trunk prefix or parenthesized area code, or
# the North American Numbering Plan layout. _DATE matches common date formats.
_PHONE_FORMAT = (
    r"^(?:\(|\+|00[1-9][0-9]{0,2}[ .-]|0[1-9][0-9]{0,3}[ ./-]"
    r"|(?:1[ .-])?[2-9][0-9]{2}([ .-])[2-9][0-9]{2}\1[0-9]{4}\z)"
)
_DATE = r"^(?:[12]\d{3}([./-])\d{1,2}\1\d{1,2}|\d{1,2}([./-])\d{1,2}\2[12]\d{3})\b"

# Card number prefixes and lengths used by the major issuers.
_CARD_ISSUER_FORMAT = r"^(?:3\d{13,15}|[456]\d{15}|2[2-7]\d{14})\z"

# The first hextet of a global, unique local or link-local IPv6 address.
_IPV6_START = r"(?i)^(?:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80):"

# Context keywords that suggest a span is, or is not, PII when they appear shortly before it.
PII_KEYWORDS = {
    "email": "mail email contact write send reach courriel correo kontakt".split(),
    "ip": "ip ipv4 ipv6 host client server address login gateway router ping".split(),
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta".split(),
    "phone": """call calls called phone telephone tel ph mobile mob cell cellphone landline fax text
        sms whatsapp ring dial reach contact hotline voicemail telefon handy rufnummer téléphone
        tél portable appelez teléfono móvil celular llame""".split(),
}
NON_PII_KEYWORDS = (
    """order invoice receipt ticket tracking isbn version build serial part model item
    sku lot batch code id ref reference total price cost size sizes score scores pages timestamp
    bestellung rechnung artikel commande facture pedido factura""".split()
)


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum of a digit string, a multiple of ten for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    weighted = transform(regexp_extract_all(reverse(digits), lit("."), 0), weight_digit)
    return aggregate(weighted, lit(0), lambda total, value: total + value)


def generate_candidates(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per generator match in ``text``. Rows with equal keys must have equal text.

    The output has the key columns, ``kind``, code point offsets ``start`` and ``end``, byte offsets
    ``byte_start`` and ``byte_end``, the ``certain`` flag and ``features``. Offsets are running sums
    over each text's matches, so only the matches and their immediate context are shuffled.
    """
    indexed_generators = list(enumerate(CANDIDATE_GENERATORS))
    matches = _extract_matches(texts, keys).distinct()
    running_window = Window.partitionBy(*keys, "generator").orderBy("place")
    end = F.sum(expr("gap + length(value)")).over(running_window).cast("int")
    byte_end = (
        F.sum(expr("gap_bytes + octet_length(value)")).over(running_window).cast("int")
    )
    with_offsets = matches.withColumns(
        {
            "end": end,
            "byte_end": byte_end,
            "kind": get(
                lit([generator.kind for generator in CANDIDATE_GENERATORS]), "generator"
            ),
            "digits": regexp_replace("value", "[^0-9]", ""),
        }
    )
    checksum = when(length("digits").between(12, 19), luhn_sum(col("digits")))
    with_luhn_flag = with_offsets.withColumn(
        "passes_luhn", (checksum % 10).eqNullSafe(0)
    )
    when_clauses = " ".join(
        f"WHEN {index} THEN {generator.certain}"
        for index, generator in indexed_generators
    )
    return with_luhn_flag.select(
        *keys,
        "kind",
        expr("end - length(value) AS start"),
        "end",
        expr("byte_end - octet_length(value) AS byte_start"),
        "byte_end",
        expr(f"CASE generator {when_clauses} END AS certain"),
        array(*(feature.cast("double") for feature in _build_feature_columns())).alias(
            "features"
        ),
    )


def _extract_matches(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    def split_on_matches(generator: CandidateGenerator) -> Column:
        sanitized = replace("text", lit(_MARK), lit(_STAND_IN))
        delimited = regexp_replace(sanitized, generator.pattern, f"{_MARK}$0{_MARK}")
        return when(col("text").rlike(generator.clue), split(delimited, _MARK))

    split_texts = texts.select(
        *keys, array(*map(split_on_matches, CANDIDATE_GENERATORS)).alias("searches")
    )
    exploded = split_texts.select(
        *keys, posexplode_outer("searches").alias("generator", "pieces")
    )
    return exploded.filter("size(pieces) > 1").selectExpr(
        *keys,
        "generator",
        f"""inline(transform(sequence(1, size(pieces) - 2, 2), place -> named_struct(
            'place', place,
            'value', pieces[place],
            'gap', length(pieces[place - 1]),
            'gap_bytes', octet_length(pieces[place - 1]),
            'before', lower(right(pieces[place - 1], {_CONTEXT_CHARS})),
            'after', lower(left(pieces[place + 1], {_CONTEXT_CHARS})))))""",
    )


def _build_format_checks() -> dict[str, tuple[Column, Column]]:
    """Return two predicates per kind: whether a value is plausible, and typically formatted."""
    value = col("value")
    n_digits = length("digits")
    is_ipv6 = value.contains("::") | (regexp_count(value, lit(":")) == 7)
    is_obfuscated = value.rlike(r"(?i)[\[({<@]|\bdot\b")
    is_valid_card = col("passes_luhn") & col("digits").rlike(_CARD_ISSUER_FORMAT)
    has_phone_format = value.rlike(_PHONE_FORMAT) & (n_digits > 8)
    return {
        "email": (value.rlike(r"[^A-Za-z0-9][A-Za-z]{2,6}\z"), is_obfuscated),
        "ip": (is_ipv6 | is_obfuscated, value.rlike(_IPV6_START) | is_obfuscated),
        "card": (n_digits.between(12, 19), is_valid_card),
        "phone": (n_digits.between(7, 15) & ~value.rlike(_DATE), has_phone_format),
    }


def _build_feature_columns() -> list[Column]:
    """Build the format and context features of a candidate.

    Features with the same meaning across kinds let the trees generalize to unseen formats.
    """
    value = col("value")
    before = col("before")
    after = col("after")

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def keyword_distance(keywords: Sequence[str]) -> Column:
        """Count characters back to the nearest keyword's start; ``_CONTEXT_CHARS + 1`` if none."""
        distance = length(
            regexp_extract(before, rf"(?Us)^.*\b((?:{'|'.join(keywords)})\b.*)", 1)
        )
        return when(distance > 0, distance).otherwise(_CONTEXT_CHARS + 1)

    def select_by_kind(columns: Mapping[str, Column]) -> Column:
        return coalesce(
            *(when(col("kind") == kind, column) for kind, column in columns.items())
        )

    format_scores = {
        kind: is_plausible.cast("int") + (is_plausible & is_typical).cast("int")
        for kind, (is_plausible, is_typical) in _build_format_checks().items()
    }
    format_features = [
        select_by_kind(format_scores),
        *(col("kind") == kind for kind in KINDS),
        length("digits"),
        *map(
            count_matches,
            ("[0-9]+", r"[05]0(?![0-9])", r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"),
        ),
        length(regexp_extract(reverse(value), "^[0-9]*", 0)),
    ]
    pii_distance = select_by_kind(
        {kind: keyword_distance(keywords) for kind, keywords in PII_KEYWORDS.items()}
    )
    context_features = [
        signum(keyword_distance(NON_PII_KEYWORDS) - pii_distance),
        before.rlike(r"(?:[\p{L}0-9_]|[0-9][./-])\z"),
        after.rlike(r"^(?:[\p{L}0-9_]|[./-][0-9])"),
        before.rlike(r"[$€£#=] ?\z"),
        after.rlike(r"^ ?(?:[$€£%]|(?:eur|usd|kg|km|ms)\b)"),
    ]
    return format_features + context_features
