"""Synthetic annotated sentences for training the span model when no labelled corpus is available.

Each sentence is a real passage with one value injected. The value is generated at random from a
template, so its label and offsets are known. Templates are built combinatorially, so there are
enough to hold entire formats out of training. All values are synthetic.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    length,
    lit,
    pmod,
    regexp_replace,
    row_number,
    size,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from quotelens.functions.frames import create_literal_table
from quotelens.llm.pii_candidates import NON_PII_KEYWORDS, KINDS, PII_KEYWORDS, luhn_sum
from quotelens.llm.tables import text

# Character set for each template placeholder. A trailing "L" is the Luhn check digit, and a
# trailing "W" is a wrong one, so a number meant to be invalid cannot pass the check by chance.
_ALPHABETS = {
    "#": "0123456789",
    "N": "23456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "H": "0123456789abcdef",
}


def _concat_combinations(*choices: tuple[str, ...]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


def _expand_separators(separators: str | tuple[str, ...], *templates: str) -> list[str]:
    return [
        template.replace("|", separator)
        for template in templates
        for separator in separators
    ]


# Hard negatives: a date is not a phone number even after "call", and neither is an unprefixed
# number after "part".
_DATE_TEMPLATES = _expand_separators(
    "-./", "20##|0N|1#", "19##|1#|2#", "1#|0N|20##", "0N|2#|19##", "0N|0N|20##"
)
_BARE_PHONE_TEMPLATES = _expand_separators(" -.", "N##|N##|####")

# Templates that are PII even without a context keyword.
_PII_TEMPLATES = {
    "email": [
        *_concat_combinations(
            ("~~~~.~~~~~", "~~~~~~##", "~~~"),
            (" [at] ", " (at) ", "[at]", "{AT}", " @ "),
            ("~~~~~~ [dot] com", "~~~~~.org", "~~~~(dot)de", "~~~#.~~~~~~.co.uk"),
        ),
        *_concat_combinations(
            ("~~~~~", "~~~_~~~~", "~.~~~~~#"),
            (" at ~~~~~~~ dot net", " AT ~~~~ DOT co DOT uk", " at ~~~ [dot] io"),
        ),
    ],
    "ip": [
        *_concat_combinations(
            ("2HHH:HHH", "2HHH:HHHH:HH", "fe80", "fdHH:HHHH"),
            ("::N", "::HH", "::HHH:HHHH", "::HHHH:HHHH:HHHH:HHHH"),
        ),
        *_concat_combinations(
            ("2HHH:HHH:", "2HHH:HHHH:"),
            ("HHHH:HHHH:HHHH:HHH:HHHH:HHHH", "0:0:H:HH:0:N"),
        ),
        *_expand_separators(
            ("[.]", " dot ", " [dot] ", "(dot)"),
            "1##|N#|#|1##",
            "N#|1##|N|N#",
            "1#|#|#|N",
        ),
        "N#.1##.N#[.]N",
    ],
    "card": _expand_separators(
        (".", "/", " ", "-", ""),
        "4###|####|####|###L",
        "5###|####|####|###L",
        "6###|####|####|###L",
        "3###|######|####L",
    ),
    "phone": [
        *_BARE_PHONE_TEMPLATES,
        *_expand_separators(" -.", "1|N##|N##|####", "(N##) N##|####", "(N##)N##|####"),
        *_expand_separators(
            " -", "0N#|####|####", "0N###|######", "01##|###|####", "0N##|###|###"
        ),
        *_expand_separators(
            " -",
            "(0N#) ####|####",
            "(0N) ####|####",
            "0N#|###|##|##",
            "(N#) 9####|####",
        ),
        *_expand_separators(
            (" ", "/", "-", " / "), "0N#|#######", "0N##|######", "01##|########"
        ),
        *_expand_separators(" .-", "0N|##|##|##|##"),
        *_concat_combinations(
            ("+N# ", "00N# ", "(+N#) "),
            ("N## ### ####", "N# #######", "N## ## ## ##", "N#########"),
        ),
        "+1 (N##) N##-####",
    ],
}

# Templates that are PII only when preceded by a PII keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": _concat_combinations(
        ("~~~~.~~~~~~", "~~~~~#"), (" at ~~~~~~.com (~~~~)", " at ~~~~.org [~~]")
    ),
    "card": _expand_separators(
        (" ", "-", ""), "####|####|####|###W", "####|######|####W"
    ),
    "phone": [
        *_expand_separators(
            " -", "N##|###|###", "N##|####", "N###|####", "N####|#####", "N##|##|##|##"
        ),
        *("N#########", "0N#########", "N########", "1N#########", "01#########"),
    ],
}

# Templates that resemble PII but are not: locations, amounts, times, MAC addresses, versions,
# hashes, dates, ranges, lists, postal codes, overlong numbers and ISBNs.
_NON_PII_TEMPLATES = {
    "email": _concat_combinations(
        ("~~~~", "~~~~~~~#"),
        (" at N.## (~~~)", " @ N#.##", " at ~~~~~~.## (~~~~)", " @ v#.#.#"),
    ),
    "ip": [
        *(
            "1#:3#:4#",
            "N:#:#",
            "0#:1#:2#:3#",
            "1:N:1#",
            "N#:N#:N#",
            "N:1#:5#",
            "dad::add",
            "a::b",
        ),
        *(
            "HH:HH:HH:HH:HH:HH",
            "00:1H:HH:HH:HH:HH",
            "HH:HH:HH:HH",
            "face::feed",
            "ab::cafe::be",
        ),
        *("N.#.9##.N##", "7##.###.###.###", "1#.#.#.4##", "N.3##.###.###"),
    ],
    "card": [
        *("1############", "20##1#2#1#3#4#", "##############W", "#################W"),
        *(
            "1############### 8###############",
            "###-#### 9###############",
            "~H~#############~H",
        ),
        *_expand_separators(
            "/ -", "20##|20##|20##|20##", "N#00|N#00|N000|N#00", "9###|####|####|##"
        ),
    ],
    "phone": [
        *_DATE_TEMPLATES,
        *_expand_separators(
            " .", "N#|###|###", "N|###|###|###", "N##|###|### EUR", "N##|000|000"
        ),
        *_expand_separators(
            " -/", "N#0|N00|1#00", "N00|N50|N000", "1#|N#|N#|N#|N#", "N|1#|N#|1##|N##"
        ),
        *_expand_separators(
            ("-", " - ", " ", "/"), "19##|20##", "N#00|N#00", "20##|20##|20##"
        ),
        *("20##0N1#", "1#########", "~H~########~HH", "HH~##########", "#########~H~H"),
        *(
            "$N#######",
            "N#.######",
            "0.########",
            "N####.##",
            "20##-######",
            "N####-####",
        ),
        *_concat_combinations(
            ("+N ", "+N# ", "+1-"), ("7###############", "############ 1#############")
        ),
        *("978-##########", "978-#-##-######-#", "0-N##-#####-#", "1#.#.#####.###"),
    ],
}

_KEYWORD_SEPARATORS = (" ", ": ", " no. ", " ~~ ", " ~~~ ~~ ", " ~~~~~~ ~~ ", ". ")
_TRAILING_DELIMITERS = (" ", ". ", ", ", "\n", '" ', ") ", "; ")
_PASSAGE_CHARS = 40


def generate_annotated_sentences(
    docs: DataFrame, n_sentences: int, seed: int
) -> DataFrame:
    """Generate ``(doc_id, text, spans, format)`` rows with at most one ``(kind, start, end)`` span.

    Passages come from a seeded sample of at most ``n_sentences`` documents. If ``docs`` is empty,
    each sentence is just the value and the words that introduce it.
    """

    def random_element(options: Column, *salts: Column) -> Column:
        seeded_hash = xxhash64(lit(seed), "id", *salts)
        return get(options, pmod(seeded_hash, size(options)).cast("int"))

    def fill_template(template: Column, salt: str) -> Column:
        def fill_placeholder(char: Column, index: Column) -> Column:
            replacements = (
                when(
                    char == placeholder,
                    random_element(split(lit(alphabet), ""), lit(salt), index),
                )
                for placeholder, alphabet in _ALPHABETS.items()
            )
            return coalesce(*replacements, char)

        return array_join(transform(split(template, ""), fill_placeholder), "")

    def random_literal(options: tuple[str, ...], salt: str) -> Column:
        return random_element(lit(list(options)), lit(salt))

    spark = docs.sparkSession
    cases = [(n, *case) for n, case in enumerate(_build_template_cases())]
    schema = "case_no long, kind string, format string, cues array<string>, is_personal boolean"
    sentences = spark.range(n_sentences).withColumn("case_no", pmod("id", len(cases)))
    sentences = sentences.join(
        broadcast(create_literal_table(spark, cases, schema)), "case_no"
    )
    keyword_prefix = concat(
        random_element(col("cues"), lit("cue")),
        fill_template(random_literal(_KEYWORD_SEPARATORS, "joint"), "lead"),
    )
    passages = broadcast(_sample_passages(docs, n_sentences, seed))
    parts = sentences.join(passages, "id", "left").withColumns(
        {
            "lead": concat_ws("", "opening", keyword_prefix),
            "value": fill_template(col("format"), "value"),
            "tail": concat_ws(
                "", random_literal(_TRAILING_DELIMITERS, "closing"), "ending"
            ),
        }
    )
    padded_digits = concat(regexp_replace("value", "[^0-9]", ""), lit("0"))
    check_digit = pmod(
        col("value").endswith("W").cast("int") - luhn_sum(padded_digits), 10
    )
    value_with_check_digit = regexp_replace(
        "value", lit("[LW]$"), check_digit.cast("string")
    )
    return parts.withColumn("value", value_with_check_digit).selectExpr(
        "id AS doc_id",
        "concat(lead, value, tail) AS text",
        """filter(
            array(struct(kind, length(lead) AS start, length(lead) + length(value) AS end)),
            span -> is_personal) AS spans""",
        "format",
    )


def _sample_passages(docs: DataFrame, n_sentences: int, seed: int) -> DataFrame:
    """Sample an ``opening`` and ``ending`` for each sentence ``id`` at a random offset in a text.

    Digits and at signs are stripped so that passages contain no PII of their own. The scan emits
    only about twice as many passages as needed, regardless of its number of tasks.
    """
    seeded_hash = xxhash64(lit(seed), "text")
    excerpt = substring(
        "text", pmod(seeded_hash, length("text") + 1), 2 * _PASSAGE_CHARS
    )
    excerpts = docs.select(text()).select(
        seeded_hash.alias("draw"), excerpt.alias("excerpt")
    )
    sample_fraction = 2 * n_sentences / max(docs.count(), 1)
    excerpts = excerpts.filter(col("draw") / 2.0**64 + 0.5 <= sample_fraction)
    sample_window = Window.orderBy("draw", "excerpt")
    sampled = (
        excerpts.orderBy("draw", "excerpt")
        .limit(n_sentences)
        .select(
            (row_number().over(sample_window) - 1).alias("first"),
            count("*").over(Window.partitionBy()).alias("step"),
            regexp_replace("excerpt", "[0-9@]", "").alias("excerpt"),
        )
    )
    return sampled.selectExpr(
        f"explode(sequence(first, {n_sentences - 1}L, step)) AS id",
        f"left(excerpt, {_PASSAGE_CHARS}) || ' ' AS opening",
        f"substr(excerpt, {_PASSAGE_CHARS + 1}) AS ending",
    )


def _build_template_cases() -> list[tuple[str, str, tuple[str | None, ...], bool]]:
    """Return ``(kind, template, keywords, is_personal)`` cases. One keyword precedes the value."""
    cases = []
    for kind in KINDS:
        keywords, ambiguous = PII_KEYWORDS[kind], _AMBIGUOUS_TEMPLATES.get(kind, [])
        cases += [(kind, template, (None,), True) for template in _PII_TEMPLATES[kind]]
        cases += [
            (kind, template, keywords, True)
            for template in _PII_TEMPLATES[kind] + ambiguous
        ]
        for template in ambiguous + _NON_PII_TEMPLATES[kind]:
            cases += [
                (kind, template, (None,), False),
                (kind, template, NON_PII_KEYWORDS, False),
            ]
    cases += [
        ("phone", template, PII_KEYWORDS["phone"], False)
        for template in _DATE_TEMPLATES
    ]
    return cases + [
        ("phone", template, NON_PII_KEYWORDS, False)
        for template in _BARE_PHONE_TEMPLATES
    ]
