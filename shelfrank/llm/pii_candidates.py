"""Spans that may be personal data, and the features that describe them. Built from SQL functions only."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.llm.expressions import let, running_sum

# Spans that start together are ordered as their kinds are here.
KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "birthdate")

_CONTEXT_CHARS = 32


def digits_sql(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def luhn_sum_sql(digits: str) -> str:
    weigh = "(digit, i) -> if(i % 2 = 0, int(digit), int(digit) * 2 - if(digit > '4', 9, 0))"
    return f"aggregate(transform(regexp_extract_all(reverse({digits}), '.', 0), {weigh}), 0, (sum, x) -> sum + x)"


def iban_remainder_sql(value: str) -> str:
    """The account number modulo 97, with its first four signs moved to the end; 1 if it is valid."""
    signs = f"regexp_extract_all(concat(substr({value}, 5), left({value}, 4)), '[0-9A-Z]', 0)"
    return f"aggregate({signs}, 0, (rest, sign) -> (rest * if(sign < 'A', 10, 100) + int(conv(sign, 36, 10))) % 97)"


class CandidateGenerator(NamedTuple):
    """``pattern`` is searched only in texts that show the cheaper ``hint``, as every text with a match must."""

    kind: str
    hint: str
    pattern: str


_OBFUSCATED_DOMAIN = r"[\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}+){1,4}"

# Quantifiers are possessive or bounded and matches start at the edge of a run, so time stays linear.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]"),
)
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        "spelled_out",
        r"(?<![\w.])[\w.]{1,64}+(?: ?[\[(]at[\])] ?| at )" + _OBFUSCATED_DOMAIN,
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"(?<!\w)\d{4}(?:(?:[ .-]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5}|\d{9})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![\w.+-])(?:\+?\d{1,3}[ .-])??(?:\(\d{2,5}\)[ .-]?|\d{2,5}[ ./-]?)\d{3,4}[ .-]?\d{3,4}(?!\w|[.-]\d)",
    ),
    CandidateGenerator("phone", "digit", r"(?<!\w)0\d(?:[ .]\d\d){4}(?!\w)"),
    CandidateGenerator("ssn", "digit", r"(?<![\w-])\d{3}[ -]?\d\d[ -]?\d{4}(?![\w-])"),
    CandidateGenerator(
        "iban",
        "digit",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", "digit", r"(?<![\w-])(?=[A-Za-z_-]{0,40}+\d)[\w-]{20,}+"
    ),
    CandidateGenerator(
        "birthdate",
        "digit",
        r"(?<![\w./-])(?:\d\d?[./]\d\d?[./]\d{4}|\d{4}-\d\d-\d\d)(?!\w)",
    ),
)

# Words that announce each kind, and words that announce a number of no personal interest.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach|correo|courriel",
    "ip": "ip|ipv6|host|client|address|server",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|contact|tél",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "token|key|secret|password|passwd|bearer|auth",
    "birthdate": "born|birth|dob|geboren|naissance|nacimiento",
}
NON_PII_KEYWORDS = "order|invoice|isbn|serial|part|sku|version|commit|checksum|sha|tracking|ticket|total|population"

_DIGITS_SQL = digits_sql("span.value")
_LUHN_CHECK_SQL = f"{luhn_sum_sql(_DIGITS_SQL)} % 10 = 0"

# SQL over ``span``: whether a match of a strict generator is well-formed.
IS_VALID_SQL = f"""CASE span.kind
    WHEN 'ip' THEN forall(split(span.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))
    WHEN 'card' THEN length({_DIGITS_SQL}) BETWEEN 14 AND 19 AND {_LUHN_CHECK_SQL}
    WHEN 'phone' THEN length({_DIGITS_SQL}) BETWEEN 10 AND 15
    ELSE true END"""


def _preceded_by_sql(cues: str) -> str:
    return f"span.before RLIKE '(?i)(?<![a-z])(?:{cues})'"


# SQL over ``span``, a struct of ``kind, start, end, value, before, after``.
FEATURES = {
    **{f"is_{kind}": f"span.kind = '{kind}'" for kind in KINDS},
    "length": "length(span.value)",
    "digits": f"length({_DIGITS_SQL})",
    "capitals": "regexp_count(span.value, '[A-Z]')",
    "small_letters": "regexp_count(span.value, '[a-z]')",
    "spaces": "regexp_count(span.value, ' ')",
    "hyphens": "regexp_count(span.value, '-')",
    "colons": "regexp_count(span.value, ':')",
    "last_group": "length(regexp_extract(right(span.value, 20), '[0-9]*$', 0))",
    "brackets": r"span.value RLIKE r'[(\[]| dot |::'",
    "dialling_prefix": "span.value RLIKE '^[+0]'",
    "key_prefix": "span.value RLIKE '^(?:[a-z]{2,4}[_-]|AKIA)'",
    "checksum": f"CASE span.kind WHEN 'card' THEN {_LUHN_CHECK_SQL} WHEN 'iban' THEN {iban_remainder_sql('span.value')} = 1"
    " ELSE false END",
    "own_cue": f"CASE span.kind {' '.join(f'WHEN {kind!r} THEN {_preceded_by_sql(c)}' for kind, c in CONTEXT_KEYWORDS.items())} END",
    "other_cue": _preceded_by_sql(NON_PII_KEYWORDS),
    "assigned": """span.before RLIKE '[=:] *["]?$'""",
    "amid_digits": "span.before RLIKE '[0-9][ .,-]$' OR span.after RLIKE '^[ .,-][0-9]'",
    "is_amount": "span.before RLIKE '[$€£] ?$' OR span.after RLIKE '(?i)^ ?(?:[%€]|(?:usd|eur|km|bytes)(?![a-z]))'",
}
FEATURE_VECTOR = (
    f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
)


def find_candidate_spans(
    text: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    """All generators' matches as spans, which may overlap. Offsets count code points from 0."""
    hints = {
        "digit": text.rlike("[0-9]"),
        "at_sign": text.contains("@"),
        "spelled_out": text.rlike(r"at(?:[\])] ?| )" + _OBFUSCATED_DOMAIN),
    }
    needed = F.struct(
        *(
            hint.alias(name)
            for name, hint in hints.items()
            if name in {g.hint for g in generators}
        )
    )

    def search(shown: Column) -> Column:
        return F.flatten(
            F.array_compact(
                F.array(
                    *(
                        F.when(shown[g.hint], _find_match_spans(text, g))
                        for g in generators
                    )
                )
            )
        )

    return let(needed, search)


def _find_match_spans(text: Column, generator: CandidateGenerator) -> Column:
    """A regular expression gives no offsets, so they are summed from the matches and the gaps between."""

    def spans(values: Column, gaps: Column) -> Column:
        ends = running_sum(
            F.transform(
                values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
            )
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(F.get(values, i))).alias("start"),
                end.alias("end"),
                F.get(values, i).alias("value"),
                F.right(F.get(gaps, i), F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split(text, generator.pattern), lambda gaps: spans(values, gaps)),
        )

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), with_gaps)
