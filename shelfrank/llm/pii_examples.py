"""Default training set for the PII model, for teams that have no annotated data yet.

All values are synthetic and generated from templates; none come from real people.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    digits_sql,
    iban_remainder_sql,
    luhn_sum_sql,
)

# Format placeholders: # is a digit, ~ a hex digit, ^ an uppercase letter, ? a lowercase letter and * any of these.
# A trailing ! is a Luhn check digit, and %% stands for the IBAN check digits.
_ALPHABETS = {
    "#": "0123456789",
    "~": "0123456789abcdef",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "*": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}

# Formats that count as PII unless a keyword such as "order" indicates otherwise.
_DISTINCTIVE_FORMATS = {
    "email": (
        "????? [at] ?????? [dot] com",
        "???.????(at)?????.org",
        "?????? at ????? dot net",
    ),
    "ip": (
        "2001:db8:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "2001:db8::~~~~:~~~",
        "fe80::~~~~:~~~~:~~~~:~~~~",
    ),
    "card": (
        "4##############!",
        "###############!",
        "5### #### #### ###!",
        "4###.####.####.###!",
        "37## ###### ####!",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "+1 (###) ###-####",
        "+## ## #### ####",
        "0## #### ####",
        "0###/#######",
        "0# ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE%% #### #### #### #### ##",
        "GB%%^^^^##############",
        "FR%% #### #### #### #### #### ###",
    ),
    "secret": ("sk-#" + "*" * 31, "ghp_****#" + "*" * 31, "AKIA^^^#^^^^#^^^^^^^"),
}

# Formats that count as PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_FORMATS = {
    "card": ("4###########!", "#### #### #### ####"),
    "phone": ("##########", "### ### ####", "### ### ###"),
    "ssn": ("#########", "### ## ####"),
    "secret": ("~" * 31 + "#", "#" + "~" * 39, "#" + "*" * 23),
    "birthdate": ("1#/0#/19##", "19##-0#-1#", "2#.0#.19##"),
}

# Hard negatives: formats that only resemble PII.
_NON_PII_FORMATS = (
    "1#:3#:2#",
    "0#:1#:4#:2#",
    "$ ### ### ###",
    "########## bytes",
    "978##########",
    "20##-20##",
    "^^##^^^^########^^^^",
    "~~~~~~~#-~~~~-4~~~-a~~~-~~~~~~~~~~~~",
    "??????-????????-????-20##",
    "?????? at ???????.com or the dot above",
)

_KEYWORD_SEPARATORS = (" ", ": ", " is ", " number ", ' = "')


def generate_annotated_examples(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate ``text, spans`` rows: short sentences with one value each, annotated with ``kind, start, end`` if PII."""
    cases = [("", [""], fmt) for fmt in _NON_PII_FORMATS]
    for formats_by_kind, is_distinctive in (
        (_DISTINCTIVE_FORMATS, True),
        (_AMBIGUOUS_FORMATS, False),
    ):
        for kind, formats in formats_by_kind.items():
            for fmt in formats:
                cases += [
                    (kind, CONTEXT_KEYWORDS[kind].split("|"), fmt),
                    (kind if is_distinctive else "", [""], fmt),
                ]
                if not is_distinctive or kind in ("phone", "ssn"):
                    cases.append(("", NON_PII_KEYWORDS.split("|"), fmt))
    kinds, keywords, formats = zip(
        *((kind, "|".join(words), fmt) for kind, words, fmt in cases)
    )

    def fill_template_sql(template: str) -> str:
        when_clauses = " ".join(
            f"WHEN '{placeholder}' THEN substr('{alphabet}', int(pmod(xxhash64(id, i, {template}), {len(alphabet)})) + 1, 1)"
            for placeholder, alphabet in _ALPHABETS.items()
        )
        return f"array_join(transform(split({template}, ''), (sign, i) -> CASE sign {when_clauses} ELSE sign END), '')"

    case_index = (F.col("id") % len(cases)).cast("int")
    luhn_sum = luhn_sum_sql(digits_sql("replace(value, '!', '0')"))
    remainder = iban_remainder_sql("replace(value, '%%', '00')")
    return (
        spark.range(count)
        .select(
            "id",
            F.get(F.lit(list(kinds)), case_index).alias("kind"),
            F.split(F.get(F.lit(list(keywords)), case_index), "[|]").alias("cues"),
            F.get(F.lit(list(formats)), case_index).alias("form"),
            F.get(
                F.lit(list(_KEYWORD_SEPARATORS)),
                F.pmod(F.hash("id"), F.lit(len(_KEYWORD_SEPARATORS))),
            ).alias("ending"),
        )
        .withColumn("value", F.expr(fill_template_sql("form")))
        .withColumn(
            "value", F.expr(f"replace(value, '!', string(pmod(-{luhn_sum}, 10)))")
        )
        .withColumn(
            "value",
            F.expr(f"replace(value, '%%', lpad(string(98 - {remainder}), 2, '0'))"),
        )
        .withColumn("cue", F.expr("cues[int(pmod(xxhash64(id), size(cues)))]"))
        .withColumn(
            "lead",
            F.expr(
                f"""concat(rtrim(concat({fill_template_sql("'^???? ?? ????? '")}, cue)), ending)"""
            ),
        )
        .selectExpr(
            f"""concat(lead, value, if(id % 7 = 0, ' 12', ''), {fill_template_sql("' ??? ??????.'")}) AS text""",
            """filter(
                array(struct(kind, bigint(length(lead)) AS start, bigint(length(lead) + length(value)) AS end)),
                span -> span.kind <> '') AS spans""",
        )
    )
