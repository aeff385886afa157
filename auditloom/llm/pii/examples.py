"""Synthetic labelled sentences for training when no annotated data is available.

Random values in common PII formats, along with hard negatives, are embedded in positive, neutral
or negative contexts. No real personal data is used.
"""

from string import ascii_letters, ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    inline,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    split,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from auditloom.functions.columns import array_literal, case_when
from auditloom.llm.pii.candidates import CUES, NEGATIVE_CUES, UNITS
from auditloom.llm.pii.expressions import luhn_remainder

# Character set for each placeholder. "?" is a valid Luhn check digit and "!" an invalid one.
_ALPHABETS = {
    "#": digits,
    "%": digits[2:],
    "~": ascii_lowercase,
    "^": digits + "abcdef",
    "*": digits + ascii_letters,
}

# Context levels, ordered by how strongly they indicate PII: negative, neutral and positive.
# _NEVER marks formats that are not PII in any context.
_ELSEWHERE, _SILENT, _ANNOUNCED, _NEVER = range(4)

# Value templates, keyed by kind and the minimum context level at which they are labelled as PII.
_FORMATS = {
    ("email", _ELSEWHERE): (
        "~~~~~ [at] ~~~~~~ [dot] com|~~~.~~~~(at)~~~~(dot)org|~~~~## at ~~~~~ dot net|"
        "~~~~[at]~~~~~.de|~~~ at ~~~~~~~ dot co dot uk|~~~~ at ~~~~~~~ dot com"
    ),
    (
        "email",
        _ANNOUNCED,
    ): "~~~~~ at ~~~~~~.com|~~~ at ~~~.~~~~~.org|~~~~ @ ~~~~~~~.net",
    ("ip", _ELSEWHERE): (
        "2001:db8:^^^^:^^^^:^^^^:^^^:^^^^:^^^^|2001:db8::^^^^|fe80::^^^^:^^^^:^^^^:^^^^|"
        "2001:db8:^^::^"
    ),
    ("ip", _NEVER): "1#:3#:4#|#:2#:1#|^^::^^^|1#:2#:3#:##",
    ("card", _SILENT): (
        "4##############?|%##############?|5###.####.####.###?|4### #### #### ###?|"
        "5###-####-####-###?|37## ###### ####?"
    ),
    (
        "card",
        _ANNOUNCED,
    ): "4###########?|%##############!|5### #### #### ###!|4###-####-####-###!",
    ("card", _NEVER): "1###########!|1#################!",
    ("phone", _SILENT): (
        "(%##) %##-####|(%##)%##-####|%##-%##-####|%##.%##.####|1-8##-%##-####|+%# ### ####|"
        "0% ## ## ## ##|0%## ### ####|0%# #### ####|(0%#) ######"
    ),
    (
        "phone",
        _ANNOUNCED,
    ): "%##-####|%#########|%#######|0%##/#######|%## ### ###|%## ### ####",
    ("phone", _NEVER): (
        "20##-0%-1#|1#.0%.19##|0%/2#/20##|20##-0%-2# 1#|19##-20##|(19##-19##)|%.###.###|% ### ###|"
        "%.######|0.#######|%##.#####|978-#-###-#####-#|%.#.####.###|"
        "%# %# %# %# %#|% % % % % % % %|"
        "%##.%##.%#.%##|%##.%##.%##.%##|%#.%.%##.%#|%####-####|%##-%#-####-%#|%###-%##-%##-####"
    ),
    ("national_id", _SILENT): "%##-%#-####|0##-%#-####",
    ("national_id", _ANNOUNCED): "%## %# ####",
    ("secret", _ELSEWHERE): f"ghp_#{'*' * 35}|sk-#{'*' * 31}|AKIA#{'*' * 15}",
    ("secret", _ANNOUNCED): f"{'^' * 32}|{'^' * 40}|{'^' * 64}|#{'*' * 23}|#{'*' * 39}",
    (
        "secret",
        _NEVER,
    ): "~~~~-~~~~~-~~~-20##-~~~~~~|~~~/~~~~~/~~~~#/~~~~~~~~|~~~~~_~~~~~~_~~~~~~~#",
}
_CUE_SEPARATORS = (" ", ": ", " is ", " number ", " me on ", "=", ' = "', " ~~~~ ")
_NEUTRAL_PREFIXES = (
    "",
    "~~~ ~~~~~ ",
    "~~~~~~, ",
    "~~~~. ",
    "~~~~~: ",
    '~~~~ = "',
    "~~~~ | ",
)
_SUFFIXES = ("", ".", ", ~~~", " ~~~~ ~~", '" ~~~', "!! ~~", "\n~~~~")


def generate_synthetic_examples(
    spark: SparkSession, n_texts: int = 12_000
) -> DataFrame:
    """Generate rows with a ``text`` sentence and a ``spans`` array of at most one PII span."""
    formats = [
        {"kind": kind, "needs": min_context, "layout": template}
        for (kind, min_context), templates in _FORMATS.items()
        for template in templates.split("|")
    ]
    sampled_format = _choose_element(
        array_literal(formats, "struct<kind:string,needs:int,layout:string>"), "format"
    )
    df = spark.range(n_texts, numPartitions=2).select(
        "id", inline(array(sampled_format))
    )

    context = pmod(xxhash64("id", lit("context")), _NEVER)
    cue = case_when(
        (col("kind") == kind, _choose_literal(cues, "cue"))
        for kind, cues in CUES.items()
    )
    has_unit = (context == _ELSEWHERE) & (col("id") % 4 == 0)
    prefix = (
        when(
            (context == _SILENT) | has_unit, _choose_literal(_NEUTRAL_PREFIXES, "lead")
        )
        .when(
            context == _ANNOUNCED, concat(cue, _choose_literal(_CUE_SEPARATORS, "link"))
        )
        .otherwise(
            concat(
                _choose_literal(NEGATIVE_CUES, "cue"),
                _choose_literal(_CUE_SEPARATORS, "link"),
            )
        )
    )
    unit = concat(lit(" "), _choose_literal(UNITS, "unit"))
    suffix = when(has_unit, unit).otherwise(_choose_literal(_SUFFIXES, "ending"))
    parts = {"lead": prefix, "value": col("layout"), "ending": suffix}
    df = df.withColumns(
        {name: _fill_template(template, name) for name, template in parts.items()}
    )

    check_digit = 10 - luhn_remainder(translate("value", "?!", "00"))
    check_digit += when(col("value").endswith("!"), 1 + col("id") % 9).otherwise(0)
    value = regexp_replace("value", lit("[?!]"), (check_digit % 10).cast("string"))
    span = expr(
        "struct(length(lead) AS start, length(lead) + length(value) AS end, kind)"
    )
    spans = array_compact(array(when(context >= col("needs"), span)))
    return df.select(
        concat("lead", value, "ending").alias("text"), spans.alias("spans")
    )


def _fill_template(template: Column, salt: str) -> Column:
    """Replace each placeholder in the template with a random character from its alphabet."""

    def sample_char(symbol: Column, idx: Column) -> Column:
        alphabet = case_when(
            (symbol == key, chars) for key, chars in _ALPHABETS.items()
        )
        offset = pmod(xxhash64("id", lit(salt), idx), length(alphabet)).cast("int")
        return coalesce(substring(alphabet, offset + 1, 1), symbol)

    return array_join(transform(split(template, ""), sample_char), "")


def _choose_literal(options: tuple[str, ...], salt: str) -> Column:
    return _choose_element(array_literal(options, "string"), salt)


def _choose_element(options: Column, salt: str) -> Column:
    """Select an element by hashing the row id. Different salts give independent choices."""
    return options[pmod(xxhash64("id", lit(salt)), size(options))]
