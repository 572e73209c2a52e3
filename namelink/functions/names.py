"""Column expressions that clean company names into match keys.

Two keys are offered:

* the **compat** key reproduces the established cleaning exactly: lower-case,
  delete fifteen unanchored regular expressions in a fixed order (their dots
  are wildcards, so ``telecom`` loses ``ecom``), then delete punctuation and
  spaces.  Use it when results must agree with existing matches.
* the **token** key does what that cleaning intends: web suffixes and legal
  forms are removed only as whole words, ``and`` is dropped, and the first word
  is always kept.  Recommended for new work.

Every function returns a Column, so the cleaning runs inside Spark's generated
code with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compat cleaning: Java regular expressions deleted, each over the previous
# result, in this order, from the lower-cased name.  Dots match any character
# and nothing is anchored; the order matters (' company' before '.com').
COMPANY_WORD_PATTERN = " company"
WEB_SUFFIX_PATTERNS = [".com", ".net", ".org"]
LEGAL_SUFFIX_PATTERNS = [" corporation", " corp", " co.", " incorporated", " inc", " llc",
                         " ltd", " limited", " lp", " l.p", " llp"]
COMPAT_PATTERNS = [COMPANY_WORD_PATTERN, *WEB_SUFFIX_PATTERNS, *LEGAL_SUFFIX_PATTERNS]

# Punctuation deleted from raw names (20 characters).
PUNCTUATION_CHARS = "!@#$%^&*()_+/<>:;'.,"
# Characters deleted in the last compat step: the punctuation, the double quote and the space.
SQUASH_CHARS = PUNCTUATION_CHARS + '" '

# Token key: words dropped when they are not the first word of a name.
TOKEN_STOP_WORDS = ["company", "corporation", "corp", "co", "incorporated", "inc", "llc",
                    "ltd", "limited", "lp", "llp", "and"]
# A web suffix as a whole word: a dot, com/net/org, then a space, comma, dot or the end.
TOKEN_WEB_SUFFIX = r"\.(com|net|org)([ ,.]|\z)"
# Token separators: runs of ASCII whitespace and the punctuation set.
TOKEN_SEPARATORS = "[ \\t\\n\\x0B\\f\\r!@#$%^&*()_+/<>:;',\"]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c) -> Column:
    """Unicode, locale-independent lower case."""
    return F.lower(_col(c))


def remove_pattern(c, pattern: str) -> Column:
    """Delete every non-overlapping match of a Java regular expression."""
    return F.regexp_replace(_col(c), pattern, "")


def remove_chars(c, chars: str) -> Column:
    """Delete every occurrence of each character of ``chars``."""
    return F.translate(_col(c), chars, "")


def _remove_patterns(c: Column, patterns) -> Column:
    """Delete each pattern in turn.  One without a dot is plain text, which is found much faster
    without a regular expression."""
    for pattern in patterns:
        c = F.regexp_replace(c, pattern, "") if "." in pattern else F.replace(c, F.lit(pattern), F.lit(""))
    return c


def strip_company_word(c) -> Column:
    """Lower-case and delete every ' company'."""
    return _remove_patterns(lowercase(c), [COMPANY_WORD_PATTERN])


def strip_web_suffixes(c) -> Column:
    """Lower-case and delete the web-suffix patterns in order."""
    return _remove_patterns(lowercase(c), WEB_SUFFIX_PATTERNS)


def strip_legal_suffixes(c) -> Column:
    """Lower-case and delete the eleven legal-form patterns in order."""
    return _remove_patterns(lowercase(c), LEGAL_SUFFIX_PATTERNS)


def squash(c) -> Column:
    """Lower-case and delete punctuation, the double quote and spaces."""
    return remove_chars(lowercase(c), SQUASH_CHARS)


def compat_key(c) -> Column:
    """The compat match key.  Null gives null; the key may be ''."""
    return remove_chars(_remove_patterns(lowercase(c), COMPAT_PATTERNS), SQUASH_CHARS)


def compat_keys_without(c) -> Column:
    """Compat keys as an array: the whole key, then the key without each of its rules in turn.  The last
    rule is the deletion of punctuation and spaces."""
    def key(skipped: Column) -> Column:
        name = lowercase(c)
        for i, pattern in enumerate(COMPAT_PATTERNS, 1):
            # The left-out rule's pattern becomes one that matches nothing.
            name = F.regexp_replace(name, F.when(skipped == i, F.lit("(?!)")).otherwise(F.lit(pattern)), F.lit(""))
        last = F.when(skipped == len(COMPAT_PATTERNS) + 1, F.lit("")).otherwise(F.lit(SQUASH_CHARS))
        return F.call_function("translate", name, last, F.lit(""))

    return F.transform(F.sequence(F.lit(0), F.lit(len(COMPAT_PATTERNS) + 1)), key)


def name_tokens(c) -> Column:
    """The tokens that make up the token key: the first one, and later ones that are no stop words."""
    text = F.regexp_replace(lowercase(c), TOKEN_WEB_SUFFIX, " ")
    text = F.translate(text, ".", "")
    tokens = F.filter(F.split(text, TOKEN_SEPARATORS), lambda t: t != "")
    stop = F.array(*[F.lit(w) for w in TOKEN_STOP_WORDS])
    return F.filter(tokens, lambda t, i: (i == 0) | ~F.array_contains(stop, t))


def token_key(c) -> Column:
    """The whole-word token match key.  Null, empty or punctuation-only names give null."""
    return F.nullif(F.array_join(name_tokens(c), ""), F.lit(""))


def with_fired_rules(df, name: str, out: str):
    """Add ``out``: the compat patterns that changed ``name``, in rule order.

    Each rule's result is its own projection; Catalyst keeps them apart because
    each is read twice (by the next rule and by the comparison), so every rule
    runs once per row."""
    steps = [f"_{out}_{i}" for i in range(len(COMPAT_PATTERNS) + 1)]
    df = df.withColumn(steps[0], lowercase(name))
    for i, pattern in enumerate(COMPAT_PATTERNS):
        df = df.withColumn(steps[i + 1], F.regexp_replace(F.col(steps[i]), pattern, ""))
    fired = [F.when(F.col(steps[i + 1]) != F.col(steps[i]), F.lit(p))
             for i, p in enumerate(COMPAT_PATTERNS)]
    return df.withColumn(out, F.array_compact(F.array(*fired))).drop(*steps)


# DuckDB text of the compat key, used by the SQL statements that check the
# Spark jobs.  ``{name}`` is the column to clean.
COMPAT_KEY_SQL = (
    "translate("
    + "".join("regexp_replace(" for _ in COMPAT_PATTERNS)
    + "lower({name})"
    + "".join(", '" + p + "', '', 'g')" for p in COMPAT_PATTERNS)
    + ", '!@#$%^&*()_+/<>:;''.,\" ', '')"
)

# DuckDB text of the tokens of the token key, and of the key.
NAME_TOKENS_SQL = (
    "list_filter("
    "list_filter(regexp_split_to_array(replace(regexp_replace(lower({name}), "
    "'\\.(com|net|org)([ ,.]|$)', ' ', 'g'), '.', ''), "
    "'[ \\t\\n\\x0B\\f\\r!@#$%^&*()_+/<>:;'',\"]+'), lambda t: t <> ''), "
    "lambda t, i: i = 1 OR NOT list_contains(['company', 'corporation', 'corp', 'co', "
    "'incorporated', 'inc', 'llc', 'ltd', 'limited', 'lp', 'llp', 'and'], t))"
)
TOKEN_KEY_SQL = f"nullif(array_to_string({NAME_TOKENS_SQL}, ''), '')"
