"""Text primitives.

All column functions use built-in expressions and run in time linear in the input length. All except
``unaccent`` and ``replace_phrases`` reference their input once, so nesting them does not re-evaluate it.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"
_COMBINING_ACCENTS = r"[\u0300-\u036f]+"
_CONTROL_AND_SPACE_CHARS = "".join(map(chr, range(0x21)))
_LINE_BREAK_REPLACEMENTS = (("\r", " "), ("\n", " "))
_NON_ANCHOR_TAG_PATTERN = r"<(?!/?a[>\s])[^>\n\r\u0085\u2028\u2029]*+"


def unaccent(text: Text) -> Column:
    """Lowercase text and strip accents, whether composed or decomposed.

    Spark has no Unicode normalisation function, but it ships ICU, whose decomposition covers every
    script and runs inside the executor's JVM.
    """
    decomposed = F.java_method(
        F.lit(_ICU_NORMALIZER), F.lit("decompose"), text, F.lit(False)
    )
    return F.lower(
        F.regexp_replace(F.when(F.isnotnull(text), decomposed), _COMBINING_ACCENTS, "")
    )


def fold(text: Text) -> Column:
    """Lowercase text, strip accents and replace line breaks with spaces."""
    return rewrite(unaccent(text), _LINE_BREAK_REPLACEMENTS)


def rewrite(text: Text, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply ``(old, new)`` replacements in order, ignoring word boundaries."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def replace_phrases(text: Text, rules: Mapping[str, str]) -> Column:
    """Replace phrases at word boundaries in a single pass, preferring the longest match.

    Replacing a phrase with the empty string also removes the preceding space.
    """
    if not rules:
        return text
    phrases = sorted(rules, key=lambda phrase: (-len(phrase), phrase))
    alternation = "|".join(
        rf"{'' if rules[phrase] else ' ?'}(?<!\p{{L}})\Q{phrase}\E"
        for phrase in phrases
    )
    pattern = rf"(?:{alternation})(?!\p{{L}})"
    replacement_map = F.create_map(
        *(F.lit(part) for rule in rules.items() for part in rule)
    )
    parts = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda prefix, phrase: F.concat_ws(
            "", prefix, replacement_map[F.ltrim(phrase)]
        ),
    )
    return F.array_join(parts, "")


def remove_patterns(text: Text, patterns: Sequence[str]) -> Column:
    """Remove the matches of all patterns in a single pass, so a removal cannot create a new match.

    Each pattern must start with a literal character or a character class. A lookahead on those
    skips the full alternation at most positions, which halves the runtime.
    """
    first_chars = sorted(
        {re.match(r"\[.*?\]|.", pattern)[0].strip("[]") for pattern in patterns}
    )
    return F.regexp_replace(
        text, f"(?s)(?=[{''.join(first_chars)}])(?:{'|'.join(patterns)})", ""
    )


def trim(text: Text) -> Column:
    """Remove spaces and control characters from both ends."""
    return F.btrim(text, F.lit(_CONTROL_AND_SPACE_CHARS))


def extract_last_segment(text: Text) -> Column:
    """Return the last non-empty segment delimited by ", ", or the empty string if there is none."""
    without_trailing_separators = F.regexp_extract(text, r"(?s)\A.*(?<!, |,(?= ))", 0)
    return F.substring_index(without_trailing_separators, ", ", -1)


def build_before_last_pattern(marker: str, if_any_of: Sequence[str] = ()) -> str:
    """Build a regex that captures the text before the last ``marker``.

    If ``if_any_of`` is given, the regex only matches text containing one of those phrases.
    """
    prefix = commonprefix(if_any_of)
    suffixes = "|".join(re.escape(phrase.removeprefix(prefix)) for phrase in if_any_of)
    lookahead = f"(?=.*{re.escape(prefix)}(?:{suffixes}))" if if_any_of else ""
    return f"{lookahead}(.*){re.escape(marker)}"


def build_last_bracket_pattern() -> str:
    """Build a regex that captures the text in the last parentheses, or nothing if they are unclosed."""
    return r".*\((?:(.*)\))?"


def extract_first_match(text: Text, *patterns: str) -> Column:
    """Return the capture group of the first matching pattern, or the unchanged text if none matches."""
    group_refs = "".join(f"${i + 1}" for i in range(len(patterns)))
    return F.regexp_replace(text, rf"(?s)\A(?:{'|'.join(patterns)}).*", group_refs)


def words(text: Text) -> Column:
    """Tokenise text into runs of lowercase ASCII letters and digits, preserving order."""
    return F.regexp_extract_all(text, F.lit("[a-z0-9]+"), 0)


def to_word_set(text: Text) -> Column:
    """Return the distinct words as a sorted array."""
    return F.sort_array(F.array_distinct(words(text)))


def trigrams(text: Text) -> Column:
    """Return the distinct trigrams of code points, including spaces."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def jaccard_similarity(left: Text, right: Text) -> Column:
    """Compute the Jaccard similarity of two arrays of distinct elements; null if both are empty."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )


def strip_html(html: Text) -> Column:
    """Strip HTML tags for display, except anchors and tags that span multiple lines.

    An unclosed ``<`` is matched to the end of its line and restored, so a line with many of them
    is scanned only once. Null input returns the empty string.
    """
    stripped = F.regexp_replace(
        html, f"{_NON_ANCHOR_TAG_PATTERN}>|({_NON_ANCHOR_TAG_PATTERN})", "$1"
    )
    return F.coalesce(trim(stripped), F.lit(""))
