"""Rule-based licence detection using only built-in Spark functions.

Each text is split into sentences, which are normalised and looked up among the sentences of the
known notices. The resulting sequence of sentence ids is matched against each rule in order.
The sequence is encoded as a string such as ``<4><0><5>``, where 0 is an unknown sentence.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.license_rules import CATEGORIES, LICENSE_RULES, RESERVED, LicenseRule
from smeltery.session import generate_unique_name

# Maximum number of unknown sentences (e.g. clause numbers) between two sentences of a notice.
MAX_GAP = 2

# These regexes behave the same in Java and Python, so notices and documents are treated alike.
_SENTENCE_END = r"[.!?;:][\"')\]]*[ \t\r\n]|\n[ \t\r#*/-]*\n"
# Normalise wording variations that do not change which licence is meant.
_NORMALISATION_RULES = (
    (r" licenc", " licens"),
    (r" (?:the|a|an|version|v)(?= )| v(?=[0-9])", " "),
    (r" +", " "),
    (
        r"^ this (?:work|file|code|library|software|project|document|content) ",
        " this program ",
    ),
    (
        r"^ (?:this program is )?(?:licensed|released|distributed|published|available) under"
        r"(?: terms of)? ",
        " licensed under ",
    ),
    (r"^ neither name of .* nor names of ", " neither name of holder nor names of "),
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Detect the licences declared anywhere in each document's ``text``.

    Adds or replaces ``licenses`` (identifiers in order of appearance), plus ``license`` and
    ``license_category`` for the strictest match, with ties going to the earliest. A rule consumes
    the sentences it matches, so a later rule cannot match part of the same notice. A sentence that
    only mentions a licence does not match.

    Texts that are null, empty or have no notice get no licences and a null ``license``. Rows are
    scanned independently, with no shuffle and no Python on the executors.
    """
    notices = [_split_notice_sentences(rule.notice) for rule in rules]
    known_sentences = list(
        dict.fromkeys(sentence for notice in notices for sentence in notice)
    )
    gap = f"(?:<0>){{0,{max_gap}}}"
    patterns = [
        gap.join(f"<{known_sentences.index(s) + 1}>" for s in notice)
        for notice in notices
    ]
    strictness_order = (RESERVED, *CATEGORIES)

    def lookup(rule_index: Column, values: list) -> Column:
        return F.get(F.lit(values), rule_index)

    def pick_stricter(acc: Column, rule_index: Column) -> Column:
        levels = [strictness_order.index(rule.category) for rule in rules]
        return F.when(lookup(acc, levels) >= lookup(rule_index, levels), acc).otherwise(
            rule_index
        )

    matches_col = f"_{generate_unique_name()}"
    sequence = _sentence_sequence(F.col("text"), known_sentences, rules)
    rule_indices = F.when(
        _may_contain_notice(F.col("text"), notices), _matching_rules(sequence, patterns)
    )
    strictest = F.aggregate(matches_col, F.lit(None).cast("int"), pick_stricter)
    names = [rule.license for rule in rules]
    return (
        docs.withColumn(
            matches_col, F.coalesce(rule_indices, F.array().cast("array<int>"))
        )
        .withColumns(
            {
                "licenses": F.array_distinct(
                    F.transform(matches_col, lambda i: lookup(i, names))
                ),
                "license": lookup(strictest, names),
                "license_category": lookup(
                    strictest, [rule.category for rule in rules]
                ),
            }
        )
        .drop(matches_col)
    )


def _split_notice_sentences(notice: str) -> list[str]:
    """Split a notice into sentences, normalised the same way as in ``_normalise_sentence``."""
    cleaned = (
        re.sub(r"[\W_]+", " ", f" {s.lower()} ")
        for s in re.split(_SENTENCE_END, notice)
    )
    sentences = [
        reduce(lambda s, rule: re.sub(*rule, s), _NORMALISATION_RULES, s)
        for s in cleaned
    ]
    return [sentence for sentence in sentences if sentence.strip()]


def _normalise_sentence(sentence: Column) -> Column:
    """Convert a sentence to lower-case, space-padded words and standardise its wording."""
    padded = F.concat(F.lit(" "), F.lower(sentence), F.lit(" "))
    cleaned = F.regexp_replace(padded, r"[^\p{L}\p{N}]+", " ")
    return reduce(
        lambda text, rule: F.regexp_replace(text, *rule), _NORMALISATION_RULES, cleaned
    )


def _may_contain_notice(text: Column, notices: Sequence[Sequence[str]]) -> Column:
    """Check whether the text contains a notice's longest word. This prefilter rejects most texts.

    Words that normalisation can introduce may be absent from the raw text, so they are never used
    as keywords.
    """
    replacement_words = {
        word for _, repl in _NORMALISATION_RULES for word in repl.split()
    } - {"under"}
    keywords = set()
    for notice in notices:
        words = [
            w
            for w in "".join(notice).split()
            if w not in replacement_words and "licens" not in w
        ]
        if keywords.isdisjoint(words):
            keywords.add(max(words, key=len, default=""))
    return F.exists(
        F.array(F.lower(text)),
        lambda lowered: F.exists(
            F.lit(sorted(keywords)), lambda word: F.contains(lowered, word)
        ),
    )


def _sentence_sequence(
    text: Column, known_sentences: list[str], rules: Sequence[LicenseRule]
) -> Column:
    """Encode a text as a string of sentence ids.

    A newline is treated as line wrapping unless the first word of a notice follows it. If a
    multi-line sentence is not recognised, each of its lines is looked up separately.
    """
    first_words = {rule.notice.split()[0] for rule in rules} | {
        "Released",
        "Distributed",
    }
    notice_boundary = (
        rf"\n(?=[ \t#*/]*(?:{'|'.join(map(re.escape, sorted(first_words)))}))"
    )

    def encode(sentence: Column) -> Column:
        sentence_id = F.array_position(
            F.lit(known_sentences), _normalise_sentence(sentence)
        )
        return F.concat(F.lit("<"), sentence_id.cast("string"), F.lit(">"))

    def encode_with_fallback(sentence: Column) -> Column:
        line_ids = F.array_join(F.transform(F.split(sentence, "\n"), encode), "")
        encoded = F.coalesce(F.nullif(encode(sentence), F.lit("<0>")), line_ids)
        collapsed = F.regexp_replace(encoded, "(?:<0>)++", "<0>")
        return F.when(sentence.contains("\n"), collapsed).otherwise(encode(sentence))

    sentences = F.split(text, f"{_SENTENCE_END}|{notice_boundary}")
    sentences_with_words = F.filter(
        sentences, lambda sentence: sentence.rlike(r"[\p{L}\p{N}]")
    )
    return F.array_join(F.transform(sentences_with_words, encode_with_fallback), "")


def _matching_rules(sequence: Column, patterns: list[str]) -> Column:
    """Return the indices of the matching rules, in order of appearance in the text."""

    def apply_rule(acc: Column, rule_index: Column) -> Column:
        marker = F.concat(F.lit("["), rule_index.cast("string"), F.lit("]"))
        pattern = F.get(F.lit(patterns), rule_index)
        prefix = F.concat(F.substring_index(pattern, ">", 1), F.lit(">"))
        return F.when(
            acc.contains(prefix), F.regexp_replace(acc, pattern, marker)
        ).otherwise(acc)

    marked = F.aggregate(F.lit(list(range(len(patterns)))), sequence, apply_rule)
    return F.regexp_extract_all(marked, F.lit(r"\[(\d+)\]")).cast("array<int>")
