"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010).

Each text is split into sentences. Those with a legal keyword are normalised and mapped to the
identifiers of known licence sentences. Ordered rules are then matched against the identifier
sequence. Everything runs as column expressions in a single scan, and texts without keywords skip
all work after the keyword check.
"""

import json
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from swipelake.llm import license_catalog as catalog
from swipelake.llm.license_catalog import LicenseRule
from swipelake.operators.common import with_column_once

# Identifiers for an unrecognised legal sentence and for one that only mentions a licence.
UNKNOWN, MENTION = "UNKNOWN", "MENTION"

# Identifiers allowed in a licence body without counting as a separate grant or reservation.
_BODY = f"(?:<(?:NOTICE_[^>]*+|OR_LATER|COPYRIGHT|AS_IS|NO_LIABILITY|{MENTION}|{UNKNOWN})>)*+"

# Lines often wrap mid-sentence, so only punctuation or a blank line ends a sentence.
_SENTENCE_END = r"(?<!\bv|\bver|\binc|\bltd|\bco)[.!?][\"')\]]?\s|\n[ \t\r*#/;-]*+\n"
_DENIAL = r"\b(?:not|never|no longer) (?:be )?(?:licensed|released|covered|under) .*?(?= but |$)"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, detected ``licenses``, and effective ``license`` and ``category``.

    ``licenses`` is in order of appearance. The effective licence is the most restrictive, with ties
    going to the first. ``sentences`` lists the recognised identifiers, and ``unmatched`` lists
    those that no rule consumed. If no licence is detected, the category is ``unknown`` when there
    are unmatched sentences and ``none`` otherwise.

    Null and empty texts get empty lists and the category ``none``. Rows with null or duplicate ids
    each get a result. Empty input produces an empty result, and other columns are ignored.
    """
    patterns, rules = _build_patterns_and_rules()
    lowercased = docs.select("doc_id", lower("text").alias("text"))
    candidates = F.filter(split("text", _SENTENCE_END), _has_cue)
    identifiers = flatten(
        transform(candidates, lambda sentence: _extract_identifiers(sentence, patterns))
    )
    sequence = when(_has_cue(col("text")), identifiers).otherwise(array())
    tagged = with_column_once(lowercased, "sentences", sequence).drop("text")
    matched = with_column_once(tagged, "matched", _apply_rules(col("sentences"), rules))

    licenses = array_distinct(regexp_extract_all("matched", lit(r"\[(.*?)\]")))
    unmatched = regexp_extract_all("matched", lit("<(.*?)>"))
    effective = _most_restrictive(licenses, rules)
    fallback_category = when(size(unmatched) > 0, "unknown").otherwise("none")
    return matched.select(
        "doc_id",
        effective.license.alias("license"),
        coalesce(effective.category, fallback_category).alias("category"),
        licenses.alias("licenses"),
        "sentences",
        unmatched.alias("unmatched"),
    )


def _build_patterns_and_rules() -> tuple[dict[str, str], list[LicenseRule]]:
    """Extend the catalog with a notice pattern and rule for each licence family and version.

    A notice rule also consumes trailing mentions, such as where to find a copy of the licence.
    """
    patterns = dict(catalog.SENTENCE_PATTERNS)
    notice_rules = []
    for family in catalog.FAMILIES:
        is_gnu = family.name in catalog.GNU_FAMILIES
        related_notices = [
            f"NOTICE_{name}"
            for name in (catalog.GNU_FAMILIES if is_gnu else [family.name])
        ]
        mentions = "|".join([*related_notices, MENTION]) + "*"
        for version in (*family.versions, ""):
            name = f"{family.name}-{version}" if version else family.name
            version_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
            suffix = (
                f"(?: license)?(?: either)?(?: version)? {version_pattern}"
                if version
                else ""
            )
            patterns[f"NOTICE_{name}"] = family.pattern + suffix
            if version and is_gnu:
                sequence = f"NOTICE_{name} OR_LATER {mentions}"
                notice_rules.append(
                    LicenseRule(f"{name}-or-later", family.category, sequence)
                )
            trailing = mentions if version else f"{MENTION}*"
            notice_rules.append(
                LicenseRule(name, family.category, f"NOTICE_{name} {trailing}")
            )
    patterns["OR_LATER"] = catalog.OR_LATER_PATTERN
    return patterns, [*catalog.TEXT_RULES, *notice_rules, *catalog.RESERVATION_RULES]


def _has_cue(text: Column) -> Column:
    has_whole_word = text.rlike(
        f"(?<![a-z])(?:{'|'.join(catalog.WHOLE_WORD_KEYWORDS)})(?![a-z])"
    )
    return (
        reduce(or_, (text.contains(keyword) for keyword in catalog.KEYWORDS))
        | has_whole_word
    )


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: regexp_replace(acc, *pair), replacements.items(), text
    )


def _extract_identifiers(sentence: Column, patterns: dict[str, str]) -> Column:
    """Extract a sentence's identifiers in order, replacing each phrase so it matches only once."""
    normalized = _apply_replacements(
        sentence, catalog.SPELLING_REPLACEMENTS | {"[^a-z0-9]+": " ", _DENIAL: ""}
    )
    tags = {rf"\b(?:{pattern})\b": f"<{name}>" for name, pattern in patterns.items()}
    fallback_tags = {
        # Append a tilde to sentences with five or more untagged words and no grant terms.
        # An unversioned licence name in such a sentence is only a mention.
        rf"^(?!.*\b(?:{catalog.GRANT_TERMS_PATTERN})\b)(?:.*?\b[a-z]+\b){{5}}.*": "$0~",
        "<NOTICE_[^>0-9]*>(?=.*~)": f"<{MENTION}>",
        f"^(?!.*<).*?(?:{catalog.LEGAL_TERMS_PATTERN})": f"<{UNKNOWN}>",
    }
    return regexp_extract_all(
        _apply_replacements(normalized, tags | fallback_tags), lit("<(.*?)>")
    )


def _apply_rules(sentences: Column, rules: list[LicenseRule]) -> Column:
    """Render the sequence with ``[licence]`` for rule matches and ``<identifier>`` elsewhere.

    Any match may begin with copyright lines.
    """
    preamble = "(?:(?<!<COPYRIGHT>)(?:<COPYRIGHT>)++(?:<RIGHTS_RESERVED>)?)?"
    replacements = {}
    for rule in rules:
        pattern = "".join(
            f"(?:{gap and _BODY}<(?:{names})>){quantifier and quantifier + '+'}"
            for gap, names, quantifier in re.findall(
                r"(\.{3})?([^ ?*]+)([?*]?)", rule.sequence
            )
        )
        replacements[preamble + pattern] = f"[{rule.license}]"
    sequence = concat(lit("<"), array_join(sentences, "><"), lit(">"))
    return when(
        size(sentences) > 0, _apply_replacements(sequence, replacements)
    ).otherwise("")


def _most_restrictive(licenses: Column, rules: list[LicenseRule]) -> Column:
    ranks = {rule.license: catalog.CATEGORIES.index(rule.category) for rule in rules}
    rank_map = from_json(lit(json.dumps(ranks)), "map<string, int>")

    def rank_license(name: Column, position: Column) -> Column:
        category = get(lit(list(catalog.CATEGORIES)), rank_map[name]).alias("category")
        return struct(rank_map[name], -position, name.alias("license"), category)

    return array_max(transform(licenses, rank_license))
