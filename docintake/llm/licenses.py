"""Recognising the licences that a text states, sentence by sentence, in column expressions only."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.llm import license_rules as rules
from docintake.llm.rows import repartition_if_small

# Applied in order to lower-case text, so that only true sentence ends are left to split on.
_NORMALISATION_RULES = (
    (r"(?m)^[ \t]*+(?://|--|[/*#;%>])[/*#;%>-]*+", ""),
    (
        r"(?m)(spdx-license-identifier:|^\W{0,8}licen[sc]e:|copyright\s+(?:\(c\)|©|\d{4})).*",
        "\n\n$0\n\n",
    ),
    (r"(?:\b|(?<=gpl))v(?:er)?\.? ?(?=\d)", " version "),
    ("licenc", "licens"),
    (r"n['’]t\b", " not"),
    (r";(?!\s*+(?:either|version)\b)", " but "),
)
_SENTENCE_END_PATTERN = r"[.!?](?=\s)|[:\n][ \t\r]*+\n"


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, map(text.contains, rules.LICENSE_KEYWORDS))


def _normalised_sentences(lowered: Column) -> Column:
    """The sentences that hold a cue, without comment marks, line wrapping or punctuation."""
    tidied = reduce(
        lambda text, fix: F.regexp_replace(text, *fix), _NORMALISATION_RULES, lowered
    )
    with_cue = F.filter(F.split(tidied, _SENTENCE_END_PATTERN), _has_license_keyword)
    return F.transform(
        with_cue,
        lambda sentence: F.trim(F.regexp_replace(sentence, r"[^\p{L}\d]+", " ")),
    )


def _split_clauses(sentence: Column) -> Column:
    return F.split(
        reduce(
            lambda text, mark: F.regexp_replace(text, *mark),
            rules.CLAUSE_MARKER_RULES,
            sentence,
        ),
        "\n",
    )


def _extract_statements(clause: Column) -> Column:
    """A grant as one statement for each known licence that it names, and one for all unknown ones; else the clause."""
    names = F.regexp_extract_all(clause, F.lit(rules.ANY_LICENSE), 0)
    rest = reduce(
        lambda text, known: F.regexp_replace(text, known, ""),
        rules.KNOWN_WORDING,
        clause,
    )
    is_choice = clause.rlike(r" or (?!later|at your option any)") & ~clause.rlike(
        " and | but "
    )
    unknown = F.when(
        rest.rlike(r"\p{L}"),
        F.when(is_choice, rules.UNKNOWN_CHOICE).otherwise(rules.UNKNOWN_TERMS),
    )
    granted = F.array_append(
        F.transform(names, lambda name: F.concat(F.lit(rules.GRANT), name)), unknown
    )
    return F.when(clause.startswith(rules.GRANT), granted).otherwise(F.array(clause))


def _classify_sentence(sentence: Column) -> Column:
    patterns = rules.SENTENCE_PATTERNS | {rules.UNKNOWN_SENTENCE: rules.LEGAL_WORDS}
    return F.coalesce(
        *(
            F.when(sentence.rlike(rf"\b(?:{pattern})\b"), name)
            for name, pattern in patterns.items()
        )
    )


def _match_licenses(identifiers: Column) -> Column:
    """Spell the identifiers as ``(One)(Two)``, and let each rule in turn replace its sequence by ``[Licence]``."""
    spelled = F.concat(F.lit("("), F.array_join(identifiers, ")("), F.lit(")"))
    for name, sequence in rules.RULES:
        pattern = re.escape("".join(f"({identifier})" for identifier in sequence))
        spelled = F.regexp_replace(
            spelled, rf"(?:\({rules.PREAMBLE}\))?{pattern}", f"[{name}]"
        )
    return F.array_distinct(F.regexp_extract_all(spelled, F.lit(r"\[([^\]]+)\]")))


def _strictest_category(licenses: Column, identifiers: Column) -> Column:
    category_of = {
        name: category for name, (category, _) in rules.LICENSES.items()
    } | rules.UNNAMED_TERMS
    cases = []
    for category in rules.CATEGORIES:
        doubts = (
            name
            for name, strictest in rules.AMBIGUOUS_TERM_CATEGORIES.items()
            if strictest == category
        )
        members = [name for name in category_of if category_of[name] == category]
        cases += [
            F.when(F.array_contains(identifiers, name), "unrecognised")
            for name in doubts
        ]
        cases += [F.when(F.arrays_overlap(licenses, F.lit(members)), category)]
    return F.coalesce(*cases, F.lit("unrecognised"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licence statements anywhere in each whole ``text``, without a shuffle.

    Each sentence about licensing is mapped to the identifier of a known sentence, and the sequence of
    identifiers is matched against the ordered rules of :mod:`~docintake.llm.license_rules`. Every row
    comes back with these columns, which replace any of the same name:

    - ``license_sentences``: the identifiers in order, ``Unknown`` for legal wording that is not known;
    - ``licenses``: the distinct licences, in order of appearance;
    - ``license_category``: the most restrictive of their categories; ``unrecognised`` if there is legal
      wording but no rule matches, so that a person can look at it; ``unstated`` if there is none.

    A sentence is cut into its granting and denying clauses. All licences that a grant names count, however
    they are joined, so a choice gets the stricter category. A text that also denies a licence, or grants
    unknown terms, is never ``permissive`` or ``public_domain`` but ``unrecognised``. The same holds if another
    sentence mentions a stricter licence, or in one of the usual wordings forbids commercial use, redistribution
    or the training of models.

    A null or empty text is ``unstated``, with empty lists. Repeated rows are judged alike, and an empty
    table gives no rows. Only English wording is known.
    """
    sentences = F.col("license_sentences")
    no_names = F.array().cast("array<string>")
    # The result column holds the lower-case text for one step, so that it is computed only once.
    lowered = repartition_if_small(docs).withColumn(
        "license_sentences", F.lower("text")
    )
    clauses = F.flatten(F.transform(_normalised_sentences(sentences), _split_clauses))
    statements = F.flatten(F.transform(clauses, _extract_statements))
    identifiers = F.array_compact(F.transform(statements, _classify_sentence))
    identified = lowered.withColumn(
        "license_sentences",
        F.when(_has_license_keyword(sentences), identifiers).otherwise(no_names),
    )
    has_wording = F.size(sentences) > 0
    matched = identified.withColumn(
        "licenses", F.when(has_wording, _match_licenses(sentences)).otherwise(no_names)
    )
    category = _strictest_category(F.col("licenses"), sentences)
    return matched.withColumn(
        "license_category", F.when(has_wording, category).otherwise("unstated")
    )
