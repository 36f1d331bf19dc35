"""Normalize and parse display names. The migration itself only splits them into two parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    expr,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
)

from deskferry.operators.cleaning import RewriteRule, rewrite_labels
from deskferry.operators.joins import lookup_join
from deskferry.rules import Rules
from deskferry.scratch import materialize
from deskferry.workspace import SetupLike, Workspace

# Particles that can start a family name.
PARTICLES = "al|bin|da|de|del|della|den|der|di|dos|du|el|ibn|la|le|ten|ter|van|von|zu"
# Titles and suffixes match case-insensitively, except for "Ii" and "Md", which are real names.
TITLES = "(?i:Dr|Miss|Mr|Mrs|Ms|Mx|Prof)"
SUFFIXES = r"(?!(?:Ii|Md)\b)(?i:Jr|Sr|II|III|IV|PhD|MD)"
# A remark is bracketed text, everything from a standalone dash or one of these phrases onward, or a suffix.
REMARK = (
    r" ?[(\[][^)\]]*+[)\]]*"
    r"|(?: [-–—] | (?i:on behalf of|c/o|formerly|aka) ).*"
    rf"|,? (?:{SUFFIXES})\.?(?=\z|,| ?[(\[])"
)
# Titles appear at the start, or after the comma in a "Last, First" name.
LEADING_TITLES = rf"(?:\A|(?<=,) ?)(?:(?:{TITLES})\.? ){{1,4}}"
# The first word is a particle only if lowercase or followed by another particle, since Al and Di are also given names.
PARTICLE_SURNAME_PATTERN = (
    rf"(?: |\A(?=(?:{PARTICLES}) |(?i:(?:(?:{PARTICLES}) ){{2}})))((?i:{PARTICLES}) .+)"
)

# A word is classified as a given or family name if that usage outnumbers the other by more than this factor.
MIN_MAJORITY_RATIO = 2


def _regex_rewrite(name: str, pattern: str, replacement: str) -> RewriteRule:
    return RewriteRule(
        name,
        lambda text: text.rlike(pattern),
        lambda text: regexp_replace(text, pattern, replacement),
    )


def _to_title_case(text: Column) -> Column:
    """Capitalize the first letter of each word and any letter after a hyphen, period or apostrophe."""
    segments = split(text, r"(?<=[ .'’-])")
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def _name_cleanup_rules() -> list[RewriteRule]:
    """Return the cleanup rules that depend only on the name itself, in order. Comments show example inputs."""
    return [
        # Dr. Ann Lee and Lee, Dr. Ann
        _regex_rewrite("title", LEADING_TITLES, ""),
        # Ann2 Lee
        _regex_rewrite("digits", r"(?<=\p{L})[0-9]+(?= |\z)", ""),
        # Lee, Ann
        _regex_rewrite("comma_order", r"\A([^,]+?) ?, ?([^,]+)\z", "$2 $1"),
        # MarthaLee, but not MacLeod
        _regex_rewrite("glued_words", r"\A([^ ]*\p{Ll}{3})(\p{Lu}\p{Ll}+)\z", "$1 $2"),
        # ANN LEE and ann lee
        RewriteRule(
            "case",
            lambda text: text.rlike(r"\p{Lu}") != text.rlike(r"\p{Ll}"),
            _to_title_case,
        ),
        # Lee A.B., Lee A B and Lee A
        _regex_rewrite(
            "initials_last",
            r"\A([^.]{2,}?) ((?:\p{Lu}\.[ -]?){1,4}|\p{Lu}(?: \p{Lu}){0,3})\z",
            "$2 $1",
        ),
        # A B Lee
        _regex_rewrite("initials", r"(?<![^ ])(\p{Lu})(?= )", "$1."),
        # A.Lee
        _regex_rewrite(
            "glued_initials", r"(?<!\p{L})(\p{Lu}\.)(?=\p{Lu}\p{Ll})", "$1 "
        ),
    ]


def normalize_names(accounts: DataFrame, rules: Rules) -> DataFrame:
    """Parse each display name into ``words`` (given names first), a ``remark`` and the ``repairs`` applied.

    A family name identified by a comma or a particle is a single element of ``words``, even if it
    contains spaces. ``words`` is null for placeholder names and names without letters.
    """
    trimmed = accounts.withColumn(
        "_spaced", trim(regexp_replace("display_name", r"\p{IsWhite_Space}+", " "))
    )
    remarks = transform(
        regexp_extract_all("_spaced", lit(REMARK), 0),
        lambda r: btrim(r, lit(" ,()[]-–—")),
    )
    with_remarks = trimmed.withColumns(
        {
            "_name": trim(regexp_replace("_spaced", REMARK, "")),
            "_remark": array_join(remarks, "; "),
        }
    )
    lowercase_name = lower("_name")
    is_placeholder = (
        lowercase_name.isin([name.lower() for name in rules.dummy_display_names])
        | lowercase_name.startswith(f"{rules.unnamed_firstname.lower()} ")
        | ~lowercase_name.rlike(r"\p{L}")
    )
    # If there is exactly one comma, everything before it is the family name, regardless of word count.
    comma_family_length = f"size(split(trim(substring_index(regexp_replace(_name, r'{LEADING_TITLES}', ''), ',', 1)), ' '))"
    flagged = with_remarks.withColumns(
        {
            "_is_name": ~coalesce(is_placeholder, lit(True)),
            "_family_words": expr(
                f"IF(_name RLIKE '^[^,]+,[^,]+$', {comma_family_length}, NULL)"
            ),
        }
    )
    cleaned = rewrite_labels(flagged, "_name", _name_cleanup_rules(), fired="_fired")
    particle_family_length = (
        f"size(split(regexp_extract(_name, r'{PARTICLE_SURNAME_PATTERN}', 1), ' '))"
    )
    with_family_length = cleaned.selectExpr(
        "*", f"coalesce(_family_words, {particle_family_length}) AS _family"
    )
    given_words = (
        "slice(split(_name, ' '), 1, greatest(size(split(_name, ' ')) - _family, 0))"
    )
    repairs = "IF(_spaced != display_name, 'white_space', NULL), IF(_remark != '', 'remark', NULL), _fired"
    return with_family_length.selectExpr(
        *accounts.columns,
        f"IF(_is_name, concat({given_words}, array(substring_index(_name, ' ', -_family))), NULL) AS words",
        "nullif(_remark, '') AS remark",
        f"IF(_is_name, concat_ws(',', {repairs}), 'placeholder') AS repairs",
    )


def infer_name_word_types(normalized_names: DataFrame) -> DataFrame:
    """Return each ``word`` that has a clear majority usage, with that ``use``: 'given' or 'family'."""
    stack_expr = (
        "stack(2, words[0], true, element_at(words, -1), false) AS (word, first)"
    )
    first_and_last_words = normalized_names.where("size(words) > 1").selectExpr(
        stack_expr
    )
    word_counts = first_and_last_words.groupBy("word").agg(
        expr("count_if(first) AS given"), expr("count_if(NOT first) AS family")
    )
    unambiguous = word_counts.where(
        f"greatest(given, family) > {MIN_MAJORITY_RATIO} * least(given, family)"
    )
    return unambiguous.selectExpr(
        "word", "IF(given > family, 'given', 'family') AS use"
    )


def repair_names(spark: SparkSession, where: SetupLike) -> DataFrame:
    """Propose a cleaned first and last name for every account, and list the repairs applied.

    Formatting is fixed by rules. Remaining ambiguities are resolved from each word's usage across
    the table: whether two words are swapped, whether a middle word belongs to the given or the
    family name, and whether a single word is a given or a family name.
    """
    workspace = Workspace(spark, where)
    names = materialize(
        normalize_names(
            workspace.source["tg_user"].select("user_id", "display_name"),
            workspace.rules,
        )
    )
    word_types = materialize(infer_name_word_types(names))
    # Classify on two words: the first and the second-to-last (or the second, in a two-word name).
    with_lookup_keys = names.selectExpr(
        "*",
        "words[0] AS first_word",
        "get(words, greatest(size(words) - 2, 1)) AS next_word",
    )
    lookups = {
        f"{position}_word": word_types.toDF(f"{position}_word", f"{position}_use")
        for position in ("first", "next")
    }
    classified = (
        lookup_join(with_lookup_keys, "user_id", lookups, "left")
        .selectExpr(
            "*",
            """CASE
            WHEN contains(repairs, 'comma_order') THEN NULL
            WHEN size(words) = 1 AND (first_use = 'family' OR contains(first_word, ' ')) THEN 'family_name_only'
            WHEN size(words) = 2 AND first_use = 'family' AND next_use = 'given' THEN 'word_order'
            WHEN size(words) > 2 AND next_use = 'family' THEN 'double_family_name'
            WHEN size(words) > 2 THEN 'several_given_names'
        END AS finding""",
        )
        .selectExpr(
            "*",
            "IF(finding = 'word_order', reverse(words), words) AS ordered",
            """CASE finding
            WHEN 'family_name_only' THEN 0
            WHEN 'double_family_name' THEN size(words) - 2
            ELSE greatest(size(words) - 1, 1)
        END AS given""",
        )
    )
    return classified.selectExpr(
        "user_id",
        "display_name",
        "array_join(slice(ordered, 1, given), ' ') AS firstname",
        "array_join(slice(ordered, given + 1, 2), ' ') AS lastname",
        "remark",
        "concat_ws(',', nullif(repairs, ''), finding) AS repairs",
    )
