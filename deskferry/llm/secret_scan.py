"""Finding and redacting credentials: a generous pattern proposes, a random forest decides. Built-in functions only.

Candidates are whole private key blocks, assigned values of any length, and bare runs of at least
``BARE_LENGTH`` token characters. A value that follows the name of a credential is taken up to its
closing quote or tag, whatever it holds. Most candidates are harmless: words, checksums, identifiers,
addresses, placeholders. The forest tells them apart by a candidate's length, its changes of character
class, how much of it dictionary words cover, the path of its document and the words around it. A
document is scanned within its row, without a shuffle.

Odd input: a null or empty text has no candidates and stays as it is. A null path is empty. Texts
are scanned whole, and each row alone, so repeated rows give repeated findings and no rows give
none. A score equal to the threshold counts as a secret. Other columns are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from deskferry.llm.expressions import let, prefix_sums
from deskferry.llm.forest import Forest, fit_forest
from deskferry.scratch import materialize

# The characters on either side of a candidate in which neighbouring words are looked for.
CONTEXT_CHARS = 40
# A shorter run that is assigned to nothing is no candidate, since every word would be one.
MIN_BARE_TOKEN_LENGTH = 20

# Words of which identifiers and placeholders are commonly made.
DICTIONARY = """
    access account address admin application auth base buffer build cache change check class client config connect
    content context control count create data default delete demo document dummy element email environ error event
    example factory fake field file filter format function group handle header here home host image index input insert
    instance item java key length level list load local login manager message method model module name number object
    option order output package page pass path placeholder private process project public query read redacted remove
    replace request response result sample secret server service session settings source static status store string
    system table template test text time token type update user value version view word write your
""".split()

_PASSWORD = "pass(?:word|wd|phrase)?|pwd"
_CREDENTIAL = f"(?i:{_PASSWORD}|token|secret|key|auth)"
_KEY_LABEL = r"[A-Z0-9 ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY = rf"-----BEGIN {_KEY_LABEL}(?:[^-]++|-(?!----))++-----END {_KEY_LABEL}"
_PADDING = r"""(?:={1,2}+(?![\w"']))?"""
# What leads up to a value is matched with it, and cut off afterwards.
_VALUE_PREFIX = r"""(?:=>|[=:>]| is:?)[ \t]{0,4}+["']?"""
_NOT_PRIVATE_KEY = "(?!-----BEGIN)"
_CREDENTIAL_ASSIGNMENT = (
    rf"""[=:](?<={_CREDENTIAL}["']?[ \t]{{0,4}}.)(?!//|=)(?:(?<==)>)?[ \t]{{0,4}}+"""
    rf"| is(?<=(?i:{_PASSWORD}) is):? "
)
_QUOTED_VALUE = "|".join(
    rf"{quote}{_NOT_PRIVATE_KEY}(?:[^{quote}\\\n]++|\\.)++(?={quote})"
    for quote in "\"'"
)
# Without quotes a value ends at white space, before closing marks, or where the next setting begins.
_UNQUOTED_VALUE = rf"""{_NOT_PRIVATE_KEY}(?:(?![,;&][\w ]{{1,40}}+[=:]|[,;.)}}\]]{{1,4}}(?!\S))[^\s"'`<>])++"""
_XML_ELEMENT_VALUE = rf">(?<=[^/]{_CREDENTIAL}>)[ \t]{{0,4}}+[^\s\"'<>][^<>\n]*+(?=</)"
_ASSIGNED_VALUE = (
    rf"""[=:](?!//)[ \t]{{0,4}}+["']?{_NOT_PRIVATE_KEY}[^\s"'`,;:=<>(){{}}\[\]]++"""
)
_TOKEN = rf"(?<![\w+/-])(?:eyJ[\w-]++\.[\w-]++\.[\w-]++|[\w+/-]{{{MIN_BARE_TOKEN_LENGTH},}}+{_PADDING})"
_CANDIDATE = f"{_PRIVATE_KEY}|(?:{_CREDENTIAL_ASSIGNMENT})(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})|{_XML_ELEMENT_VALUE}|{_ASSIGNED_VALUE}{_PADDING}|{_TOKEN}"

# The domain of a mail address, as in example.com, says nothing about its neighbours.
_SAMPLE_WORDS = r"(example|dummy|fake|sample|placeholder)(?!\.\w)"

# How services commonly begin the credentials that they issue.
_PROVIDER_PREFIX = r"^(?:-----BEGIN|eyJ|A[KS]IA|AIza|[a-z]{2,6}[_-](?:\w{3,12}[_-])?(?=[a-z]*[A-Z0-9]))"
_IDENTIFIER = r"commit|revision|sha\d*|md5|hash|sum|digest|etag|integrity|base64|(\b|_|uu)id|public.key"

# Features that say whether a pattern occurs in the lower-cased path or neighbourhood.
_REGEX_FEATURES = {
    "sample_path": ("path", r"test|fixture|example|sample|mock|docs?\b|readme"),
    "settings_path": (
        "path",
        r"\.env|config|settings|secret|credential|\.(ya?ml|ini|toml|properties)$",
    ),
    "assigned": ("before", _VALUE_PREFIX + "$"),
    "quoted": ("before", "[\"'>]$"),
    "after_credential": ("before", rf"({_CREDENTIAL}|bearer)( is)?\W{{0,6}}$|://\w+:$"),
    "after_password": ("before", rf"({_PASSWORD})( is)?\W{{0,6}}$|://\w+:$"),
    "after_identifier": ("before", rf"({_IDENTIFIER})\W{{0,6}}$"),
    "in_address": ("before", r"(://|www\.)[^\s:\"']*[./]$"),
    "in_sentence": ("before", r"\w \w+(:| is) $"),
    "sample_before": ("before", _SAMPLE_WORDS),
    "sample_after": ("after", _SAMPLE_WORDS),
}


def extract_candidates(text: Column) -> Column:
    """Structs of ``start`` (code points, from 0), ``value``, ``before``, ``after`` and the ``gap`` up to it."""

    def describe(matches: Column, gaps: Column, ends: Column) -> Column:
        def candidate(match: Column, place: Column) -> Column:
            lead = regexp_extract(match, f"^{_VALUE_PREFIX}", 0)
            gap = concat(gaps[place], lead)
            value = substr(match, length(lead) + 1)
            return struct(
                (ends[place] - length(value)).alias("start"),
                value.alias("value"),
                right(
                    concat_ws("", get(matches, place - 1), gap), lit(CONTEXT_CHARS)
                ).alias("before"),
                left(gaps[place + 1], lit(CONTEXT_CHARS)).alias("after"),
                gap.alias("gap"),
            )

        return transform(matches, candidate)

    def place_in(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda match, place: length(gaps[place]) + length(match)
        )
        return let(prefix_sums(lengths), lambda ends: describe(matches, gaps, ends))

    def with_gaps(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, _CANDIDATE)),
            lambda gaps: place_in(matches, gaps),
        )

    return let(regexp_extract_all(text, lit(_CANDIDATE), 0), with_gaps)


def _build_features(candidate: Column, path: Column) -> Column:
    value = candidate["value"]

    def share(pattern: str) -> Column:
        return 1 - length(regexp_replace(value, pattern, "")) / length(value)

    runs = regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    measures = {
        "length": length(value),
        "transitions": (runs - 1) / length(value),
        "filler": share(r"(.)(?=\1{4})"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "lower_case": share(r"\p{Ll}"),
        "issuer_mark": value.rlike(_PROVIDER_PREFIX),
        "spaces": share(" "),
        "slashes": share("/"),
        "hexadecimal": share("[0-9a-fA-F-]"),
        "dictionary": share("(?i)" + "|".join(DICTIONARY)),
    }
    places = {"path": path, "before": candidate["before"], "after": candidate["after"]}
    cues = {
        name: lower(coalesce(places[at], lit(""))).rlike(pattern)
        for name, (at, pattern) in _REGEX_FEATURES.items()
    }
    return struct(
        *(
            feature.cast("double").alias(name)
            for name, feature in (measures | cues).items()
        )
    )


def train_secret_filter(
    findings: DataFrame,
    max_findings: int = 200_000,
    trees: int = 24,
    depth: int = 12,
    seed: int = 0,
) -> Forest:
    """Learn from reviewed findings: ``value``, ``before``, ``after`` and ``path`` as found, and ``is_secret``.

    At most ``max_findings`` are used, chosen by a hash. Those without a value or a label are
    ignored. If none is left, nothing is known to be harmless and every candidate is a secret.
    """
    reviewed = findings.select("value", "before", "after", "path", "is_secret")
    reviewed = reviewed.where("value != '' AND is_secret IS NOT NULL")
    sample = reviewed.orderBy(xxhash64(*reviewed.columns)).limit(max_findings)
    features = _build_features(struct("value", "before", "after"), col("path"))
    examples = materialize(
        sample.select(features.alias("features"), col("is_secret").alias("truth"))
    )
    if examples.isEmpty():
        return Forest("1D")
    return Forest.compile(
        fit_forest(examples, trees, depth, seed),
        examples.schema["features"].dataType.names,
    )


def scan_secrets(
    documents: DataFrame, forest: Forest, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """A row per candidate: ``doc_id``, ``start``, ``value``, ``before``, ``after``, ``path``, ``score``, ``is_secret``.

    ``path`` names the column that says where a document comes from. The result holds the secrets
    themselves. With ``is_secret`` corrected by hand, it is the input of ``train_secret_filter``.
    """
    found = documents.select(
        "doc_id",
        col(path).cast("string").alias("path"),
        inline(extract_candidates(col("text"))),
    )
    described = found.withColumn(
        "features", _build_features(struct("value", "before", "after"), col("path"))
    )
    scored = described.select(
        "doc_id",
        "start",
        "value",
        "before",
        "after",
        "path",
        forest.score().alias("score"),
    )
    return scored.withColumn("is_secret", col("score") >= threshold)


def redact_secrets(
    documents: DataFrame,
    forest: Forest,
    path: str = "source",
    threshold: float = 0.5,
    marker: str = "<SECRET>",
) -> DataFrame:
    """The documents with the marker in place of each secret in their ``text``."""
    found = documents.select(
        struct("*").alias("document"), extract_candidates(col("text")).alias("found")
    )
    origin = col("document")[path].cast("string")
    text = col("document.text")
    described = found.withColumn(
        "described",
        transform("found", lambda candidate: _build_features(candidate, origin)),
    )

    def rewritten(candidate: Column, score: Column) -> Column:
        return concat(
            candidate["gap"],
            when(score >= threshold, marker).otherwise(candidate["value"]),
        )

    last = try_element_at("found", lit(-1))
    head = array_join(zip_with("found", forest.score_each("described"), rewritten), "")
    clean = coalesce(
        concat(head, substr(text, last["start"] + length(last["value"]) + 1)), text
    )
    return described.select(
        col("document").withField("text", clean).alias("redacted")
    ).select("redacted.*")
