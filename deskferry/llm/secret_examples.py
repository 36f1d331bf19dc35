"""Synthetic labelled findings to bootstrap the secret classifier until a team has its own reviewed findings.

Every value is derived from the hash of a row number. None of them is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from deskferry.llm.secret_scan import DICTIONARY, extract_candidates

# Value formats, as SQL expressions over the columns from ``_generate_random_fields``.
_RANDOM_VALUES = [
    "left(hex, n)",
    "upper(left(hex, n))",
    "left(alphanumeric, n)",
    "left(base64, n) || '='",
    "uuid",
]
_PROVIDER_TOKENS = [
    "'ghp_' || left(alphanumeric, 36)",
    "'AKIA' || upper(left(alphanumeric, 16))",
    "'sk_live_' || left(alphanumeric, n)",
    "'xoxb-' || left(digits, 12) || '-' || left(alphanumeric, 24)",
    "'eyJ' || left(alphanumeric, 30) || '.eyJ' || reverse(alphanumeric) || '.' || right(alphanumeric, 43)",
    "'-----BEGIN PRIVATE KEY-----' || repeat(chr(10) || base64, n) || '-----END PRIVATE KEY-----'",
    "concat_ws(chr(10), '-----BEGIN PGP PRIVATE KEY BLOCK-----', 'Version: 2', repeat(base64, n DIV 16),"
    " '-----END PGP PRIVATE KEY BLOCK-----')",
]
_PASSWORDS = [
    "left(alphanumeric, 8 + n % 7)",
    "lower(left(alphanumeric, 8 + n % 11))",
    "initcap(left(syllables, 6)) || left(digits, 3) || '!' || left(base64, 3)",
]
# These are only recognizable as passwords from their quotes and the name they are assigned to.
_QUOTED_PASSWORDS = [
    "left(alphanumeric, 4 + id % 4)",
    "left(alphanumeric, 3 + id % 9) || substr(';(,:=!#)[', 1 + id % 9, 1) || right(alphanumeric, 2 + id % 11)",
    "concat_ws(' ', left(syllables, 3 + id % 4), right(syllables, 3 + id % 3), word)",
    "left(syllables, 4 + id % 9) || left(digits, id % 4)",
]
_WORDS = [
    "left(syllables, 2 + id % 15)",
    "initcap(left(syllables, 2 + id % 13))",
    "word",
    "word || 'ing'",
]
_SMALL_VALUES = [
    *_WORDS,
    "left(digits, 1 + id % 6)",
    "left(hex, 2 + id % 10)",
    "upper(word)",
    "left(alphanumeric, 11)",
]
_PLACEHOLDERS = [
    "elt(1 + id % 5, 'None', 'null', 'true', 'false', 'string')",
    "'$' || upper(word || '_' || other_word)",
    "'your_' || word || '_here'",
    "repeat('x', n)",
    "repeat('0', n)",
    "'changeme' || left(digits, n % 3)",
    "upper(concat_ws('_', 'example', word, other_word))",
    "concat_ws('.', 'settings', word, other_word)",
]
_PROSE = [
    "left(syllables, 20 + n % 9)",
    "initcap(left(syllables, 20 + n % 9))",
    "upper(left(syllables, 20 + n % 9))",
    "concat_ws('_', word, other_word, left(syllables, 9), 'v' || left(digits, 1))",
    "'get' || initcap(word) || initcap(left(syllables, 9)) || initcap(other_word)",
    "concat_ws('/', '', word, left(digits, 4), left(syllables, 11), other_word)",
    "left(digits, n)",
    "repeat(left(syllables, 1 + id % 9), n)",
    "left(repeat(syllables, 2), 20 + id % 50)",
    "concat(word, initcap(other_word), initcap(left(syllables, id % 7)), initcap(word), initcap(other_word))",
]

# Templates for the text surrounding a value.
_CREDENTIAL_TEMPLATES = [
    'token = "%s"',
    "API_KEY=%s",
    "password: %s",
    '"client_secret": "%s",',
    "ACCESS_TOKEN = '%s'",
    "passwd=%s",
    "Authorization: Bearer %s",
    "my secret key is %s",
]
_NON_SECRET_TEMPLATES = [
    "commit %s",
    "sha256: %s",
    'checksum = "%s"',
    "request_id=%s",
    '"uuid": "%s",',
    "ETag: %s",
    "md5 = '%s'",
    'public_key = "%s"',
    "revision %s",
]
_PASSWORD_TEMPLATES = [
    'password = "%s"',
    "DB_PASSWORD='%s'",
    '"passphrase": "%s",',
    "<password>%s</password>",
    "'pwd' => '%s'",
    'the password is "%s"',
]
_SENTENCE_TEMPLATES = [
    "The key: %s",
    "a secret: %s",
    "one token: %s",
    "your password is %s",
    "Note: %s",
]
_SMALL_VALUE_TEMPLATES = [
    "count = %s",
    "?v=%s",
    '"colour": "%s",',
    "at 12:%s",
    "<a href='%s'>",
    "Name: %s",
]
_PLAIN_TEMPLATES = ["%s", "(%s)", "| %s |", 'name = "%s"', "see: %s"]
_SAMPLE_TEMPLATES = [
    'dummy token = "%s"',
    'api_key = "%s"  # fake',
    "for example password: %s",
]

_SAMPLE_PATHS = [
    "tests/fixtures/login.json",
    "docs/quickstart.md",
    "examples/client.py",
]
_OTHER_PATHS = [
    "",
    "crawl",
    "forum/thread",
    "app/main.py",
    ".env",
    "deploy/config.yaml",
    "package.lock",
]
_ALL_PATHS = _OTHER_PATHS + _SAMPLE_PATHS

# Each spec is (is_secret, value formats, templates, paths).
_EXAMPLE_SPECS = [
    (True, _RANDOM_VALUES, _CREDENTIAL_TEMPLATES, _ALL_PATHS),
    (True, _RANDOM_VALUES + _PASSWORDS * 2, _CREDENTIAL_TEMPLATES, _ALL_PATHS),
    (True, _PROVIDER_TOKENS, _CREDENTIAL_TEMPLATES + _PLAIN_TEMPLATES * 2, _ALL_PATHS),
    (False, _RANDOM_VALUES, _NON_SECRET_TEMPLATES, _ALL_PATHS),
    (False, _PROSE + _RANDOM_VALUES, _PLAIN_TEMPLATES, _ALL_PATHS),
    (False, _PLACEHOLDERS, _CREDENTIAL_TEMPLATES + _PLAIN_TEMPLATES, _ALL_PATHS),
    (True, _QUOTED_PASSWORDS, _PASSWORD_TEMPLATES, _ALL_PATHS),
    (False, _WORDS, _SENTENCE_TEMPLATES, _ALL_PATHS),
    (False, _SMALL_VALUES, _SMALL_VALUE_TEMPLATES, _ALL_PATHS),
    (
        False,
        ["concat_ws('/', 'org', left(word, n % 7), left(alphanumeric, n), word)"],
        ["https://docs.%s"],
        _ALL_PATHS,
    ),
    (
        False,
        ["repeat(base64, 1 + id % 9) || '='", "left(base64, n)"],
        ["data:image/png;base64,%s"],
        _ALL_PATHS,
    ),
    (
        False,
        ["'sha512-' || base64 || '=='", "'sha384-' || left(base64, 64)"],
        ['integrity="%s"'],
        _ALL_PATHS,
    ),
    # A realistic value is labelled non-secret only if both its context and its path mark it as an example.
    (False, _RANDOM_VALUES, _SAMPLE_TEMPLATES, _SAMPLE_PATHS),
    (True, _RANDOM_VALUES, _SAMPLE_TEMPLATES, _OTHER_PATHS),
]


def _random_choice_sql(options: Sequence[str], salt: str) -> str:
    """Build SQL that picks one of the given expressions by hashing the row number with ``salt``."""
    return f"elt(1 + pmod(hash(id, {salt}), {len(options)}), {', '.join(options)})"


def _random_literal_sql(options: Sequence[str], salt: str) -> str:
    return _random_choice_sql([repr(option) for option in options], salt)


def _generate_random_fields(spark: SparkSession, num_rows: int) -> DataFrame:
    consonant = _random_literal_sql("b ch d g h l m n nd p r s st t th w".split(), "i")
    vowel = _random_literal_sql("aeiou", "-i")
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "int(id) AS id",
        f"int({_random_literal_sql(['20', '24', '32', '40', '48', '64'], '101')}) AS n",
        "sha2(string(id), 512) AS hex",
        "regexp_replace(hex, '[a-f]', '') AS digits",
        "regexp_replace(base64(unhex(hex)), '[^A-Za-z0-9+/]', '') AS base64",
        "translate(base64, '+/', '') AS alphanumeric",
        "regexp_replace(hex, '(.{8})(.{4})(.{4})(.{4})(.{12}).*', '$1-$2-$3-$4-$5') AS uuid",
        f"array_join(transform(sequence(1, 14), i -> {consonant} || {vowel}), '') AS syllables",
        f"{_random_literal_sql(DICTIONARY, '102')} AS word",
        f"{_random_literal_sql(DICTIONARY, '103')} AS other_word",
    )


def generate_synthetic_findings(
    spark: SparkSession, rows_per_spec: int = 1000
) -> DataFrame:
    """Generate credentials and common false positives as scan findings labelled with ``is_secret``."""
    spec_exprs = (
        f"named_struct('is_secret', {is_secret}, 'path', {_random_literal_sql(paths, f'104, {index}')}, "
        f"'planted', {_random_choice_sql(value_formats, f'105, {index}')}, 'setting', {_random_literal_sql(templates, f'106, {index}')})"
        for index, (is_secret, value_formats, templates, paths) in enumerate(
            _EXAMPLE_SPECS
        )
    )
    examples_df = _generate_random_fields(spark, rows_per_spec).selectExpr(
        "syllables", f"inline(array({', '.join(spec_exprs)}))"
    )
    text = expr(
        "concat_ws(' ', left(syllables, 7), replace(setting, '%s', planted), right(syllables, 5))"
    )
    candidates_df = examples_df.select(
        "is_secret", "path", "planted", inline(extract_candidates(text))
    )
    return candidates_df.where("value = planted").select(
        "value", "before", "after", "path", "is_secret"
    )
