"""Tests for secret scanning. All credentials are synthetic, generated with a seeded RNG."""

from __future__ import annotations

import base64
import random
import string
from itertools import groupby

import pytest
from pyspark.ml.feature import VectorAssembler

from deskferry.llm.forest import Forest, fit_forest
from deskferry.llm.secret_examples import generate_synthetic_findings
from deskferry.llm.secret_scan import (
    DICTIONARY,
    redact_secrets,
    scan_secrets,
    train_secret_filter,
)
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_tuples,
)
from tests.llm.frames import assert_columns_preserved, create_documents_df
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits
FLAG_ALL_FOREST = Forest("1D")


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_filter(generate_synthetic_findings(spark))


def make_secret_cases(rng: random.Random) -> list[tuple[str, str, bool]]:
    """Return test cases as (template, value, is_secret) tuples."""

    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    return [
        ('token = "%s"', random_string(HEX, 40), True),
        ('TOKEN = "%s"!!', random_string(HEX, 40).upper(), True),
        ("export STORAGE_SECRET_ACCESS_KEY=%s", random_string(ALPHANUMERIC, 40), True),
        ("db_password: '%s'", random_string(ALPHANUMERIC, 14), True),
        ("😀 use %s for it", "ghp_" + random_string(ALPHANUMERIC, 36), True),
        (
            "%s",
            f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(ALPHANUMERIC, 900)}\n-----END RSA PRIVATE KEY-----",
            True,
        ),
        ("fixed in commit %s", random_string(HEX, 40), False),
        ("SHA1: %s", random_string(HEX, 40), False),
        ('token = "%s"', "your_access_token_here", False),
        ("call %s now", "createDefaultRequestHandlerFactory", False),
        ("%s", generate_text(rng, 12).replace(" ", ""), False),
    ]


def test_detects_unseen_secrets_without_false_positives(spark, forest):
    rng = random.Random(0)
    cases = [case for _ in range(1000) for case in make_secret_cases(rng)]
    texts = [
        f"{generate_text(rng, 9)} {template % value} {generate_text(rng, 9)}"
        for template, value, _ in cases
    ]
    findings_df = scan_secrets(
        create_documents_df(spark, list(enumerate(texts))), forest
    )
    expected = [
        (n, texts[n].index(value), value, is_secret)
        for n, (_, value, is_secret) in enumerate(cases)
    ]
    env_var = "STORAGE_SECRET_ACCESS_KEY"
    expected += [
        (n, text.index(env_var), env_var, False)
        for n, text in enumerate(texts)
        if env_var in text
    ]
    assert_rows_equal(
        findings_df.select("doc_id", "start", "value", "is_secret"), expected
    )


def test_redacts_only_secrets_throughout_long_text(spark, forest):
    rng = random.Random(1)
    cases = [case for _ in range(100) for case in make_secret_cases(rng)]
    fillers = [generate_text(rng, 60) for _ in cases]
    doc_template = "".join(
        f"{filler} {template}\n" for filler, (template, _, _) in zip(fillers, cases)
    )
    text = doc_template % tuple(value for _, value, _ in cases)
    expected = doc_template % tuple(
        "<SECRET>" if is_secret else value for _, value, is_secret in cases
    )
    input_df = create_documents_df(spark, [(1, text)]).repartition(1)
    redacted_df = redact_secrets(input_df, forest)
    assert_rows_equal(redacted_df.select("text"), [(expected,)])
    assert_columns_preserved(redacted_df, input_df)
    assert not {"Python", "Arrow", "Pandas"} & set(
        get_executed_plan(redacted_df).replace("Eval", " ").split()
    )


def check_redactions(spark, forest, cases: list[tuple[str, str, bool]]) -> list[bool]:
    input_df = create_documents_df(
        spark, [(n, template % value) for n, (template, value, _) in enumerate(cases)]
    )
    redacted = dict(
        collect_tuples(redact_secrets(input_df, forest).select("doc_id", "text"))
    )
    return [
        redacted[n] == template % ("<SECRET>" if is_secret else value)
        for n, (template, value, is_secret) in enumerate(cases)
    ]


def make_key_block(label: str, header: str, body: str) -> str:
    return f"-----BEGIN {label}-----\n{header}\n\n{body}\n=Zq3x\n-----END {label}-----"


def test_redacts_entire_secrets_and_preserves_prose_urls_and_checksums(spark, forest):
    encoded = base64.b64encode(random.Random(3).randbytes(300)).decode()
    cases = [
        *(
            ('password = "%s"', value, True)
            for value in ("LUhVsHusGC;wUKcpC43Ha", "ZaHq5(Wpqj9sLDN", "red fox den")
        ),
        ('password = "%s"', "x7Kq2mZ", True),
        ("<password>%s</password>", "Tq83nVx02LmZpa", True),
        ("%s", make_key_block("PGP PRIVATE KEY BLOCK", "Version: 1", encoded), True),
        (
            "%s",
            make_key_block("RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED", encoded),
            True,
        ),
        ("The key: %s the problem.", "understanding", False),
        ("https://example.org/d/%s/view", "1Qm7vT0cZr4LwX9hB2nKd8YsE5uJa3PfG", False),
        ('<img src="data:image/png;base64,%s">', encoded, False),
        ('<script integrity="sha384-%s">', encoded[:64], False),
    ]
    assert [
        case
        for case, is_correct in zip(cases, check_redactions(spark, forest, cases))
        if not is_correct
    ] == []


def test_precision_and_recall_on_held_out_finding_types(spark, forest, record_property):
    rng = random.Random(4)
    finding_types = [
        ("postgres://app:%s", ALPHANUMERIC, 14, True),
        ("Server=db;Password=%s;Timeout=5", ALPHANUMERIC + "!#", 12, True),
        ("curl -H 'X-Api-Key: %s'", HEX, 32, True),
        ("run --token=%s now", ALPHANUMERIC + "-_", 26, True),
        ("<apiKey>%s</apiKey>", ALPHANUMERIC, 24, True),
        ("my wifi password is %s.", ALPHANUMERIC, 10, True),
        ("color: #%s;", HEX, 6, False),
        ("Message-ID: <%s@mail.invalid>", ALPHANUMERIC, 28, False),
        ("image@sha256:%s", HEX, 64, False),
        ("ISBN: 978%s", string.digits, 10, False),
        ("see www.video.invalid/clip/%s", ALPHANUMERIC, 22, False),
        ("order number: %s", string.ascii_uppercase + string.digits, 12, False),
    ]
    cases = [
        (template, "".join(rng.choices(alphabet, k=length)), is_secret)
        for template, alphabet, length, is_secret in finding_types * 50
    ]
    outcomes = [
        (is_secret, is_correct)
        for (*_, is_secret), is_correct in zip(
            cases, check_redactions(spark, forest, cases)
        )
    ]
    true_positives = outcomes.count((True, True))
    false_positives = outcomes.count((False, False))
    record_property("found and false", (true_positives, false_positives))
    assert true_positives >= 0.9 * 300 and true_positives >= 0.9 * (
        true_positives + false_positives
    )


def test_features_match_reference_implementation(spark):
    def classify_char(char: str) -> tuple:
        return char.islower(), char.isupper(), char.isdigit()

    def count_dictionary_chars(value: str) -> int:
        word = next((word for word in DICTIONARY if value.lower().startswith(word)), "")
        return (
            len(word) + count_dictionary_chars(value[len(word) or 1 :]) if value else 0
        )

    rng = random.Random(5)
    values = [
        "".join(rng.choices([*"aZ7_-+", "Token", "user"], k=rng.randint(1, 30)))
        for _ in range(100)
    ]
    reference_features = {
        "length": len,
        "transitions": lambda value: (len(list(groupby(value, classify_char))) - 1)
        / len(value),
        "capitals": lambda value: sum(map(str.isupper, value)) / len(value),
        "dictionary": lambda value: count_dictionary_chars(value) / len(value),
    }
    input_df = create_documents_df(
        spark, [(1, " ".join(f"x={value}" for value in values))]
    )
    for name, feature_fn in reference_features.items():
        findings_df = (
            scan_secrets(input_df, Forest(f"features.{name}"))
            .orderBy("start")
            .select("value", "score")
        )
        assert collect_tuples(findings_df) == [
            (value, pytest.approx(feature_fn(value))) for value in values
        ]


def test_edge_case_rows_are_unchanged(spark, forest):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    assert_rows_equal(
        redact_secrets(create_documents_df(spark, rows), forest).select(
            "doc_id", "text"
        ),
        rows,
    )
    assert scan_secrets(create_documents_df(spark, []), forest).count() == 0


def test_threshold_is_inclusive_and_duplicate_rows_are_each_redacted(spark):
    input_df = create_documents_df(spark, [(1, "a=12345678,b=87654321")] * 2)
    assert_rows_equal(
        redact_secrets(input_df, FLAG_ALL_FOREST, threshold=1.0, marker="?").select(
            "text"
        ),
        [("a=?,b=?",)] * 2,
    )


def test_filter_learns_path_feature_from_labeled_findings(spark):
    rng = random.Random(2)
    paths = ["tests/data.py", "app/main.py"]
    input_df = create_documents_df(
        spark,
        [
            (n, f"key={rng.getrandbits(120):030x}", None, paths[n % 2])
            for n in range(200)
        ],
    )
    findings_df = scan_secrets(input_df.where("doc_id < 120"), FLAG_ALL_FOREST)
    labeled_df = findings_df.drop("is_secret").selectExpr(
        "*", "IF(doc_id < 100, doc_id % 2 = 1, NULL) AS is_secret"
    )
    grouped_predictions = scan_secrets(
        input_df.where("doc_id >= 120"), train_secret_filter(labeled_df)
    ).groupBy("path", "is_secret")
    assert_rows_equal(
        grouped_predictions.count(), [(paths[0], False, 40), (paths[1], True, 40)]
    )


def test_training_without_findings_flags_all_candidates(spark):
    schema = "value string, before string, after string, path string, is_secret boolean"
    assert (
        train_secret_filter(create_df(spark, schema, [(None, None, None, None, False)]))
        == FLAG_ALL_FOREST
    )


def test_compiled_forest_matches_spark_ml_predictions(spark):
    input_df = spark.range(500).selectExpr("sin(id) AS x", "cos(3 * id) / 1e5 AS y")
    training_df = input_df.selectExpr(
        "*", "struct(x, y) AS features", "x * y > 0 AS truth"
    )
    model = fit_forest(training_df, trees=5, depth=4, seed=1)
    scored_df = training_df.withColumn(
        "score", Forest.compile(model, ["x", "y"]).score()
    ).drop("features")
    comparison_df = model.transform(
        VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(scored_df)
    )
    assert all(
        score == pytest.approx(prediction)
        for score, prediction in collect_tuples(
            comparison_df.select("score", "prediction")
        )
    )
