"""Tests for name repair and learned record linkage, using synthetic accounts."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from deskferry import Setup
from deskferry.identity.duplicates import similar_people
from deskferry.identity.linkage import link_people_learned
from deskferry.identity.merging import merge_accounts
from deskferry.identity.names import repair_names
from tests.desks import preset
from tests.helpers import assert_rows_equal, run_sql, collect_tuples, write_inputs

# Maps each display name to the expected (first name, last name, remark) after repair.
NAME_REPAIR_CASES = {
    "Ann Lee": ("Ann", "Lee", None),
    " Ann\u00a0\tLee ": ("Ann", "Lee", None),
    "ANN LEE": ("Ann", "Lee", None),
    "Lee, Ann": ("Ann", "Lee", None),
    "Lee Ann": ("Ann", "Lee", None),
    "Lee": ("", "Lee", None),
    "Ann": ("Ann", "", None),
    "Dr. Ann Lee": ("Ann", "Lee", None),
    "Ann2 Lee (old account)": ("Ann", "Lee", "old account"),
    "Ann Lee on behalf of the field office": (
        "Ann",
        "Lee",
        "on behalf of the field office",
    ),
    "Tom Oak, Jr.": ("Tom", "Oak", "Jr."),
    "Mary Ann Oak": ("Mary Ann", "Oak", None),
    "Mary Lee Oak": ("Mary", "Lee Oak", None),
    "Ruiz Soto, José María": ("José María", "Ruiz Soto", None),
    "J.-P. van der Dam": ("J.-P.", "van der Dam", None),
    "Holt J.P.": ("J.P.", "Holt", None),
    "J P Holt": ("J. P.", "Holt", None),
    "Dr. Lee, Ann": ("Ann", "Lee", None),
    "Lee, Dr. Ann": ("Ann", "Lee", None),
    "Ann (Annie) Lee": ("Ann", "Lee", "Annie"),
    "(old) Ann Lee": ("Ann", "Lee", "old"),
    "[old] Oak Jr., Tom (left": ("Tom", "Oak", "old; Jr.; left"),
    "Lee A B": ("A. B.", "Lee", None),
    "Lee A": ("A.", "Lee", None),
    "DR. ANN LEE": ("Ann", "Lee", None),
    "dr ann lee": ("Ann", "Lee", None),
    "ANN LEE JR": ("Ann", "Lee", "JR"),
    "Nao Ii": ("Nao", "Ii", None),
    "van der Dam": ("", "van der Dam", None),
    "Al Holt": ("Al", "Holt", None),
    "J.Holt": ("J.", "Holt", None),
    "anne-marie o'neil": ("Anne-Marie", "O'Neil", None),
    "MarthaHolt": ("Martha", "Holt", None),
    "MacLeod": ("MacLeod", "", None),
    "Оля Ветрова": ("Оля", "Ветрова", None),
    "エラ ヤサ": ("エラ", "ヤサ", None),
    **dict.fromkeys(
        ["Demo", "xxxxxxxx", "Name not known", "", "-- 42", None], (None, None, None)
    ),
}


def test_repairs_display_names(spark, tmp_path):
    accounts = [
        {"user_id": n, "display_name": name} for n, name in enumerate(NAME_REPAIR_CASES)
    ]
    source = write_inputs(tmp_path, tg_user=accounts)
    repaired = {row.display_name: row for row in repair_names(spark, source).collect()}
    assert {
        name: (row.firstname, row.lastname, row.remark)
        for name, row in repaired.items()
    } == NAME_REPAIR_CASES
    assert repaired["Ann Lee"].repairs == ""
    assert repaired["Lee Ann"].repairs == "word_order"
    assert repaired["Ann2 Lee (old account)"].repairs == "remark,digits"


def generate_accounts(rng: random.Random) -> list[tuple]:
    """Generate (person ID, login, display name, email) rows with duplicates and non-matches sharing a name or email."""

    def random_word() -> str:
        return "".join(
            rng.choice("bdgklmnprstv") + rng.choice("aeiou") for _ in range(3)
        ).title()

    def make_account(person_id: int, name: str) -> tuple:
        return (
            person_id,
            random_word().lower(),
            name,
            f"{random_word().lower()}@college.example",
        )

    accounts = [
        make_account(person_id, f"{random_word()} {random_word()}")
        for person_id in range(1500)
    ]
    for person_id, login, name, email in accounts[:150]:
        first_name, last_name = name.split()
        name_variant = rng.choice(
            [
                name,
                name.upper(),
                f"{last_name}, {first_name}",
                name[:-1],
                f"{name} (old account)",
            ]
        )
        _, other_login, _, other_email = make_account(person_id, name)
        login, email = rng.choice(
            [
                (login.upper(), other_email),
                (other_login, email),
                (other_login, other_email),
            ]
        )
        accounts.append((person_id, login, name_variant, email))
    same_name_accounts = [make_account(2000 + n, "Maria Garcia") for n in range(600)]
    same_email_accounts = [
        (
            *make_account(3000 + n, f"{random_word()} {random_word()}")[:3],
            "office@college.example",
        )
        for n in range(40)
    ]
    return accounts + same_name_accounts + same_email_accounts


def get_within_group_pairs(group_by_member: dict) -> set[tuple]:
    groups = defaultdict(list)
    for member, group in sorted(group_by_member.items()):
        groups[group].append(member)
    return {
        pair
        for members in groups.values()
        for pair in itertools.combinations(members, 2)
    }


def test_links_duplicate_accounts_with_high_precision_and_recall(spark, tmp_path):
    accounts = generate_accounts(random.Random(0))
    _, _, name, email = accounts[700]
    source = write_inputs(
        tmp_path / "source",
        tg_user=[(n, *account[1:]) for n, account in enumerate(accounts)],
        job=[
            {"id": n, "logger_id": n, "sweep_id": account[0] % 50}
            for n, account in enumerate(accounts)
        ],
        target_base=preset(users=[(7, "other", *name.split(), email, "User")]),
    )
    linked_rows = link_people_learned(
        spark, Setup(source, output=str(tmp_path / "output"))
    ).collect()
    predicted_pairs = get_within_group_pairs(
        {row.user_id: row.person_id for row in linked_rows}
    )
    true_pairs = get_within_group_pairs(
        {n: account[0] for n, account in enumerate(accounts)}
    )
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)
    assert [
        (row.user_id, row.target_user_id) for row in linked_rows if row.target_user_id
    ] == [(700, 7)]
    assert (
        spark.read.parquet(str(tmp_path / "output/account_links.parquet")).count()
        == len(predicted_pairs) + 1
    )


@pytest.mark.parametrize(
    "spellings", [("Ann Lee", "Anne Lee"), ("john smith", "jon smyth")]
)
def test_links_short_similar_names_by_any_shared_sweep_despite_non_match_with_same_email(
    spark, tmp_path, spellings
):
    background_accounts = [
        (100 + n, *account[1:])
        for n, account in enumerate(generate_accounts(random.Random(1)))
    ]
    names = ["Bo Stranger", *spellings]
    accounts = [
        (n, f"login{n}", name, "office@college.example")
        for n, name in enumerate(names, 1)
    ]
    # Users 2 and 3 log most of their jobs in different sweeps, and one job each in sweep 900.
    user_sweeps = [
        (2, 901),
        (2, 901),
        (2, 900),
        (3, 902),
        (3, 902),
        (3, 900),
        *((n, n % 50) for n, *_ in background_accounts),
    ]
    jobs = [
        {"id": n, "logger_id": user_id, "sweep_id": sweep_id}
        for n, (user_id, sweep_id) in enumerate(user_sweeps)
    ]
    source = write_inputs(
        tmp_path / "source", tg_user=accounts + background_accounts, job=jobs
    )
    setup = Setup(source, output=str(tmp_path / "output"))
    people_df = (
        link_people_learned(spark, setup)
        .where("user_id < 100")
        .select("user_id", "person_id")
    )
    assert_rows_equal(people_df, [(1, 1), (2, 2), (3, 2)])
    links_df = spark.read.parquet(f"{setup.output}/account_links.parquet").where(
        "user_id = 3"
    )
    assert_rows_equal(
        links_df.select("other_user_id", "name", "sweep"), [(2, "near", "same")]
    )


def test_merge_accounts_keeps_first_valid_values_and_remaps_foreign_keys(
    spark, tmp_path
):
    accounts = [
        (5, "", "demo", "ann@x.example"),
        (7, "ann", None, " ANN@x.example"),
        (9, "Ann", "Ann Lee", None),
    ]
    source = write_inputs(
        tmp_path / "source",
        tg_user=[*accounts, (8, None, "demo", "")],
        user_group=[(5, 1), (9, 1), (7, None), (9, None), (99, 1), (99, 1), (None, 2)],
        job=[
            {"id": 1, "logger_id": 9, "assignee_id": 7},
            {"id": 2, "logger_id": 5},
            {"id": 3, "assignee_id": 99},
        ],
    )
    expected = [
        (5, "ann", "Ann Lee", "ann@x.example", 2, 2, 1),
        (8, None, "demo", "", 0, 0, 0),
    ]
    output = tmp_path / "out"
    assert_rows_equal(
        merge_accounts(spark, Setup(source, output=str(output))), expected
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/user_group.parquet"),
        [(5, 1), (5, None), (99, 1), (None, 2)],
    )
    jobs_df = spark.read.parquet(f"{output}/job.parquet").select(
        "id", "logger_id", "assignee_id"
    )
    assert_rows_equal(jobs_df, [(1, 5, 5), (2, 5, None), (3, None, 99)])
    assert_rows_equal(merge_accounts(spark, output), expected)


def test_returns_one_row_per_account_for_edge_case_inputs(spark, awkward, empty):
    for source, job in itertools.product(
        (awkward, empty), (link_people_learned, repair_names)
    ):
        assert_rows_equal(
            job(spark, source).select("user_id"),
            collect_tuples(run_sql(source, "SELECT user_id FROM tg_user")),
        )


def test_similar_people_does_not_pair_exact_duplicates(spark, tmp_path):
    duplicates = [
        (n, None, "Maria Garcia", "maria@college.example") for n in range(100_000)
    ]
    pairs_df = similar_people(
        spark,
        write_inputs(tmp_path, tg_user=[*duplicates, (-1, None, "Mario Garcia", None)]),
    )
    assert_rows_equal(pairs_df, [(-1, n, 1) for n in range(100_000)])
