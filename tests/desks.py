"""Two help desk test datasets. All names, email addresses and text are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from deskferry.sources.schemas import PRESET_SCHEMAS

VALID_TIMESTAMPS = {
    "2021-03-14": datetime(2021, 3, 14),
    "2021-03-14 02:30": datetime(2021, 3, 14, 2, 30),
    "2021-03-14T02:30:59": datetime(2021, 3, 14, 2, 30, 59),
    "2020-02-29 23:59:59.9999999999": datetime(2020, 2, 29, 23, 59, 59),
    "2022-01-01T10:00Z": datetime(2022, 1, 1, 10),
    "2022-01-01 10:00:00.5Z": datetime(2022, 1, 1, 10),
    "2022-01-01 00:10+14:59": datetime(2021, 12, 31, 9, 11),
    "2022-01-01 23:10:07.25-00:50": datetime(2022, 1, 2, 0, 0, 7),
    "1582-10-10": datetime(1582, 10, 10),
    "0001-01-01 00:00:00": datetime(1, 1, 1),
}
INVALID_TIMESTAMPS = [
    *(
        "",
        " ",
        "2022",
        "2022-01",
        "2023-3-7",
        "31/01/2020",
        "unknown",
        "2021-02-30",
        "1900-02-29",
        "0000-01-01",
    ),
    *(
        " 2022-01-01",
        "2022-01-01 ",
        "2022-01-01\n",
        "2022-01-01Z",
        "2022-01-01+01:00",
        "2022-01-01 10",
        "2022-13-01",
    ),
    *(
        "2022-01-01 24:00",
        "2022-01-01 10:60",
        "2022-01-01 10:00:60",
        "2022-01-01 10:00.5",
        "2022-01-01 10:00:00.",
    ),
    *(
        "2022-01-01 10:00+15:00",
        "2022-01-01 10:00+0100",
        "2022-01-01t10:00",
        "2022-01-01 10:00z",
        "２０２２-01-01",
    ),
]


def preset(**tables: list[tuple]) -> list[dict]:
    """Build ``target_base`` rows from the rows of the individual target tables."""
    return [
        {"target_table": table, **dict(zip(PRESET_SCHEMAS[table].names, row))}
        for table, rows in tables.items()
        for row in rows
    ]


def _assign_ids(*names: str | None) -> list[tuple]:
    return list(enumerate(names, 1))


def make_small_dataset() -> dict[str, list]:
    """Build a clean dataset that is small enough to compute the full expected target by hand."""
    priorities = ["Low", "Normal", "High", "Urgent", "Immediate"]
    statuses = ["New", "In Progress", "Resolved", "Feedback", "Closed", "Rejected"]
    return {
        "query_type": _assign_ids("Data", "Documentation"),
        "job_status": _assign_ids(
            "Logged",
            "Allocated",
            "In Progress",
            "Awaiting Info",
            "Cancelled",
            "Resolved",
            "Unresolved",
        ),
        "severity": _assign_ids("Critical", "Urgent", "Normal", "Low", "Unspecified"),
        "survey": _assign_ids("Alpha", "Beta", "n/a"),
        "sweep": [
            (1, "General, Alpha", 1),
            (2, "Wave 1/2", 1),
            (3, "Pilot", 2),
            (4, "n/a", 3),
        ],
        "tg_group": _assign_ids("client", "assignee", "logger", "admin"),
        "user_group": [
            (1, 3),
            (1, 4),
            (2, 2),
            (2, 3),
            (3, 1),
            (3, 2),
            (4, 1),
            (5, 1),
            (7, 4),
        ],
        "tg_user": [
            (1, "ann", "Ann Lee", "ann@ioe.example"),
            (2, "jp", "J.-P. van Dam", "jp@IOE.example"),
            (3, "jose", "José Ruiz", "jose@ioe.example"),
            (4, "kit", "Kit", "kit@ioe.example"),
            (5, None, "O'Neil Pat", "pat@example.org"),
            (6, "Name not known", "Name not known", None),
            (7, "demo", "demo", "demo@ioe.example"),
        ],
        "job": [
            (
                1,
                "t1",
                "Bad rows",
                1,
                1,
                6,
                1,
                1,
                3,
                "2015-01-01",
                "2015-01-11",
                "Fixed",
            ),
            (2, "t2", "Duplicate", 2, 2, 5, 4, 2, 3, "2015-01-02", None, None),
            (3, "t3", "See (12)", 1, 3, 3, 3, 1, 6, "2015-01-03", None, "Partial"),
            (4, "t4", "", 2, 4, 4, 2, 2, 2, "2015-01-04", "2015-01-14", "Asked"),
            (5, "t5", "Reopened", 1, 1, 1, 3, 1, 3, "2015-01-05", "2015-01-15", ""),
            (6, "t6", None, 1, 2, 7, 3, 2, 3, "2015-01-06", "2015-01-16", "Lost"),
            (7, "t7", "Unassigned", 1, 1, 2, 3, 1, None, "2015-01-07", None, None),
            (8, "t8", "By demo", 1, 1, 6, 3, 7, 3, "2015-01-08", "2015-01-18", "Done"),
        ],
        "target_base": preset(
            trackers=_assign_ids("Bug", "Feature", "Support"),
            roles=[
                (1, "Other A", 1, "a", "t"),
                (2, "Anonymous", 2, "view", "t"),
                (3, "Manager", 3, "all", "t"),
                (4, "Other B", 4, "b", "t"),
                (5, "Other C", 5, "c", "t"),
            ],
            issue_statuses=[
                (n, name, "t" if n > 4 else "f", n)
                for n, name in enumerate(statuses, 1)
            ],
            enumerations=[
                *((n, "IssuePriority", name) for n, name in enumerate(priorities, 1)),
                (6, "Rate", "Normal"),
            ],
            users=[(1, "admin", "Site", "Admin", "admin@example.net", "User")],
        ),
    }


def _make_edge_case_accounts(rng: random.Random) -> list[tuple]:
    names = [
        *("Ann Leeward", "ann leeward ", "Anne Leeward", "Ann Leewart", "An Leewardd"),
        *("Kit", " Kit Oak", "J.-P. van Dam"),
        *(
            "José Ruizman",
            "JOSÉ RUIZMAN",
            "Jose Ruizman",
            "Jose\u0301 Ruizman",
            "D'Orv Ulm",
            "N’Bex\u00a0Orv\u2003",
        ),
        *(
            "Tab\tName\t",
            "Оля Ветрова",
            "Оля Ветров",
            "Ann 😀 Leeward",
            "Ann 😁 Leeward",
            "Lee, Ann",
            "Name withheld",
        ),
        *(
            "",
            " ",
            "demo",
            "Demo",
            "xxxxxxxx",
            "XXXXXXXX ",
            "xxxxxxxxx",
            "Line\nbreak\n",
            "Names Ake",
            None,
        ),
    ]
    shared_emails = [
        "desk@ioe.example",
        "DESK@IOE.example ",
        "team@ioe.example",
        "é@x.example",
        "É@x.example",
        "",
        None,
    ]
    shared_logins = ["kit", "KIT ", "\u212ait", "team@ioe.example", "", " ", None]
    accounts = [
        (-3, "Name not given", "Name not given", None),
        (2**40, "NAME NOT KNOWN", "Name unknown", "nn@ioe.example"),
        (2**40 + 1, "Name no", "Dotless Ioe", "dotless@ıoe.example"),
    ]
    for user_id in range(1, 61):
        unique_email = (
            f"u{user_id}@{rng.choice(['ioe', 'IOE', 'ioe', 'college'])}.example"
        )
        login = rng.choice(shared_logins) if user_id % 4 == 0 else f"u{user_id}"
        email = rng.choice(shared_emails) if user_id % 3 == 0 else unique_email
        accounts.append((user_id, login, names[user_id % len(names)], email))
    return accounts


def _make_edge_case_fields(
    rng: random.Random, sweep_ids: list[int], user_ids: list[int]
) -> tuple:
    def pick_key(valid_ids) -> int | None:
        return rng.choice([None, 999]) if rng.random() < 0.04 else rng.choice(valid_ids)

    def pick_timestamp() -> str | None:
        return rng.choice(
            rng.choice(
                [
                    list(VALID_TIMESTAMPS),
                    list(VALID_TIMESTAMPS),
                    INVALID_TIMESTAMPS,
                    [None],
                ]
            )
        )

    ref_id = rng.randint(-3, 420)
    descriptions = [
        *(
            None,
            "",
            " ",
            'Says "no", d:\\x\ttab\r\nnaïve 😀',
            f"(follows job {ref_id})",
            f"x (Tickets id : {ref_id})",
        ),
        *(
            f"zeros 000000000000000000000{ref_id})",
            f"({ref_id})",
            f"{ref_id})",
            f"break {ref_id})\n",
            f"a 1) b {ref_id})",
        ),
        *("too long 9223372036854775808)", f"(tickets id : {ref_id})", "digits ١٢)"),
    ]
    return (
        rng.choice([None, "", " padded ", "Topic", "1:a|-"]),
        rng.choice(descriptions),
        *(
            pick_key(range(1, 6)),
            pick_key(sweep_ids),
            pick_key(range(1, 10)),
            pick_key([1, 1, 2, 2, 3, 4, 4, 5]),
        ),
        *(pick_key(user_ids), pick_key(user_ids), pick_timestamp(), pick_timestamp()),
        rng.choice([None, "", " ", "NULL", "Fixed", "fixed"]),
    )


def _make_edge_case_changes(
    rng: random.Random, jobs: list[tuple], make_fields
) -> list[tuple]:
    changes = []
    for change_id in range(1, 261):
        job = jobs[0] if change_id % 3 == 0 else rng.choice(jobs[:70])
        job_id = rng.randint(500, 515) if change_id % 7 == 0 else job[0]
        # Timestamps often tie, and span the start of daylight saving time in North America.
        changed_at = datetime(2025, 3, 9) + timedelta(
            minutes=25 * rng.randint(0, 20), microseconds=change_id % 2
        )
        op = rng.choice(["insert", "update", "update", "update", "delete", "DELETE"])
        changes.append(
            (
                change_id,
                job_id,
                changed_at,
                op,
                *(job[1:] if change_id % 5 == 0 else make_fields()),
            )
        )
    # Six more jobs follow the same status sequence and have their query type set to null.
    status_updates = [
        (
            1000 + 3 * n + step,
            job[0],
            datetime(2025, 3, 10),
            "update",
            *job[1:3],
            None,
            job[4],
            status,
            *job[6:],
        )
        for n, job in enumerate(jobs[70:76])
        for step, status in enumerate([2, 6, 2])
    ]
    return changes + rng.choices(changes, k=40) + status_updates


def make_edge_case_tree(rng: random.Random) -> list[tuple]:
    """Build random trees, a long chain, a high fan-out node, orphaned subtrees and cycles with descendants, with shuffled ids."""
    parents: dict[int, int | None] = {0: None, 1: None, 2: None}
    parents |= {node: rng.randrange(node) for node in range(3, 60)}
    parents |= {node: node - 1 for node in range(60, 130)}
    parents |= dict.fromkeys(range(130, 220), 1)
    parents |= {
        220: 9999,
        221: 220,
        222: 221,
        223: 9999,
        224: 224,
        225: 224,
        226: 227,
        227: 226,
        228: 247,
    }
    parents |= {node: node - 1 for node in range(229, 270)}
    ids = dict(zip(parents, rng.sample([*range(-20, 400), 2**40], len(parents)))) | {
        9999: 9999,
        None: None,
    }
    grants = [
        {"user_id": user, "role_id": role}
        for user, role in [(1, 1), (1, 2), (2, 1), (None, 1), (2, None)]
    ]
    return [
        (
            ids[node],
            rng.choice(["a", "a/b", "a-b", "A ", "", None]),
            ids[parent],
            rng.choice([*"t" * 20, "f", "T", None]),
            rng.choice([None, [], [], [], rng.choices([*grants, None], k=3)]),
        )
        for node, parent in parents.items()
    ]


def _make_edge_case_live_target(rng: random.Random) -> dict[str, list]:
    """Build a live target that contains a trial migration and has arbitrary foreign keys and nested-set bounds."""

    def pick_or_invalid(*values):
        return rng.choice([*values, None, 9999])

    tree = make_edge_case_tree(rng)
    most_common_parent = Counter(parent for _, _, parent, *_ in tree).most_common(1)[0][
        0
    ]
    projects = [
        (-50, "Tickets", None, None, None, 3, 90),
        (-51, "tickets", None, None, "t", None, 7),
    ]
    for node, _, parent, *_ in tree:
        name, parent = pick_or_invalid("Tickets") if parent else "Own", (
            -50 if node == most_common_parent else parent
        )
        projects.append(
            (
                node,
                str(name),
                None,
                parent,
                "t",
                pick_or_invalid(*range(300)),
                pick_or_invalid(*range(300)),
            )
        )
    project_ids = [project[0] for project in projects]
    members = [("members", n, 1, pick_or_invalid(*project_ids)) for n in range(60)]
    grants = [
        (
            "member_roles",
            n,
            None,
            None,
            pick_or_invalid(*range(200)),
            3,
            pick_or_invalid(*range(90)),
        )
        for n in range(80)
    ]
    suffixes = ["(Tickets id : {})", "(see {})", "({})", "{} "]
    issues = [
        (
            n,
            1,
            pick_or_invalid(*project_ids),
            "old",
            rng.choice(suffixes).format(pick_or_invalid(*range(-25, 400))),
            1,
            None,
            1,
            1,
        )
        for n in range(-5, 300, 3)
    ]
    return {
        "live_projects": projects,
        "live_access": members + grants,
        "live_issues": [*issues, (500,)],
        "live_journals": [
            (pick_or_invalid(*range(-5, 40), 501), "Issue", 1, "Seen")
            for _ in range(150)
        ],
    }


def make_edge_case_dataset(seed: int = 1) -> dict[str, list]:
    """Build a dataset of edge cases: ambiguous names, shared email addresses, malformed dates and extreme ids."""
    rng = random.Random(seed)
    surveys = [
        *_assign_ids(
            "Alpha",
            "Alpha",
            "n/a",
            "n/a",
            "Tickets",
            None,
            "In/out",
            "In-out",
            "general,Zed",
        ),
        (-5, ""),
    ]
    sweep_names = [
        *(
            "General, Alpha",
            "GENERAL,Orv",
            "General,",
            "General, 😀/😀",
            "General, n/a",
            "Wave 1/2",
            "Wave 1-2",
            "Pilot",
        ),
        *(
            "Pilot",
            "Pilot ",
            "n/a",
            "n/a",
            "N/A",
            "Alpha",
            "Tickets",
            "",
            None,
            *(f"Wave {n}" for n in range(3, 20)),
        ),
    ]
    survey_ids = [*(survey_id for survey_id, _ in surveys), 7, 8, 9, 7, 8, 9, None, 999]
    sweeps = [
        (3 * n - 6, name, survey_ids[n % len(survey_ids)])
        for n, name in enumerate(sweep_names)
    ]
    accounts = _make_edge_case_accounts(rng)
    user_ids = [account[0] for account in accounts]

    def make_fields() -> tuple:
        return _make_edge_case_fields(rng, [sweep[0] for sweep in sweeps], user_ids)

    jobs = [
        (job_id, *make_fields())
        for job_id in (*range(-25, 400), -1000, -1001, 2**53 + 1, 2**63 - 2000)
    ]
    jobs += [(2000 + n, *jobs[n % 4][1:]) for n in range(7)]
    rng.shuffle(jobs)
    group_ids = [1, 1, 2, 2, *range(1, 12), None]
    user_groups = [
        (rng.choice([*user_ids, None, 999]), rng.choice(group_ids)) for _ in range(95)
    ]
    dataset = make_small_dataset() | _make_edge_case_live_target(random.Random(seed))
    return dataset | {
        "query_type": _assign_ids(
            "Data", "Bug", "Advice", "Access", "Data", None, "Unused"
        ),
        "job_status": [
            *dataset["job_status"],
            (8, "resolved"),
            (9, "Logged"),
            (-1, None),
        ],
        "severity": [*dataset["severity"], (6, "Low "), (7, None)],
        "survey": surveys,
        "sweep": sweeps,
        "tg_user": accounts,
        "tg_group": [
            *dataset["tg_group"],
            *enumerate(["SysAdmin", "Client", "blogger", None, "admın", ""], 5),
        ],
        "user_group": [*user_groups, (2**40, 4), (2**40, 4), (2**40, 2)],
        "job": jobs,
        "job_change": _make_edge_case_changes(rng, jobs, make_fields),
        "project_tree": make_edge_case_tree(rng),
        "target_base": dataset["target_base"]
        + preset(
            trackers=[(9, "Extra")],
            roles=[
                (8, "Anonymous", None, None, "f"),
                (9, "Manager", 9, "more", "t"),
                (11, "Fixer", 3, "old", "t"),
            ],
            issue_statuses=[
                (10, "New", "t", None),
                (11, None, None, 0),
                (12, "Unresolved", None, 1),
            ],
            enumerations=[(20, "IssuePriority", "Normal")],
            users=[
                (2, "", "", "Nobody", "", "Guest"),
                (5, "desk", "Name", "Desk", "desk@ioe.example", "User"),
                (6, "team", None, "Tickets-admin", "team@ioe.example", "Group"),
                (8, None, None, None, None, "User"),
            ],
        ),
    }
