"""Test matching sweeps to live projects by name similarity."""

from __future__ import annotations

import random

import pytest

from deskferry import Setup
from deskferry.audits.target import verify_target
from deskferry.identity.renamed import (
    SIMILARITY_THRESHOLDS,
    migrate_into_similar_projects,
    pair_sweeps_with_projects,
)
from deskferry.operators.matching import match_in_hubs
from deskferry.plans.live import migrate_waves
from deskferry.plans.run import ChangedInputsError
from deskferry.specs import load_spec_sql
from tests.desks import make_small_dataset
from tests.helpers import (
    assert_rows_equal,
    create_df,
    run_sql,
    get_sample_dir,
    collect_tuples,
    write_inputs,
)
from tests.test_matching import assert_max_weight_matching


def test_overlapping_hubs_yield_max_weight_matching(spark):
    rng, members, weights = random.Random(0), [], {}
    for hub in range(300):
        left_ids, right_ids = (
            [hub // 4 * 10 + n for n in rng.sample(range(4), rng.randint(0, 3))]
            for _ in range(2)
        )
        weight = rng.randint(0, 3)
        members += [
            (hub, weight, is_bidder, n)
            for is_bidder, ids in ((True, left_ids), (False, right_ids))
            for n in ids
        ]
        weights |= {
            (left, right): max(weight, weights.get((left, right), 0))
            for left in left_ids
            for right in right_ids
            if weight
        }
    members_df = create_df(
        spark,
        "hub long, weight long, is_bidder boolean, id long",
        [*members, (0, 3, True, None)],
    )
    assert_max_weight_matching(collect_tuples(match_in_hubs(members_df)), weights)


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_sweep_project_matching_maximizes_similarity_weight(spark, empty, tables):
    input_dir = get_sample_dir("sf0.01") if tables == "sample" else empty
    similarity_sql = f"SELECT sweep_id, project_id, similarity FROM ({load_spec_sql('similar_projects')}) WHERE origin = 'live'"
    pairs = collect_tuples(run_sql(input_dir, similarity_sql))
    weights = {
        (sweep, project): sum(
            similarity >= float(threshold) for threshold in SIMILARITY_THRESHOLDS
        )
        for sweep, project, similarity in pairs
    }
    actual = collect_tuples(pair_sweeps_with_projects(spark, input_dir))
    assert_rows_equal(
        run_sql(input_dir, "SELECT id FROM sweep"), [row[:1] for row in actual]
    )
    assert_max_weight_matching([row for row in actual if row[1] is not None], weights)


def test_migrates_jobs_and_trackers_into_renamed_project_unless_match_is_ambiguous(
    spark, tmp_path
):
    dataset = make_small_dataset()
    sweep_names = ["North wave 2", *["South panel"] * (len(dataset["sweep"]) - 1)]
    dataset["sweep"] = [
        (sweep_id, name, survey_id)
        for (sweep_id, _, survey_id), name in zip(dataset["sweep"], sweep_names)
    ]
    live_project_names = ["Wave 2, north (old)", "Panel south", "south PANEL"]
    projects = [
        (10 + n, name, name, None, None, 2 * n + 1, 2 * n + 2)
        for n, name in enumerate(live_project_names)
    ]
    setup = Setup(
        write_inputs(tmp_path / "inputs", **dataset, live_projects=projects),
        output=str(tmp_path / "output"),
    )
    issues_df = migrate_into_similar_projects(spark, setup)
    assert {
        row[0]
        for row in collect_tuples(issues_df.where("adopted").select("project_id"))
    } == {10}
    assert_rows_equal(
        spark.read.parquet(f"{setup.output}/adoptions.parquet"),
        [(dataset["sweep"][0][0], 10)],
    )
    project_trackers_df = spark.read.parquet(
        f"{setup.output}/projects_trackers.parquet"
    )
    assert_rows_equal(
        issues_df.where("tracker_id > 3").join(
            project_trackers_df, project_trackers_df.columns, "left_anti"
        ),
        [],
    )
    assert_rows_equal(verify_target(spark, setup).where("NOT passed"), [])
    with pytest.raises(ChangedInputsError):
        migrate_waves(spark, setup, [1])
