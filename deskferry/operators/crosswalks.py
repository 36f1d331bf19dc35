"""Build crosswalks from source ids to target ids and use them to remap foreign keys in fact tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import create_map, expr, lit, try_element_at

from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.joins import fan_out_join, fits_broadcast, lookup_join
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize

# A source expression and a target expression. Two rows match if these are equal and not null.
MatchRule = tuple[Column | str, Column | str]


@dataclass(frozen=True)
class Crosswalk:
    """Source and target rows with one match key per rule: ``key0``, ``key1`` and so on.

    Matches are not necessarily unique. ``pairs`` lists every match. ``summary`` only counts them, and
    scales linearly with table size no matter how ambiguous the keys are.
    """

    source: DataFrame
    target: DataFrame
    keys: Sequence[str]
    salted: bool = True

    def _probes(self, rule_sets: Sequence[Sequence[str]]) -> str:
        """Build SQL for one join key per rule set, equal on two rows only when they match on all its rules."""
        key_exprs = []
        for index, keys in enumerate(rule_sets):
            concat_args = ", ".join(
                f"':', octet_length(string({key})), ':', {key}" for key in keys
            )
            key_exprs.append(f"concat('{index}', {concat_args})")
        return f"array({', '.join(key_exprs)})"

    def _once_per_rule(self, df: DataFrame, row_id: str) -> DataFrame:
        """Explode each row into one row per non-null join key (``probe``), along with the keys of earlier rules."""
        join_keys_sql = self._probes([[key] for key in self.keys])
        exploded = df.selectExpr(row_id, f"{join_keys_sql} AS probes").selectExpr(
            "*", "posexplode(probes) AS (rule, probe)"
        )
        earlier_keys_sql = f"slice(probes, 1, rule) AS earlier_of_{row_id}"
        return exploded.where("probe IS NOT NULL").selectExpr(
            row_id, "probe", earlier_keys_sql
        )

    def pairs(self) -> DataFrame:
        """Return each ``old_id`` and ``new_id`` pair that matches on any rule, without duplicates.

        A join on the disjunction of the rules would compare every source row with every target
        row. Instead each row enters a single equi-join once per rule, and a pair is kept only for
        the first rule that it matches.
        """
        source = self._once_per_rule(self.source, "old_id")
        target = self._once_per_rule(self.target, "new_id")
        matched = (
            fan_out_join(source, target, "probe", "new_id")
            if self.salted
            else source.join(target, "probe")
        )
        first_matches = matched.where(
            "arrays_overlap(earlier_of_old_id, earlier_of_new_id) IS NOT TRUE"
        )
        return first_matches.selectExpr("old_id", "new_id")

    def summary(self) -> DataFrame:
        """Return one row per source row: ``old_id``, its number of ``matches`` and the lowest ``new_id``.

        Targets are counted per key and per combination of keys. The counts are combined by
        inclusion-exclusion, so a target that matches several rules is counted once.
        """
        rule_sets = [
            rule_set
            for size in range(1, len(self.keys) + 1)
            for rule_set in combinations(self.keys, size)
        ]
        join_keys_sql = f"posexplode({self._probes(rule_sets)}) AS (rule_set, probe)"
        # Keep one null join key for a source row without any keys, so it still appears in the output.
        source_keys = self.source.selectExpr("old_id", join_keys_sql).where(
            "probe IS NOT NULL OR rule_set = 0"
        )
        all_keys = union_all(
            [
                source_keys,
                self.target.selectExpr("new_id", join_keys_sql).where(
                    "probe IS NOT NULL"
                ),
            ]
        )
        agg_exprs = ["count(new_id) AS targets", "min(new_id) AS lowest"]
        with_counts = with_group_totals(
            all_keys, "old_id", ["probe"], agg_exprs, having="targets > 0", how="left"
        )
        source_counts = with_counts.where("old_id IS NOT NULL")
        if len(rule_sets) == 1:
            return source_counts.selectExpr(
                "old_id", "coalesce(targets, 0) AS matches", "lowest AS new_id"
            )
        signs = ", ".join("1" if len(rule_set) % 2 else "-1" for rule_set in rule_sets)
        match_count = expr(
            f"coalesce(sum(array({signs})[rule_set] * targets), 0) AS matches"
        )
        return source_counts.groupBy("old_id").agg(
            match_count, expr("min(lowest) AS new_id")
        )


def crosswalk_by_rules(
    source: DataFrame,
    target: DataFrame,
    rules: Sequence[MatchRule],
    source_id: str = "id",
    salted: bool = True,
) -> Crosswalk:
    """Match rows that satisfy any of the rules. ``salted`` can be disabled for small lookup tables."""
    keys = [f"key{index}" for index in range(len(rules))]
    source_keys, target_keys = zip(*rules)
    return Crosswalk(
        source.select(source_id, *source_keys).toDF("old_id", *keys),
        target.select("id", *target_keys).toDF("new_id", *keys),
        keys,
        salted,
    )


def crosswalk_by_key(
    source: DataFrame, target: DataFrame, source_key: str, target_key: str
) -> Crosswalk:
    """Match rows whose natural keys are exactly equal."""
    return crosswalk_by_rules(source, target, [(source_key, target_key)])


def crosswalk_by_labels(
    source: DataFrame, target: DataFrame, label_mapping: Mapping[str, str] | None = None
) -> Crosswalk:
    """Match two lookup tables by ``name``. With ``label_mapping``, only mapped names match, after translation."""
    source_key: Column | str = "name"
    if label_mapping is not None:
        source_key = try_element_at(
            create_map(
                *(lit(label) for pair in label_mapping.items() for label in pair)
            ),
            "name",
        )
    return crosswalk_by_rules(source, target, [(source_key, "name")], salted=False)


def remap_foreign_keys(
    facts: DataFrame, fact_id: str, pairs_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace each foreign key column with the ``new_id`` from its materialized crosswalk pairs.

    A fact with a null or unmatched key is dropped, and a fact whose key has several matches is
    repeated for each. Use ``resolve_foreign_keys`` to keep every fact exactly once.
    """
    lookups = {
        key: pairs.selectExpr(f"old_id AS `{key}`", f"new_id AS `_new_{key}`")
        for key, pairs in pairs_by_column.items()
    }
    if not all(map(fits_broadcast, pairs_by_column.values())):
        # Materialize so that hot key detection and the joins share a single scan of the upstream data.
        facts = materialize(facts)
    remapped = lookup_join(facts, fact_id, lookups).drop(*pairs_by_column)
    return remapped.withColumnsRenamed({f"_new_{key}": key for key in pairs_by_column})


def resolve_foreign_keys(
    facts: DataFrame, fact_id: str, summaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep every fact once, and add ``COLUMN_matches`` and ``COLUMN_lowest`` from each materialized summary.

    The match count is null if the key is null or missing from the source, and 0 if it exists
    in the source but matches no target.
    """
    lookups = {
        key: summary.toDF(key, f"{key}_matches", f"{key}_lowest")
        for key, summary in summaries.items()
    }
    return lookup_join(facts, fact_id, lookups, "left")
