"""Transform the raw community tables into a single feed of engagement events.

An *action* is a row in one of the seven action tables. An *event* is derived by rule from an action
or a profile, and has ``profile_id``, ``event_date``, ``kind`` and an ``occurrences`` count. Storing
a count instead of duplicate rows lets every downstream step aggregate before joining.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from patronlens.event_kinds import CODE_COLUMNS, EVENT_KINDS, KIND_INDEX_BY_KEY
from patronlens.functions.scoring import WINDOW_DAYS
from patronlens.functions.times import start_of_next_day, start_of_day
from patronlens.operators.frames import union_all
from patronlens.operators.joins import lookup_join

PROFILE_COLUMNS = (
    "id",
    "name",
    "email",
    "photo_asset_id",
    "tenant_admin",
    "created_at",
    "last_updated_at",
    "referred_profile_id",
)

_EXPLODE_CHUNK_SIZE = 10_000


@dataclass(frozen=True)
class Community:
    """Engagement scoring inputs: profiles and the outputs of ``union_actions`` and ``count_entries``."""

    profiles: DataFrame
    actions: DataFrame
    entries: DataFrame

    def events(
        self, since: date | None = None, through: date | None = None
    ) -> DataFrame:
        """Return all events in the inclusive date range, including those of non-members."""
        action_events = build_action_events(
            filter_actions_by_date(self.actions, since, through), self.entries
        )
        profile_events = build_profile_events(self.profiles, since, through)
        return action_events.select(*profile_events.columns).unionByName(profile_events)

    def members(self, *columns: str) -> DataFrame:
        return filter_eligible_members(self.profiles, *columns)

    def daily_events(
        self, since: date | None = None, through: date | None = None
    ) -> DataFrame:
        """Return event counts per member, kind and day, partitioned by member.

        Daily aggregation bounds the rows per member, so downstream grouping or windowing by member
        is safe from skew and needs no further shuffle.
        """
        grouped = self.events(since, through).groupBy(
            "profile_id", "event_date", "kind"
        )
        daily_counts = grouped.agg(
            F.sum("occurrences").alias("occurrences")
        ).repartition("profile_id")
        return daily_counts.join(self.members(), "profile_id")


def window_start(as_of: date) -> date:
    """Return the first date of the scoring window for ``as_of``."""
    return as_of - timedelta(days=WINDOW_DAYS)


def filter_eligible_members(profiles: DataFrame, *columns: str) -> DataFrame:
    """Return the profiles eligible for scoring, which excludes tenant admins."""
    return profiles.filter("NOT tenant_admin OR tenant_admin IS NULL").select(
        col("id").alias("profile_id"), *columns
    )


def action_columns(table: str) -> list[str]:
    """Return the columns of an action table that the event rules require."""
    target_column = "external_id" if table == "member_comments" else None
    return [
        name
        for name in ("profile_id", "created_at", CODE_COLUMNS[table], target_column)
        if name
    ]


def union_actions(
    tables: Mapping[str, DataFrame], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Union batch or streaming action tables into a common schema, scanning each once.

    ``kind`` is set where the row's code matches a rule (``has_kind``). ``entry_id`` is the contest entry
    that a comment may reference, regardless of its code.
    """
    normalized_dfs = [
        df.selectExpr(
            f"'{table}' AS source_table",
            "profile_id",
            "created_at",
            *_rule_columns(table),
            *extra_columns,
        )
        for table, df in tables.items()
    ]
    return union_all(normalized_dfs)


def count_entries(entries: DataFrame) -> DataFrame:
    """Count rows per contest entry ID."""
    return entries.groupBy(col("id").alias("entry_id")).agg(
        count("*").alias("entry_rows")
    )


def filter_actions_by_date(
    actions: DataFrame, since: date | None = None, through: date | None = None
) -> DataFrame:
    """Return actions in the date range that may match a rule. Both predicates are pushed down to the scans."""
    filtered_actions = actions.filter(
        _in_date_range("created_at", since, through)
    ).filter("has_kind OR entry_id IS NOT NULL")
    dated_actions = filtered_actions.selectExpr(
        "*", "CAST(created_at AS date) AS event_date", "1L AS occurrences"
    )
    return dated_actions.drop("created_at", "has_kind")


def build_action_events(actions: DataFrame, entries: DataFrame) -> DataFrame:
    """Derive events from dated actions.

    A comment counts once for its code, and again for every contest entry row matching its ``entry_id``.
    Post and entry IDs overlap, so one comment can match both rules.
    """
    entry_matches = lookup_join(
        actions.filter("entry_id IS NOT NULL").drop("kind"), entries, ["entry_id"]
    )
    contest_comments = entry_matches.withColumns(
        {
            "kind": lit(KIND_INDEX_BY_KEY["contest_comment"]),
            "occurrences": expr("occurrences * entry_rows"),
        }
    )
    events = actions.filter("kind IS NOT NULL").unionByName(
        contest_comments, allowMissingColumns=True
    )
    return events.drop("entry_id", "entry_rows")


def build_profile_events(
    profiles: DataFrame, since: date | None = None, through: date | None = None
) -> DataFrame:
    """Derive profile completion and referral sign-up events, both attributed to the profile itself."""
    is_complete = (
        "name IS NOT NULL AND email IS NOT NULL AND photo_asset_id IS NOT NULL"
    )
    completion_sql = f"{KIND_INDEX_BY_KEY['profile_completion']}, if({is_complete}, last_updated_at, NULL)"
    referral_sql = f"{KIND_INDEX_BY_KEY['refer_a_friend']}, if(referred_profile_id IS NOT NULL, created_at, NULL)"
    changed_profiles = profiles.filter(
        _in_date_range("last_updated_at", since, through)
        | _in_date_range("created_at", since, through)
    )
    events = changed_profiles.selectExpr(
        "id AS profile_id",
        f"stack(2, {completion_sql}, {referral_sql}) AS (kind, happened_at)",
    )
    return events.filter(_in_date_range("happened_at", since, through)).selectExpr(
        "profile_id",
        "CAST(happened_at AS date) AS event_date",
        "kind",
        "1L AS occurrences",
    )


def explode_occurrences(events: DataFrame) -> DataFrame:
    """Explode ``occurrences`` into individual rows, in two steps to bound the array size."""
    chunks_df = events.selectExpr(
        "*", f"explode(sequence(occurrences, 1, -{_EXPLODE_CHUNK_SIZE})) AS remaining"
    )
    exploded_df = chunks_df.selectExpr(
        "*", f"explode(sequence(1, least(remaining, {_EXPLODE_CHUNK_SIZE}))) AS copy"
    )
    return exploded_df.drop("occurrences", "remaining", "copy")


def _rule_columns(table: str) -> list[str]:
    kinds = {
        index: kind for index, kind in enumerate(EVENT_KINDS) if kind.table == table
    }
    entry_id = (
        "external_id AS entry_id"
        if "external_id" in action_columns(table)
        else "NULL AS entry_id"
    )
    column = CODE_COLUMNS[table]
    if column is None:
        (index,) = kinds
        return ["TRUE AS has_kind", f"{index} AS kind", entry_id]
    index_by_code = {
        f"'{code}'": index for index, kind in kinds.items() for code in kind.codes
    }
    cases = " ".join(
        f"WHEN {code} THEN {index}" for code, index in index_by_code.items()
    )
    return [
        f"{column} IN ({', '.join(index_by_code)}) AS has_kind",
        f"CASE {column} {cases} END AS kind",
        entry_id,
    ]


def _in_date_range(column: str, since: date | None, through: date | None) -> Column:
    timestamp = col(column)
    condition = timestamp >= start_of_day(since) if since else timestamp.isNotNull()
    return (
        condition & (timestamp < start_of_next_day(through)) if through else condition
    )
