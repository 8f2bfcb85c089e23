"""Extract listing states from payloads and map them to catalog states and lifecycle stages."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relist.functions.payloads import TEXT, field_name, read_payload
from relist.functions.values import null_if_empty

# The agreed mapping from source state to catalog state.
CATALOG_STATES = {
    "approved": "draft",
    "archived": "archived",
    "draft": "draft",
    "live": "live",
    "live_boosting_failed": "live_boosting_failed",
    "live_changes_approved": "live",
    "live_changes_pending_approval": "live_changes_pending_approval",
    "live_changes_pending_publishing": "live_changes_validation_requested",
    "live_changes_publishing_failed": "live_changes_allocation_failed",
    "live_changes_rejected": "live_changes_rejected",
    "live_deletion_failed": "live_delete_failed",
    "live_pending_deletion": "live_delete_requested",
    "live_pending_unpublishing": "live_deallocation_requested",
    "live_unpublishing_failed": "live_deallocation_failed",
    "pending_approval": "draft_pending_approval",
    "pending_publishing": "validation_requested",
    "publishing_failed": "allocation_failed",
    "rejected": "rejected",
    "takendown": "takendown",
    "takendown_changes_pending_approval": "takendown_pending_approval",
    "takendown_changes_pending_publishing": "takendown_validation_requested",
    "takendown_changes_publishing_failed": "takendown_allocation_failed",
    "takendown_changes_rejected": "takendown",
    "takendown_pending_archiving": "archived",
    "takendown_pending_deletion": "takendown",
    "unpublished": "unpublished",
}

# Catalog states that belong to the draft stage.
DRAFT_STATES = (
    "draft",
    "draft_pending_approval",
    "rejected",
    "approved",
    "unpublished",
    "validation_requested",
    "validation_failed",
    "allocation_requested",
    "allocation_failed",
)

# Candidate paths for each value in a STATE payload, in order of precedence.
STATE_PATHS = ("type", "type.S", "M.type.S", "M.type", "S")
STAGE_PATHS = ("stage", "stage.S", "M.stage.S", "M.stage")
REASON_PATHS = ("reasons", "M.reasons")

STATE_SHAPE = dict.fromkeys(STATE_PATHS, TEXT)
STAGE_SHAPE = dict.fromkeys(STAGE_PATHS, TEXT)
REASON_SHAPE = dict.fromkeys(REASON_PATHS, [{"ar": TEXT, "en": TEXT}])

# The state mapping is embedded in the query plan as a literal, so its size is checked on load.
MAX_STATES = 10_000


@dataclass(frozen=True)
class StateMap:
    """A source-to-catalog state mapping, applied as a map lookup expression.

    Most listings share a handful of states, so a shuffle join on state would be heavily skewed.
    """

    entries: Mapping[str, str]

    @classmethod
    def from_table(cls, mapping_df: DataFrame) -> StateMap:
        """Load the mapping from a table with `source_state` and `catalog_state` columns."""
        rows = mapping_df.select("source_state", "catalog_state").take(MAX_STATES + 1)
        if len(rows) > MAX_STATES:
            raise ValueError(
                f"a table of over {MAX_STATES} rows is not a renaming of states"
            )
        return cls(dict(rows))

    def entry(self, state: Column | str) -> Column:
        """Look up the catalog state by exact match, returning null if unmapped."""
        lookup = F.from_json(
            F.lit(json.dumps(dict(self.entries))), "map<string,string>"
        )
        return F.try_element_at(lookup, state)

    def mapped(self, state: Column | str) -> Column:
        """Lowercase a state and map it to a catalog state. Unmapped states are only lowercased."""
        lowercase_state = F.lower(state)
        return F.coalesce(self.entry(lowercase_state), lowercase_state)


def coalesce_paths(struct_col: str, paths: tuple[str, ...]) -> Column:
    """Return the first non-null value among `paths` in a parsed payload struct."""
    return F.expr(
        "coalesce(" + ", ".join(f"{struct_col}.{field_name(p)}" for p in paths) + ")"
    )


def extract_reasons(struct_col: str) -> Column:
    """Return the reasons from a struct parsed with `REASON_SHAPE`, or null if there are none.

    Non-object elements keep their position and become structs with null `ar` and `en` fields.
    """
    reasons = null_if_empty(coalesce_paths(struct_col, REASON_PATHS))
    empty_reason = F.expr("struct(string(NULL) AS ar, string(NULL) AS en)")
    return F.transform(reasons, lambda reason: F.nvl(reason, empty_reason))


def with_payload_state(df: DataFrame, payload_col: str = "data") -> DataFrame:
    """Add a `payload_state` column with the raw, unmapped state from a STATE payload."""
    parsed_df = df.withColumn("payload_state", read_payload(payload_col, STATE_SHAPE))
    return parsed_df.withColumn(
        "payload_state", coalesce_paths("payload_state", STATE_PATHS)
    )


def stage(state: Column) -> Column:
    """Map a catalog state to its lifecycle stage. States outside the four stages pass through."""
    prefix_stage = F.regexp_substr(state, F.lit("^(live|takendown|archived)"))
    return F.coalesce(F.when(state.isin(*DRAFT_STATES), "draft"), prefix_stage, state)
