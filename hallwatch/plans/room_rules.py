"""Build the current state, version history and point-in-time alerts from the room rule change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.bands import BOUND_COLUMNS, can_fire, rule_fires
from hallwatch.operators.intervals import interval_join
from hallwatch.operators.latest import last_per_key
from hallwatch.operators.ordered import OrderedRows, WindowFrame, nearest_non_null
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    compute_window_averages,
)
from hallwatch.sinks.table import Table, hash_bucket
from hallwatch.sources.tables import SCHEMAS, read_table
from hallwatch.storage import materialize, new_scratch_path

_RULE_VALUE_COLUMNS = ("room_id", *BOUND_COLUMNS, "code", "message")
_VERSION_BUCKET_SECONDS = 4 * 3_600


def open_room_rule_table(spark: SparkSession, path: str, num_buckets: int = 4) -> Table:
    """Open the table of each rule's latest change. Tombstones are kept so an older change cannot restore a rule."""
    return Table(
        spark, path, SCHEMAS["room_rule_changes"], hash_bucket("rule_id", num_buckets)
    )


def merge_rule_changes(table: Table, changes: DataFrame) -> None:
    """Upsert changes into a table from `open_room_rule_table`. The merge is idempotent and order-independent."""

    def get_latest_changes(df: DataFrame) -> DataFrame:
        return last_per_key(
            df,
            ["rule_id"],
            ["changed_at", "change_id"],
            ["removed", *_RULE_VALUE_COLUMNS],
        )

    table.upsert(get_latest_changes(changes), get_latest_changes)


def read_current_rules(table: Table) -> DataFrame:
    return table.read().filter("NOT removed").drop("removed")


def build_rule_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 rule versions, each valid over [`valid_from`, `valid_to`); a null `valid_to` is open-ended."""
    effective_changes = last_per_key(
        changes,
        ["rule_id", "changed_at"],
        ["change_id"],
        ["removed", *_RULE_VALUE_COLUMNS],
    )
    return (
        OrderedRows.of(effective_changes, ["rule_id"], ["changed_at"])
        .scan(valid_to=nearest_non_null("changed_at", WindowFrame.AFTER))
        .result()
        .filter("NOT removed")
        .select(
            "change_id",
            "rule_id",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            *_RULE_VALUE_COLUMNS,
        )
    )


def compute_room_averages(
    readings: DataFrame,
    sensors: DataFrame,
    window_config: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> DataFrame:
    """Compute window averages per room, excluding readings whose sensor is not assigned to a room."""
    room_lookup = SkewAwareLookup(
        sensors.filter("room_id IS NOT NULL").select("sensor_id", "room_id"),
        ["sensor_id"],
    )
    return compute_window_averages(
        room_lookup.join(readings), ["room_id"], window_config
    )


def compute_room_alerts(windows: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the rules that fire on each room's windows, using the rule versions valid at the window start."""
    eligible_versions = materialize(
        versions.filter(F.isnotnull("room_id") & can_fire()).drop("message")
    )
    matches = interval_join(
        windows,
        eligible_versions,
        "window_start",
        ("valid_from", "valid_to"),
        _VERSION_BUCKET_SECONDS,
        ["room_id"],
        rule_fires(),
    )
    code = F.col("code").cast("string")
    return matches.select(
        "room_id", "window_start", "rule_id", "change_id", code, "t_avg", "h_avg"
    )


@job
def room_rules_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the room rule table and return the current rules.

    Returns one row per rule with its latest values. Rules whose latest change is a removal are excluded.
    """
    table = open_room_rule_table(spark, new_scratch_path(spark, "room-rules"))
    merge_rule_changes(table, read_table(spark, data_dir, "room_rule_changes"))
    return read_current_rules(table)


@job
def room_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of room rules from the change log, for point-in-time lookups.

    Returns one row per version, valid until the rule's next change or removal. If changes to a rule share a
    timestamp, the one with the highest `change_id` takes precedence.
    """
    return build_rule_versions(read_table(spark, data_dir, "room_rule_changes"))


@job
def room_alerts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each room's historical window averages against the rules in effect at the time.

    Returns one row per room, window and fired rule, with the `change_id` that created that rule version.
    """
    windows = compute_room_averages(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )
    return compute_room_alerts(windows, room_rule_history(spark, data_dir))
