"""The change feed: every record version delivered by a run, including late-arriving and duplicate ones."""

from pyspark.sql import DataFrame

from linkwright.entities import VERSION_COLUMN
from linkwright.functions.keys import RECORD_KEY
from linkwright.operators.frames import collect_timestamp_literal, max_per_key

# Columns that identify a change. Duplicate deliveries of the same change differ only in `as_at`.
CHANGE_COLUMNS = ["crm_id", "model", "id", "name", "organisation__c", VERSION_COLUMN]


def filter_latest_run(feed_df: DataFrame) -> DataFrame:
    return feed_df.filter(f"as_at = {collect_timestamp_literal(feed_df, 'max(as_at)')}")


def get_latest_versions(feed_df: DataFrame) -> DataFrame:
    """Return each record's latest version and `deliveries` count. A late-arriving older version is never selected."""
    value_columns = ["id", "name", "organisation__c"]
    latest_df = max_per_key(
        feed_df,
        RECORD_KEY,
        [VERSION_COLUMN, "as_at", *value_columns],
        deliveries="count(*)",
    )
    return latest_df.select(
        "model", "crm_id", *value_columns, VERSION_COLUMN, "as_at", "deliveries"
    )
