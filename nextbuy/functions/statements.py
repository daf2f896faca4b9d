"""Render serving-table changes as SQL statements. They are for auditing and never executed."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, lit, replace

from nextbuy.rules import ACTIVE_STATUS, MAIN_SITE_ID

# Statement templates for the audit trail.
_UPDATE = (
    "update user_recs set recommends = '%s', update_date = now() where user_id = %d"
)
_INSERT = (
    "insert user_recs (site_id, user_id, recommends, status, update_date) "
    f"values ({MAIN_SITE_ID}, %d, '%s', {ACTIVE_STATUS}, now())"
)


def escape_single_quotes(column: str) -> Column:
    """Escape single quotes for use in a SQL string literal."""
    return replace(col(column), lit("'"), lit("''"))


def build_update_statement() -> Column:
    """Build the UPDATE statement that sets `recommends` for an existing `user_id`."""
    return format_string(_UPDATE, escape_single_quotes("recommends"), "user_id")


def build_insert_statement() -> Column:
    """Build the INSERT statement for a new `user_id` and its `recommends` list."""
    return format_string(_INSERT, "user_id", escape_single_quotes("recommends"))
