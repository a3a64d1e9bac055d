"""Contact-record lookups: counts and addresses by state and name.

Each is a filter and a count over ``userinfo``; a global ``count`` always
returns exactly one row, 0 when nothing matches.  Written as pushed-down
filters, these read only the row groups a state-sorted copy of the table
(see ``plans.layout``) holds for the state asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import folded_equals, folded_startswith


def count_users_by_name_state(users: DataFrame, name: str, state_id: int) -> DataFrame:
    """Rows in the state whose name equals ``name`` ignoring case and accents."""
    hit = (F.col("state_id") == F.lit(state_id)) & folded_equals("name", name)
    return users.filter(hit).agg(F.count("*").alias("n"))


def count_users_by_state(users: DataFrame, state_id: int) -> DataFrame:
    """Rows in one state."""
    return users.filter(F.col("state_id") == F.lit(state_id)).agg(F.count("*").alias("n"))


def user_addresses_by_state(users: DataFrame, state_id: int) -> DataFrame:
    """City and address of every row in one state; duplicates kept."""
    return users.filter(F.col("state_id") == F.lit(state_id)).select("state_id", "city", "address")


def users_per_state(users: DataFrame) -> DataFrame:
    """Rows per state id, state 0 (unknown) included."""
    return users.groupBy("state_id").agg(F.count("*").alias("n"))


def count_loaded_users(users: DataFrame, prefix: str) -> DataFrame:
    """Post-load check: rows whose email starts with ``prefix`` (case and accents ignored)."""
    hit = F.coalesce(folded_startswith("email", prefix), F.lit(False))
    return users.filter(hit).agg(F.count("*").alias("total_records_inserted"))


# Expected results as DuckDB SQL for the default parameters.
COUNT_USERS_BY_NAME_STATE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS n FROM userinfo
WHERE state_id = 12 AND strip_accents(lower(name)) = strip_accents(lower('Vela Quorn'))
"""

COUNT_USERS_BY_STATE_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS n FROM userinfo WHERE state_id = 12"

USER_ADDRESSES_BY_STATE_SQL = "SELECT state_id, city, address FROM userinfo WHERE state_id = 12"

USERS_PER_STATE_SQL = """
SELECT state_id, CAST(COUNT(*) AS BIGINT) AS n FROM userinfo GROUP BY state_id
"""

COUNT_LOADED_USERS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_records_inserted FROM userinfo
WHERE starts_with(strip_accents(lower(email)), 'ka')
"""
