"""Loading the shop's SQL dump files: one ``INSERT`` statement per line.

A dump line looks like::

    INSERT INTO Orders (Customer_Id, Total_Amount, Order_Date)
        VALUES (1913, 2234.05, TO_TIMESTAMP('2023-03-29 14:54:56', 'YYYY-MM-DD HH24:MI:SS'));

Only this one-line shape is accepted; it is recognised with two regular
expressions evaluated by Spark on every line (the statement shape, and the
list of values: numbers, ``NULL``, single-quoted strings with ``''`` for a
quote, and ``TO_TIMESTAMP(...)``).  Each value is matched to its column by
name, so columns may come in any order or be omitted; omitted columns take
the table's default.  Lines that do not fit (comments, cut-off lines, empty
lines, unknown or repeated columns, values of the wrong kind) are set aside
with a reason.

Rows without an explicit id take ids in dump order (``stmt_id``) through
``operators.ids.dense_ids``, which numbers each bucket of lines in its own
task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.ids import dense_ids
from basketry.sources.storage import ensure_checkpoint_dir

# One value of a VALUES list.  The possessive quantifiers never step back, so
# a string of any length needs no stack.
STRING = r"'[^']*+(?:''[^']*+)*+'"
# White space that may surround a statement.
BLANKS = " \t\r\n\f"
TIMESTAMP_CALL = r"TO_TIMESTAMP\(\s*" + STRING + r"\s*,\s*" + STRING + r"\s*\)"
NUMBER = r"-?\d+(?:\.\d+)?"
TOKEN = rf"(?i){STRING}|{TIMESTAMP_CALL}|NULL|{NUMBER}"
VALUE_LIST = rf"(?i)^\s*(?:{STRING}|{TIMESTAMP_CALL}|NULL|{NUMBER})(?:\s*,\s*(?:{STRING}|{TIMESTAMP_CALL}|NULL|{NUMBER}))*\s*$"

# The whole statement: table, column list, value list, optional semicolon.
STATEMENT = r"(?is)^INSERT\s+INTO\s+(\w+)\s*\(([^()]*)\)\s*VALUES\s*\((.*)\)\s*;?$"

# Date-time text inside TO_TIMESTAMP('...', ...): yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


@dataclass(frozen=True)
class FeedColumn:
    """A dump column: output name, value kind, Spark type and default."""

    source: str
    name: str
    kind: str  # "integer", "number", "string" or "timestamp"
    dtype: str
    default: object = None


@dataclass(frozen=True)
class FeedSpec:
    file_name: str
    table: str
    output: str
    columns: list[FeedColumn]
    required: list[str] = field(default_factory=list)
    id_column: str | None = None
    non_null: list[str] = field(default_factory=list)


def order_feed_spec() -> FeedSpec:
    return FeedSpec(
        "order_feed.sql",
        "Orders",
        "orders",
        [
            FeedColumn("Customer_Id", "customer_id", "integer", "bigint"),
            FeedColumn("Total_Amount", "total_amount", "number", "decimal(8,2)", "0.00"),
            FeedColumn("Order_Date", "order_date", "timestamp", "timestamp_ntz", "LOAD_TIME"),
        ],
        id_column="order_id",
    )


def product_feed_spec() -> FeedSpec:
    return FeedSpec(
        "product_feed.sql",
        "Product",
        "products",
        [
            FeedColumn("Category_Id", "category_id", "integer", "bigint"),
            FeedColumn("Name", "name", "string", "string"),
            FeedColumn("Description", "description", "string", "string"),
            FeedColumn("Price", "price", "number", "decimal(6,2)", "0.00"),
            FeedColumn("Stock_Quantity", "stock_quantity", "integer", "int", "0"),
        ],
        required=["Name"],
        id_column="product_id",
    )


def customer_feed_spec() -> FeedSpec:
    return FeedSpec(
        "customer_feed.sql",
        "Customer",
        "customers",
        [
            FeedColumn("Customer_Id", "customer_id", "integer", "bigint"),
            FeedColumn("First_Name", "first_name", "string", "string"),
            FeedColumn("Last_Name", "last_name", "string", "string"),
            FeedColumn("Email", "email", "string", "string"),
            FeedColumn("Password", "password", "string", "string"),
        ],
        required=["Customer_Id", "First_Name", "Last_Name", "Email", "Password"],
        non_null=["customer_id", "first_name", "last_name", "email", "password"],
    )


def order_details_feed_spec() -> FeedSpec:
    return FeedSpec(
        "order_details_feed.sql",
        "Order_Details",
        "order_lines",
        [
            FeedColumn("Order_Id", "order_id", "integer", "bigint"),
            FeedColumn("Product_Id", "product_id", "integer", "bigint"),
            FeedColumn("Quantity", "quantity", "integer", "int", "0"),
            FeedColumn("Unit_Price", "unit_price", "number", "decimal(6,2)", "0.00"),
        ],
        id_column="order_detail_id",
    )


def category_feed_spec() -> FeedSpec:
    return FeedSpec(
        "category_feed.sql",
        "Category",
        "categories",
        [FeedColumn("Category_Name", "category_name", "string", "string")],
        required=["Category_Name"],
        id_column="category_id",
        non_null=["category_name"],
    )


SPECS = {
    spec.file_name: spec
    for spec in [
        category_feed_spec(),
        product_feed_spec(),
        customer_feed_spec(),
        order_feed_spec(),
        order_details_feed_spec(),
    ]
}


def _token_kind_ok(token: Column, kind: str) -> Column:
    is_null = F.upper(token) == "NULL"
    if kind == "integer":
        ok = token.rlike(r"^-?\d+$")
    elif kind == "number":
        ok = token.rlike(rf"^{NUMBER}$")
    elif kind == "string":
        ok = token.startswith("'")
    else:
        ok = F.upper(token).startswith("TO_TIMESTAMP")
    return is_null | ok


def _unquote(token: Column) -> Column:
    """Text of a single-quoted token, with ``''`` read as one quote."""
    body = F.regexp_extract(token, r"(?s)^'(.*)'$", 1)
    return F.replace(body, F.lit("''"), F.lit("'"))


def _wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a zone-free timestamp; NULL if not a real time."""
    part = [F.regexp_extract(text, TIMESTAMP_TEXT, i).cast("int") for i in range(1, 7)]
    value = F.try_make_timestamp_ntz(*part[:5], part[5].cast("decimal(8,6)"))
    return F.when(text.rlike(TIMESTAMP_TEXT), value)


def _convert(token: Column, column: FeedColumn) -> Column:
    """The typed value of a token; NULL for the literal NULL."""
    if column.kind == "string":
        value = _unquote(token)
    elif column.kind == "timestamp":
        text = _unquote(F.regexp_extract(token, rf"(?is)^TO_TIMESTAMP\(\s*({STRING})", 1))
        value = _wall_clock(text)
    else:
        value = token.try_cast(column.dtype)
    return F.when(F.upper(token) == "NULL", F.lit(None).cast(column.dtype)).otherwise(
        value.cast(column.dtype)
    )


def parse_feed(feed: DataFrame, spec: FeedSpec, load_time: str | None = None) -> DataFrame:
    """Every line of ``spec.file_name`` with its typed values or a reject reason.

    Returns ``stmt_id, file_name, statement, reason`` (NULL when accepted)
    and one column per table column.
    """
    lines = feed.filter(F.col("file_name") == spec.file_name)
    text = F.trim(F.col("statement"), F.lit(BLANKS))
    parsed = lines.select(
        "stmt_id",
        "file_name",
        "statement",
        text.rlike(STATEMENT).alias("_shape"),
        F.regexp_extract(text, STATEMENT, 1).alias("_table"),
        F.transform(
            F.split(F.regexp_extract(text, STATEMENT, 2), ","), lambda c: F.lower(F.trim(c))
        ).alias("_cols"),
        F.regexp_extract(text, STATEMENT, 3).alias("_vals_text"),
    )
    parsed = parsed.withColumns(
        {
            "_vals_ok": F.col("_vals_text").rlike(VALUE_LIST),
            "_vals": F.regexp_extract_all(F.col("_vals_text"), F.lit(TOKEN), 0),
        }
    )
    known = [c.source.lower() for c in spec.columns]
    cols, vals = F.col("_cols"), F.col("_vals")
    unknown = F.exists(cols, lambda c: ~c.isin(known))
    repeated = F.size(F.array_distinct(cols)) < F.size(cols)
    missing = [F.array_contains(cols, r.lower()) for r in spec.required]
    # Each column's token and typed value are computed once, as columns of
    # their own, and the checks and the output read those columns.
    parsed = parsed.withColumns(
        {
            f"_tok_{column.name}": F.when(
                F.array_position(cols, column.source.lower()) > 0,
                F.try_element_at(vals, F.array_position(cols, column.source.lower()).cast("int")),
            )
            for column in spec.columns
        }
    )
    parsed = parsed.withColumns(
        {
            f"_val_{column.name}": _convert(F.col(f"_tok_{column.name}"), column)
            for column in spec.columns
        }
    )
    tokens = {column.name: F.col(f"_tok_{column.name}") for column in spec.columns}
    bad_value = F.lit(False)
    for column in spec.columns:
        token = tokens[column.name]
        kind_ok = F.coalesce(_token_kind_ok(token, column.kind), F.lit(True))
        converted = F.col(f"_val_{column.name}")
        converted_ok = token.isNull() | (F.upper(token) == "NULL") | converted.isNotNull()
        bad_value = bad_value | ~kind_ok | ~converted_ok
    reason = (
        F.when(~F.col("_shape") | ~F.col("_vals_ok"), F.lit("malformed statement"))
        .when(F.lower(F.col("_table")) != spec.table.lower(), F.lit("wrong table"))
        .when(F.size(cols) != F.size(vals), F.lit("column count mismatch"))
        .when(unknown, F.lit("unknown column"))
        .when(repeated, F.lit("repeated column"))
    )
    for required, present in zip(spec.required, missing):
        reason = reason.when(~present, F.lit(f"missing column {required}"))
    reason = reason.when(bad_value, F.lit("bad value"))
    for name in spec.non_null:
        reason = reason.when(F.upper(tokens[name]) == "NULL", F.lit("null value"))
    out = [F.col("stmt_id"), F.col("file_name"), F.col("statement"), reason.alias("reason")]
    for column in spec.columns:
        token = tokens[column.name]
        value = F.col(f"_val_{column.name}")
        if column.default == "LOAD_TIME":
            default = (
                F.expr(f"TIMESTAMP_NTZ '{load_time}'") if load_time else F.localtimestamp()
            )
        elif column.default is None:
            default = F.lit(None)
        else:
            default = F.lit(column.default)
        out.append(
            F.when(token.isNull(), default.cast(column.dtype)).otherwise(value).alias(column.name)
        )
    return parsed.select(*out)


def accepted_rows(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Valid lines as typed rows, with ids in dump order where the dump has none."""
    valid = parsed.filter(F.col("reason").isNull()).select(
        "stmt_id", *[c.name for c in spec.columns]
    )
    if spec.id_column is None:
        return valid
    numbered = dense_ids(valid, "stmt_id", spec.id_column)
    return numbered.select("stmt_id", spec.id_column, *[c.name for c in spec.columns])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        "stmt_id", "file_name", "statement", "reason"
    )


def first_wins(candidates: DataFrame, keys: list[str], order_col: str = "stmt_id") -> DataFrame:
    """Accept lines in ``order_col`` order unless an accepted earlier line shares a key.

    Equivalent to reading the lines one by one and keeping a line only if
    none of its ``keys`` values was already kept.  It is computed in rounds:
    lines sharing a key with an accepted earlier line are rejected, and a
    line that comes first on every key among the undecided lines is
    accepted.  Each round is a few grouped aggregates; realistic dumps
    settle in two or three rounds.  Returns the input plus ``accepted``.
    """
    ensure_checkpoint_dir(candidates.sparkSession)
    state = candidates.withColumn("accepted", F.lit(None).cast("boolean")).checkpoint()
    while not state.filter(F.col("accepted").isNull()).isEmpty():
        open_rows = state.filter(F.col("accepted").isNull())
        taken = state.filter(F.col("accepted"))
        blocked = None
        for key in keys:
            first_taken = taken.groupBy(key).agg(F.min(order_col).alias("_taken_at"))
            hit = (
                open_rows.join(first_taken, key)
                .filter(F.col("_taken_at") < F.col(order_col))
                .select(order_col)
            )
            blocked = hit if blocked is None else blocked.unionByName(hit)
        leaders = None
        for key in keys:
            first_open = open_rows.groupBy(key).agg(F.min(order_col).alias(order_col))
            leaders = first_open.select(order_col) if leaders is None else leaders.join(
                first_open.select(order_col), order_col
            )
        decided = (
            open_rows.join(blocked.distinct().withColumn("_blocked", F.lit(True)), order_col, "left")
            .join(leaders.withColumn("_leader", F.lit(True)), order_col, "left")
            .withColumn(
                "accepted",
                F.when(F.col("_blocked"), F.lit(False)).when(F.col("_leader"), F.lit(True)),
            )
            .drop("_blocked", "_leader")
        )
        state = state.filter(F.col("accepted").isNotNull()).unionByName(decided).checkpoint()
    return state


def load_customers(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted customers, and lines rejected for repeating an accepted id or email.

    Emails compare ignoring case; lines are taken in dump order.
    """
    spec = customer_feed_spec()
    candidates = parsed.filter(F.col("reason").isNull()).withColumn(
        "_email_key", F.lower("email")
    )
    decided = first_wins(candidates, ["customer_id", "_email_key"])
    accepted = decided.filter(F.col("accepted")).select(
        "stmt_id", *[c.name for c in spec.columns]
    )
    repeats = decided.filter(~F.col("accepted")).select(
        "stmt_id", "file_name", "statement", F.lit("repeated id or email").alias("reason")
    )
    return accepted, repeats


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of ``.sql`` dump files as ``stmt_id, file_name, statement``.

    ``stmt_id`` is the line's position over all files (files by name, lines
    in file order).  Spark reads each file in splits; a line's position is
    its split's offset (the number of lines in earlier splits, one row per
    split) plus its rank inside the split, which comes from the
    order-preserving row id of the split's task.  No task ever sees more
    than its own split.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("statement"),
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_lines")
    )
    earlier = Window.orderBy("file_name", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return raw.join(F.broadcast(splits), ["file_name", "_block"]).select(
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("stmt_id"),
        "file_name",
        "statement",
    )
