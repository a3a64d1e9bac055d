"""Dump loading against a plain line-by-line reading of the same dumps."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal, InvalidOperation

import pytest

from basketry.plans import feeds as feed_jobs
from basketry.sources import feeds
from basketry.sources.tables import FEED_STATEMENTS, read_table

LOAD_TIME = "2025-01-01 00:00:00"

STATEMENT = re.compile(r"^INSERT\s+INTO\s+(\w+)\s*\(([^()]*)\)\s*VALUES\s*\((.*)\)\s*;?$", re.I | re.S)
TOKEN = re.compile(
    r"'(?:[^']|'')*'|TO_TIMESTAMP\(\s*'(?:[^']|'')*'\s*,\s*'(?:[^']|'')*'\s*\)|NULL|-?\d+(?:\.\d+)?",
    re.I,
)


def split_values(text: str) -> list[str] | None:
    """Tokens of a VALUES list, or None when it is not a clean list."""
    tokens, pos = [], 0
    while True:
        while pos < len(text) and text[pos].isspace():
            pos += 1
        m = TOKEN.match(text, pos)
        if not m:
            return None
        tokens.append(m.group(0))
        pos = m.end()
        while pos < len(text) and text[pos].isspace():
            pos += 1
        if pos == len(text):
            return tokens
        if text[pos] != ",":
            return None
        pos += 1


def typed(token: str, spec: feeds.FeedColumn):
    if token.upper() == "NULL":
        return None, True
    if spec.kind == "string":
        if not token.startswith("'"):
            return None, False
        return token[1:-1].replace("''", "'"), True
    if spec.kind == "timestamp":
        m = re.match(r"(?i)TO_TIMESTAMP\(\s*'((?:[^']|'')*)'", token)
        if not m:
            return None, False
        try:
            return dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S"), True
        except ValueError:
            return None, False
    if spec.kind == "integer":
        if not re.fullmatch(r"-?\d+", token):
            return None, False
        return int(token), True
    if not re.fullmatch(r"-?\d+(\.\d+)?", token):
        return None, False
    scale = int(spec.dtype.split(",")[1].rstrip(")"))
    precision = int(spec.dtype.split("(")[1].split(",")[0])
    try:
        value = Decimal(token).quantize(Decimal(1).scaleb(-scale))
    except InvalidOperation:
        return None, False
    if len(value.as_tuple().digits) > precision:
        return None, False
    return value, True


def line_by_line_load(lines: list[tuple[int, str]], spec: feeds.FeedSpec) -> list[tuple]:
    """Load ``lines`` one by one, as the dump loader is specified to."""
    out = []
    for stmt_id, statement in sorted(lines):
        m = STATEMENT.match(statement.strip())
        if not m or m.group(1).lower() != spec.table.lower():
            continue
        cols = [c.strip().lower() for c in m.group(2).split(",")]
        vals = split_values(m.group(3))
        known = {c.source.lower(): c for c in spec.columns}
        if vals is None or len(vals) != len(cols) or len(set(cols)) != len(cols):
            continue
        if any(c not in known for c in cols) or any(r.lower() not in cols for r in spec.required):
            continue
        row, ok = {}, True
        for col, token in zip(cols, vals):
            value, good = typed(token, known[col])
            ok = ok and good
            row[known[col].name] = value
            if known[col].name in spec.non_null and token.upper() == "NULL":
                ok = False
        if not ok:
            continue
        for c in spec.columns:
            if c.name not in row:
                if c.default == "LOAD_TIME":
                    row[c.name] = dt.datetime.fromisoformat(LOAD_TIME)
                elif c.default is None:
                    row[c.name] = None
                else:
                    row[c.name] = typed(c.default, c)[0]
        out.append((stmt_id, *[row[c.name] for c in spec.columns]))
    if spec.file_name == "customer_feed.sql":
        kept, ids, emails = [], set(), set()
        for r in out:
            if r[1] in ids or r[4].lower() in emails:
                continue
            kept.append(r)
            ids.add(r[1])
            emails.add(r[4].lower())
        return kept
    return [(r[0], n + 1, *r[1:]) for n, r in enumerate(out)]


@pytest.mark.parametrize("file_name", sorted(feeds.SPECS))
def test_loaders_match_line_by_line_reading(spark, odd, scratch_dir, file_name):
    spec = feeds.SPECS[file_name]
    feed = read_table(spark, odd, "feed_statements")
    lines = [(r.stmt_id, r.statement) for r in feed.filter(feed.file_name == file_name).collect()]
    want = line_by_line_load(lines, spec)
    got_df = feed_jobs.load_feed(feed, spec, scratch_dir, LOAD_TIME)
    cols = ["stmt_id"] + ([spec.id_column] if spec.id_column else []) + [c.name for c in spec.columns]
    got = sorted(tuple(r) for r in got_df.select(*cols).collect())
    assert got == sorted(want)


def test_hand_written_dump_lines(spark, scratch_dir):
    # Made-up dump lines for the test: quoted commas, doubled quotes, reordered
    # and omitted columns, explicit NULLs, junk and a missing semicolon.
    rows = [
        (1, "product_feed.sql", "INSERT INTO Product (Name, Price) VALUES ('Lamp, tall', 1.50);"),
        (2, "product_feed.sql", "-- batch checkpoint 1"),
        (3, "product_feed.sql", "INSERT INTO Product (Price, Name, Description) VALUES (2.00, 'It''s', NULL)"),
        (4, "product_feed.sql", "INSERT INTO Product (Price) VALUES (3.00);"),
        (5, "product_feed.sql", ""),
        (6, "product_feed.sql", "INSERT INTO Product (Name, Name) VALUES ('a', 'b');"),
        (7, "product_feed.sql", "INSERT INTO Product (Name, Colour) VALUES ('a', 'b');"),
        (8, "product_feed.sql", "INSERT INTO Product (Name, Price) VALUES ('a', 'cheap');"),
        (9, "product_feed.sql", "  INSERT INTO Product (Category_Id, Name) VALUES (4, 'Cup')  "),
        (10, "product_feed.sql", "INSERT INTO Product (Name, Price) VALUES ('cut"),
    ]
    feed = spark.createDataFrame(rows, FEED_STATEMENTS)
    spec = feeds.product_feed_spec()
    got = feed_jobs.load_feed(feed, spec, scratch_dir).orderBy("stmt_id").collect()
    assert [(r.stmt_id, r.product_id, r.category_id, r.name, r.description, r.price, r.stock_quantity) for r in got] == [
        (1, 1, None, "Lamp, tall", None, Decimal("1.50"), 0),
        (3, 2, None, "It's", None, Decimal("2.00"), 0),
        (9, 3, 4, "Cup", None, Decimal("0.00"), 0),
    ]
    rejected = spark.read.parquet(f"{scratch_dir}/rejected/products").orderBy("stmt_id").collect()
    assert [r.stmt_id for r in rejected] == [2, 4, 5, 6, 7, 8, 10]
    assert {r.stmt_id: r.reason for r in rejected}[4] == "missing column Name"


def test_dump_files_read_in_line_order(spark, scratch_dir):
    # Made-up dump files for the test, one large enough to be read in several splits.
    folder = f"{scratch_dir}/dumps"
    os.makedirs(folder)
    with open(f"{folder}/category_feed.sql", "w") as fh:
        for i in range(1, 4):
            fh.write(f"INSERT INTO Category (Category_Name) VALUES ('Cat {i}');\n")
    with open(f"{folder}/order_details_feed.sql", "w") as fh:
        for i in range(1, 20001):
            fh.write(f"INSERT INTO Order_Details (Order_Id, Product_Id, Quantity, Unit_Price) VALUES ({i}, 1, 1, 1.00);\n")
        fh.write("-- trailing comment without newline")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        feed = feeds.read_dump_files(spark, folder)
        rows = feed.orderBy("stmt_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.stmt_id for r in rows] == list(range(1, 20005))
    assert rows[0].statement.endswith("('Cat 1');") and rows[2].file_name == "category_feed.sql"
    lines = [r for r in rows if r.file_name == "order_details_feed.sql"]
    assert [int(r.statement.split("(")[2].split(",")[0]) for r in lines[:-1]] == list(range(1, 20001))
    loaded = feed_jobs.load_feed(feed, feeds.order_details_feed_spec(), f"{scratch_dir}/out")
    assert loaded.count() == 20000
    assert loaded.filter("order_detail_id = order_id").count() == 20000


def test_load_dump_folder_matches_table_load(spark, odd, scratch_dir):
    feed = read_table(spark, odd, "feed_statements").collect()
    folder = f"{scratch_dir}/dumps"
    os.makedirs(folder)
    for name in feeds.SPECS:
        with open(f"{folder}/{name}", "w") as fh:
            fh.write("\n".join(r.statement for r in sorted(feed, key=lambda r: r.stmt_id) if r.file_name == name))
    from_files = feed_jobs.load_dump_folder(spark, folder, f"{scratch_dir}/a")
    from_table = feed_jobs.run_load_insert_feeds(spark, odd, output_dir=f"{scratch_dir}/b")
    assert sorted(tuple(r) for r in from_files.collect()) == sorted(tuple(r) for r in from_table.collect())


def test_long_strings_and_surrounding_tabs(spark):
    name = "long''name " * 5000
    rows = [(1, "category_feed.sql", f"\t INSERT INTO Category (Category_Name) VALUES ('{name}');\t")]
    feed = spark.createDataFrame(rows, "stmt_id long, file_name string, statement string")
    parsed = feeds.parse_feed(feed, feeds.category_feed_spec()).first()
    assert parsed.reason is None and parsed.category_name == name.replace("''", "'")


def test_word_with_a_capital_that_lowers_to_two_characters(spark):
    from basketry.functions import text

    row = spark.createDataFrame([("In İstanbul-Ost",)], "t string").select(text.tokens("t")).first()
    assert row[0] == ["i\u0307stanbul", "ost"]
