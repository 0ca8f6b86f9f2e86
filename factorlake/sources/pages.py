"""Stored statement pages: the fetch log, the expected-page manifest and HTML -> cells.

Pages are parsed with Spark's regular-expression and array functions, so
the whole text of every page is processed inside the JVM, one page per row;
no page is collected or sent through Python.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake import specs
from factorlake.functions import is_numeric_text
from factorlake.functions.columns import NUMBER_PATTERN, sql_literal
from factorlake.schemas import PAGE_KEY

# A fetch is usable when it returned 200 with a body that holds a table.
def is_usable(status="status", html="html"):
    return ((F.col(status) == 200) & F.col(html).isNotNull()
            & F.lower(F.col(html)).contains("<table"))


def latest_landed_pages(pages: DataFrame) -> DataFrame:
    """The latest usable fetch per page key (latest fetched_at, ties to the higher fetch_id).

    One aggregation with map-side partial combine: each task keeps only its
    newest body per key before the shuffle.
    """
    latest = F.max(F.struct("fetched_at", "fetch_id", "html"))
    return (pages.filter(is_usable())
            .groupBy(*PAGE_KEY).agg(latest.alias("w"))
            .select(*PAGE_KEY, "w.fetch_id", "w.fetched_at", "w.html"))


LATEST_LANDED_PAGES_SQL = """
SELECT cmp_cd, statement, fin_typ, term_typ, fetch_id, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY cmp_cd, statement, fin_typ, term_typ
                               ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fin_pages
  WHERE status = 200 AND html IS NOT NULL AND contains(lower(html), '<table')
) WHERE rn = 1
"""


def expected_pages() -> F.Column:
    """Array of the sixteen expected (statement, fin_typ, term_typ) keys of a company."""
    keys = [(s, b, t) for s in specs.STATEMENTS for b in specs.BASES for t in specs.TERMS
            if (s, t) not in specs.UNFETCHED_PAGES]
    return F.array(*[F.struct(F.lit(s).alias("statement"), F.lit(b).alias("fin_typ"),
                              F.lit(t).alias("term_typ")) for s, b, t in keys])


def statement_manifest(companies: DataFrame, pages: DataFrame) -> DataFrame:
    """Sixteen expected pages per listed company, whether each landed, and its fetch count."""
    expected = (companies.select(F.col("Symbol").alias("cmp_cd"), F.inline(expected_pages())))
    fetched = (pages.groupBy(*PAGE_KEY)
               .agg(F.count(F.lit(1)).alias("fetches"), F.bool_or(is_usable()).alias("landed")))
    return (expected.join(fetched, PAGE_KEY, "left")
            .select(*PAGE_KEY, F.coalesce("landed", F.lit(False)).alias("landed"),
                    F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches")))


STATEMENT_MANIFEST_SQL = """
WITH grid AS (
  SELECT * FROM (VALUES ('income'), ('balancesheet'), ('investment')) s(statement),
                (VALUES (1), (31)) b(fin_typ),
                (VALUES ('q'), ('y'), ('ttm')) t(term_typ)
  WHERE NOT (statement = 'balancesheet' AND term_typ = 'ttm')
), fetched AS (
  SELECT cmp_cd, statement, fin_typ, term_typ, count(*) AS fetches,
         bool_or(status = 200 AND html IS NOT NULL AND contains(lower(html), '<table')) AS landed
  FROM fin_pages GROUP BY ALL
)
SELECT c.Symbol AS cmp_cd, g.statement, g.fin_typ, g.term_typ,
       coalesce(f.landed, false) AS landed, coalesce(f.fetches, 0) AS fetches
FROM listed_companies c CROSS JOIN grid g
LEFT JOIN fetched f ON f.cmp_cd = c.Symbol AND f.statement = g.statement
                   AND f.fin_typ = g.fin_typ AND f.term_typ = g.term_typ
"""

# ------------------------------------------------------------------ HTML -> cells

# An element whose class list contains "ess", with its content (a rounded duplicate of the number).
_ESS_ELEMENT = r'(?is)<([a-z][a-z0-9]*)\b[^>]*\bclass\s*=\s*["\'](?:[^"\']*\s)?ess(?:\s[^"\']*)?["\'][^>]*>.*?</\1\s*>'
_FIRST_TABLE = r"(?is)<table\b.*?</table\s*>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>"

# A character reference: decimal, hexadecimal or named.
_REFERENCE = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[a-zA-Z][a-zA-Z0-9]*);"
_NAMED_CHARACTERS = "\n".join(f"{name}={chr(code)}" for name, code in {**name2codepoint, "apos": 39}.items())


def _decode_references(text: F.Column) -> F.Column:
    """Replace every character reference once, so that text which then looks like a reference stays.

    Names are those of HTML 4 and ``apos``; unknown names stay as they are.
    Numbers that are no character become U+FFFD.
    """
    named = F.str_to_map(F.lit(_NAMED_CHARACTERS), F.lit("\n"), F.lit("="))

    def to_char(ref):
        number = F.when(F.lower(F.substring(ref, 2, 1)) == "x", F.conv(F.regexp_replace(ref, "^#[xX]0*", "0"), 16, 10)) \
            .otherwise(F.regexp_replace(ref, "^#", "")).try_cast("bigint")
        valid = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")
        return F.when(~ref.startswith("#"), F.coalesce(F.try_element_at(named, ref), F.concat(F.lit("&"), ref, F.lit(";")))) \
            .when(valid, char).otherwise("\ufffd")

    chars = F.transform(F.regexp_extract_all(text, F.lit(_REFERENCE), 1), to_char)
    return F.array_join(F.flatten(F.zip_with(
        F.split(text, _REFERENCE), chars, lambda part, char: F.array(part, F.coalesce(char, F.lit(""))))), "")


def _cell_text(c: F.Column) -> F.Column:
    text = F.regexp_replace(c, "<[^>]*>", "")
    text = F.when(text.contains("&"), _decode_references(text)).otherwise(text)
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def page_grid(latest: DataFrame) -> DataFrame:
    """Page key + ``periods`` (header labels after the corner) + ``rows`` (array of cell-text arrays).

    Only the page's first table counts; elements of class ``ess`` are
    dropped with their content before the tags are stripped.
    """
    table = F.regexp_replace(F.regexp_extract("html", _FIRST_TABLE, 0), _ESS_ELEMENT, "")
    rows = F.transform(F.regexp_extract_all(table, F.lit(_ROW), 1),
                       lambda r: F.transform(F.regexp_extract_all(r, F.lit(_CELL), 1), _cell_text))
    return (latest.select(*PAGE_KEY, rows.alias("all_rows"))
            .select(*PAGE_KEY,
                    F.when(F.size("all_rows") > 0,
                           F.filter(F.coalesce(F.col("all_rows")[0], F.array()), lambda _, i: i > 0))
                    .otherwise(F.array()).alias("periods"),
                    F.when(F.size("all_rows") > 1, F.filter("all_rows", lambda _, i: i > 0))
                    .otherwise(F.array()).alias("rows")))


def grid_cells(grid: DataFrame) -> DataFrame:
    """One row per body row and period column of each page grid."""
    body = grid.select(*PAGE_KEY, "periods", F.posexplode("rows").alias("row_pos", "cells"))
    return (body.select(*PAGE_KEY, "row_pos", "cells",
                        F.posexplode("periods").alias("col_idx", "period_label"))
            .select(*PAGE_KEY, F.col("row_pos").cast("int"),
                    (F.col("col_idx") + 1).cast("int").alias("col_pos"),
                    F.try_element_at("cells", F.lit(1)).alias("label"),
                    "period_label",
                    F.try_element_at("cells", (F.col("col_idx") + 2).cast("int")).alias("raw")))


def parse_statement_pages(latest: DataFrame) -> DataFrame:
    """Long cells (label, period header, raw text) of every latest usable page."""
    return grid_cells(page_grid(latest))



def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# The parse stated for DuckDB, whose RE2 patterns have no backreferences: an
# element of class "ess" is matched up to the first closing tag, which is the
# same element when its content holds no tags (as a duplicate number does).
# It decodes numeric references of up to five digits and the names below, '&amp;' last.
_SQL_NUMERIC_REF = r"&#([0-9]{1,5}|[xX][0-9a-fA-F]{1,4});"
_SQL_ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                 ("&apos;", "'"), ("&amp;", "&")]
_SQL_ESS_ELEMENT = (r'(?is)<([a-z][a-z0-9]*)\b[^>]*\bclass\s*=\s*["\'](?:[^"\']*\s)?ess(?:\s[^"\']*)?["\'][^>]*>'
                    r'[^<]*</[a-z][a-z0-9]*\s*>')
_SQL_WHITE_SPACE = r"[\s\p{Z}\x{85}\x{0B}]+"
_SQL_DECODED = (
    "array_to_string(list_transform(regexp_split_to_array(t, {ref}), lambda p, i: p || coalesce(chr("
    "CASE WHEN lower(regexp_extract_all(t, {ref}, 1)[i][1]) = 'x' "
    "THEN CAST('0x' || regexp_extract_all(t, {ref}, 1)[i][2:] AS INTEGER) "
    "ELSE CAST(regexp_extract_all(t, {ref}, 1)[i] AS INTEGER) END), '')), '')"
).format(ref=_sql_text(_SQL_NUMERIC_REF))
_SQL_NAMED = "t"
for _entity, _char in _SQL_ENTITIES:
    _SQL_NAMED = f"replace({_SQL_NAMED}, {_sql_text(_entity)}, {_sql_text(_char)})"
_SQL_CELL_TEXT = (
    "lambda c: trim(regexp_replace(list_transform([regexp_replace(c, '<[^>]*>', '', 'g')], "
    "lambda t: list_transform([CASE WHEN contains(t, '&#') THEN " + _SQL_DECODED + " ELSE t END], "
    "lambda t: " + _SQL_NAMED + ")[1])[1], " + _sql_text(_SQL_WHITE_SPACE) + ", ' ', 'g'))"
)

PAGE_GRID_SQL = f"""
WITH latest AS ({LATEST_LANDED_PAGES_SQL}),
grid AS (
  SELECT cmp_cd, statement, fin_typ, term_typ,
         list_transform(
           regexp_extract_all(
             regexp_replace(regexp_extract(html, {_sql_text(_FIRST_TABLE)}, 0), {_sql_text(_SQL_ESS_ELEMENT)}, '', 'g'),
             {_sql_text(_ROW)}, 1),
           lambda r: list_transform(regexp_extract_all(r, {_sql_text(_CELL)}, 1), {_SQL_CELL_TEXT})) AS all_rows
  FROM latest
),
shaped AS (
  SELECT cmp_cd, statement, fin_typ, term_typ,
         coalesce(all_rows[1][2:], []) AS periods, coalesce(all_rows[2:], []) AS body
  FROM grid
)
SELECT * FROM shaped
"""

PARSE_STATEMENT_PAGES_SQL = f"""
WITH shaped AS ({PAGE_GRID_SQL}),
body_rows AS (
  SELECT cmp_cd, statement, fin_typ, term_typ, periods, body, unnest(range(len(body))) AS row_pos FROM shaped
),
cells AS (
  SELECT cmp_cd, statement, fin_typ, term_typ, periods, body[row_pos + 1] AS row_cells, row_pos,
         unnest(range(len(periods))) AS col_idx
  FROM body_rows
)
SELECT cmp_cd, statement, fin_typ, term_typ, CAST(row_pos AS INTEGER) AS row_pos,
       CAST(col_idx + 1 AS INTEGER) AS col_pos, row_cells[1] AS label, periods[col_idx + 1] AS period_label,
       row_cells[col_idx + 2] AS raw
FROM cells
"""

def statement_rejects(pages: DataFrame, latest: DataFrame | None = None,
                      cells: DataFrame | None = None, grid: DataFrame | None = None) -> DataFrame:
    """Pages and cells the statement build cannot use, each with a reason.

    ``no_usable_fetch``: a page key with fetches but none usable;
    ``empty_table``: a usable page whose first table has no body rows;
    ``bad_cell``: cell text that is neither a number, empty, 'N/A' nor the
    invalid-revenue marker.
    """
    if grid is None:
        grid = page_grid(latest if latest is not None else latest_landed_pages(pages))
    cells = cells if cells is not None else grid_cells(grid)
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    no_usable = (pages.groupBy(*PAGE_KEY).agg(F.bool_or(is_usable()).alias("usable"))
                 .filter(~F.col("usable"))
                 .select(*PAGE_KEY, null_int.alias("row_pos"), null_int.alias("col_pos"),
                         F.lit("no_usable_fetch").alias("reason"), null_str.alias("raw")))
    empty = (grid.filter(F.size("rows") == 0)
             .select(*PAGE_KEY, null_int.alias("row_pos"), null_int.alias("col_pos"),
                     F.lit("empty_table").alias("reason"), null_str.alias("raw")))
    text = F.regexp_replace(F.trim("raw"), ",", "")
    acceptable = (F.col("raw").isNull() | (text == "") | text.isin(specs.INVALID_REVENUE_MARKER, "N/A")
                  | is_numeric_text("raw"))
    bad = (cells.filter(~acceptable)
           .select(*PAGE_KEY, "row_pos", "col_pos", F.lit("bad_cell").alias("reason"), "raw"))
    return no_usable.unionByName(empty).unionByName(bad)


STATEMENT_REJECTS_SQL = f"""
WITH usable AS (
  SELECT cmp_cd, statement, fin_typ, term_typ,
         bool_or(status = 200 AND html IS NOT NULL AND contains(lower(html), '<table')) AS usable
  FROM fin_pages GROUP BY cmp_cd, statement, fin_typ, term_typ
), cells AS ({PARSE_STATEMENT_PAGES_SQL})
SELECT cmp_cd, statement, fin_typ, term_typ, CAST(NULL AS INTEGER) AS row_pos, CAST(NULL AS INTEGER) AS col_pos,
       'no_usable_fetch' AS reason, CAST(NULL AS VARCHAR) AS raw
FROM usable WHERE NOT usable
UNION ALL
SELECT cmp_cd, statement, fin_typ, term_typ, NULL, NULL, 'empty_table', NULL FROM ({PAGE_GRID_SQL}) WHERE len(body) = 0
UNION ALL
SELECT cmp_cd, statement, fin_typ, term_typ, row_pos, col_pos, 'bad_cell', raw FROM cells
WHERE raw IS NOT NULL AND replace(trim(raw), ',', '') NOT IN ('', {sql_literal(specs.INVALID_REVENUE_MARKER)}, 'N/A')
  AND NOT regexp_matches(replace(trim(raw), ',', ''), {sql_literal(NUMBER_PATTERN)})
"""
