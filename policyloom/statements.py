"""Reference DuckDB SQL statements that the tests compare query results against.

Each statement is stored in a `sql` directory next to the code it describes. `{receipt}` references a source or
another statement, and `{ymd:ptdate}` expands one of the `EXPRESSIONS`. The library itself never runs them.
"""

import re
from collections.abc import Mapping
from pathlib import Path

from policyloom.sources.schemas import SOURCES, column_type

# Expression templates shared by several statements; `?` is the argument placeholder.
EXPRESSIONS = {
    "ymd": "if(regexp_full_match(?, '[0-9]{8}') AND ? >= '0001', try_strptime(?, '%Y%m%d')::DATE, NULL)",
    "shown": "strftime(?, '%d/%m/%Y')",
    "padded": "CASE WHEN length(?) > 7 THEN ? WHEN regexp_full_match(?, '[0-9]+') THEN lpad(?, 8, '0') END",
    "phone": "nullif(right(regexp_replace(?, '[^0-9]', '', 'g'), 10), '')",
    "alphanumeric": "nullif(upper(regexp_replace(?, '[^0-9A-Za-z]', '', 'g')), '')",
}

_TABLE_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")
_EXPRESSION_PLACEHOLDER = re.compile(r"\{([a-z]+):([^}]+)\}")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_statement(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Render a self-contained query over views named after the extracts. `overrides` substitutes its dependencies."""
    ctes = {}

    def register_cte(table: str) -> str:
        if table not in ctes:
            sql = _read_sql_file((overrides or {}).get(table, table))
            sql = _EXPRESSION_PLACEHOLDER.sub(
                lambda match: EXPRESSIONS[match[1]].replace("?", match[2]), sql
            )
            ctes[table] = _TABLE_PLACEHOLDER.sub(
                lambda match: register_cte(match[1]), sql
            )
        return f"the_{table}"

    final_cte = register_cte(name)
    cte_sql = ",\n".join(f"the_{table} AS (\n{sql}\n)" for table, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {final_cte}"


def _read_sql_file(name: str) -> str:
    if name in SOURCES:
        source = SOURCES[name]
        columns = ", ".join(
            f"nullif({c}, '') AS {c}" if column_type(c) == "string" else c
            for c in source.columns
        )
        return f"SELECT {columns} FROM {source.extract}" + (
            f" WHERE kind = '{name}'" if source.is_stacked else ""
        )
    if name.removeprefix("distinct_") in SOURCES:
        return (
            f"SELECT DISTINCT * FROM ({_read_sql_file(name.removeprefix('distinct_'))})"
        )
    if name == "report_without_repeats":
        return render_statement(
            "policy_report",
            {name: f"distinct_{name}" for name in SOURCES if name != "group_member"},
        )
    if name == "source_rows":
        template = "SELECT '%s' AS source_name, list_value(*COLUMNS(*)) AS cells FROM (SELECT COLUMNS(*)::TEXT FROM {%s})"
        return "\nUNION ALL ".join(template % (source, source) for source in SOURCES)
    return _SQL_FILES[name].read_text(encoding="utf-8")
