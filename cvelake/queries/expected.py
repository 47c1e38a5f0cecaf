"""Reference DuckDB SQL that defines each query's expected result over the snapshot's tables.

The statements favour simplicity over scalability and share no code with the Spark plans.
`sql/<query>.sql` may reference the CTEs in `sql/shared` by name, and use the `:white_space`
placeholder for the characters removed by trimming.
"""

import re
from importlib.resources import files

_SQL_DIR = files("cvelake.queries") / "sql"

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL as a self-contained statement."""
    return prepend_shared_ctes((_SQL_DIR / f"{name}.sql").read_text("utf-8"))


def prepend_shared_ctes(body: str) -> str:
    """Prepend the shared CTEs that `body` depends on and expand the `:white_space` placeholder."""
    shared_ctes = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in (_SQL_DIR / "shared").iterdir()
    }
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{shared_ctes[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_cte_dependencies(body, shared_ctes))
    )
    statement = (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{body})" if cte_definitions else body
    )
    return statement.replace(
        ":white_space",
        f"concat({', '.join(f'chr({code_point})' for code_point in _WHITESPACE_CODE_POINTS)})",
    )


def _resolve_cte_dependencies(sql: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return the shared CTEs that `sql` transitively depends on, each listed after its own dependencies."""
    direct_deps = [
        name
        for name in dict.fromkeys(re.findall(r"(?:FROM|JOIN) (\w+)", sql))
        if name in shared_ctes
    ]
    return [
        cte_name
        for name in direct_deps
        for cte_name in (
            *_resolve_cte_dependencies(shared_ctes[name], shared_ctes),
            name,
        )
    ]
