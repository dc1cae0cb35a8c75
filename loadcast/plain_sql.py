"""Reference implementations of the jobs in DuckDB SQL. Tests use them to verify results; they are not built to scale.

Each statement is stored in the ``sql`` directory next to its job. It reads the input tables as views of the same names
and returns timezone-naive UTC timestamps. It can declare dependencies on other statements in its first line, e.g.
``-- uses: a, b as c``.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def build_statement(name: str) -> str:
    """Build the named statement, including its transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_ctes(reference: str) -> None:
        statement_name, _, alias = reference.partition(" as ")
        sql = _read_statement(statement_name)
        if sql.startswith(_DEPENDENCY_PREFIX):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
                collect_ctes(dependency.strip())
        ctes.setdefault(alias or statement_name, sql)

    collect_ctes(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{body})" for cte, body in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _read_statement(name: str) -> str:
    for package in ("loadcast.plans", "loadcast.streaming"):
        if (path := files(package) / "sql" / f"{name}.sql").is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no statement is named {name}")
