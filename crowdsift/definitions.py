"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

The statements live in the ``sql`` directories next to the jobs, and the tests compare the results
of both. A statement declares its dependencies with a directive such as
``-- uses: session_features, session_labels``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib.resources import files

SQL_PACKAGES = ("crowdsift.operators", "crowdsift.plans", "crowdsift.streaming")

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def collect_sql_statements(packages: Sequence[str] = SQL_PACKAGES) -> dict[str, str]:
    """Return SQL statements by name, with dependencies prepended as CTEs in declaration order.

    ``alias=name`` exposes a dependency under an alias that later statements can reference.
    """
    sql_by_name = {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in packages
        for path in files(package).joinpath("sql").iterdir()
    }

    def resolve_sql(name: str) -> str:
        deps = [
            dep.split("=")
            for line in _USES_DIRECTIVE_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        ctes = ",\n".join(f"{dep[0]} AS (\n{resolve_sql(dep[-1])})" for dep in deps)
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if deps
            else sql_by_name[name]
        )

    return {name: resolve_sql(name) for name in sql_by_name}
