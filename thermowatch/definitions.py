"""Reference SQL definitions of the job outputs.

Most jobs have an adjacent `.sql` file that computes the same result in DuckDB SQL, written for
clarity rather than scale. The tests compare each job against its reference query. A file can
declare dependencies on other files in a `-- uses:` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_query(name: str, *extra_dirs: Path) -> str:
    """Build the query `name` with its dependencies as CTEs. It reads from views named after the input tables."""
    sql_files = {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_dirs)
        for path in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte: str) -> None:
        sql = sql_files[cte].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
