"""Independent DuckDB SQL reference implementations for validating the jobs with exact results.

Each `sql/<job>.sql` file is next to the job's module and reads the input tables as views of the
same name. Shared steps are defined as CTEs in `plans/sql/_shared.sql`.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def build_sql_statements() -> dict[str, str]:
    """Return the complete SQL statement for each job, keyed by job name."""
    shared_ctes = (_PACKAGE_DIR / "plans/sql/_shared.sql").read_text("utf-8")
    sql_files = sorted(_PACKAGE_DIR.glob("*/sql/[!_]*.sql"))
    return {
        file.stem: f"{shared_ctes}\nSELECT * FROM (\n{file.read_text('utf-8')})"
        for file in sql_files
    }
