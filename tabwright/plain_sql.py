"""The results of many jobs, restated as plain single-machine SQL for DuckDB.

The files lie in the ``sql`` folder beside each job and read the tables by name. They spell out what a job
returns without any concern for scale, and the tests compare the two. A file may begin with
``-- uses: a, b`` to read the results of other files as tables.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """One self-contained statement, with the files that it uses as common table expressions."""
    files, parts = _find_sql_files(), {}

    def add(part: str) -> None:
        text = files[part].read_text(encoding="utf-8")
        if text.startswith(_USES_DIRECTIVE):
            for used in text.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
                add(used.strip())
        parts.setdefault(part, text)

    add(name)
    return (
        "with "
        + ",\n".join(f"{part} as (\n{text})" for part, text in parts.items())
        + f"\nselect * from {name}"
    )
