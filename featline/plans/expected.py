"""Expected-result SQL: texts that state what some jobs return, for tests.

Each ``<job>.sql`` file beside the job's module (in ``plans`` or ``streaming``) is a plain SQL query over the
stored tables registered as views under their own names.  It describes the
result directly (joins and filtered aggregates), with no attention to scale.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE, _HERE.parent / "streaming"]


def expected_sql(name: str) -> str:
    for folder in _FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p.read_text()
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
