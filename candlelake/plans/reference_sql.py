"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file answers the job of the same name over the source
tables registered as views under their own names. Files may embed other files
with ``{other_name}``; ``load`` expands them.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{([a-z_0-9]+)\}")


@lru_cache(maxsize=None)
def load(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: load(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
