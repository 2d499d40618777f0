"""Reference SQL that defines each job's expected output, used by the tests to validate the Spark code.

A job ``name`` that can be expressed in SQL has a ``name.sql`` file next to its module, in DuckDB's dialect. These
files favour clarity over speed. They build on the CTEs in ``entities.sql`` and on ``MACROS``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# Macros that the SQL files can call on a column name; @ is the placeholder for that name.
MACROS = {
    "strip": f"regexp_replace(@, '^{_SPACE}+|{_SPACE}+$', '', 'g')",
    "clean_id": "nullif(strip(@), '')",
    "strip_upper": "upper(replace(strip(@), 'ß', 'SS'))",
    "strip_title": (
        f"array_to_string(list_transform(regexp_extract_all(strip(@), '[{_CASED}]+|[^{_CASED}]+'), "
        "lambda run: if(run[1] = 'ß', 'Ss', upper(run[1])) || lower(run[2:])), '')"
    ),
    "to_number": f"if(regexp_full_match(@, ' *{_NUMBER} *'), try_cast(@ AS DOUBLE), NULL)",
    "to_integer": "if(to_number(@) % 1 = 0, try_cast(to_number(@) AS INT), NULL)",
    "strict_int": r"if(regexp_full_match(@, '[+-]?\d+'), try_cast(@ AS INT), NULL)",
    "strict_double": f"if(regexp_full_match(@, '{_NUMBER}'), try_cast(@ AS DOUBLE), NULL)",
    "strict_timestamp": (
        r"if(regexp_full_match(@, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'), try_cast(@ AS TIMESTAMPTZ), NULL)"
    ),
    "month_of": "date_trunc('month', @)::DATE",
    "price_tier": (
        "CASE WHEN @ < 10 THEN 'Budget' WHEN @ < 50 THEN 'Standard' "
        "WHEN @ < 200 THEN 'Premium' WHEN @ >= 200 THEN 'Luxury' END"
    ),
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(MACROS)})\(([\w.]+)\)")


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's reference SQL as a single statement over the bronze tables, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        expand_query(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def expand_query(query: str) -> str:
    """Make ``query`` self-contained by prepending the shared CTEs and expanding the macros."""
    entity_ctes = Path(__file__).with_name("entities.sql").read_text(encoding="utf-8")
    sql = f"{entity_ctes}SELECT * FROM (\n{query}\n)"
    replaced = True
    while replaced:
        sql, replaced = _MACRO_CALL.subn(
            lambda match: MACROS[match[1]].replace("@", match[2]), sql
        )
    return sql
