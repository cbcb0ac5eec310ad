"""Index of the reference SQL: query name -> DuckDB SQL stating what the job returns.

Queries whose result depends on the run (as-of timestamps, fitted models, sketches) have no
entry; their tests check the properties their purpose states instead.
"""

from __future__ import annotations


def _collect(module) -> dict[str, str]:
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in vars(module).items()
        if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_")
    }


REFERENCE_SQL: dict[str, str] = {}
