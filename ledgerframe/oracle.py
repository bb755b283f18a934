"""Reference SQL of the reports, keyed by report name.

Each statement is portable SQL over the raw mart tables registered under their own names
(DuckDB runs them in the test suite). They state the reports' definitions independently of
the DataFrame code; the constants live beside each report in its module.
"""

from __future__ import annotations

from ledgerframe.operators import analytics, kpis

_MODULES = (kpis, analytics,)


def _collect() -> dict[str, str]:
    out = {}
    for mod in _MODULES:
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out


ORACLE_SQL: dict[str, str] = _collect()
