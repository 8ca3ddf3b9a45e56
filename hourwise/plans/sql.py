"""Reference SQL that states what some queries return, for checking them.

Each ``<query>.sql`` file next to the query's module is plain SQL over the
source tables registered as views under their own names.  It is written
for DuckDB, so the Spark job and an independent engine can be compared.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("hourwise.plans", "hourwise.streaming")

# Queries that run the same function as another query share its SQL.
SAME_AS = {
    "append_snapshot": "stage_crm_snapshot",
    "write_clustered": "hourly_mart",
    "replace_window": "run_window",
    "newest_first_limit": "user_report",
}

# Subqueries that several files share; a file names them in braces.
SHARED = {
    "events": """
    -- One row per event: its first delivery.
    SELECT * FROM telemetry_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at NULLS LAST, event_ts NULLS FIRST, user_id NULLS FIRST, prosthesis_id NULLS FIRST,
                 event_type NULLS FIRST, signal_level NULLS FIRST, noise_level NULLS FIRST, battery_level NULLS FIRST
    ) = 1
""",
    "latest_crm": """
    -- The latest version of each device over all loads and the current CRM.
    SELECT * FROM (
        SELECT user_id, prosthesis_id, client_name, email, country, updated_at, load_seq, 0 AS is_current FROM crm_snapshots
        UNION ALL
        SELECT user_id, prosthesis_id, client_name, email, country, updated_at, NULL, 1 FROM crm_users
    )
    QUALIFY row_number() OVER (
        PARTITION BY user_id, prosthesis_id
        ORDER BY date_trunc('second', updated_at) DESC NULLS LAST, is_current DESC, load_seq DESC NULLS LAST
    ) = 1
""",
}


def reference_sql(name: str) -> str | None:
    """The SQL of query ``name``, or None when it has no reference SQL."""
    name = SAME_AS.get(name, name)
    for package in _PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            text = path.read_text(encoding="utf-8")
            for shared, query in SHARED.items():
                text = text.replace(f"{{{shared}}}", query)
            return text
    return None


def reference_sql_names() -> list[str]:
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    names.extend(alias for alias, target in SAME_AS.items() if target in names)
    return sorted(names)
