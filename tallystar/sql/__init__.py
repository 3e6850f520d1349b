"""Plain SQL statements of what the jobs compute, for checking them.

Each ``<query>.sql`` file states, in DuckDB's dialect over the tables
registered as views under their own names, the rows one job returns. They
are written for clarity, not speed: the typed fact, for instance, is spelled
out as a conversion of the staged extract. Placeholders in braces expand to
the shared building blocks kept in the files of the same name (``typed_fact``,
``dim_user``, ``dim_track``, ``user_events``, ``parse_invoice_dates``,
``tracks_bought_together``).
"""

from __future__ import annotations

from importlib import resources

BLOCKS = ("typed_fact", "dim_user", "dim_track", "user_events")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def statement(name: str) -> str:
    """The full statement for ``name``, with every building block expanded."""
    text = _read(name)
    for _ in range(3):
        for block in (*BLOCKS, "parse_invoice_dates", "tracks_bought_together"):
            text = text.replace("{" + block + "}", _read(block))
    return text


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    names = [
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    ]
    return sorted(n for n in names if n not in BLOCKS)
