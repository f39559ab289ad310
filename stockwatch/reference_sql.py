"""Reference SQL for the jobs, kept as `.sql` files beside the code that implements each query.

Each file states what a job returns in plain SQL over the raw tables (registered as views
under their table names), independent of how the Spark job computes it. The files are written
for DuckDB and serve as a second, independent engine when checking results. Streaming jobs end
in the same rows as their batch twins, so they share the twin's SQL. `{name}` in a file stands for the
SQL of that job.
"""

from __future__ import annotations

import re
from importlib import resources

_FOLDERS = ["operators", "plans", "streaming"]

# Streaming job -> batch job whose final result it must equal.
STREAM_TWINS = {
    "stream_change_feed": "stock_change_feed",
    "stream_transaction_log": "transaction_log",
    "stream_fifo_violations": "fifo_violations",
    "stream_alert_summary": "alert_summary",
    "stream_resolve_alerts": "resolve_alerts",
    "stream_reconcile_counts": "reconcile_counts",
}


def load() -> dict[str, str]:
    """Query name -> reference SQL text, for every query that has one."""
    out = {}
    root = resources.files("stockwatch")
    for folder in _FOLDERS:
        for entry in root.joinpath(folder).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    for name, sql in out.items():
        out[name] = re.sub(r"\{(\w+)\}", lambda other: out[other.group(1)], sql)
    for stream, batch in STREAM_TWINS.items():
        if batch in out and stream not in out:
            out[stream] = out[batch]
    return out
