"""Plain replays of the signal log, written apart from the library, to check its operators.

They follow the collector's rules one signal at a time and share no code with
the batch operators or the streaming state machines.
"""

from __future__ import annotations

import math
import re

import pandas as pd


def host_of(url) -> str:
    found = re.match(r"[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", url or "", re.S)
    return re.sub(":[0-9]*$", "", found[1].rpartition("@")[2]).lower() if found else ""


def ordered(signals: pd.DataFrame):
    """Each user with their signals in order, copies left out; missing cells are None."""
    for user, rows in signals.drop_duplicates(["user_id", "seq"]).groupby("user_id"):
        rows = rows.sort_values(["ts", "seq"]).astype(object)
        yield user, rows.where(rows.notna(), None).to_dict("records")


def stays(signals: pd.DataFrame, settings: pd.DataFrame) -> list[tuple]:
    """``user, seq, ts, tab, ms, page`` of every foreground stay over a second."""
    excluded = {r.user_id: {h.strip() for h in r.exclude_hosts if h and h.strip()}
                for r in settings.itertuples() if isinstance(r.exclude_hosts, (list, tuple)) or
                hasattr(r.exclude_hosts, "tolist")}
    out = []
    for user, rows in ordered(signals):
        pages, on_tab, since, page = {}, None, None, None
        for r in rows:
            kind, tab, url = r["kind"], r["tab_id"], r["url"]
            web = kind == "navigate" and tab is not None and (url or "").startswith(("http://", "https://", "//"))
            recorded = web and host_of(url) not in excluded.get(user, ())
            switches = kind in ("activate", "focus", "blur")
            if since is not None and (switches or (web or kind == "remove") and tab == on_tab):
                if r["ts"] - since > 1000:
                    out.append((user, int(r["seq"]), int(r["ts"]), int(on_tab), int(r["ts"] - since), page))
                since = None
            if recorded:
                pages[tab] = url
            elif kind == "remove":
                pages.pop(tab, None)
            shown = pages.get(tab) if tab is not None else None
            if shown is not None and (kind in ("activate", "focus") or recorded and r["is_active"]):
                on_tab, since, page = tab, r["ts"], shown
    return sorted(out, key=repr)


def tab_runs(signals: pd.DataFrame) -> list[tuple]:
    """``user, tab, start, end, seconds, url`` of every run on one tab of half a second or more."""
    out = []
    for user, rows in ordered(signals):
        run = None
        for r in rows:
            starts = r["kind"] in ("activate", "focus") or r["kind"] == "navigate" and r["is_active"]
            if not starts and r["kind"] != "blur" or starts and run and run[0] == r["tab_id"]:
                continue
            if run:
                seconds = math.floor((r["ts"] - run[1]) / 1000 + 0.5)
                if seconds:
                    tab = None if run[0] is None else int(run[0])
                    out.append((user, tab, int(run[1]), int(r["ts"]), seconds, run[2]))
            run = (r["tab_id"], r["ts"], r["url"]) if starts and (r["url"] or "").startswith("http") else None
    return sorted(out, key=repr)
