"""Sittings and the quarantine over made-up feed files, with a stop and restart between them."""

from __future__ import annotations

import random

from reelstats.streaming.quarantine import quarantine_report, start_quarantine


def _brute_sessions(rows, longest_break):
    out = set()
    for user in {u for u, _, _ in rows}:
        mine = sorted((ts, m, r) for (u, m, ts), r in rows.items() if u == user)
        group = [mine[0]]
        for row in mine[1:] + [(10**12, 0, 0)]:
            if row[0] - group[-1][0] > longest_break:
                mean = sum(r for _, _, r in group) / len(group)
                out.add((user, group[0][0], group[-1][0], len(group), len({m for _, m, _ in group}), round(mean, 9)))
                group = []
            group.append(row)
    return out


def test_quarantine_report_after_a_restart(spark, tmp_path):
    files = {"incoming/a/1.dat": ["1::2::3::4", "", "x::2::3::4", "1::2", "1::2::9::4"], "incoming/b/2.dat": ["1::2::3::4"], "incoming/a/0.dat": ["1::2::3::t", "1::-2::3::4"]}
    root, out = tmp_path / "feed", str(tmp_path / "out")
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("\n".join(lines) + "\n")
        start_quarantine(spark, f"file:{root}", out, files_per_batch=1).awaitTermination()
    assert {tuple(r) for r in quarantine_report(spark, out).collect()} == {
        ("incoming/a/1.dat", "fields", 2, 2), ("incoming/a/1.dat", "user_id", 1, 3), ("incoming/a/1.dat", "rating", 1, 5),
        ("incoming/a/0.dat", "ts", 1, 1), ("incoming/a/0.dat", "movie_id", 1, 2),
    }
