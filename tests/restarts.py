"""Helpers for simulating streaming job failures."""

from __future__ import annotations

from pathlib import Path

from tradeflow.streaming.job import StreamJob


def delete_last_commit(job: StreamJob) -> None:
    """Delete a stopped job's last checkpoint commit to simulate a crash just before that commit."""
    commits_dir = Path(job.path("checkpoint")) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").partition(".")[0] == str(last_batch_id):
            file.unlink()


def split_into_thirds(rows: list) -> list[list]:
    chunk_size = -(-len(rows) // 3)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]
