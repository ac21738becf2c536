"""Test that record files stay intact when a task fails mid-write and is retried."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

from sharetide.llm.shards import Record, _roll_files


def records(fail_at: int | None = None, filler: bytes = b"x") -> Iterator[Record]:
    for i in range(10):
        if i == fail_at:
            raise InterruptedError
        yield filler * 9 + b"%d" % i, (i,)


def test_failed_or_speculative_attempt_does_not_corrupt_committed_files(tmp_path):
    def run_attempt(rows: Iterator[Record]) -> list[tuple]:
        return [
            entry
            for entries in _roll_files(rows, f"file:{tmp_path}", "part-0", ".bin", 30)
            for entry in entries
        ]

    with pytest.raises(InterruptedError):
        run_attempt(records(fail_at=5))
    index = run_attempt(records())
    assert {file.name for file in tmp_path.glob("records/part-*")} == {
        name for name, *_ in index
    }

    run_attempt(records(filler=b"y"))
    stored_records = [
        (tmp_path / "records" / name).read_bytes()[offset:][:length]
        for name, _, offset, length, _ in index
    ]
    assert stored_records == [data for data, _ in records()]
