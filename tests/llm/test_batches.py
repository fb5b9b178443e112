"""Slices of Arrow batches, and what a Python process keeps between tasks. The texts are made up for the test."""

import pyarrow as pa

from tabletree.llm import batches


def _batch(*sizes):
    return pa.RecordBatch.from_pylist([{"text": "x" * n} for n in sizes])


def test_light_slices_hold_every_row_and_few_bytes():
    sizes = [3000] * 1000 + [600_000, 5, 0]
    parts = [*batches.light_slices(iter([_batch(*sizes), _batch(7)]))]
    assert [len(t) for part in parts for t in part.column(0).to_pylist()] == [*sizes, 7]
    assert max(part.nbytes for part in parts if part.num_rows > 1) <= 1 << 18


def test_what_tasks_kept_goes_when_another_kind_begins():
    made = []

    def make():
        made.append(1)
        return "tables"

    assert batches.keep("a", make) == batches.keep("a", make) == "tables" and len(made) == 1
    assert next(batches.light_slices(iter([_batch(1)]))).num_rows == 1
    assert batches.keep("a", make) == "tables" and len(made) == 2


def test_a_tokenizer_is_not_held_by_tasks_that_need_none(monkeypatch):
    from tabletree.llm import bpe

    monkeypatch.setattr(bpe, "Automaton", lambda definition: [definition])
    first = bpe.automaton("made up")
    assert bpe.automaton("made up") is first
    assert [*batches.light_slices(iter([]))] == []
    assert bpe.automaton("made up") is not first
