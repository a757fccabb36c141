"""Results must not change when tasks lose their process and Spark runs them again."""

import os
from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from tallyworks.llm import queries, token_files, warc
from tallyworks.llm.files import create_file
from tests.comparison import assert_rows


@pytest.fixture
def die_once(tmp_path):
    """A call that ends a task's process on its first attempt. Some task has to make it."""

    def die():
        task = TaskContext.get()
        if task.attemptNumber() == 0:
            (tmp_path / str(task.taskAttemptId())).touch()
            os._exit(1)

    yield die
    assert any(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("module", "query"),
    [(warc, queries.archived_pages), (token_files, queries.stored_token_ids)],
    ids=["archives", "token_files"],
)
def test_a_half_written_file_is_never_read(
    spark, tiny_dir, monkeypatch, die_once, module, query
):
    @contextmanager
    def create_and_die(path):
        with create_file(path) as file:
            yield file
            file.flush()
            die_once()

    expected = query(spark, tiny_dir).collect()
    monkeypatch.setattr(module, "create_file", create_and_die)
    assert_rows(query(spark, tiny_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.exact_copies,
        queries.near_copies,
        queries.target_likeness,
    ],
    ids=lambda query: query.__name__,
)
def test_work_that_was_done_twice_counts_once(
    spark, tiny_dir, monkeypatch, die_once, query
):
    frame = type(spark.range(0))
    map_in_arrow = frame.mapInArrow

    def map_and_die(df, function, schema):
        def work(batches):
            yield from function(batches)
            die_once()

        return map_in_arrow(df, work, schema)

    expected = query(spark, tiny_dir).collect()
    monkeypatch.setattr(frame, "mapInArrow", map_and_die)
    assert_rows(query(spark, tiny_dir), expected)
