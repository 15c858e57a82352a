"""Expected results, from the library's plain SQL run on DuckDB."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from learnlake.plain_sql import PlainSql
from tests.support.frames import assert_same_records


class ExpectedResults:
    """Runs SQL files over a data folder, each at most once."""

    def __init__(self, data_dir: Path, sql: PlainSql | None = None) -> None:
        self._sql = sql or PlainSql()
        self.connection = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            self.connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)

    def records(self, name: str) -> list[dict]:
        for step in self._sql.steps(name):
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS {self._sql.selects[step]}"
            )
        return self.connection.table(name).to_arrow_table().to_pylist()

    def assert_matches(
        self, name: str, actual: list[dict], free_columns: Sequence[str] = ()
    ) -> None:
        """``actual`` is what the SQL gives, apart from ``free_columns``, which only have to be filled."""
        assert all(
            record[column] is not None for record in actual for column in free_columns
        )
        fixed = [
            {column: record[column] for column in record if column not in free_columns}
            for record in actual
        ]
        assert_same_records(fixed, self.records(name))


def parametrize_queries(*queries: Callable):
    """Run a test once for each ``query``."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[Callable, Future]]:
    """Start ``run`` on the ``query`` of each selected test in the module, a few at a time.

    On small data a query mostly waits for its own tiny jobs, so running several at once saves minutes.
    """
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    queries = dict.fromkeys(
        case.callspec.params["query"]
        for case in cases
        if "query" in case.callspec.params
    )
    pool = ThreadPoolExecutor(4)
    try:
        yield {query: pool.submit(run, query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)
