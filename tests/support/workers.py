"""Run test modules in parallel processes, since a Spark session leaves most cores idle on small data.

Set ``TEST_WORKERS=1`` to run all tests in a single process.
"""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor, as_completed
from itertools import pairwise
from pathlib import Path

import pytest


class _Worker:
    """Replaces the terminal reporter in a forked process and collects serialized test reports."""

    current: "_Worker"

    def __init__(self, session: pytest.Session) -> None:
        self.session, self.reports = session, []
        # Assertion messages are still formatted with the reporter's writer.
        self._tw = session.config.get_terminal_writer()
        session.config.pluginmanager.unregister(name="terminalreporter")
        session.config.pluginmanager.register(self, "terminalreporter")
        _Worker.current = self

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        config = self.session.config
        self.reports.append(
            config.hook.pytest_report_to_serializable(config=config, report=report)
        )


def _run_module(path: Path) -> list[dict]:
    worker = _Worker.current
    worker.reports = []
    items = [item for item in worker.session.items if item.path == path]
    for item, next_item in pairwise([*items, worker.session]):
        item.ihook.pytest_runtest_protocol(item=item, nextitem=next_item)
    return worker.reports


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    config = session.config
    items_slow_first = sorted(
        session.items, key=lambda item: not item.get_closest_marker("slow")
    )
    modules = list(dict.fromkeys(item.path for item in items_slow_first))
    num_workers = min(
        int(os.environ.get("TEST_WORKERS", min(os.cpu_count() // 2, 4))), len(modules)
    )
    if (
        num_workers < 2
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return None
    with ProcessPoolExecutor(
        num_workers, multiprocessing.get_context("fork"), _Worker, (session,)
    ) as pool:
        for future in as_completed(
            [pool.submit(_run_module, module) for module in modules]
        ):
            for serialized_report in future.result():
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=serialized_report
                )
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                pool.shutdown(cancel_futures=True)
                raise session.Failed(session.shouldfail)
    return True
