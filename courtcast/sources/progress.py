"""Persist the completed steps of a job, so that a restart can skip them."""

from urllib.parse import quote, unquote

from courtcast.sources.folders import Folder


class ProgressTracker:
    """Track a job run's completed steps as empty marker files named ``run=<n>/step=<name>``."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self.finished_by_run = {
            unquote(step.removeprefix("step=")): int(run.removeprefix("run="))
            for run, step in folder.find("run=*/step=*")
        }
        self.run = max(self.finished_by_run.values(), default=0) + 1

    def is_finished(self, step: str) -> bool:
        return step in self.finished_by_run

    def record(self, step: str) -> None:
        """Mark a step as finished. Call this only after its output is fully written."""
        (self._folder / f"run={self.run}").mark(f"step={quote(step, safe='')}")
        self.finished_by_run[step] = self.run
