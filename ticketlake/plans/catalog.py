"""Every runnable job by name."""

from __future__ import annotations

import inspect

from ticketlake.plans import (audits, current, explore, families, files, forecast, gold, gold_refresh, operations, silver, sketches)


def _jobs(module) -> dict:
    """The public functions of ``module`` that take a session and a data folder."""
    return {name: function for name, function in inspect.getmembers(module, inspect.isfunction)
            if function.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]}


MODULES = (audits, current, explore, families, files, forecast, gold, gold_refresh, operations, silver, sketches)
JOBS = {name: job for module in MODULES
        for name, job in _jobs(module).items()}
