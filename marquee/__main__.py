"""``python -m marquee JOB --tables DIR [--out OUT]`` runs one job; ``python -m marquee`` lists them."""

import inspect
import sys

from marquee.apps import run


def list_jobs() -> None:
    for module in run.MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)[:2]
                if params == ["spark", "root"]:
                    doc = (inspect.getdoc(fn) or "").split("\n")[0]
                    print(f"{name:28s} {doc}")


if __name__ == "__main__":
    if len(sys.argv) == 1 or sys.argv[1] in ("-l", "--list"):
        list_jobs()
    else:
        run.main(sys.argv[1:])
