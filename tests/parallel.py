"""Run small Spark jobs concurrently, since a single job would leave most cores idle."""

from concurrent.futures import ThreadPoolExecutor


def run_selected(request, run_job, max_workers=4):
    """Submit ``run_job(name)`` for each distinct ``name`` among a module's selected tests.

    Intended as a fixture body. Yields the futures immediately so tests can check results as
    the jobs complete.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    names = {
        test.callspec.params["name"]: None
        for test in tests
        if "name" in test.fixturenames
    }
    with ThreadPoolExecutor(max_workers) as pool:
        yield {name: pool.submit(run_job, name) for name in names}
