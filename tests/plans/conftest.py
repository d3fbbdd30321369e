from concurrent.futures import ThreadPoolExecutor

import pytest


@pytest.fixture(scope="module")
def run_selected(request):
    """Provide a runner that calls a function with the ``name`` parameter of each selected test in the module.

    The runner returns futures keyed by name. On small tables a job mostly waits for Spark's scheduler, so running
    jobs concurrently saves minutes.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run(function):
        with ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(function, name) for name in dict.fromkeys(names)}

    return run
