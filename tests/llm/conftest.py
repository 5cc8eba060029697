import pytest


@pytest.fixture(autouse=True)
def forget_cached_inputs(request):
    yield
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").catalog.clearCache()
