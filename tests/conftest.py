import pytest

from filmloom.sources.scratch import clear_scratch
from tests.support import (
    create_local_session,
    session_with_broadcast_threshold,
    write_inputs,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(tmp_path_factory.mktemp("checkpoints"))
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def large_scale(spark):
    """Return a session with broadcast joins disabled, so small inputs exercise the plans used for large ones."""
    return session_with_broadcast_threshold(spark, -1)


@pytest.fixture(params=["spark", "large_scale"])
def any_scale(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def inputs(spark, tmp_path):
    """Return a function that writes the given rows as input tables and returns their directory."""
    return lambda **rows_by_table: write_inputs(tmp_path / "data", **rows_by_table)
