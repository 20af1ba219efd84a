from collections.abc import Iterator

import pytest

from driftline import joins
from tests.support import setting


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch) -> Iterator[None]:
    """Run a test twice: once with explicit broadcast joins allowed and once with shuffle joins forced."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
