import os

import pytest
from hypothesis import HealthCheck, settings

# Disable timing checks: these tests verify correctness, and run time varies with machine load.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def corpus_dir(sample_dir) -> str:
    """Return the path to the generated dataset with 1,000 documents."""
    return os.path.join(os.path.dirname(sample_dir), "sf0.01")
