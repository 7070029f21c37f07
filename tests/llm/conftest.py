import pytest

from foldcensus.llm import steps
from tests.llm.corpus import get_physical_plan


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every step that a job materializes to shared storage."""
    plans, materialize = [], steps.materialize

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(steps, "materialize", materialize_spy)
    return plans
