import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written with ``write.parquet`` during a test."""
    captured_plans = []
    writer_cls = type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def capture_plan_and_write(self, *args, **kwargs):
        captured_plans.append(self._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", capture_plan_and_write)
    return captured_plans


@pytest.fixture
def small_blocks(monkeypatch):
    """Reduce the block size so that even a small corpus is split into many blocks."""
    monkeypatch.setattr("demand_signals.llm.corpus.TEXT_BYTES_AT_ONCE", 4000)
