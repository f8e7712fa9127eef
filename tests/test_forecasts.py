import os

import pytest


def test_registry_ids_are_not_reused(spark, tmp_path):
    from pyspark.ml.feature import StringIndexer
    from shelfcast.sources.registry import ModelRegistry
    df = spark.createDataFrame([("a",), ("b",)], "x string")
    model = StringIndexer(inputCol="x", outputCol="i").fit(df)
    from pyspark.ml import PipelineModel
    reg = ModelRegistry(spark, str(tmp_path / "reg"))
    first = reg.save(PipelineModel(stages=[model]), "first")
    second = reg.save(PipelineModel(stages=[model]), "second")
    reg.delete(second)
    assert not os.path.exists(str(tmp_path / "reg" / "bundles" / f"load_id={second}"))
    third = reg.save(PipelineModel(stages=[model]), "third")
    assert (first, second, third) == (1, 2, 3)
    assert reg.load()[0] == third
    assert reg.exists(first) and not reg.exists(second)


def test_deleted_model_leaves_no_bytes(spark, tmp_path):
    from shelfcast.sources.registry import REGISTRY_SCHEMA, ModelRegistry
    root = tmp_path / "registry"
    registry = ModelRegistry(spark, str(root))
    registry.seed(spark.createDataFrame([(i, None, None, bytearray(b"model bytes %d" % i)) for i in (3, 4)], REGISTRY_SCHEMA))
    registry.delete(3)
    assert [r.load_id for r in registry.entries().collect()] == [4]
    assert (root / "entries" / "load_id=4").exists() and not (root / "entries" / "load_id=3").exists()
    other = ModelRegistry(spark, str(root))
    other.delete(4)  # written by another object: hidden, but its files stay
    assert other.entries().count() == 0 and (root / "entries" / "load_id=4").exists()
