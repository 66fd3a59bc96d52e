"""Connected components of larger graphs. All rows are made up for the tests."""

from segmenta.operators import graph


def test_labels_of_many_vertices_are_not_broadcast(spark, monkeypatch):
    plans, materialize = [], graph.materialize

    def noted(rows, name="stage"):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return materialize(rows, name)

    monkeypatch.setattr(graph, "materialize", noted)
    monkeypatch.setattr(graph, "BROADCAST_VERTICES", 3, raising=False)
    pairs = [("a", "b"), ("b", "c"), ("x", "y")]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src string, dst string")
    found = {r.vertex: r.label for r in graph.connected_components(edges).collect()}
    assert found == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
    assert any("Join" in p for p in plans) and not any("BroadcastExchange" in p for p in plans)
