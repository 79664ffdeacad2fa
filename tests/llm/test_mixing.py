import pytest
from pyspark.sql import functions as F

from postlens.llm import mixing


def mixed(df, **options):
    found = mixing.mix(df, "doc_id", mixing.word_count(F.col("text")), F.array("source"), **options)
    return [r.asDict() for r in found.collect()]


def test_targets_follow_weights_and_stop_at_twice_the_source():
    assert mixing.source_targets({"a": 100, "b": 100, "c": 100}) == {"a": 200.0, "b": 83.33333333333333,
                                                                   "c": 166.66666666666666}
    # "a" could take 450 * 3 / 6 but stops at 20; null comes last
    target = mixing.source_targets({None: 90, "a": 10, "b": 200})
    assert target == pytest.approx({"a": 20, "b": 250, None: 180})
    assert mixing.source_targets({}) == {}


def test_flow_serves_a_source_from_shared_documents_only_where_needed():
    sizes = {("a",): 100, ("a", "b"): 100, ("b",): 10}
    taken = mixing.route(sizes, {"a": 100.0, "b": 110.0})
    assert taken == {("a",): 100.0, ("a", "b"): 100.0, ("b",): 10.0}  # no word is repeated
    taken = mixing.route(sizes, {"a": 150.0, "b": 200.0})
    assert sum(taken.values()) == pytest.approx(350)
    assert mixing.route({("a",): 10}, {"a": 100.0}) == {("a",): 20.0}


def test_sources_come_near_their_targets_and_reruns_agree(table):
    rows = [(i, "w " * (1 + i * 7 % 50), ["hot", "b", None][0 if i % 3 else i % 2 + 1]) for i in range(3000)]
    rows += [(5000, None, "b"), (5001, "", "hot"), (5002, " ", None)]
    found = mixed(table(rows))
    assert sorted(map(str, found)) == sorted(map(str, mixed(table(rows))))
    assert len(found) == len(rows)
    for source in {s for _, _, s in rows}:
        own = [r for r in found if r["sources"] == [source]]
        assert sum(r["size"] for r in own) == own[0]["source_size"][0]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"][0]) <= 50
        assert {r["copies"] for r in own} <= {0, 1, 2}
    assert {r["doc_id"]: r["size"] for r in found}[5002] == 1  # a no-break space is a word character


def test_repeated_rows_and_an_empty_table(table):
    assert mixed(table([])) == []
    found = mixed(table([(1, "a b", "s"), (1, "a b", "s"), (None, "c d e f", "s")]))
    assert sorted(r["size"] for r in found) == [2, 2, 4]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ValueError, match="combinations"):
        patch.setattr(mixing, "MAX_PATTERNS", 1)
        mixed(table([(1, "a", "s"), (2, "a", "t")]))
