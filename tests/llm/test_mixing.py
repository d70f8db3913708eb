from lakecheck.llm import mixing
from lakecheck.llm.mixing import in_mixed_order, mixed_order, schedule

from .texts import corpus, odd_rows, sentence


def _slots(spark, blocks, weights):
    """Source of each slot, by the plan of every source."""
    found = {}
    for r in schedule(spark, blocks, weights).collect():
        assert len(r.mix_slots) == blocks[r.mix_source]
        for slot in r.mix_slots:
            assert slot not in found
            found[slot] = r.mix_source
    return [found[slot] for slot in sorted(found)]


def test_each_source_stays_within_a_block_of_its_target(spark):
    weights = {"a": 0.5, "b": 0.3, **{f"c{i}": 0.02 for i in range(10)}}
    order = _slots(spark, {s: int(2_000 * w) for s, w in weights.items()}, weights)
    assert len(order) == 2_000
    done = dict.fromkeys(weights, 0)
    for slot, source in enumerate(order, 1):
        done[source] += 1
        assert all(abs(done[s] - w * slot) < 1 for s, w in weights.items())


def test_targets_hold_over_a_long_corpus(spark):
    blocks = {"a": 20_011, "b": 9_973, "c": 5, "d": 1}
    total = sum(blocks.values())
    order = _slots(spark, blocks, blocks)
    done = dict.fromkeys(blocks, 0)
    for slot, source in enumerate(order, 1):
        done[source] += 1
        assert all(abs(done[s] - n * slot / total) < 1 for s, n in blocks.items())


def test_others_go_on_when_a_source_runs_out(spark):
    weights = {"a": 1.0, "b": 1.0, "c": 2.0, "none": 0.0}
    blocks = {"a": 300, "b": 5_000, "c": 9_000, "none": 7}
    order = _slots(spark, blocks, weights)
    assert {s: order.count(s) for s in blocks} == blocks
    assert abs(order[1_500:6_000].count("c") - 3_000) <= 2
    assert order[-7:] == ["none"] * 7


def test_every_document_has_a_place_between_release_and_deadline(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 1_000)
    texts = {i: sentence(i, 5 + i % 90) for i in range(600)}
    docs = corpus(spark, texts)
    found = mixed_order(docs, {"source0": 1, "source1": 1, "source2": 2}).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert all(r.mix_release <= r.mix_slot < r.mix_deadline for r in found)
    assert len({(r.mix_slot, r.source) for r in found}) == len({r.mix_slot for r in found})
    ordered = in_mixed_order(spark, docs, "").collect()
    assert [r.mix_slot for r in ordered] == sorted(r.mix_slot for r in ordered) and len(ordered) == 600


def test_odd_rows(spark):
    docs = odd_rows(spark).selectExpr("*", "1 as mix_slot", "2 as chars", "3 as plan")
    found = mixed_order(docs)
    assert found.count() == docs.count()
    assert mixed_order(docs.limit(0)).count() == 0


def test_thousands_of_sources_are_mixed(spark):
    docs = spark.range(3_000).selectExpr("id as doc_id", "'x' as text", "cast(id as string) as source")
    found = mixed_order(docs).collect()
    assert sorted(r.mix_slot for r in found) == list(range(3_000))
