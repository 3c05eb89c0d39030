"""The whole pipeline over a small corpus, and columns whose names clash with its own."""

import corpus_pipeline
from llm import mixing, near_duplicates, quality_rules


def test_other_columns_keep_their_names_and_values(spark):
    names = ["row", "key", "of", "host", "_key", "_k", "_h", "_cell", "_ratio", "_name", "common_lines", "text_key", "size"]
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{words} own{i} " + " ".join(f"x{i}y{k}" for k in range(60)), "a", *(f"{n}{i}" for n in names)) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    for stage in (quality_rules.keep_good, near_duplicates.keep_one_of_each, mixing.mix_sources):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == rows, stage.__name__
    planned = mixing.plan_mix(docs)
    assert planned.columns == [c for c in docs.columns if c != "size"] + ["size", "source_size", "target", "repeats", "taken"]
    assert {(r["doc_id"], r["_key"], r["_cell"]) for r in planned.collect()} == {(i, f"_key{i}", f"_cell{i}") for i in range(4)}


def test_stages_follow_each_other_to_full_sequences(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "sequence_id", "offset", "length").collect()
    packed = {r["doc_id"] for r in pieces}
    assert packed < documents and len(packed) > len(documents) / 3
    sequences = {}
    for r in pieces:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 1024
