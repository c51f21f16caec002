"""The whole chain over small made-up documents: what each stage removes, stops, odd and empty tables."""

import pytest

import corpus_pipeline
from text_frames import DOCUMENTS, documents, odd_documents, words


def folder_with(spark, folder, docs, benchmark):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_a_stopped_run_goes_on_after_the_last_finished_stage(spark, scratch, monkeypatch):
    passage = " ".join(words(900, 40))
    texts = [" ".join(words(i, 120)) for i in range(30)]
    texts += [texts[0], " ".join([*words(901, 60), passage, *words(902, 60)]), "buy now " * 60]
    data_dir = folder_with(spark, scratch, documents(spark, texts), passage)
    calls = []

    def watched(name, stage, stop_at):
        def call(*args):
            if name == stop_at:
                raise KeyboardInterrupt
            calls.append(name)
            return stage(*args)

        return name, call

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s, "decontamination") for s in stages])
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, data_dir, f"{scratch}/stages")
    assert calls == ["quality", "near_duplicates"]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s, None) for s in stages])
    index = corpus_pipeline.run(spark, data_dir, f"{scratch}/stages").collect()
    assert calls == [name for name, _ in stages]
    found = {r.doc_id for r in index}
    # Of a text and its copy one stays; the benchmark passage and the endless repetition go.
    assert len(found & {0, 30}) <= 1 and not found & {31, 32} and len(found) >= 20


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_odd_and_empty_tables(spark, scratch, kind):
    docs = odd_documents(spark) if kind == "odd" else spark.createDataFrame([], DOCUMENTS)
    index = corpus_pipeline.run(spark, folder_with(spark, scratch, docs, " ".join(words(7, 30))))
    assert index.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert index.isEmpty() if kind == "empty" else index.where("n_tokens < 1").isEmpty()
