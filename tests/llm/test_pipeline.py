"""The corpus pipeline, stage by stage, on documents made up for this test."""

import corpus_pipeline
from tickerlake.llm.tables import stored

CLEAN = ["Each morning the baker number{i} opens the shop near river{i} and sells bread{i} to the people of town{i}, who like it when the "
         "crust is crisp and the crumb of loaf{i} is soft; on market{i} day there is a queue at the door, and in the afternoon the "
         "children of street{i} come for what is left of the cake{i} that was made for the feast{i} of the village{i}."]


def _documents():
    texts = [CLEAN[0].format(i=i) for i in range(30)]
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0] + " End.", "en", "b", 1), (101, CLEAN[0].format(i=50) + " " + passage, "en", "b", 1), (102, None, None, None, None),
             (103, "too short", "en", "b", 9), (104, CLEAN[0].format(i=51) + " Mail jo@mail.example.com today.", "en", None, 1), (105, "", "", "", 0)]
    return rows, passage


def test_every_stage_acts_on_what_the_last_one_kept(spark, tmp_path):
    rows, passage = _documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "pipeline_test")
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = set(range(30))
    assert set(kept["quality rules"]) == clean | {100, 101, 104}
    assert set(kept["near duplicates"]) == clean | {101, 104}
    assert set(kept["benchmark decontamination"]) == set(kept["packing"]) == clean | {104}
    masked = kept["personal data"][104]
    assert "[email]" in masked["text"] and "jo@" not in masked["text"] and masked["n_chars"] == len(masked["text"])
